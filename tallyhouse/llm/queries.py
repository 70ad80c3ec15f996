"""Queries that run the corpus operators on full snapshot tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    language_model,
    languages,
    licences,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    sharding,
)
from tallyhouse.llm.licence_templates import BASE_PHRASES, TEMPLATES
from tallyhouse.llm.tokenizing import read_tokenizer
from tallyhouse.sources.snapshot import table_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
SHARDS = 16


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the snapshot's ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, name))


def _assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold so that models can be evaluated on held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose two-word shingle sets are at least 80% similar."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and token id checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(docs, read_tokenizer(TOKENIZER), END_OF_DOCUMENT)
    piece_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(piece_checksums, packing.choose_bucket_count(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on 90% of the corpus."""
    return language_model.score_texts(
        read_corpus_table(spark, folder, "documents"), held_out=_assign_fold(10) == 0
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels from 80% of the corpus."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the first and last match positions of the three base phrases."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    notices = F.col("notices")
    base_notices = F.filter(
        notices,
        lambda notice: notice["template"].isin([*map(TEMPLATES.index, BASE_PHRASES)]),
    )
    return licences.scan_licences(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and count its language switches, training on two thirds of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    tagged = languages.identify_languages(
        docs, languages.train_language_tagger(docs.filter(~held_out))
    )
    num_switches = F.greatest(F.size("stretches") - 1, F.lit(0))
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        num_switches.alias("n_switches"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and the item with the highest coverage."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII spans, plus all spans including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: span.plain)
    return personal_data.find_personal_data(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *map(count_plain_spans, personal_data.PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 16 equally weighted shards, and its shard after scaling to 17."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(records, sharding.equal_weights(SHARDS)).select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard("doc_id", sharding.equal_weights(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )
