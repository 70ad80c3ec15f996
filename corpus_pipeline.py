"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <snapshot> <output>

Each stage takes the Spark session, the previous stage's output, and the snapshot directory.
See each stage's operator for how it handles null, empty and duplicate rows.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    languages,
    near_duplicates,
    packing,
    personal_data,
)
from tallyhouse.llm.queries import END_OF_DOCUMENT, TOKENIZER, read_corpus_table
from tallyhouse.llm.tokenizing import read_tokenizer
from tallyhouse.session import build_session, get_shared_folder
from tallyhouse.sources.files import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return languages.filter_by_language_score(
        docs, languages.train_language_tagger(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the first per group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the snapshot's benchmark, even if numbers and names differ."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (personal addresses and numbers) with placeholder tags and recompute ``n_chars``."""
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    return packing.pack_documents(docs, read_tokenizer(TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, persisting each output as Parquet in the shared folder."""
    output_dir = f"{get_shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        packing.assemble_sequences(run(spark, args.snapshot)).write.parquet(args.output)


if __name__ == "__main__":
    main()
