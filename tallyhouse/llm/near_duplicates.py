"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    binary_column,
    lengths_to_bounds,
    map_texts,
    concat_ranges,
    sanitized_text,
)
from tallyhouse.llm.linking import link_within_groups
from tallyhouse.llm.minhash import build_shingle_sets, super_minhash
from tallyhouse.llm.steps import CorpusScratch, unique_column_name
from tallyhouse.llm.union_find import union_find
from tallyhouse.session import broadcast_if_small, checkpoint
from tallyhouse.sources.scratch import ScratchStorage

_SKETCH_SLICE_BYTES = 2**19
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, bytes long, digest binary, sketch binary"
)
# Pairs whose signature similarity is up to this many standard deviations below the threshold are still verified.
_TOLERANCE = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    The false negative rate is about 1 in 100,000 for pairs exactly at the default threshold, and
    below 1 in 100 million at a similarity of 0.85. Each task compares blocks of up to roughly
    ``block_rows`` documents and ``block_bytes`` of text; neither setting affects the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_slots: int = 6
    seed: int = 0
    block_rows: int = 4096
    block_bytes: int = 4 * 2**20

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def sketch(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Compute each document's shingle set digest and sketch (the low byte of each signature value)."""
        sets = build_shingle_sets(batch["text"], self.shingle_words)
        sketches = super_minhash(sets, self.slots, self.seed).astype(np.uint8)
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes(),
            "bytes": pc.binary_length(batch["text"]),
            "digest": [
                xxhash.xxh3_128_digest(sets.hashes[start:end])
                for start, end in pairwise(sets.bounds.tolist())
            ],
            "sketch": binary_column(sketches, np.arange(len(batch) + 1) * self.slots),
        }

    def compare_sketches(
        self, sketches: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        values = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, self.slots
        )
        expected_matches = self.slots * self.threshold
        min_matches = expected_matches - _TOLERANCE * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda probe, candidates: (values[candidates] == values[probe]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = build_shingle_sets(texts, self.shingle_words)
        sizes = sets.sizes()
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        shingle_ids, unique_hashes = pd.factorize(sets.hashes)
        probe_by_shingle = np.full(len(unique_hashes), -1, np.int32)

        def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            def meets_threshold(overlap: np.ndarray) -> np.ndarray:
                return (
                    overlap * threshold.denominator
                    >= (sizes[candidates] + sizes[probe] - overlap)
                    * threshold.numerator
                )

            overlap = np.minimum(sizes[candidates], sizes[probe])
            if (passes_size_filter := meets_threshold(overlap)).any():
                eligible = candidates[passes_size_filter]
                probe_by_shingle[
                    shingle_ids[sets.bounds[probe] : sets.bounds[probe + 1]]
                ] = probe
                in_probe = (
                    probe_by_shingle[
                        shingle_ids[
                            concat_ranges(sets.bounds[eligible], sizes[eligible])
                        ]
                    ]
                    == probe
                )
                overlap[passes_size_filter] = np.add.reduceat(
                    in_probe, lengths_to_bounds(sizes[eligible])[:-1], dtype=np.int64
                )
            return meets_threshold(overlap)

        return is_similar


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are runs of non-whitespace characters with A-Z lowercased. Each connected component is
    identified by its smallest ``doc_id``, and that document is kept. Null texts and texts without
    words are never linked. Rows that share a ``doc_id`` are treated as one document, linked through
    any of their texts. Rows with a null ``doc_id`` skip matching and are kept with a null component.

    Identical shingle sets are deduplicated first. Documents that share an LSH band and have similar
    signatures form candidate groups. Only their texts are shuffled, to verify every link against
    the full shingle sets.
    """
    docs = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    with CorpusScratch(docs.sparkSession) as scratch:
        sketches_df = scratch.store(
            "sketches",
            map_texts(docs, config.sketch, _SKETCH_SCHEMA, _SKETCH_SLICE_BYTES),
        )
        valid_df = sketches_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives_df = valid_df.groupBy("digest").agg(
            F.min("doc_id").alias("member"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            F.first("sketch").alias("content"),
        )
        distinct_df = scratch.store("distinct", representatives_df)
        exact_links_df = valid_df.join(
            distinct_df.where("copies > 1"), "digest"
        ).select("doc_id", "member")

        verified_links_df = _verify(
            docs,
            distinct_df,
            _build_candidate_groups(distinct_df, config, scratch),
            config,
            scratch,
        )
        roots_df = union_find(
            scratch.store("all_links", verified_links_df.union(exact_links_df)),
            scratch,
            "components",
        )
        result_df = sketches_df.join(
            roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )
        return checkpoint(result_df)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps.

    If several rows share a ``doc_id``, keep one whose text sorts first.
    """
    id_counts_df = (
        group_near_duplicates(docs, config)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates_df = broadcast_if_small(
        id_counts_df.where("NOT kept OR count > 1").select("doc_id", "kept")
    )
    deduped_df = docs.join(duplicates_df.select("doc_id"), "doc_id", "left_anti")
    repeated_ids_df = duplicates_df.where("kept").select("doc_id")
    if not repeated_ids_df.isEmpty():
        row_num_col = unique_column_name(docs, "copy")
        ranked_df = docs.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        deduped_df = deduped_df.union(
            ranked_df.where(F.col(row_num_col) == 1)
            .drop(row_num_col)
            .join(repeated_ids_df, "doc_id", "left_semi")
        )
    return deduped_df.to(docs.schema)


def _build_candidate_groups(
    distinct_df: DataFrame, config: SimilarityConfig, scratch: ScratchStorage
) -> DataFrame:
    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band),
            F.substring("content", band * config.band_slots + 1, config.band_slots),
        )

    buckets = F.explode(F.array(*map(hash_band, range(config.bands))))
    members_df = distinct_df.select(
        buckets.alias("group"), "member", F.lit(1).alias("weight")
    )
    sketches_df = distinct_df.select("member", "content")
    candidate_links_df = link_within_groups(
        members_df, sketches_df, config.compare_sketches, config.block_rows, scratch
    )
    roots_df = union_find(candidate_links_df, scratch, "neighbourhoods")
    return roots_df.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("member")
    ).distinct()


def _verify(
    docs: DataFrame,
    distinct_df: DataFrame,
    candidates_df: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    weight = F.greatest("bytes", F.lit(config.block_bytes // config.block_rows)).alias(
        "weight"
    )
    members_df = scratch.store(
        "suspects", candidates_df.join(distinct_df.select("member", weight), "member")
    )
    texts_df = docs.toDF("member", "content").join(
        broadcast_if_small(members_df.select("member")), "member", "left_semi"
    )
    contents_df = scratch.store("texts", texts_df.distinct())
    return link_within_groups(
        members_df, contents_df, config.compare_texts, config.block_bytes, scratch
    )
