"""Quarantine and reconciliation of raw zone ``lines``, as returned by ``sources.raw_zone.read_as_archive``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_zero
from tallyhouse.operators.cleaning import (
    INFINITE_NUMBER,
    MALFORMED,
    REASON_COLUMN,
    filter_rejected,
)
from tallyhouse.operators.conform import validate_lines
from tallyhouse.schema import DISTRICTS, Dataset
from tallyhouse.sources.raw_zone import is_archived_file_of
from tallyhouse.sources.results import ResultFolder


def quarantine_bad_lines(
    lines: DataFrame, folder: str, dataset: Dataset = DISTRICTS
) -> DataFrame:
    """Write the lines that fail validation to ``folder``, with their source and reason, and return them."""
    bad_lines = filter_rejected(
        validate_lines(
            lines.filter(is_archived_file_of(dataset)).filter("line_no != 1"), dataset
        )
    )
    quarantine = ResultFolder(lines.sparkSession, folder)
    quarantine.save({"bad_lines": bad_lines}, "parquet")
    return quarantine.read("bad_lines")


def load_reconciliation(lines: DataFrame, dataset: Dataset = DISTRICTS) -> DataFrame:
    """Count each file's skipped, rejected and loaded lines, and those duplicated from an earlier file.

    Lines are shuffled as SHA-256 digests. To avoid joining each line to its first file, the job
    counts the lines first seen in each file; its remaining loaded lines are the duplicates.
    """
    is_dataset_file = is_archived_file_of(dataset)
    is_data_line = F.col("line_no") != 1
    lines_to_validate = lines.withColumn(
        "line", F.when(is_dataset_file & is_data_line, F.col("line"))
    )
    reason = F.when(F.isnotnull("line"), F.col(REASON_COLUMN))
    digest = F.when(F.isnull(REASON_COLUMN), F.unhex(F.sha2("line", 256)))
    digest_counts = (
        validate_lines(lines_to_validate, dataset)
        .groupBy("file_name", digest.alias("digest"))
        .agg(
            F.count_if(is_data_line).alias("copies"),
            F.count_if(reason == MALFORMED).alias("malformed"),
            F.count_if(reason == INFINITE_NUMBER).alias("infinite"),
        )
    )

    def count_loaded_lines(count_column: str) -> Column:
        return null_to_zero(
            F.sum(F.when(F.col("digest").isNotNull(), F.col(count_column)))
        )

    file_stats = digest_counts.groupBy("file_name").agg(
        is_dataset_file.alias("matched"),
        F.sum("copies").alias("data_lines"),
        count_loaded_lines("copies").alias("loaded_lines"),
        F.sum("malformed").alias("malformed_lines"),
        F.sum("infinite").alias("infinite_lines"),
    )
    first_seen_counts = (
        digest_counts.groupBy("digest")
        .agg(
            F.min(F.struct("file_name", "copies", "malformed", "infinite")).alias(
                "first"
            )
        )
        .groupBy("first.file_name")
        .agg(count_loaded_lines("first.copies").alias("new_lines"))
    )
    return file_stats.join(first_seen_counts, "file_name", "left").select(
        *file_stats.columns,
        (F.col("loaded_lines") - null_to_zero("new_lines")).alias("relanded_lines"),
    )
