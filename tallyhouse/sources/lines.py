"""Read CSV files into DataFrames of lines and write them back.

A *file* is either a single file or a Spark output folder of ``part-`` files that each begin with
the header. In both cases, large files are split across tasks.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_zero
from tallyhouse.functions.text import percent_decode
from tallyhouse.session import broadcast_if_small, checkpoint, create_small_df
from tallyhouse.sources.files import StoragePath

log = logging.getLogger(__name__)

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    """Read the matching files as rows of ``file_name``, ``is_header`` and ``line``, without a shuffle."""
    return _scan_lines(spark, patterns).select("file_name", "is_header", "line")


def stream_lines(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """Stream files as they arrive, with the same columns as :func:`read_lines`.

    Spark does not generate row IDs for streams, so line positions come from a UDF.
    """
    text_df = spark.readStream.options(**options).text(pattern)
    position = _row_number_in_run(F.xxhash64("path", "block_start"))
    return _with_header_flag(text_df, position).select("file_name", "is_header", "line")


def read_numbered_lines(
    spark: SparkSession, patterns: str | Sequence[str]
) -> DataFrame:
    """Read the matching files as rows of ``file_name``, ``line_no`` and ``line``; line 1 is the header.

    A folder's part files are numbered as one file. Exact numbering needs the line count of every
    preceding block, so this checkpoints the lines; loads use :func:`read_lines` instead.
    """
    lines = checkpoint(_scan_lines(spark, patterns))
    block_key = ["file_name", "path", "block_start"]
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy(*block_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    data_lines = lines.filter("NOT is_header")
    offsets = broadcast_if_small(
        data_lines.groupBy(*block_key)
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(
            *block_key,
            (
                null_to_zero(F.sum("size").over(preceding_blocks)) + 2 - F.col("first")
            ).alias("offset"),
        )
    )
    numbered_lines = data_lines.join(offsets, block_key).withColumn(
        "line_no", F.col("offset") + F.col("position")
    )
    headers = (
        lines.filter("is_header")
        .groupBy("file_name")
        .agg(F.lit(1).alias("line_no"), F.min_by("line", "path").alias("line"))
    )
    return numbered_lines.select(*headers.columns).unionByName(headers)


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header from the output of :func:`read_lines` or :func:`stream_lines`."""
    return lines.filter("NOT is_header").drop("is_header")


def name_matches(pattern: str) -> Column:
    """Return a predicate matching ``file_name`` against ``pattern``, where ``*`` is any text without a slash."""
    regex = "[^/]*".join(re.escape(literal) for literal in pattern.split("*"))
    return F.col("file_name").rlike(rf"\A{regex}\z")


def restore_files(numbered_lines: DataFrame, folder: str) -> None:
    """Write an archive of numbered lines back out as files in ``folder``.

    The lines are range-partitioned, so a large file is written by many tasks as a folder of part
    files in line order. Characters not allowed in a file name, such as a slash, are percent-encoded.
    """
    headers = numbered_lines.filter("line_no = 1").select(
        "file_name", F.col("line").alias("header")
    )
    sort_columns = ["file_name", "is_data", "line_no"]
    partitioned_lines = (
        numbered_lines.join(broadcast_if_small(headers), "file_name", "left")
        .withColumn("is_data", F.col("line_no") != 1)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("position", _row_number_in_run(F.xxhash64("file_name")))
        .sortWithinPartitions("file_name", "position")
        .selectExpr(
            "file_name",
            r"IF(position = 1 AND is_data, concat(nvl(header, ''), '\n', line), line)",
        )
    )
    root = StoragePath(numbered_lines.sparkSession, folder)
    with root.drafts() as staging_folder:
        staged_output = staging_folder / "files"
        partitioned_lines.write.option("maxRecordsPerFile", 0).partitionBy(
            "file_name"
        ).text(staged_output.path)
        for partition in staged_output.names():
            if partition.startswith("file_name="):
                (staged_output / partition).move_to(
                    root / partition.removeprefix("file_name=")
                )


def _scan_lines(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    """Read lines with their positions. Each partition is one file block, so its row index gives the position."""
    paths = []
    for pattern in [patterns] if isinstance(patterns, str) else patterns:
        if "*" in pattern and not StoragePath(spark, pattern).matches_anything():
            log.warning("no file matches %s", pattern)
        else:
            paths.append(pattern)
    text_df = _clone_session_for_block_scan(
        spark, frozenset(spark.conf.getAll.items())
    ).read.text(paths)
    lines = _with_header_flag(
        text_df, F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION + 1
    )
    # The union rebinds the DataFrame to the caller's session; the optimizer prunes the empty side.
    return create_small_df(spark, [], lines.schema).union(lines)


@lru_cache(maxsize=4)
def _clone_session_for_block_scan(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Clone the session with the file open cost set to the maximum partition size, so each task reads one block.

    A scan is planned with the config of the session that created it, regardless of when or where it runs.
    """
    scan_session = spark.newSession()
    for key, value in settings - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", scan_session.conf.get(_SPLIT_BYTES)
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return scan_session


def _with_header_flag(text_df: DataFrame, position: Column) -> DataFrame:
    """Add file metadata, each line's ``position`` in its file block, and the derived ``is_header`` flag."""
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    ).withColumn("position", position)
    return lines.withColumns(
        {
            "file_name": F.regexp_replace(
                percent_decode(F.col("path")), r"/part-[^/]*\z", ""
            ),
            "is_header": F.expr("block_start = 0 AND position = 1"),
        }
    )


def _row_number_in_run(key: Column) -> Column:
    """Number rows from 1 within each run of consecutive rows in a partition that share ``key``.

    Spark has no row index for text files, and a window would shuffle every line. Only the 8-byte
    key is serialized to Python. The UDF is nested so that executors need not import this package.
    """

    @F.arrow_udf("bigint")
    def position_in_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_position = None, 0
        for batch in batches:
            keys = batch.to_numpy()
            index = np.arange(len(keys))
            run_start = np.maximum.accumulate(
                index * np.r_[True, keys[1:] != keys[:-1]]
            )
            positions = index - run_start + 1
            if keys[0] == last_key:
                positions[run_start == 0] += last_position
            last_key, last_position = keys[-1], positions[-1]
            yield pa.array(positions)

    return position_in_run.asNondeterministic()(key)
