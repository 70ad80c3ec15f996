"""Source files published by election authorities, and the manifest that lists them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import STRING, LONG, struct_of
from tallyhouse.session import create_small_df
from tallyhouse.sources.files import StoragePath, escape_glob
from tallyhouse.sources.lines import drop_header_lines, read_lines, restore_files

MANIFEST_SCHEMA = struct_of(
    source_id=LONG, election_year=LONG, data_type=STRING, path=STRING
)
HEADERS_SCHEMA = struct_of(
    source_id=LONG, election_year=LONG, data_type=STRING, header_line=STRING
)


@dataclass(frozen=True)
class Source:
    """A published UTF-8 CSV file with a header, at a path that the cluster can read."""

    source_id: int
    election_year: int
    data_type: str
    path: str


def read_manifest(spark: SparkSession, path: str) -> list[Source]:
    """The sources in a CSV file with the header ``source_id,election_year,data_type,path``."""
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return _collect_sources(spark.read.csv(path, MANIFEST_SCHEMA, **options))


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Read a source file using its own header, for inspection before landing.

    Schema inference requires a second pass. Landing itself keeps all values as strings.
    """
    return spark.read.csv(
        escape_glob(path),
        header=True,
        escape='"',
        nullValue="NA",
        inferSchema=infer_schema,
    )


def read_header_line(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's ``header_line`` as a single row, or no rows if the file is empty."""
    return spark.read.text(escape_glob(source.path)).limit(1).toDF("header_line")


def source_exists(spark: SparkSession, source: Source) -> bool:
    """Return whether the source file exists."""
    return StoragePath(spark, source.path).exists()


def source_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source into a ``line`` column, excluding the header."""
    return drop_header_lines(read_lines(spark, [escape_glob(source.path)])).select(
        "line"
    )


def read_sources(
    spark: SparkSession, manifest: Sequence[Source]
) -> tuple[DataFrame, DataFrame]:
    """Read the manifest's files into DataFrames of headers and data lines, for validation before landing.

    A missing file has a null header.
    """
    headers = []
    line_dfs = [create_small_df(spark, [], struct_of(source_id=LONG, line=STRING))]
    for source in manifest:
        header = None
        if source_exists(spark, source):
            header = read_header_line(spark, source).first()
            line_dfs.append(
                source_lines(spark, source).withColumn(
                    "source_id", F.lit(source.source_id)
                )
            )
        headers.append(
            (
                source.source_id,
                source.election_year,
                source.data_type,
                header and header[0],
            )
        )
    return create_small_df(spark, headers, HEADERS_SCHEMA), reduce(
        DataFrame.unionByName, line_dfs
    )


def restore_sources(headers: DataFrame, lines: DataFrame, folder: str) -> list[Source]:
    """Write archived headers and lines back out as files in ``folder`` and return their manifest."""
    file_name = F.format_string("source_%d.csv", "source_id")
    # Shift positive line IDs by one to reserve line 1 for the header.
    line_no = F.when(F.col("line_id") > 0, F.col("line_id") + 1).otherwise(
        F.col("line_id")
    )
    numbered_lines = headers.filter("header_line IS NOT NULL").select(
        file_name, F.lit(1), "header_line"
    )
    numbered_lines = numbered_lines.union(lines.select(file_name, line_no, "line"))
    restore_files(numbered_lines.toDF("file_name", "line_no", "line"), folder)
    return _collect_sources(
        headers.withColumn("path", F.concat(F.lit(f"{folder}/"), file_name))
    )


def _collect_sources(manifest: DataFrame) -> list[Source]:
    """Collect and validate the manifest. The driver holds one entry per file, as in Spark's own file index."""
    entries = manifest.select(*MANIFEST_SCHEMA.names).orderBy("source_id").collect()
    incomplete = [entry for entry in entries if None in tuple(entry)]
    if incomplete:
        raise ValueError(f"incomplete manifest entry: {incomplete[0]}")
    return [Source(*entry) for entry in entries]
