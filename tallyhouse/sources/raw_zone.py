"""The raw zone: one timestamped CSV copy per election, dataset and landing run."""

from __future__ import annotations

from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null, percent_decode
from tallyhouse.operators.cleaning import filter_accepted
from tallyhouse.operators.conform import parse_csv_fields
from tallyhouse.schema import DISTRICTS, Dataset
from tallyhouse.sources.lines import (
    drop_header_lines,
    name_matches,
    read_lines,
    read_numbered_lines,
    restore_files,
)

# Prefix for file names in an archive, which represents the raw zone as a table of numbered lines.
ARCHIVE_ROOT = "raw"


def file_name(
    year: int, data_type: str, run_time: datetime, sequence_number: int = 1
) -> str:
    """Build a landed file's name. ``sequence_number`` disambiguates names that would otherwise collide."""
    timestamp = run_time.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    sequence_part = f"{sequence_number}_" if sequence_number > 1 else ""
    return f"election_{year}_{quote(data_type, safe='')}_{sequence_part}{timestamp}.csv"


def file_pattern(
    folder: str, dataset: Dataset = DISTRICTS, year: int | None = None
) -> str:
    """Build the glob for all runs of a dataset in the raw zone ``folder``, optionally limited to one year."""
    return f"{folder}/election_{'*' if year is None else year}_{dataset.name}_*.csv"


def parse_landing_time(path_col: Column | str) -> Column:
    """Parse the UTC timestamp suffix of a landed file's name; return null if it is missing or invalid."""
    timestamp = F.regexp_extract(
        F.substring_index(path_col, "_", -2), r"([0-9]{8}_[0-9]{6})\.csv\z", 1
    )
    return F.try_to_timestamp(
        F.concat(timestamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")
    )


def parse_election_year(path_col: Column | str) -> Column:
    """Parse the election year from a landed file's name; return null if the name has a different format."""
    return F.regexp_extract(path_col, r"/election_([0-9]+)_[^/]*\z", 1).try_cast(
        "bigint"
    )


def scan(spark: SparkSession, pattern: str, dataset: Dataset = DISTRICTS) -> DataFrame:
    """Read the well-formed lines of all matching files as string columns, with file name and landing time.

    Empty fields become null; no other cleaning is applied.
    """
    schema = dataset.landed_schema
    records = filter_accepted(
        parse_csv_fields(drop_header_lines(read_lines(spark, pattern)), schema)
    )
    fields = [empty_to_null(name).alias(name) for name in schema.names]
    return records.select(
        "file_name", parse_landing_time("file_name").alias("landed_at"), *fields
    )


def read_as_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in the raw zone ``folder`` as rows of ``file_name``, ``line_no`` and ``line``."""
    return with_archive_names(read_numbered_lines(spark, f"{folder}/[^_.]*"))


def with_archive_names(df: DataFrame) -> DataFrame:
    """Normalize each ``file_name`` to its percent-decoded base name under :data:`ARCHIVE_ROOT`."""
    base_name = percent_decode(F.substring_index("file_name", "/", -1))
    return df.withColumn("file_name", F.concat(F.lit(f"{ARCHIVE_ROOT}/"), base_name))


def is_archived_file_of(dataset: Dataset, year: int | None = None) -> Column:
    """Return a predicate for archived lines whose file name matches the dataset's :func:`file_pattern`."""
    return name_matches(file_pattern(ARCHIVE_ROOT, dataset, year))


def restore_archive(
    lines: DataFrame, folder: str, dataset: Dataset = DISTRICTS, year: int | None = None
) -> None:
    """Restore a dataset's files from the output of :func:`read_as_archive` into the raw zone ``folder``."""
    dataset_lines = lines.filter(is_archived_file_of(dataset, year))
    restore_files(
        dataset_lines.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        folder,
    )
