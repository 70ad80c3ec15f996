"""First stage: clean and tag the source files and write versioned copies to the raw zone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import header_names
from tallyhouse.operators import tidying
from tallyhouse.schema import DATASETS, STRING, LONG, struct_of
from tallyhouse.session import create_small_df
from tallyhouse.sources import published, raw_zone
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.published import Source
from tallyhouse.sources.results import CSV_WRITE_OPTIONS

log = logging.getLogger(__name__)

LANDED, FAILED = "landed", "failed"

_REPORT_SCHEMA = struct_of(
    source_id=LONG,
    election_year=LONG,
    data_type=STRING,
    status=STRING,
    rows_landed=LONG,
    columns_landed=LONG,
    error=STRING,
    path=STRING,
)


class UnreadableSourceError(Exception):
    """Raised when a source file is missing, is malformed CSV or does not match its header."""


@dataclass(frozen=True)
class LandingResult:
    """The result of landing one source: the output path and row and column counts, or the error."""

    source_id: int
    election_year: int
    data_type: str
    status: str
    rows_landed: int | None = None
    columns_landed: int | None = None
    error: str | None = None
    path: str | None = None


def land_sources(
    spark: SparkSession,
    manifest: Sequence[Source],
    raw_folder: str,
    run_time: datetime | None = None,
    align_columns: bool = False,
    concurrent_sources: int = 8,
) -> list[LandingResult]:
    """Land every source in ``manifest`` as a new version in ``raw_folder``.

    A failed source is logged and leaves no output file; the other sources are unaffected. Each
    source is processed in a single pass without a shuffle, with one task per file block.

    Source columns are preserved by default. With ``align_columns``, files of a known dataset are
    aligned to its schema by column name, so they can be loaded regardless of the source layout.
    """
    raw_path = StoragePath(spark, raw_folder)
    file_names = _generate_unique_file_names(
        [(source.election_year, source.data_type) for source in manifest],
        raw_path,
        run_time,
    )

    @inheritable_thread_target(spark)
    def land_source(source: Source, file_name: str) -> LandingResult:
        source_metadata = (source.source_id, source.election_year, source.data_type)
        try:
            with raw_path.drafts() as staging_dir:
                row_count, column_count = _write_landed_file(
                    spark, source, (staging_dir / file_name).path, align_columns
                )
                (staging_dir / file_name).move_to(raw_path / file_name)
        except (
            UnreadableSourceError,
            PySparkException,
            Py4JJavaError,
            OSError,
        ) as error:
            log.error("source %s failed: %s", source.path, error)
            return LandingResult(*source_metadata, FAILED, error=str(error))
        log.info(
            "landed %d rows of %s as %s",
            row_count,
            source.path,
            (raw_path / file_name).path,
        )
        return LandingResult(
            *source_metadata,
            LANDED,
            row_count,
            column_count,
            path=(raw_path / file_name).path,
        )

    with ThreadPoolExecutor(concurrent_sources) as pool:
        return list(pool.map(land_source, manifest, file_names))


def land_table(
    df: DataFrame,
    year: int,
    data_type: str,
    raw_folder: str,
    run_time: datetime | None = None,
) -> str:
    """Land a DataFrame from any Spark data source as a new version and return its path."""
    raw_path = StoragePath(df.sparkSession, raw_folder)
    (file_name,) = _generate_unique_file_names([(year, data_type)], raw_path, run_time)
    with raw_path.drafts() as staging_dir:
        cleaned_df = tidying.clean_and_tag(
            df, {"data_type": data_type, "election_year": year}
        )
        cleaned_df.write.options(**CSV_WRITE_OPTIONS).csv(
            (staging_dir / file_name).path
        )
        (staging_dir / file_name).move_to(raw_path / file_name)
    return (raw_path / file_name).path


def build_landing_report(
    spark: SparkSession, landing_results: Sequence[LandingResult]
) -> DataFrame:
    """Return the results of a landing run, with one row per source."""
    return create_small_df(spark, map(astuple, landing_results), _REPORT_SCHEMA)


def _generate_unique_file_names(
    tags: Sequence[tuple[int, str]], raw_path: StoragePath, run_time: datetime | None
) -> list[str]:
    run_time = run_time or datetime.now(timezone.utc)
    used_names, file_names = set(raw_path.names()), []
    for year, data_type in tags:
        possible_names = (
            raw_zone.file_name(year, data_type, run_time, sequence_number)
            for sequence_number in count(1)
        )
        file_names.append(
            next(name for name in possible_names if name not in used_names)
        )
        used_names.add(file_names[-1])
    return file_names


def _write_landed_file(
    spark: SparkSession, source: Source, path: str, align_columns: bool
) -> tuple[int, int]:
    """Write the cleaned source, validating lines in the same pass, and return its row and column counts."""
    if not published.source_exists(spark, source):
        raise UnreadableSourceError("the file does not exist")
    header = (
        published.read_header_line(spark, source)
        .select(header_names(F.col("header_line")))
        .first()
    )
    source_columns = header and header[0]
    if not source_columns:
        raise UnreadableSourceError("the header is missing or is not well-formed CSV")
    output_columns, positions = source_columns, range(len(source_columns))
    if align_columns and source.data_type in DATASETS:
        output_columns = DATASETS[source.data_type].published_fields
        positions = tidying.find_header_positions(output_columns, source_columns)

    read_metrics = Observation()
    write_metrics = Observation()
    source_df = (
        tidying.with_fields(published.source_lines(spark, source))
        .observe(
            read_metrics,
            F.expr(
                f"count_if(fields IS NULL OR array_size(fields) > {len(source_columns)}) AS bad_lines"
            ),
        )
        .selectExpr(*(f"get(fields, {index})" for index in positions))
        .toDF(*output_columns)
    )
    cleaned_df = tidying.clean_and_tag(
        source_df,
        {"data_type": source.data_type, "election_year": source.election_year},
    )
    cleaned_df.observe(write_metrics, F.count("*").alias("rows")).write.options(
        **CSV_WRITE_OPTIONS
    ).csv(path)
    if bad_line_count := read_metrics.get["bad_lines"]:
        raise UnreadableSourceError(
            f"{bad_line_count} line(s) are not well-formed CSV of at most {len(source_columns)} fields"
        )
    return write_metrics.get["rows"], len(cleaned_df.columns)
