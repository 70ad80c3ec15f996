"""Second stage: load landed files into a typed table, in batch or streaming mode."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import REJECT_COLUMN, with_reject_details
from tallyhouse.operators.conform import parse_csv_fields, conform
from tallyhouse.operators.mending import with_repaired_codes
from tallyhouse.plans.ledger import FileLedger
from tallyhouse.schema import DISTRICTS, STRING, LONG, Dataset, struct_of
from tallyhouse.sources import raw_zone
from tallyhouse.sources.lines import drop_header_lines, read_lines, stream_lines
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.tables import LoadId, StoredTable
from tallyhouse.streaming import runner
from tallyhouse.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

WRITE_METHODS = ("batch", "stream")

# Once a table has committed this load ID, later loads also normalize their district codes.
CODE_REPAIR_LOAD_ID = LoadId("district code repair")

# The year comes from the file name, so reloading an election can also replace its rejected lines.
_REJECTED_LINES_SCHEMA = struct_of(
    file_name=STRING, election_year=LONG, line=STRING, reason=STRING
)


@dataclass(frozen=True)
class LoadReport:
    """The target and rejected-lines tables, with their total row counts after a load."""

    table: StoredTable
    rejects: StoredTable
    table_rows: int
    rejected_lines: int


def load(
    spark: SparkSession,
    input_pattern: str | Sequence[str],
    output_table: str,
    write_method: str = "batch",
    dataset: Dataset = DISTRICTS,
    lookups: Lookups | None = None,
    stream: StreamOptions | None = None,
) -> LoadReport:
    """Conform the landed files that match ``input_pattern`` and append them to ``output_table``.

    The ``batch`` method appends every matching file on each run. The ``stream`` method appends
    only files it has not loaded yet, and requires ``stream`` options with a checkpoint location.
    Invalid lines are written to ``<output_table>_rejected_lines`` with a rejection reason.
    """
    if write_method not in WRITE_METHODS:
        raise ValueError(
            f"the write method must be one of {WRITE_METHODS}, got {write_method!r}"
        )
    if write_method == "stream" and not (stream and isinstance(input_pattern, str)):
        raise ValueError(
            "a streaming load needs one input pattern and a checkpoint folder"
        )
    lookups = lookups or Lookups.built_in(spark)
    table = StoredTable(spark, output_table, dataset.table_schema)
    rejects_table = get_rejected_lines_table(table)
    ledger = FileLedger(table)

    def write_batch(lines: DataFrame, load_id: LoadId | None = None) -> None:
        conformed = with_rejected_line(
            align_district_codes(
                table,
                conform_lines(drop_header_lines(lines), lookups, dataset),
                lookups,
            )
        )
        table.append_sorting_out(
            conformed,
            REJECT_COLUMN,
            rejects_table,
            load_id,
            ["file_name"],
            ledger.note_load,
        )

    if write_method == "stream":
        input_stream = stream_lines(spark, input_pattern, **stream.source_options())
        runner.start(input_stream, write_batch, stream).awaitTermination()
    else:
        write_batch(read_lines(spark, input_pattern))

    report = LoadReport(
        table, rejects_table, table.read().count(), rejects_table.read().count()
    )
    log.info(
        "%s holds %d rows; %d lines rejected",
        table.name,
        report.table_rows,
        report.rejected_lines,
    )
    return report


def conform_lines(
    lines: DataFrame, lookups: Lookups, dataset: Dataset = DISTRICTS
) -> DataFrame:
    """Parse and conform landed data lines, including each line's file, raw text and rejection ``reason``."""
    return conform(parse_csv_fields(lines, dataset.landed_schema), lookups, dataset)


def with_rejected_line(lines: DataFrame) -> DataFrame:
    """Add rejection details to conformed lines, for the table from :func:`get_rejected_lines_table`."""
    return with_reject_details(
        lines,
        "file_name",
        raw_zone.parse_election_year("file_name").alias("election_year"),
        "line",
    )


def align_district_codes(
    table: StoredTable, records: DataFrame, lookups: Lookups
) -> DataFrame:
    """Repair the district codes of conformed ``records`` if ``table`` has been repaired, so the codes match."""
    if not table.has_taken(CODE_REPAIR_LOAD_ID):
        return records
    repaired = with_repaired_codes(records, lookups.prefectures)
    return repaired.withColumn("district_code", repaired["new_code"]).drop("new_code")


def get_rejected_lines_table(table: StoredTable) -> StoredTable:
    """Return the quarantine table for lines rejected while loading ``table``."""
    return StoredTable(
        table.spark, f"{table.name}_rejected_lines", _REJECTED_LINES_SCHEMA
    )
