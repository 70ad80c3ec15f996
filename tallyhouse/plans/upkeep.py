"""Maintenance jobs that correct a stored fact table. Each is safe to interrupt and rerun."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import null_to_zero
from tallyhouse.operators import mending, merging
from tallyhouse.operators.cleaning import (
    MALFORMED,
    YEAR_MISMATCH,
    REASON_COLUMN,
    REJECT_COLUMN,
    filter_accepted,
    extract_reject_details,
)
from tallyhouse.operators.conform import conform, conform_for_upsert
from tallyhouse.operators.enrichment import resolve_alias
from tallyhouse.operators.membership import with_membership
from tallyhouse.plans.ledger import FileLedger
from tallyhouse.plans.loading import (
    CODE_REPAIR_LOAD_ID,
    conform_lines,
    get_rejected_lines_table,
    align_district_codes,
    with_rejected_line,
)
from tallyhouse.schema import (
    CANDIDATE_KEY,
    DISTRICTS,
    RAW_RECORDS_SCHEMA,
    STRING,
    Dataset,
    struct_of,
)
from tallyhouse.session import broadcast_if_small, checkpoint
from tallyhouse.sources import raw_zone
from tallyhouse.sources.files import StoragePath, escape_glob
from tallyhouse.sources.lines import drop_header_lines, read_lines
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.scratch import ScratchStorage
from tallyhouse.sources.tables import (
    LoadId,
    StoredTable,
    in_year_partitions,
    collect_partition_years,
)

log = logging.getLogger(__name__)


def get_rejected_records_table(table: StoredTable) -> StoredTable:
    """Return the companion table that stores the records rejected by merges into ``table``."""
    schema = StructType([*RAW_RECORDS_SCHEMA, *struct_of(reason=STRING)])
    return StoredTable(table.spark, f"{table.name}_rejected_records", schema)


def repair_duplicates(table: StoredTable) -> None:
    """Overwrite the table with a deduplicated copy, removing the duplicates from repeated loads."""
    table.replace(merging.deduplicate_results(table.read()))


def append_new_results(
    table: StoredTable, records: DataFrame, lookups: Lookups
) -> DataFrame:
    """Append and return the results in the raw ``records`` that are not yet in the table."""
    incoming = align_district_codes(
        table, filter_accepted(conform(records, lookups)), lookups
    )
    new_results = merging.find_new_results(incoming, table.read())
    return table.read_load(table.append(new_results))


def upsert_results(
    table: StoredTable, records: DataFrame, lookups: Lookups
) -> DataFrame:
    """Upsert each candidate's latest raw record, replacing all existing rows for that candidate.

    Only the election year partitions with incoming records are rewritten. Returns the whole table
    with a ``merge_action`` of ``updated``, ``inserted`` or ``kept`` for each row.
    """
    kept_action = {"merge_action": F.lit("kept")}
    with ScratchStorage(table.spark) as scratch:
        incoming = merging.get_latest_and_rejected_records(
            align_district_codes(table, conform_for_upsert(records, lookups), lookups)
        )
        incoming = scratch.store(
            "arrived",
            incoming.select(*table.schema.names, REASON_COLUMN, REJECT_COLUMN),
        )
        _append_new_rejects(
            get_rejected_records_table(table), extract_reject_details(incoming)
        )
        accepted = filter_accepted(incoming).select(
            *table.schema.names, F.lit("inserted").alias("merge_action")
        )

        years = collect_partition_years(accepted)
        existing = (
            table.read().filter(in_year_partitions(years)).withColumns(kept_action)
        )
        existing_keys = existing.select(*CANDIDATE_KEY).distinct()
        matched_keys = scratch.store(
            "resent",
            accepted.select(*CANDIDATE_KEY).join(
                existing_keys, CANDIDATE_KEY, "left_semi"
            ),
        )
        # Regardless of batch size, the shuffle is mostly limited to the rows with matched keys.
        merged = (
            with_membership(existing.unionByName(accepted), matched_keys, "_resent")
            .filter("NOT (_resent AND merge_action = 'kept')")
            .withColumn("merge_action", F.expr("IF(_resent, 'updated', merge_action)"))
        )
        load_no = table.replace_years(merged, years, hidden=["merge_action"])

    unchanged = (
        table.read()
        .filter(~in_year_partitions(years).eqNullSafe(True))
        .withColumns(kept_action)
    )
    return table.read_replacement(load_no, struct_of(merge_action=STRING)).unionByName(
        unchanged
    )


def reload_election_year(
    table: StoredTable, raw_folder: str, year: int, lookups: Lookups
) -> DataFrame:
    """Overwrite one election year with a deduplicated load of its raw files.

    The table is unchanged if the files have no valid rows for that year, so a wrong folder cannot
    wipe an election. Otherwise the newly rejected lines replace the earlier rejects from that year's
    files. Returns the row counts and vote totals per year, before and after the reload.
    """
    pattern = raw_zone.file_pattern(raw_folder, year=year)
    year_mismatch_reason = F.when(
        ~F.col("election_year").eqNullSafe(year), YEAR_MISMATCH
    )
    lines = align_district_codes(
        table,
        conform_lines(drop_header_lines(read_lines(table.spark, pattern)), lookups),
        lookups,
    )
    lines = lines.withColumn(
        REASON_COLUMN, F.coalesce(REASON_COLUMN, year_mismatch_reason)
    )
    lines = checkpoint(with_rejected_line(lines).drop("file_name", "line"))

    before = table.read()
    accepted = filter_accepted(lines).select(*table.schema.names)
    if accepted.isEmpty():
        log.warning("%s gives no row of %d; %s is unchanged", pattern, year, table.name)
        _append_new_rejects(
            get_rejected_lines_table(table), extract_reject_details(lines)
        )
    else:
        partition_years = collect_partition_years(accepted)
        other_year_rows = before.filter(
            in_year_partitions(partition_years)
            & ~F.col("election_year").eqNullSafe(year)
        )
        table.replace_years(
            merging.deduplicate_results(accepted).union(other_year_rows),
            partition_years,
        )
        get_rejected_lines_table(table).replace_years(
            extract_reject_details(lines), [year]
        )
    return _totals_by_year(before, table.read())


def replay_rejected_lines(
    table: StoredTable, lookups: Lookups, dataset: Dataset = DISTRICTS
) -> DataFrame:
    """Repair the lines rejected as malformed, then append and return those that now pass validation.

    Each rejected line is retried only once across runs, and stays in the rejected lines table.
    """
    rejected_lines, load_id = get_rejected_lines_table(table).read_unseen_by(table)
    repaired_lines = rejected_lines.filter(F.col(REASON_COLUMN) == MALFORMED).select(
        F.col("election_year").alias("file_year"),
        mending.repair_line(F.col("line"), dataset).alias("line"),
    )
    accepted = filter_accepted(conform_lines(repaired_lines, lookups, dataset)).filter(
        "file_year IS NULL OR file_year = election_year"
    )
    load_no = table.append(align_district_codes(table, accepted, lookups), load_id)
    return table.read().limit(0) if load_no is None else table.read_load(load_no)


def retract_load(
    table: StoredTable,
    files: Sequence[str],
    lookups: Lookups,
    dataset: Dataset = DISTRICTS,
) -> DataFrame:
    """Delete the rows loaded from the raw ``files`` and return the ``rows_removed`` per file.

    Each accepted line deletes one identical stored row for every time its file was loaded. Other
    duplicates remain, so retracting a rerun preserves the original load. Files that were never loaded
    or are already retracted are ignored. Only the affected election year partitions are rewritten.
    """
    spark = table.spark
    ledger = FileLedger(table)
    row_struct = F.struct(*table.schema.names).alias("row")
    paths = [
        escape_glob(path)
        for path in dict.fromkeys(files)
        if StoragePath(spark, path).exists()
    ]
    conformed = conform_lines(
        drop_header_lines(read_lines(spark, paths)), lookups, dataset
    )
    accepted = align_district_codes(table, filter_accepted(conformed), lookups)
    loaded_rows = checkpoint(
        accepted.select("file_name", row_struct).join(
            broadcast_if_small(ledger.loaded()), "file_name"
        )
    )

    years = collect_partition_years(loaded_rows.select("row.*"))
    existing = table.read().filter(in_year_partitions(years))
    loaded_count = F.col("claimed")
    remaining_count = F.col("stored") - (
        F.sum(loaded_count).over(Window.partitionBy("row").orderBy("file_name"))
        - loaded_count
    )
    report = checkpoint(
        loaded_rows.groupBy("row", "file_name")
        .agg(F.sum("copies").alias("claimed"))
        .join(
            existing.groupBy(row_struct).agg(F.count("*").alias("stored")),
            "row",
            "left",
        )
        .select(
            "file_name",
            F.least(loaded_count, F.greatest(remaining_count, F.lit(0))).alias(
                "removed"
            ),
        )
        .groupBy("file_name")
        .agg(F.sum("removed").alias("rows_removed"))
    )
    if years:
        rows_to_delete = loaded_rows.select(
            "row", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("row.*")
        record_retraction = partial(
            ledger.note_retraction, loaded_rows.select("file_name", "copies").distinct()
        )
        table.replace_years(
            existing.exceptAll(rows_to_delete),
            years,
            before_publishing=record_retraction,
        )
    return report


def renormalize_parties(table: StoredTable, aliases: DataFrame) -> DataFrame:
    """Recompute ``party_normalized`` after an alias table update and return a summary of the changes."""
    resolved = resolve_alias(table.read(), aliases, "party_original", "new_party")
    resolved = resolved.withColumn(
        "new_party", F.coalesce("new_party", "party_normalized")
    )
    return _backfill(table, resolved, "party_normalized", "party")


def repair_district_codes(table: StoredTable, prefectures: DataFrame) -> DataFrame:
    """Normalize nonstandard district codes, rebuild missing ones and return a summary of the changes.

    Without this repair, contest-level analyses skip such rows or treat them as a separate district. The
    repair is recorded on the table, so later loads and merges normalize their codes the same way.
    """
    repaired = mending.with_repaired_codes(table.read(), prefectures)
    return _backfill(table, repaired, "district_code", "code", CODE_REPAIR_LOAD_ID)


def _append_new_rejects(rejects_table: StoredTable, rejected: DataFrame) -> None:
    """Append the ``rejected`` rows that an earlier run has not already written."""
    rejects_table.append(
        rejected.to(rejects_table.schema).exceptAll(rejects_table.read())
    )


def _backfill(
    table: StoredTable,
    df: DataFrame,
    column: str,
    suffix: str,
    load_id: LoadId | None = None,
) -> DataFrame:
    """Backfill ``column`` from ``new_<suffix>``, rewriting only the year partitions with changed rows."""
    old_column = f"old_{suffix}"
    new_column = f"new_{suffix}"
    changes = checkpoint(
        df.filter(~F.col(new_column).eqNullSafe(F.col(column)))
        .groupBy("election_year", F.col(column).alias(old_column), new_column)
        .agg(F.count("*").alias("rows_changed"), F.sum("votes").alias("votes_moved"))
    )
    if (years := collect_partition_years(changes)) or (
        load_id and not table.has_taken(load_id)
    ):
        table.replace_years(
            df.filter(in_year_partitions(years)).withColumn(column, F.col(new_column)),
            years,
            load_id,
        )
    return changes


def _totals_by_year(before: DataFrame, after: DataFrame) -> DataFrame:
    def aggregate_totals(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy("election_year").agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("votes").alias(f"votes_{suffix}"),
        )

    return (
        aggregate_totals(before, "before")
        .unionByName(aggregate_totals(after, "after"), allowMissingColumns=True)
        .groupBy("election_year")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ),
            *(F.sum(name).alias(name) for name in ("votes_before", "votes_after")),
        )
    )
