"""Deduplication of results and versioning of candidate records."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.cleaning import REASON_COLUMN
from tallyhouse.operators.groups import SkewAwareGroups, RowNumber, PreviousNonNull
from tallyhouse.schema import ARRIVAL_ORDER, CANDIDATE_KEY, RESULT_KEY, move_year_last
from tallyhouse.session import checkpoint


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Key comparison is null-safe.

    Spark plans the filter as a window group limit on both sides of the shuffle, so each task emits
    one row per key regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*move_year_last(key_columns)).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def pre_deduplicate(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop most duplicates without a shuffle or state, keeping at least one row per key.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would reach one
    task. This keeps one row per key in each Arrow batch. Only the key columns are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        positions = np.arange(len(keys))
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "_position", [positions]
        )
        first_positions = indexed_keys.group_by(
            list(key_columns), use_threads=False
        ).aggregate([("_position", "min")])
        return pa.array(np.isin(positions, first_positions["_position_min"]))

    return df.filter(is_first_occurrence.asNondeterministic()(F.struct(*key_columns)))


def deduplicate_results(facts: DataFrame) -> DataFrame:
    """Deduplicate by result key, keeping the row whose prefecture sorts first (nulls first).

    The remaining columns break ties, so the output is deterministic across task retries.
    """
    tiebreakers = [
        name for name in facts.columns if name not in (*RESULT_KEY, "prefecture")
    ]
    return first_per_key(facts, RESULT_KEY, ["prefecture", *tiebreakers])


def find_new_results(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first conformed record for each result key that is not in ``existing``."""
    incoming = first_per_key(
        records.withColumn("_result", F.struct(*RESULT_KEY)), ["_result"], ["record_id"]
    )
    # A struct join key is null-safe, and both sides are already partitioned by it.
    existing_keys = existing.select(F.struct(*RESULT_KEY).alias("_result")).distinct()
    return incoming.join(existing_keys, "_result", "left_anti").drop("_result")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest conformed record for each candidate."""
    return first_per_key(
        records, CANDIDATE_KEY, [F.desc(name) for name in ARRIVAL_ORDER]
    )


def get_latest_and_rejected_records(records: DataFrame) -> DataFrame:
    """Return the latest records (see :func:`get_latest_records`) and all rejected records in one pass."""
    with_rejected_id = records.withColumn(
        "_rejected_id", F.when(F.isnotnull(REASON_COLUMN), F.col("record_id"))
    )
    newest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    return first_per_key(
        with_rejected_id, [*CANDIDATE_KEY, "_rejected_id"], newest_first
    ).drop("_rejected_id")


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each candidate's reported votes and win flags.

    A record starts a new numbered version when it differs from the previously landed one. If
    several records share a landing time, only the last is used.
    """
    tracked_values = F.struct("votes", "win_smd", "win_pr").alias("figures")
    results = checkpoint(
        records.filter(all_not_null(*CANDIDATE_KEY)).select(
            *CANDIDATE_KEY, *ARRIVAL_ORDER, tracked_values
        )
    )
    candidate_groups = SkewAwareGroups(results, CANDIDATE_KEY)
    latest_per_run = first_per_key(
        candidate_groups.cluster(results),
        [*CANDIDATE_KEY, "landed_at"],
        [F.desc("record_id")],
    )
    changes = (
        candidate_groups.annotate(
            latest_per_run, PreviousNonNull(["landed_at"], before="figures")
        )
        .filter("figures IS DISTINCT FROM before")
        .withColumn("time_reversed", -F.unix_micros("landed_at"))
    )
    version = RowNumber("version", ["landed_at"])
    valid_to = PreviousNonNull(["time_reversed"], valid_to="landed_at")
    return candidate_groups.annotate(changes, version, valid_to).selectExpr(
        *CANDIDATE_KEY,
        "version",
        "figures.*",
        "landed_at AS valid_from",
        "valid_to",
        "figures.votes - before.votes AS vote_change",
    )
