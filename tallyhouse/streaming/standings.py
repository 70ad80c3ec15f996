"""Live party totals and contest leaders, where a new vote count supersedes a candidate's previous one.

A streaming aggregation cannot retract earlier values, which a recount requires. Each job
therefore stores the candidates' latest records in the table ``<table_name>_candidates`` and, per
micro-batch, shuffles only the stored records that the batch affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import is_elected, is_true, alias_columns
from tallyhouse.operators.cleaning import filter_accepted
from tallyhouse.operators.conform import conform_for_upsert
from tallyhouse.operators.merging import get_latest_records
from tallyhouse.schema import (
    CANDIDATE_KEY,
    CONTEST_KEY,
    PARTY_KEY,
    STRING,
    TIMESTAMP,
    LONG,
    struct_of,
)
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.tables import KeyedTable, LoadId, StoredTable
from tallyhouse.streaming import runner
from tallyhouse.streaming.results import get_latest_records_table
from tallyhouse.streaming.runner import StreamOptions

PARTY_TALLY_SCHEMA = struct_of(
    election_year=LONG,
    party_normalized=STRING,
    candidates=LONG,
    smd_winners=LONG,
    total_winners=LONG,
    total_votes=LONG,
    candidates_counted=LONG,
)

CONTEST_LEADERS_SCHEMA = struct_of(
    election_year=LONG,
    district_code=STRING,
    candidates=LONG,
    first_place_name=STRING,
    first_place_party=STRING,
    first_place_votes=LONG,
    second_place_name=STRING,
    second_place_party=STRING,
    second_place_votes=LONG,
    vote_margin=LONG,
    updated_at=TIMESTAMP,
)


def start_party_tally(
    records: DataFrame, table_name: str, lookups: Lookups, options: StreamOptions
) -> StreamingQuery:
    """Keep each party's seats and votes up to date from a stream of raw records.

    ``candidates_counted`` is the number of the party's candidates that have a vote count so far.
    """
    spark = records.sparkSession
    tally_table = StoredTable(spark, table_name, PARTY_TALLY_SCHEMA)
    tally_columns = ["party_normalized", "win_smd", "win_pr", "votes"]
    candidates_table = get_latest_records_table(
        spark, f"{table_name}_candidates", tally_columns
    )

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        upserted_df = _upsert_latest_records(batch, lookups, candidates_table, load_id)
        previous_df = candidates_table.read_matching(
            upserted_df.select(*CANDIDATE_KEY), before_last_upsert=True
        )
        latest_df = get_latest_records(previous_df.unionByName(upserted_df))
        deltas_df = _compute_tally_deltas(latest_df, 1).unionByName(
            _compute_tally_deltas(previous_df, -1)
        )
        tally_table.replace(
            _sum_by_party(tally_table.read().unionByName(deltas_df)), load_id
        )

    return runner.start(records, write_batch, options)


def start_contest_leaders(
    records: DataFrame, table_name: str, lookups: Lookups, options: StreamOptions
) -> StreamingQuery:
    """Keep each contest's leader, runner-up and margin up to date from a stream of raw records."""
    spark = records.sparkSession
    leaders_table = KeyedTable(
        spark, table_name, CONTEST_LEADERS_SCHEMA, CONTEST_KEY, shown="candidates > 0"
    )
    candidates_table = get_latest_records_table(
        spark, f"{table_name}_candidates", ["party_normalized", "votes"]
    )

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        contests_df = (
            _upsert_latest_records(batch, lookups, candidates_table, load_id)
            .select(*CONTEST_KEY)
            .distinct()
        )
        with runner.cached(contests_df), runner.cached(
            candidates_table.read_matching(contests_df)
        ) as candidates_df:
            leaders_table.append(_compute_contest_leaders(candidates_df), load_id)

    return runner.start(records, write_batch, options)


def _upsert_latest_records(
    batch: DataFrame, lookups: Lookups, candidates_table: KeyedTable, load_id: LoadId
) -> DataFrame:
    """Idempotently upsert each candidate's latest record in the batch, and return the upserted records."""
    candidates_table.append(
        get_latest_records(filter_accepted(conform_for_upsert(batch, lookups))), load_id
    )
    return candidates_table.read_last_upsert(batch.sparkSession)


def _compute_tally_deltas(candidates_df: DataFrame, sign: int) -> DataFrame:
    """Return each record's contribution to its party's tally. A ``sign`` of -1 retracts it."""
    metrics = {
        "candidates": F.lit(1),
        "smd_winners": is_true("win_smd"),
        "total_winners": is_elected(),
        "total_votes": F.col("votes"),
        "candidates_counted": F.col("votes").isNotNull(),
    }
    return candidates_df.select(
        *PARTY_KEY,
        *alias_columns(
            {name: sign * metric.cast("bigint") for name, metric in metrics.items()}
        ),
    )


def _sum_by_party(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*PARTY_KEY)
        .agg(*(F.sum(name).alias(name) for name in df.columns if name not in PARTY_KEY))
        .withColumn(
            "total_votes", F.when(F.col("candidates_counted") > 0, F.col("total_votes"))
        )
        .filter("candidates > 0")
    )


def _compute_contest_leaders(candidates_df: DataFrame) -> DataFrame:
    """Return each contest's top two candidates and margin. ``candidates`` is 0 if none has a vote count."""
    has_vote_count = F.col("votes").isNotNull()
    contest_stats_df = candidates_df.groupBy(*CONTEST_KEY).agg(
        F.count_if(has_vote_count).alias("candidates"),
        F.max(F.when(has_vote_count, F.col("landed_at"))).alias("updated_at"),
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    rank_window = Window.partitionBy(*CONTEST_KEY).orderBy(F.desc("votes"), "name")
    top_two_df = (
        candidates_df.filter(has_vote_count)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy(*CONTEST_KEY)
        .agg(
            get_value_at_rank(1, "name").alias("first_place_name"),
            get_value_at_rank(1, "party_normalized").alias("first_place_party"),
            get_value_at_rank(1, "votes").alias("first_place_votes"),
            get_value_at_rank(2, "name").alias("second_place_name"),
            get_value_at_rank(2, "party_normalized").alias("second_place_party"),
            get_value_at_rank(2, "votes").alias("second_place_votes"),
            (get_value_at_rank(1, "votes") - get_value_at_rank(2, "votes")).alias(
                "vote_margin"
            ),
        )
    )
    return contest_stats_df.join(top_two_df, CONTEST_KEY, "left")
