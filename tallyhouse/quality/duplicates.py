"""Audits for duplicate and conflicting results in the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import percent
from tallyhouse.operators.groups import repartition_unless_skewed
from tallyhouse.schema import CANDIDATE_KEY, PARTY_KEY, RESULT_KEY


def _count_rows_per_result(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("copies"), F.count_if("win_smd").alias("winning_copies")
    )


def duplicate_audit(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequently duplicated results, to help detect repeated loads."""
    return (
        _count_rows_per_result(facts)
        .filter("copies > 1")
        .select(*RESULT_KEY, F.col("copies").alias("duplicate_count"))
        .orderBy(F.desc("duplicate_count"), F.desc("election_year"), *RESULT_KEY[1:])
        .limit(limit)
    )


def duplicate_impact(facts: DataFrame) -> DataFrame:
    """Measure how much duplicates inflate each party's candidates, seats and votes before deduplication."""
    return (
        _count_rows_per_result(facts)
        .groupBy(*PARTY_KEY)
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("unique_rows"),
            F.sum("winning_copies").alias("stored_winners"),
            F.count_if(F.col("winning_copies") > 0).alias("unique_winners"),
            F.sum(F.col("votes") * F.col("copies")).alias("stored_votes"),
            F.sum("votes").alias("unique_votes"),
        )
        .withColumn(
            "vote_inflation_pct",
            percent(F.col("stored_votes") - F.col("unique_votes"), "unique_votes"),
        )
    )


def conflicting_results(facts: DataFrame) -> DataFrame:
    """Return candidates stored with conflicting votes or parties, which deduplication does not resolve."""
    return (
        _count_rows_per_result(repartition_unless_skewed(facts, CANDIDATE_KEY))
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.count_distinct("party_normalized").alias("parties"),
            F.min("votes").alias("min_votes"),
            F.max("votes").alias("max_votes"),
        )
        .filter("variants > 1")
    )
