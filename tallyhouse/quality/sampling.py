"""Deterministic stratified sampling of whole contests, for manual review of a load."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.groups import SkewAwareGroups, RowNumber, GroupAggregates
from tallyhouse.schema import CONTEST_KEY
from tallyhouse.session import broadcast_if_small, checkpoint
from tallyhouse.sources.results import ResultFolder


def draw_stratified_sample(
    facts: DataFrame, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return all contests, flagging ``fraction`` (rounded up) per prefecture and election as ``selected``.

    The contests with the lowest sampling scores are selected. A score depends only on the seed and
    the contest key, so row order and duplicates do not affect the sample.
    """
    contests = checkpoint(
        facts.filter(all_not_null(*CONTEST_KEY))
        .groupBy(*CONTEST_KEY)
        .agg(
            F.max("prefecture_code").alias("prefecture_code"),
            F.count("*").alias("row_count"),
        )
    )
    scored_contests = contests.withColumn("lot", _sampling_score(seed))
    strata = SkewAwareGroups(scored_contests, ["election_year", "prefecture_code"])
    score_rank = RowNumber("turn", ["lot", "district_code"])
    stratum_size = GroupAggregates(stratum_size=F.count("*"))
    return (
        strata.annotate(scored_contests, score_rank, stratum_size)
        .withColumn(
            "quota",
            F.ceil(F.col("stratum_size") * Decimal(str(fraction))).cast("bigint"),
        )
        .selectExpr(
            *contests.columns, "stratum_size", "quota", "turn <= quota AS selected"
        )
    )


def sample_contests_for_review(
    facts: DataFrame, folder: str, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Save all rows of the sampled contests in ``folder`` as ``contests``; return the flagged contest list."""
    flagged_contests = checkpoint(draw_stratified_sample(facts, fraction, seed))
    sampled_keys = flagged_contests.filter("selected").select(*CONTEST_KEY)
    # Only small strata select high-scoring contests. Looking those keys up separately lets a filter
    # on each row's score drop nearly all of the table before the exact join shuffles it.
    has_low_score = _sampling_score(seed) < 2 * fraction
    high_score_keys = broadcast_if_small(
        sampled_keys.filter(~has_low_score).withColumn("exception", F.lit(True))
    )
    sampled_rows = (
        facts.join(high_score_keys, CONTEST_KEY, "left")
        .filter(has_low_score | F.col("exception"))
        .join(sampled_keys, CONTEST_KEY)
        .select(*facts.columns)
        .sortWithinPartitions(*CONTEST_KEY, "name")
    )
    ResultFolder(facts.sparkSession, folder).save({"contests": sampled_rows})
    return flagged_contests


def _sampling_score(seed: int) -> Column:
    """Hash the seed and contest key to a pseudo-random score between 0 and 1."""
    return F.xxhash64(F.lit(seed), *CONTEST_KEY) / float(2**64) + 0.5
