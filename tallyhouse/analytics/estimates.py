"""Approximate statistics. Each query makes a single pass and shuffles fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.schema import PARTY_KEY

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_vote_quantiles(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate candidate vote quantiles per party and election, with relative rank error up to ``1 / accuracy``."""
    quantiles = F.percentile_approx("votes", list(_QUANTILES.values()), accuracy)
    return (
        facts.filter(all_not_null("votes"))
        .groupBy(*PARTY_KEY)
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_distinct_counts(facts: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate distinct names and districts per party and election, with about 1% error by default.

    A row with a null year is the party's rollup over all elections, merged from their HyperLogLog sketches.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, log2_registers).alias(column)

    group_key = ["party_normalized", "election_year"]
    return (
        facts.filter(all_not_null("election_year"))
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("row_count"),
            build_hll_sketch("name"),
            build_hll_sketch("district_code"),
        )
        .groupingSets([group_key, ["party_normalized"]], *group_key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("name")).alias("distinct_names"),
            F.hll_sketch_estimate(F.hll_union_agg("district_code")).alias(
                "distinct_districts"
            ),
        )
    )
