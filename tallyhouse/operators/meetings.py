"""Head-to-head matchup counts and outcomes for each pair of parties.

Enumerating candidate pairs would take quadratic work in a very large contest, so they are counted
in aggregate, the way merge sort counts inversions. A contest's ranks are split into brackets of
sixteen, within which parties are compared rank by rank; a typical contest is a single bracket. Each
higher level merges two adjacent brackets. Every candidate in the upper one outranks every candidate
in the lower one, so a party's candidates in each are aggregated into one "side": a count and a vote
sum. A bracket with many parties is split into blocks, and the block pairs (tiles) are distributed
across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, null_to_zero
from tallyhouse.operators.candidacies import get_candidacies_by_contest
from tallyhouse.operators.groups import Rank, GroupAggregates
from tallyhouse.schema import CONTEST_KEY

SIDES_PER_BLOCK = 128

_BRACKET_BITS = 4
_BRACKET_KEY = [*CONTEST_KEY, "level", "bracket"]


def party_meetings(facts: DataFrame) -> DataFrame:
    """Return head-to-head totals per election and pair of parties whose candidates shared a contest.

    ``party_a`` sorts before ``party_b``. ``net_votes`` sums ``party_a``'s vote margin over all matchups.
    """
    pairs = (
        side_tiles(facts)
        .withColumn("a", F.explode("sides"))
        .select(
            "election_year", "level", "within_block", "a", F.explode("sides").alias("b")
        )
        # Skip sides in the same half of a merged bracket; they were already compared at a lower level.
        .filter(
            "a.party < b.party AND (level = 0 OR a.tier != b.tier) AND (within_block OR a.block != b.block)"
        )
    )
    a, b = F.col("a"), F.col("b")
    matchup_count = a["runners"] * b["runners"]
    return pairs.groupBy(
        "election_year", a["party"].alias("party_a"), b["party"].alias("party_b")
    ).agg(
        F.sum(matchup_count).alias("meetings"),
        null_to_zero(F.sum(F.when(a["tier"] < b["tier"], matchup_count))).alias(
            "a_ahead"
        ),
        null_to_zero(F.sum(F.when(a["tier"] > b["tier"], matchup_count))).alias(
            "b_ahead"
        ),
        null_to_zero(F.sum(F.when(a["tier"] == b["tier"], matchup_count))).alias(
            "ties"
        ),
        F.sum(a["votes"] * b["runners"] - b["votes"] * a["runners"]).alias("net_votes"),
    )


def side_tiles(facts: DataFrame) -> DataFrame:
    """Return one row per bracket and block pair, with the ``sides`` of both blocks."""
    bracket_window = Window.partitionBy(*_BRACKET_KEY)
    side_index = F.row_number().over(bracket_window.orderBy("tier", "party")) - 1
    last_block = F.floor((F.count("*").over(bracket_window) - 1) / SIDES_PER_BLOCK)
    tile_key = [*_BRACKET_KEY, "low", "high"]
    # Set the partition count explicitly: AQE would coalesce tiles by data size, a poor proxy for their compute cost.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _build_bracket_sides(facts)
        .withColumns(
            {"block": F.floor(side_index / SIDES_PER_BLOCK), "last_block": last_block}
        )
        .withColumn("other", F.explode(F.expr("sequence(0, last_block)")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .agg(
            F.collect_list(
                F.struct("party", "tier", "block", "runners", "votes")
            ).alias("sides")
        )
        .withColumn("within_block", F.expr("low = high"))
    )


def _build_bracket_sides(facts: DataFrame) -> DataFrame:
    """Aggregate candidates into sides. A bracket of any size has at most sixteen sides plus two per party."""
    candidacies, contests = get_candidacies_by_contest(
        facts, "party_normalized", "votes"
    )
    candidacies = candidacies.filter(all_not_null("party_normalized", "votes"))
    candidacies = contests.annotate(
        candidacies, Rank("place", by="votes"), GroupAggregates(places=F.count("*"))
    )
    max_level_sql = f"greatest(length(bin(places - 1)) - {_BRACKET_BITS}, 0)"
    return (
        candidacies.withColumn(
            "level", F.explode(F.expr(f"sequence(0, {max_level_sql})"))
        )
        .withColumns(
            {
                "bracket": F.expr(f"shiftright(place - 1, level + {_BRACKET_BITS})"),
                "tier": F.expr(
                    f"shiftright(place - 1, IF(level = 0, 0, level + {_BRACKET_BITS - 1}))"
                ),
            }
        )
        .groupBy(*_BRACKET_KEY, "tier", F.col("party_normalized").alias("party"))
        .agg(F.count("*").alias("runners"), F.sum("votes").alias("votes"))
    )
