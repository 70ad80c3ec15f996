"""Deduplication of stored rows to one per candidate or party list, even after repeated loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, valid_votes
from tallyhouse.operators.enrichment import resolve_alias
from tallyhouse.operators.groups import SkewAwareGroups, repartition_unless_skewed
from tallyhouse.schema import BLOCK_KEY, CANDIDATE_KEY, CONTEST_KEY, move_year_last


def _merge_duplicates(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    return (
        df.filter(all_not_null(*key_cols))
        .groupBy(*move_year_last(key_cols))
        .agg(*max_exprs)
        .select(*key_cols, *value_cols)
    )


def get_candidacies(facts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by year, district code and name, taking the maximum of each of ``columns``.

    Rows with a null key column cannot be assigned to a contest and are dropped.
    """
    return _merge_duplicates(facts, CANDIDATE_KEY, columns)


def get_candidacies_by_contest(
    facts: DataFrame, *columns: str
) -> tuple[DataFrame, SkewAwareGroups]:
    """Return the result of :func:`get_candidacies` and the groups for comparisons within a contest."""
    valid_df = facts.filter(all_not_null(*CANDIDATE_KEY))
    contests = SkewAwareGroups(valid_df, CONTEST_KEY)
    return get_candidacies(contests.cluster(valid_df), *columns), contests


def get_candidacies_with_votes(facts: DataFrame, *years: int) -> DataFrame:
    """Return the candidacies in ``years`` that received votes, with their party."""
    filtered_df = facts.filter(F.col("election_year").isin(*years))
    return get_candidacies(filtered_df, "party_normalized", "votes").filter(
        F.col("votes") > 0
    )


def get_seat_holders(facts: DataFrame) -> DataFrame:
    """Return one row per contest, with the ``winner``'s name and the ``holder`` party.

    Both are null unless exactly one candidacy is flagged as the winner and its party is known.
    """
    is_winner = F.col("win_smd")
    winner = F.max(F.when(is_winner, F.col("name")))
    holder = F.max(F.when(is_winner, F.col("party_normalized")))
    has_valid_winner = (F.count_if(is_winner) == 1) & holder.isNotNull()
    return (
        get_candidacies(facts, "party_normalized", "win_smd")
        .groupBy(*move_year_last(CONTEST_KEY))
        .agg(
            F.when(has_valid_winner, winner).alias("winner"),
            F.when(has_valid_winner, holder).alias("holder"),
        )
    )


def get_contest_votes(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Return one row per contest, with its valid ``votes_cast``, ``least_votes`` and ``registered_voters``."""
    return (
        get_candidacies(repartition_unless_skewed(facts, CONTEST_KEY), "votes")
        .groupBy(*CONTEST_KEY)
        .agg(
            F.sum(valid_votes()).alias("votes_cast"),
            F.min("votes").alias("least_votes"),
        )
        .join(
            electorates.select(*CONTEST_KEY, "registered_voters"), CONTEST_KEY, "left"
        )
    )


def get_party_list_tallies(pr_parties: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate by year, block and canonical party, taking the maximum votes and seats."""
    resolved_df = resolve_alias(pr_parties, aliases, "party", "party_normalized")
    return _merge_duplicates(
        resolved_df, [*BLOCK_KEY, "party_normalized"], ["votes", "pr_wins"]
    )


def get_party_list_tallies_by_block(
    pr_parties: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, SkewAwareGroups]:
    """Return the result of :func:`get_party_list_tallies` and the groups for comparisons within a block."""
    valid_df = pr_parties.filter(all_not_null(*BLOCK_KEY))
    blocks = SkewAwareGroups(valid_df, BLOCK_KEY)
    return get_party_list_tallies(blocks.cluster(valid_df), aliases), blocks
