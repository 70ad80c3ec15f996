"""Consistency audits across related columns and tables, unaffected by duplicate loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, is_true, null_to_zero, percent
from tallyhouse.functions.text import without_white_space
from tallyhouse.operators.apportionment import with_dhondt_seats
from tallyhouse.operators.candidacies import (
    get_candidacies,
    get_candidacies_by_contest,
    get_party_list_tallies,
    get_party_list_tallies_by_block,
)
from tallyhouse.operators.enrichment import resolve_alias, with_block
from tallyhouse.operators.groups import (
    SkewAwareGroups,
    RowNumber,
    GroupAggregates,
    repartition_unless_skewed,
)
from tallyhouse.schema import BLOCK_KEY, CANDIDATE_KEY, CONTEST_KEY
from tallyhouse.session import broadcast_if_small, checkpoint

# Prevents floating-point error from flagging a difference that exactly equals the tolerance.
_FLOAT_TOLERANCE = 1e-12

_LIST_KEY = [*BLOCK_KEY, "list_party"]
_ENTRY_KEY = ["plain_name", *_LIST_KEY]


def contest_integrity_audit(
    facts: DataFrame, share_tolerance: float = 0.1
) -> DataFrame:
    """Validate winner flags, votes and reported shares, returning one row per contest and failed check."""
    candidacies, contests = get_candidacies_by_contest(
        facts, "win_smd", "win_pr", "votes", "vshare"
    )
    candidacies = contests.annotate(
        candidacies, GroupAggregates(contest_votes=F.sum("votes"))
    )

    is_winner = F.col("win_smd")
    has_invalid_votes = F.bool_or(F.expr("votes IS NULL OR votes < 0"))
    max_share_error = F.max(F.abs(F.col("vshare") - percent("votes", "contest_votes")))
    problem_conditions = {
        "no_winner": F.count_if(is_winner) == 0,
        "several_winners": F.count_if(is_winner) > 1,
        "winner_not_top": F.min(F.when(is_winner, F.col("votes"))) < F.max("votes"),
        "both_flags": F.bool_or(is_winner & F.col("win_pr")),
        "bad_votes": has_invalid_votes,
        "share_mismatch": ~has_invalid_votes
        & (max_share_error > share_tolerance + _FLOAT_TOLERANCE),
    }
    return (
        candidacies.groupBy(*CONTEST_KEY)
        .agg(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in problem_conditions.items()
                )
            ).alias("problems"),
            F.count("*").alias("candidates"),
            F.sum("votes").alias("total_votes"),
        )
        .select(
            *CONTEST_KEY,
            F.explode("problems").alias("problem"),
            "candidates",
            "total_votes",
        )
        .filter(all_not_null("problem"))
    )


def dual_candidacy_audit(
    facts: DataFrame,
    pr_candidates: DataFrame,
    electorates: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Return district candidates whose dual-candidacy or list-win flag conflicts with the party lists."""
    list_entries = (
        _with_entry_join_keys(pr_candidates, aliases, "party")
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.count("*").alias("list_rows"),
            F.bool_or(is_true("win_pr")).alias("won_on_list"),
        )
    )
    candidacies = get_candidacies(
        repartition_unless_skewed(facts, CONTEST_KEY),
        "party_normalized",
        "duplicate",
        "win_pr",
    )
    problem = (
        F.when(F.col("list_rows").isNull(), F.when(F.col("duplicate"), "not_listed"))
        .when(~is_true("duplicate"), "not_flagged")
        .when(is_true("win_pr") != F.col("won_on_list"), "win_mismatch")
    )
    return (
        _with_entry_join_keys(
            with_block(candidacies, electorates), aliases, "party_normalized"
        )
        .join(broadcast_if_small(list_entries), _ENTRY_KEY, "left")
        .select(
            *CANDIDATE_KEY,
            "block",
            "party_normalized",
            problem.alias("problem"),
            null_to_zero("list_rows").alias("list_rows"),
        )
        .filter(all_not_null("problem"))
    )


def pr_seat_audit(pr_parties: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the party list tallies whose reported seats differ from the D'Hondt allocation.

    A gap indicates either a bad record or a list that ran out of candidates and forfeited seats.
    """
    tallies, blocks = get_party_list_tallies_by_block(pr_parties, aliases)
    tallies = tallies.withColumn("reported_seats", F.greatest("pr_wins", F.lit(0)))
    tallies = blocks.annotate(
        tallies, GroupAggregates(block_seats=F.sum("reported_seats"))
    )
    return (
        with_dhondt_seats(tallies, blocks, "party_normalized", "block_seats")
        .select(*BLOCK_KEY, "party_normalized", "votes", "reported_seats", "due_seats")
        .withColumn("seat_gap", F.col("reported_seats") - F.col("due_seats"))
        .filter("seat_gap != 0")
    )


def list_winner_audit(
    facts: DataFrame,
    pr_candidates: DataFrame,
    pr_parties: DataFrame,
    electorates: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Return the party list entries whose win flag conflicts with the list's ranking and seat count.

    Seats are allocated in rank order, skipping district winners; ``turn`` is the position in that
    order. Ties are broken by the candidate's votes relative to the district leader's, then by name.
    A reported winner without a rank takes up a seat and is ordered first.

    The ``problem`` is ``not_due`` or ``passed_over``. Reported winners that cannot be verified are
    also returned, with a null ``due_win``: ``no_key`` if year, block, party or name is missing,
    otherwise ``no_tally``, ``no_seat_count`` or ``no_rank``.
    """
    candidacies, contests = get_candidacies_by_contest(
        facts, "party_normalized", "win_smd", "votes"
    )
    candidacies = with_block(
        contests.annotate(candidacies, GroupAggregates(top_votes=F.max("votes"))),
        electorates,
    )
    loser_ratio = F.when(F.col("votes") > 0, percent("votes", "top_votes"))
    district_results = (
        _with_entry_join_keys(candidacies, aliases, "party_normalized")
        .groupBy(*_ENTRY_KEY)
        .agg(F.max("win_smd").alias("win_smd"), F.max(loser_ratio).alias("loser_ratio"))
    )
    list_entries = checkpoint(
        resolve_alias(pr_candidates, aliases, "party", "list_party")
        .withColumn("plain_name", without_white_space("name"))
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.min("rank").alias("rank"),
            F.bool_or(is_true("win_pr")).alias("reported_win"),
        )
        .join(district_results, _ENTRY_KEY, "left")
        .withColumns(
            {
                "win_smd": is_true("win_smd"),
                "distance": -null_to_zero("loser_ratio"),
                "queue": F.expr(
                    "CASE WHEN rank IS NOT NULL THEN 1 WHEN reported_win THEN 0 ELSE 2 END"
                ),
                "keyed": all_not_null(*_ENTRY_KEY),
            }
        )
    )
    keyed_entries = list_entries.filter("keyed")
    allocation_order = RowNumber(
        "turn", ["win_smd", "queue", "rank", "distance", "plain_name"]
    )
    seat_counts = get_party_list_tallies(pr_parties, aliases).selectExpr(
        *BLOCK_KEY, "party_normalized AS list_party", "pr_wins", "true AS tallied"
    )
    return (
        SkewAwareGroups(keyed_entries, _LIST_KEY)
        .annotate(keyed_entries, allocation_order)
        .join(broadcast_if_small(seat_counts), _LIST_KEY, "left")
        .unionByName(list_entries.filter("NOT keyed"), allowMissingColumns=True)
        .selectExpr(
            *BLOCK_KEY,
            "list_party AS party_normalized",
            "plain_name AS name",
            "rank",
            "loser_ratio",
            "IF(win_smd, NULL, turn) AS turn",
            "pr_wins AS list_seats",
            "reported_win",
            "NOT win_smd AND IF(rank IS NULL, NULL, turn <= pr_wins) AS due_win",
            """CASE
                WHEN due_win THEN 'passed_over' WHEN NOT due_win THEN 'not_due' WHEN NOT keyed THEN 'no_key'
                WHEN tallied IS NULL THEN 'no_tally' WHEN pr_wins IS NULL THEN 'no_seat_count' ELSE 'no_rank'
            END AS problem""",
        )
        .filter("reported_win != (due_win IS TRUE)")
    )


def _with_entry_join_keys(
    df: DataFrame, aliases: DataFrame, party_column: str
) -> DataFrame:
    """Add the normalized party and name keys used to join district candidates to list entries."""
    resolved = resolve_alias(
        df.filter(all_not_null(party_column, "name")),
        aliases,
        party_column,
        "list_party",
    )
    return resolved.withColumn("plain_name", without_white_space("name"))
