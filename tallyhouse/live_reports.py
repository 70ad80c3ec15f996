"""Registry of reports, audits and models that run directly on the tables in a namespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    contests,
    estimates,
    parties,
    party_lists,
    people,
    regions,
    reports,
    scenarios,
)
from tallyhouse.analytics.summaries import party_ranking, prefecture_drilldown
from tallyhouse.models import anomalies, incumbency, ratings, transfers
from tallyhouse.operators.meetings import party_meetings
from tallyhouse.quality import consistency, duplicates, load_checks
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.tables import read_table

# Reports grouped by their input tables. Reports that read a view take its namespace instead.
_REPORTS_BY_INPUT: dict[tuple[str, ...], list[Callable[..., DataFrame]]] = {
    ("districts",): [
        reports.party_performance,
        reports.prefecture_shares,
        reports.election_comparison,
        reports.closest_contests,
        load_checks.row_count,
        load_checks.preview,
        load_checks.code_coverage,
        load_checks.candidates_by_party,
        load_checks.missing_code_audit,
        load_checks.column_profile,
        duplicates.duplicate_audit,
        duplicates.duplicate_impact,
        duplicates.conflicting_results,
        consistency.contest_integrity_audit,
        parties.winners_by_party,
        parties.winner_ages,
        parties.win_rate_by_status,
        parties.seat_route_split,
        parties.party_vote_trend,
        party_meetings,
        contests.contest_standings,
        contests.seat_flips,
        contests.district_swing,
        contests.stronghold_streaks,
        regions.seat_vote_gap,
        regions.representation_indices,
        scenarios.uniform_swing_projection,
        scenarios.split_vote_losses,
        estimates.approx_vote_quantiles,
        estimates.approx_distinct_counts,
        people.link_candidate_identities,
        people.candidate_careers,
        incumbency.incumbency_effect,
        ratings.party_strength_ratings,
        transfers.vote_transfer_estimates,
    ],
    ("districts", "party_aliases"): [parties.endorsement_results],
    ("districts", "prefecture_codes"): [parties.leading_party_by_prefecture],
    ("districts", "electorates"): [
        regions.district_turnout,
        regions.urban_rural_support,
        party_lists.best_loser_ranking,
        anomalies.unusual_contests,
        regions.vote_weight_disparity,
    ],
    ("spark", "namespace"): [party_ranking],
    ("spark", "namespace", "prefecture_codes"): [prefecture_drilldown],
    ("pr_parties", "party_aliases"): [
        party_lists.pr_block_support,
        consistency.pr_seat_audit,
    ],
    ("districts", "pr_parties", "party_aliases"): [party_lists.smd_vs_pr_votes],
    ("districts", "pr_candidates", "electorates", "party_aliases"): [
        consistency.dual_candidacy_audit
    ],
    ("districts", "pr_candidates", "pr_parties", "electorates", "party_aliases"): [
        consistency.list_winner_audit
    ],
}

REPORTS = {
    report.__name__: (report, inputs)
    for inputs, group in _REPORTS_BY_INPUT.items()
    for report in group
}


def run_report(
    spark: SparkSession, name: str, namespace: str, lookups: Lookups, **options: object
) -> DataFrame:
    """Run report ``name`` on the tables in ``namespace``, forwarding ``options`` such as ``year`` to it."""
    report, inputs = REPORTS[name]
    provided = {
        "party_aliases": lookups.aliases,
        "prefecture_codes": lookups.prefectures,
    }
    provided |= {"spark": spark, "namespace": namespace}
    return report(
        *(
            provided[t] if t in provided else read_table(spark, namespace, t)
            for t in inputs
        ),
        **options,
    )
