"""Entity resolution for candidates across elections, since the source data has no person id.

Two candidacies are linked if they are in the same prefecture in different elections, their birth years
differ by at most one, and their names or phonetic readings match, ignoring whitespace.
Links are transitive: each connected component is one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, is_elected
from tallyhouse.functions.text import without_white_space
from tallyhouse.operators.candidacies import get_candidacies
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import (
    SkewAwareGroups,
    PreviousNonNull,
    GroupAggregates,
)
from tallyhouse.schema import CANDIDATE_KEY
from tallyhouse.session import checkpoint

_FIRST_CANDIDACY = [
    "first.election_year AS person_year",
    "first.district_code AS person_district_code",
    "first.name AS person_name",
]


def link_candidate_identities(facts: DataFrame) -> DataFrame:
    """Map each candidacy to a person, keyed by their first candidacy, and add their candidacy count."""
    linked = with_person_id(get_candidacies(facts, "prefecture_code", "age", "yomi"))
    aggregates = GroupAggregates(
        first=F.min(F.struct(*CANDIDATE_KEY)), candidacies=F.count("*")
    )
    annotated = SkewAwareGroups(linked, ["person"]).annotate(linked, aggregates)
    return annotated.selectExpr(*CANDIDATE_KEY, *_FIRST_CANDIDACY, "candidacies")


def candidate_careers(facts: DataFrame) -> DataFrame:
    """Count each person's candidacies, wins, districts, party changes and comebacks after a defeat."""
    candidacies = get_candidacies(
        facts, "prefecture_code", "age", "yomi", "party_normalized", "win_smd", "win_pr"
    )
    linked = with_person_id(candidacies).withColumn("won", is_elected())
    previous_values = PreviousNonNull(
        CANDIDATE_KEY, won_before="won", party_before="party_normalized"
    )
    history = SkewAwareGroups(linked, ["person"]).annotate(linked, previous_values)
    candidacy = F.struct(*CANDIDATE_KEY)
    party = F.col("party_normalized")
    # Every winning streak after the first counts as a comeback.
    streak_count = F.count_if(F.expr("won AND won_before IS NOT TRUE"))
    careers = history.groupBy("person").agg(
        F.min(candidacy).alias("first"),
        F.max("election_year").alias("last_year"),
        F.count("*").alias("candidacies"),
        F.count_if("won").alias("wins"),
        F.count_distinct("district_code").alias("districts_contested"),
        F.count_if(party != F.col("party_before")).alias("party_changes"),
        F.max_by(party, F.when(party.isNotNull(), candidacy)).alias("last_party"),
        F.greatest(streak_count - 1, F.lit(0)).alias("comebacks"),
    )
    return careers.selectExpr(*_FIRST_CANDIDACY, "* EXCEPT (person, first)")


def with_person_id(candidacies: DataFrame) -> DataFrame:
    """Add a numeric ``person`` id. Requires the ``prefecture_code``, ``age`` and ``yomi`` columns.

    Blocking avoids pairwise comparisons: each candidacy belongs to up to four cohorts, each
    represented by its minimum id. A candidacy's cohorts nearly always share a representative,
    so the connected components step only has to resolve the few that differ.
    """
    candidacies_with_id = checkpoint(
        candidacies.withColumn("id", F.monotonically_increasing_id())
    )
    representative_ids = F.array(
        *(
            F.min(F.when(F.col("cohort") == cohort, F.col("head")))
            for cohort in range(4)
        )
    )
    memberships = checkpoint(
        _linked_cohorts(candidacies_with_id)
        .groupBy("id")
        .agg(F.min("head").alias("node"), representative_ids.alias("heads"))
    )
    edges = memberships.select(
        F.col("node").alias("source"), F.explode("heads").alias("target")
    )
    components = memberships.join(connected_components(edges), "node", "left")
    return checkpoint(
        candidacies_with_id.join(components, "id", "left").select(
            *candidacies.columns, F.coalesce("component", "node", "id").alias("person")
        )
    )


def _linked_cohorts(candidacies_with_id: DataFrame) -> DataFrame:
    """Return each candidacy's ``id`` with the minimum id (``head``) of every ``cohort`` that links it.

    A cohort shares a blocking key of prefecture, spelling and two-year birth range. Members from different
    elections are linked, so the whole cohort is connected if it spans at least two elections.
    """
    blocking_key = ["spelling", "is_reading", "prefecture_code", "span_end"]
    birth_year = F.col("election_year") - F.col("age")
    spellings = F.array(without_white_space("name"), without_white_space("yomi"))
    members = (
        candidacies_with_id.filter(
            all_not_null("age") & (F.col("prefecture_code") != "")
        )
        .select("*", F.posexplode(spellings).alias("is_reading", "spelling"))
        .filter("spelling != ''")
        .select(
            "*",
            F.posexplode(F.array(birth_year, birth_year + 1)).alias(
                "is_later", "span_end"
            ),
        )
        .selectExpr(
            *blocking_key, "id", "election_year", "2 * is_reading + is_later AS cohort"
        )
    )
    aggregates = GroupAggregates(
        head=F.min("id"), since=F.min("election_year"), until=F.max("election_year")
    )
    return (
        SkewAwareGroups(members, blocking_key)
        .annotate(members, aggregates)
        .filter("since < until")
    )
