"""Dry runs that preview changes to the fact table without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.merging import get_latest_records
from tallyhouse.schema import CANDIDATE_KEY
from tallyhouse.session import broadcast_if_small


def upsert_preview(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Count the stored values that upserting the conformed ``records`` would change, per election and column.

    An upsert replaces whole rows, so a field missing from the feed shows up as a high ``cleared`` count.
    """

    def build_diff_sql(name: str) -> str:
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS rows_replaced,
            count_if(stored.{name} != arrived.{name}) AS changed,
            count_if(stored.{name} IS NULL AND arrived.{name} IS NOT NULL) AS filled,
            count_if(stored.{name} IS NOT NULL AND arrived.{name} IS NULL) AS cleared
        )"""

    diff_exprs = [
        F.expr(build_diff_sql(name))
        for name in facts.columns
        if name not in CANDIDATE_KEY
    ]
    incoming = broadcast_if_small(
        get_latest_records(records.filter(all_not_null(*CANDIDATE_KEY)))
    )
    return (
        facts.alias("stored")
        .join(incoming.alias("arrived"), CANDIDATE_KEY)
        .groupBy("election_year")
        .agg(F.array(*diff_exprs).alias("columns"))
        .select("election_year", F.inline("columns"))
    )
