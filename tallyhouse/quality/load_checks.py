"""Post-load sanity checks on the fact table. Counts include duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallyhouse.functions.columns import all_not_null, null_to_zero
from tallyhouse.schema import PARTY_KEY


def row_count(facts: DataFrame) -> DataFrame:
    """Return the row count as a single ``total`` value."""
    return facts.agg(F.count("*").alias("total"))


def preview(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows without sorting."""
    return facts.limit(limit)


def code_coverage(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return row counts for the first prefecture and code combinations, to check that codes are populated."""
    location_columns = ["prefecture", "prefecture_code", "district_code"]
    return (
        facts.filter(all_not_null("prefecture_code"))
        .groupBy(*location_columns)
        .count()
        .orderBy(*location_columns)
        .limit(limit)
    )


def candidates_by_party(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the parties with the most candidates, latest election first."""
    counts = facts.groupBy(*PARTY_KEY).count()
    return counts.orderBy(
        F.desc("election_year"), F.desc("count"), "party_normalized"
    ).limit(limit)


def missing_code_audit(facts: DataFrame) -> DataFrame:
    """Summarize the rows missing a prefecture or district code by election, prefecture and cause."""
    cause = (
        F.when(
            F.expr("prefecture IS NULL AND prefecture_code IS NULL"), "no_prefecture"
        )
        .when(F.col("prefecture_code").isNull(), "unknown_prefecture")
        .when(F.col("district").isNull(), "no_district")
        .otherwise("no_district_number")
    )
    return (
        facts.filter(~all_not_null("prefecture_code", "district_code"))
        .groupBy("election_year", "prefecture", cause.alias("cause"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("district").alias("district_labels"),
            F.min("district").alias("example_district"),
            F.sum("votes").alias("total_votes"),
        )
    )


def column_profile(facts: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max statistics per election and column.

    Helps detect loads with a missing or shifted field. The columns are unpivoted and counted by
    value in a single scan, and the statistics are derived from those counts.
    """
    column_types = {
        field.name: field.dataType
        for field in facts.schema
        if field.name != "election_year"
    }
    numeric_columns = [
        name for name in column_types if isinstance(column_types[name], NumericType)
    ]
    string_columns = [
        name for name in column_types if isinstance(column_types[name], StringType)
    ]

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; otherwise the two would cast to different strings.
        return (
            (F.col(name) + 0 if name in numeric_columns else F.col(name))
            .cast("string")
            .alias(name)
        )

    value = F.col("value")
    numeric_value = F.when(
        F.col("column_name").isin(numeric_columns), value.try_cast("double")
    )
    string_length = F.when(
        F.col("column_name").isin(string_columns), F.length(value).cast("bigint")
    )
    return (
        facts.select("election_year", *map(cast_to_string, column_types))
        .unpivot("election_year", list(column_types), "column_name", "value")
        .groupBy("election_year", "column_name", "value")
        .count()
        .groupBy("election_year", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            null_to_zero(F.sum(F.when(value.isNull(), F.col("count")))).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(string_length).alias("max_length"),
        )
    )
