"""Lookup joins that add canonical party names and geographic codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.places import district_number, full_prefecture_name
from tallyhouse.schema import CONTEST_KEY


def resolve_alias(
    df: DataFrame, aliases: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Set ``target_col`` to the canonical name of ``source_col``, falling back to the original value.

    The lookup is an exact match and is not recursive: an alias of an alias is not followed.
    """
    alias_lookup = aliases.select(
        F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical")
    )
    return (
        df.join(alias_lookup, F.col(source_col) == F.col("_alias"), "left")
        .withColumn(target_col, F.coalesce("_canonical", source_col))
        .drop("_alias", "_canonical")
    )


def with_canonical_party(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``party_normalized``, and preserve the original value in ``party_original``."""
    with_original_df = df.withColumn("party_original", F.col("party"))
    return resolve_alias(with_original_df, aliases, "party", "party_normalized")


def with_prefecture_code(df: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Add ``prefecture_code``, null for an unknown prefecture. The ``prefecture`` column is unchanged."""
    code_lookup = prefectures.select(
        F.col("prefecture_name").alias("_full_name"), "prefecture_code"
    )
    return (
        df.withColumn("_full_name", full_prefecture_name(F.col("prefecture")))
        .join(code_lookup, "_full_name", "left")
        .drop("_full_name")
    )


def with_place_codes(df: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Add ``prefecture_code`` and a ``district_code`` such as ``13-01``.

    The district number is parsed from the district label. The code is null if either part is missing.
    """
    district_code = F.concat(
        "prefecture_code", F.lit("-"), district_number(F.col("district"))
    )
    enriched_df = with_prefecture_code(df, prefectures).withColumn(
        "district_code", district_code
    )
    return enriched_df.withColumn(
        "district_code", evaluate_once(F.col("district_code"))
    )


def with_block(df: DataFrame, electorates: DataFrame) -> DataFrame:
    """Add each contest's ``block`` from the voter register, dropping rows whose contest has none."""
    block_lookup = electorates.filter("block IS NOT NULL").select(*CONTEST_KEY, "block")
    return df.join(block_lookup, CONTEST_KEY)
