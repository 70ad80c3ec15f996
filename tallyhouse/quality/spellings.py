"""Detection and fuzzy matching of party names missing from the alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip, to_half_width, without_white_space
from tallyhouse.operators.cleaning import NULL_MARKERS


def unmapped_parties(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each unmapped party in the raw records, with its frequency and the closest canonical name.

    A known name is suggested if, after normalizing whitespace and character width, the Levenshtein
    distance is at most a third of the longer string's length. Such strings must share a character,
    so blocking on shared characters does not miss any match.
    """
    known_parties = aliases.select(
        F.explode(F.array("alias", "canonical")).alias("party"), "canonical"
    )
    unmapped_parties = (
        records.select(strip("party").alias("party"))
        .filter(~F.col("party").isin(*NULL_MARKERS))
        .groupBy("party")
        .agg(F.count("*").alias("records"))
        .join(known_parties, "party", "left_anti")
    )
    distance = F.levenshtein("written", "listed").cast("bigint")
    unmapped_len = F.length("written")
    known_len = F.length("listed")
    # The length difference is a cheap lower bound on the edit distance, and rules out very long strings.
    is_similar = (
        F.abs(unmapped_len - known_len) * 3 <= F.greatest(unmapped_len, known_len)
    ) & (distance * 3 <= F.greatest(unmapped_len, known_len))
    suggestions = (
        _explode_characters(unmapped_parties, "written")
        .join(_explode_characters(known_parties, "listed").drop("party"), "character")
        .filter(is_similar)
        .groupBy("party", "records")
        .agg(
            F.min(
                F.struct(
                    distance.alias("distance"), F.col("canonical").alias("suggestion")
                )
            ).alias("best")
        )
    )
    parties_with_suggestions = unmapped_parties.join(
        suggestions, ["party", "records"], "left"
    )
    return parties_with_suggestions.select(
        "party", "records", "best.suggestion", "best.distance"
    )


def _explode_characters(parties: DataFrame, output_column: str) -> DataFrame:
    """Add the normalized party name as ``output_column`` and explode to one row per distinct ``character``."""
    normalized_name = to_half_width(without_white_space("party"))
    characters = F.array_distinct(F.split(output_column, ""))
    return parties.withColumn(output_column, normalized_name).withColumn(
        "character", F.explode(characters)
    )
