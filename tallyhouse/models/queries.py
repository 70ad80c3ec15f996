"""Query entry points that fit each model to a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    clustering,
    forecasts,
    incumbency,
    ratings,
    transfers,
)
from tallyhouse.sources import snapshot


def party_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate parties on a common scale from their head-to-head results."""
    return ratings.party_strength_ratings(snapshot.read_facts(spark, data_dir))


def vote_transfer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote transfers between parties from 2021 to 2024."""
    return transfers.vote_transfer_estimates(snapshot.read_facts(spark, data_dir))


def predict_district_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each 2024 candidate's win probability from earlier elections."""
    return forecasts.predict_district_winners(
        snapshot.read_facts(spark, data_dir)
    ).candidates


def predict_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each 2024 candidate's vote share from earlier elections."""
    return forecasts.predict_vote_share(snapshot.read_facts(spark, data_dir)).candidates


def incumbency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incumbency advantage in each election, in percentage points of vote share."""
    return incumbency.incumbency_effect(snapshot.read_facts(spark, data_dir))


def cluster_districts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group the 2024 districts into five clusters by vote profile."""
    return clustering.cluster_districts(
        snapshot.read_facts(spark, data_dir), seed=seed
    ).districts


def unusual_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests with anomalous votes or turnout."""
    tables = snapshot.tables(spark, data_dir, "districts", "electorates")
    return anomalies.unusual_contests(*tables)
