"""Weighted rendezvous hashing of records over shards, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.steps import unique_column_name
from tallyhouse.session import broadcast_if_small, checkpoint

_ROWS_PER_KEY_AND_SECTION = 100


def equal_weights(shards: int) -> dict[int, float]:
    """The shards 0 to ``shards - 1``, all of one size."""
    return dict.fromkeys(range(shards), 1.0)


def rendezvous_shard(key: str, weights: Mapping[int, float], seed: int = 0) -> Column:
    """The shard of each ``key``; a shard's expected share of the keys is proportional to its weight.

    Every shard draws an exponential waiting time from the hash of its number and the key, and the
    earliest wins. No draw depends on the other shards, so a new or heavier shard takes keys only
    into itself, and a removed one gives away only its own. Keys are hashed as text, which keeps
    them in place when a column is widened. Equal keys share a shard, and so do null keys.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def draw(shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), shard, F.col(key).cast("string")), 12
        )
        return F.struct(
            (-F.log((bits + 0.5) / 2**52) / weight).alias("wait"), shard.alias("shard")
        )

    draws = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        draw,
    )
    return F.array_min(draws)["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    seed: int = 0,
    sections: int = 2048,
) -> DataFrame:
    """``rows`` with their ``shard``, and their ``slot`` there, gapless from 0 and in a pseudo-random order.

    No task sees a whole shard. Each shard is cut into ``sections`` by hash, and a row's slot is its
    place in its section plus the rows of the sections before. Unique keys decide the slots alone.
    Rows that share a key, a null one too, get different slots in no stated order, and a frequent
    key is spread over many sections. The rows are stored once, so that counts and places agree.
    """
    section, before, hot_key, spread = (
        unique_column_name(rows, name)
        for name in ("section", "before", "key", "spread")
    )
    order = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    hot_keys = (
        rows.groupBy(order.alias(hot_key))
        .agg(F.ceil(F.count("*") / _ROWS_PER_KEY_AND_SECTION).alias(spread))
        .filter(F.col(spread) > 1)
    )
    salt = F.floor(F.rand(seed) * F.col(spread))
    placed = checkpoint(
        rows.join(broadcast_if_small(hot_keys), order == F.col(hot_key), "left")
        .withColumn("shard", rendezvous_shard(key, weights, seed))
        .withColumn(section, F.pmod(F.xxhash64(order, salt), sections))
        .drop(hot_key, spread)
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy(section)
    ) - F.col("count")
    offsets = (
        placed.groupBy("shard", section)
        .count()
        .select("shard", section, rows_before.alias(before))
    )
    place = F.row_number().over(
        Window.partitionBy("shard", section).orderBy(order, key)
    )
    return (
        placed.withColumn("slot", place - 1)
        .join(broadcast_if_small(offsets), ["shard", section])
        .withColumn("slot", F.col(before) + F.col("slot"))
        .drop(section, before)
    )
