"""Skew-aware window functions that stay parallel when one group holds a large share of the rows.

A window sends each group to a single task. That is the cheapest plan for ordinary groups, but a
placeholder district code or a national party can cover a third of all rows. :class:`SkewAwareGroups`
detects such hot groups first and distributes only their rows across tasks. Detection affects only
the execution plan: every row gets the same exact result on either path.

    contests = SkewAwareGroups(df, ["election_year", "district_code"])
    contests.annotate(df, Rank("place", by="votes"), GroupAggregates(top_votes=F.max("votes")))
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, alias_columns, null_to_zero
from tallyhouse.schema import move_year_last
from tallyhouse.session import checkpoint, create_small_df

# Config key for the row count at which a group is hot. If unset, a group must reach both a minimum
# size and a share of one shuffle task's rows, because splitting a group costs more than mild skew.
HOT_GROUP_ROWS_SETTING = "spark.tallyhouse.hotGroupRows"
MIN_HOT_GROUP_ROWS = 20_000
_HOT_TASK_SHARE = 0.5
# Caps the size of every broadcast below. Any group beyond this limit has under 0.01% of the rows.
MAX_HOT_GROUPS = 10_000

_SAMPLED_ROWS_PER_HOT_GROUP = 20
_GROUP, _SLICE = "_group", "_slice"


class GroupWindowFunction(Protocol):
    """A window function with separate implementations for ordinary and hot groups."""

    def for_ordinary(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the columns using ``window``, which is partitioned by the group keys."""

    def for_hot(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Add the columns without shuffling a group to one task. ``source_df`` is a cheap-to-read copy of the rows."""


class SkewAwareGroups:
    """A grouping by ``keys`` that detects hot groups. Null is treated as a regular key value.

    Construction runs a lightweight job over the key columns of ``df``, which should be cheap to read.
    The instance can be reused for any DataFrame whose groups are no larger, such as a filtered or
    deduplicated one.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = df, move_year_last(keys)
        self._hot = _find_hot_groups(df.select(*self._keys))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys if no group is hot, so that later aggregations and windows share a shuffle."""
        return df.repartition(*self._keys) if self._hot is None else df

    def annotate(
        self, df: DataFrame, *window_functions: GroupWindowFunction
    ) -> DataFrame:
        """Add the columns of ``window_functions``, each of which is computed from the input ``df``."""
        if self._hot is None:
            return self._annotate_ordinary(df, window_functions)

        base_df = df if df is self._rows else checkpoint(df)
        keyed_df = base_df.withColumn(_GROUP, F.struct(*self._keys))
        ordinary_df = keyed_df.join(F.broadcast(self._hot), _GROUP, "left_anti")
        hot_df = source_df = keyed_df.join(F.broadcast(self._hot), _GROUP, "left_semi")
        for window_function in window_functions:
            hot_df = window_function.for_hot(hot_df, source_df)
        return (
            self._annotate_ordinary(ordinary_df, window_functions)
            .unionByName(hot_df)
            .drop(_GROUP)
        )

    def _annotate_ordinary(
        self, df: DataFrame, window_functions: Sequence[GroupWindowFunction]
    ) -> DataFrame:
        for window_function in window_functions:
            df = window_function.for_ordinary(df, Window.partitionBy(*self._keys))
        return df


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``keys``, then repartition by ``keys`` unless a group is hot.

    All downstream steps that group by at least these keys then share a single shuffle. With a hot
    group, each step instead pre-aggregates and shuffles by its own finer-grained key.
    """
    valid_df = df.filter(all_not_null(*keys))
    return SkewAwareGroups(valid_df, keys).cluster(valid_df)


class GroupAggregates:
    """Named aggregates computed over each row's entire group."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates

    def for_ordinary(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: agg.over(window) for name, agg in self._aggregates.items()}
        )

    def for_hot(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        aggregated_df = source_df.groupBy(_GROUP).agg(*alias_columns(self._aggregates))
        return df.join(F.broadcast(aggregated_df), _GROUP)


class Rank:
    """Rank within the group by descending ``by``, with gaps after ties; null where ``by`` is null."""

    def __init__(self, name: str, by: str) -> None:
        self._name, self._by = name, by

    def for_ordinary(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        rank = F.rank().over(window.orderBy(F.desc(self._by))).cast("bigint")
        return df.withColumn(self._name, F.when(F.isnotnull(self._by), rank))

    def for_hot(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        value_counts = (
            source_df.filter(F.isnotnull(self._by)).groupBy(_GROUP, self._by).count()
        )
        ranks = _number_across_slices(
            value_counts, self._name, [F.desc(self._by)], F.col("count")
        )
        return df.join(ranks.drop("count"), [_GROUP, self._by], "left")


class RowNumber:
    """1-based row number within the group, sorted by ``order``, which must leave no ties."""

    def __init__(self, name: str, order: Sequence[Column | str]) -> None:
        self._name, self._order = name, order

    def for_ordinary(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        row_number = F.row_number().over(window.orderBy(*self._order))
        return df.withColumn(self._name, row_number.cast("bigint"))

    def for_hot(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        return _number_across_slices(df, self._name, self._order, F.lit(1))


class PreviousNonNull:
    """A column's last non-null value in the group's preceding rows, specified as ``new_name="column"``."""

    def __init__(self, order: Sequence[str], **columns: str) -> None:
        self._order, self._columns = order, columns

    def for_ordinary(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        ordered_window = window.orderBy(*self._order)
        return df.withColumns(
            {
                name: _previous_non_null(column, ordered_window)
                for name, column in self._columns.items()
            }
        )

    def for_hot(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        sliced_df, slice_window, cross_slice_window = _range_partition_hot_groups(
            df, self._order
        )
        last_values = {}
        carryover_values = {}
        previous_values = {}
        for name, column in self._columns.items():
            last_values[name] = F.max_by(
                column, F.when(F.isnotnull(column), F.struct(*self._order))
            )
            carryover_values[name] = _previous_non_null(name, cross_slice_window)
            previous_values[name] = F.coalesce(
                _previous_non_null(column, slice_window), name
            )
        carryover_df = (
            sliced_df.groupBy(_GROUP, _SLICE)
            .agg(*alias_columns(last_values))
            .withColumns(carryover_values)
        )
        joined_df = sliced_df.join(F.broadcast(carryover_df), [_GROUP, _SLICE])
        return joined_df.withColumns(previous_values).drop(_SLICE)


def _find_hot_groups(keys_df: DataFrame) -> DataFrame | None:
    """Detect hot keys from a sample of ``keys_df``. Return them as structs, or None if there are none."""
    spark = keys_df.sparkSession
    configured_threshold = spark.conf.get(HOT_GROUP_ROWS_SETTING, None)
    threshold = int(configured_threshold or MIN_HOT_GROUP_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sample_df = keys_df.sample(fraction=fraction, seed=0).select(
        F.struct(*keys_df.columns).alias(_GROUP)
    )
    # The rollup adds the total sample size under a null group, which sorts first.
    group_sizes = (
        sample_df.rollup(_GROUP).count().filter(F.col("count") >= threshold * fraction)
    )
    top_groups = group_sizes.orderBy(F.desc("count"), F.isnotnull(_GROUP)).take(
        1 + MAX_HOT_GROUPS
    )
    min_size = (
        0
        if configured_threshold or not top_groups
        else _HOT_TASK_SHARE * top_groups[0]["count"] / _shuffle_partitions(spark)
    )
    hot_keys = [group for group, size in top_groups[1:] if size >= min_size]
    if not hot_keys:
        return None
    return create_small_df(spark, hot_keys, keys_df.schema).select(
        F.struct(*keys_df.columns).alias(_GROUP)
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(_preceding_rows_window(window))


def _range_partition_hot_groups(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Range-partition hot groups by ``order`` into evenly sized slices.

    Also returns the window within a slice and the window across a group's slices. The checkpoint
    fixes the sampled range boundaries, so that all downstream reads see the same slices.
    """
    partitioned_df = df.repartitionByRange(
        _shuffle_partitions(df.sparkSession), _GROUP, *order
    )
    return (
        checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id())),
        Window.partitionBy(_GROUP, _SLICE).orderBy(*order),
        Window.partitionBy(_GROUP).orderBy(_SLICE),
    )


def _number_across_slices(
    df: DataFrame, name: str, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add the column ``name``: 1 plus the cumulative ``weight`` of the preceding rows in each hot group."""
    sliced_df, slice_window, cross_slice_window = _range_partition_hot_groups(df, order)
    offsets = (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(F.sum(weight).alias(name))
        .withColumn(
            name,
            null_to_zero(F.sum(name).over(_preceding_rows_window(cross_slice_window))),
        )
    )
    return (
        sliced_df.join(F.broadcast(offsets), [_GROUP, _SLICE])
        .withColumn(
            name,
            F.col(name)
            + null_to_zero(F.sum(weight).over(_preceding_rows_window(slice_window)))
            + 1,
        )
        .drop(_SLICE)
    )
