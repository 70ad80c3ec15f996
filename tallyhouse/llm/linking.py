"""Link similar members within each group without materialising all pairs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import run_bounds
from tallyhouse.sources.scratch import ScratchStorage

# Takes a tile's contents and returns a similarity predicate that compares one row with several others.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 4


def link_within_groups(
    members_df: DataFrame,
    contents_df: DataFrame,
    comparer: Comparer,
    block_weight: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as each group's similarity graph.

    ``members_df`` has ``group``, ``member`` and ``weight``; ``contents_df`` has ``member`` and
    ``content``. Each task compares one *tile* at a time, skips pairs already connected in its local
    union-find, and emits at most one edge per row. A small group fits in a single tile.

    A large group is split into blocks of about ``block_weight``, and a few members are replicated to
    every block as anchors. Members connected to the best-connected anchor form the *core* and need
    no further comparison with each other, so even a huge group of near-duplicates takes linear time.
    The remaining members are then compared with every block, so no connection is missed.
    """
    sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(block_weight).alias("blocks")
    )
    groups_df = scratch.store("groups", sizes_df.filter("size > 1").drop("size"))
    blocked_df = scratch.store(
        "placed",
        members_df.join(groups_df, "group").withColumn(
            "block", _assign_block("blocks")
        ),
    )
    large_groups_df = blocked_df.filter("blocks > 1")
    block_tiles_df = _partition_into_tiles(
        blocked_df, F.lit(-1), F.col("block"), leads=False
    )
    if large_groups_df.isEmpty():
        return scratch.store(
            "links",
            _links_to_roots(
                _find_tile_roots(block_tiles_df, contents_df, comparer, all_pairs=True)
            ),
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("member"))
    )
    anchors_df = large_groups_df.withColumn("drawn", sample_rank).filter(
        F.col("drawn") <= _NUM_ANCHORS
    )
    anchored_tiles_df = block_tiles_df.union(
        _partition_into_tiles(
            anchors_df, F.lit(-1), _explode_block_ids("blocks"), leads=True
        )
    )
    block_roots_df = scratch.store(
        "near",
        _find_tile_roots(anchored_tiles_df, contents_df, comparer, all_pairs=True),
    )

    non_core_df = scratch.store(
        "outsiders", _exclude_core_members(large_groups_df, block_roots_df, scratch)
    )
    outer_blocks_df = scratch.store(
        "spread",
        non_core_df.groupBy("group").agg(
            _block_count(block_weight).alias("outer_blocks")
        ),
    )
    probes_df = _partition_into_tiles(
        non_core_df.join(outer_blocks_df, "group"),
        _assign_block("outer_blocks"),
        _explode_block_ids("blocks"),
        leads=True,
    )
    targets_df = _partition_into_tiles(
        large_groups_df.join(outer_blocks_df, "group"),
        _explode_block_ids("outer_blocks"),
        F.col("block"),
        leads=False,
    )
    cross_block_roots_df = _find_tile_roots(
        probes_df.union(targets_df), contents_df, comparer, all_pairs=False
    )
    return scratch.store(
        "links", _links_to_roots(block_roots_df.union(cross_block_roots_df))
    )


def _block_count(block_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / block_weight), F.count("*"))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "member"), F.col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _partition_into_tiles(
    df: DataFrame, outer_block: Column, inner_block: Column, leads: bool
) -> DataFrame:
    """Assign rows to tiles by group and block pair. Rows with ``leads`` set sort first in their tile."""
    return df.select(
        "group", "member", outer_block.alias("outer"), inner_block.alias("inner")
    ).select(
        "group",
        "member",
        F.xxhash64("group", "outer", "inner").alias("tile"),
        F.lit(leads).alias("leads"),
    )


def _links_to_roots(roots_df: DataFrame) -> DataFrame:
    return (
        roots_df.selectExpr("member AS source", "root AS target")
        .filter("source != target")
        .distinct()
    )


def _exclude_core_members(
    large_groups_df: DataFrame, roots_df: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    root_counts_df = roots_df.groupBy("group", "root").count()
    cores_df = scratch.store(
        "cores",
        root_counts_df.groupBy("group").agg(F.max_by("root", "count").alias("root")),
    )
    return large_groups_df.join(
        roots_df.join(cores_df, ["group", "root"], "left_semi"),
        ["group", "member"],
        "left_anti",
    )


def _find_tile_roots(
    tiles_df: DataFrame, contents_df: DataFrame, comparer: Comparer, all_pairs: bool
) -> DataFrame:
    """Return the union-find ``root`` of each row that is connected to an earlier row in its tile.

    If ``all_pairs`` is false, only rows with ``leads`` set are compared with the remaining rows.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            roots = np.arange(len(batch))
            is_leading = batch["leads"].to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
                num_probes = (
                    end - start if all_pairs else int(is_leading[start:end].sum())
                )
                is_similar = comparer(batch["content"][start:end])
                _union_similar(
                    roots[start:end],
                    is_similar,
                    num_probes,
                    first_target=0 if all_pairs else num_probes,
                )
            linked_rows = np.flatnonzero(roots != np.arange(len(batch)))
            yield batch.select(["group", "member"]).append_column(
                "root", batch["member"].take(roots)
            ).take(linked_rows)

    return (
        tiles_df.join(contents_df, "member")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("leads"), "member")
        .mapInArrow(find_roots, "group long, member long, root long")
    )


def _union_similar(
    roots: np.ndarray, is_similar: Callable, num_probes: int, first_target: int
) -> None:
    for probe in range(min(num_probes, len(roots) - 1)):
        start = max(probe + 1, first_target)
        candidates = start + np.flatnonzero(roots[start:] != roots[probe])
        if len(candidates) and len(
            matched_roots := roots[candidates[is_similar(probe, candidates)]]
        ):
            roots_to_merge = np.append(matched_roots, roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = int(run_bounds(batch["tile"].to_numpy())[-2])
        pending = [batch[last_tile_start:]]
        yield batch[:last_tile_start]
    yield from pending
