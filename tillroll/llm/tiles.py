"""Partition the pairwise comparisons among sets that share an anchor into tiles that each fit in one task.

A posting is a row of ``set_id``, ``size`` and the ``ANCHOR_KEYS`` columns. An anchor's sets are hash-partitioned into
blocks, and each tile compares two blocks, or one block with itself. Within a tile, ``node`` identifies a set by its own
ID, or by its connected component's ID if that is already known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.frames import skew_safe_lookup_join, checkpoint_to_parquet
from tillroll.session import get_shuffle_partitions

ANCHOR_KEYS = ("by_subset", "anchor")
TILE_KEYS = (*ANCHOR_KEYS, "low_block", "high_block")

# Fixed overhead added to each set's shingle count, so the number of sets per block is also bounded.
SET_WEIGHT = 1024
TILES_PER_TASK = 2
# Blocks with fewer sets than this would cost more to shuffle than to compare.
MIN_BLOCK_SIZE = 96
RING_OFFSETS = (-1, 0, 1)


def assign_blocks(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Add each posting's ``block`` and its anchor's total number of ``blocks``."""
    with_counts = skew_safe_lookup_join(
        postings,
        _compute_block_counts(postings, block_shingles),
        ANCHOR_KEYS,
        spread_by="set_id",
    )
    return with_counts.withColumns(
        {"block": _hash_to_block(col("blocks")), "node": col("set_id")}
    )


def build_all_pairs_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of an anchor's sets exactly once."""
    return _replicate_to_tiles(assignments, sequence(lit(0), col("blocks") - 1))


def build_ring_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each block with itself and its two neighbors, giving at most three tiles per posting for any anchor size."""
    ring_blocks = array(
        *(pmod(col("block") + offset, "blocks") for offset in RING_OFFSETS)
    )
    return _replicate_to_tiles(assignments, array_distinct(ring_blocks))


def filter_anchors_beyond_ring(assignments: DataFrame) -> DataFrame:
    """Return the postings of anchors with too many blocks for ``build_ring_tiles`` to cover every pair."""
    return assignments.filter(col("blocks") > len(RING_OFFSETS)).select(
        "set_id", "size", *ANCHOR_KEYS
    )


def build_cross_component_tiles(
    postings: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every pair of an anchor's sets, except pairs within that anchor's largest component.

    ``components`` maps ``set_id`` to ``component`` for the sets that belong to one.
    """
    nodes = postings.join(components, "set_id", "left").withColumn(
        "node", coalesce("component", "set_id")
    )
    nodes = checkpoint_to_parquet(nodes.drop("component"), "visits")
    largest = (
        nodes.groupBy(*ANCHOR_KEYS, "node")
        .count()
        .groupBy(*ANCHOR_KEYS)
        .agg(F.max(struct("count", "node")).alias("top"))
    )
    in_largest = col("inside")
    n_inner = col("inner")
    n_outer = col("outer")
    flagged = skew_safe_lookup_join(
        nodes, largest, ANCHOR_KEYS, spread_by="set_id"
    ).withColumn("inside", col("node") == col("top.node"))
    flagged = checkpoint_to_parquet(flagged.drop("top"), "sides")

    block_counts = _compute_block_counts(flagged, block_shingles, "inside").groupBy(
        *ANCHOR_KEYS
    )
    block_counts = block_counts.agg(
        F.max(when(in_largest, col("blocks"))).alias("inner"),
        F.max(when(~in_largest, col("blocks"))).alias("outer"),
    )
    # Outer blocks (outside the largest component) are numbered first. Every tile includes at least one of them.
    assignments = skew_safe_lookup_join(
        flagged, block_counts.filter(n_outer > 0), ANCHOR_KEYS, spread_by="set_id"
    )
    assignments = assignments.withColumn(
        "block",
        when(in_largest, n_outer + _hash_to_block(n_inner)).otherwise(
            _hash_to_block(n_outer)
        ),
    )
    return _replicate_to_tiles(
        assignments,
        sequence(lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1),
    )


def _compute_block_counts(
    postings: DataFrame, block_shingles: int, *extra_keys: str
) -> DataFrame:
    """Choose enough ``blocks`` per anchor and ``extra_keys`` to fit each in memory and balance work across tasks."""
    anchor_stats = postings.groupBy(*ANCHOR_KEYS, *extra_keys).agg(
        count("*").alias("sets"),
        F.sum(least(col("size") + SET_WEIGHT, lit(block_shingles))).alias("weight"),
        (count("*").cast("double") * F.sum("size")).alias("work"),
    )
    anchor_stats = checkpoint_to_parquet(anchor_stats, "anchors")
    work_fraction = col("work") / lit(anchor_stats.agg(F.sum("work")).first()[0])
    target_blocks = sqrt(
        2
        * TILES_PER_TASK
        * get_shuffle_partitions(postings.sparkSession)
        * work_fraction
    )
    num_blocks = greatest(
        col("weight") / block_shingles,
        least(target_blocks, col("sets") / MIN_BLOCK_SIZE),
    )
    return anchor_stats.select(
        *ANCHOR_KEYS, *extra_keys, ceil(num_blocks).alias("blocks")
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("set_id"), num_blocks)


def _replicate_to_tiles(assignments: DataFrame, other_blocks: Column) -> DataFrame:
    paired = assignments.select(
        "set_id", "node", *ANCHOR_KEYS, "block", explode(other_blocks).alias("other")
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return paired.withColumns(tile_columns).drop("other")
