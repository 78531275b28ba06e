"""Tests that tiles cover all candidate pairs and skip further comparisons within a connected component."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from tillroll.llm.tiles import (
    build_all_pairs_tiles,
    filter_anchors_beyond_ring,
    assign_blocks,
    build_cross_component_tiles,
    build_ring_tiles,
)

BLOCK_SHINGLES = 5000


def visits(spark, num_sets):
    return spark.range(num_sets).selectExpr(
        "id AS set_id", "10L AS size", "false AS by_subset", "0L AS anchor"
    )


def create_single_component_df(spark, num_sets):
    return spark.range(num_sets).selectExpr("id AS set_id", "0L AS component")


def count_compared_pairs(tiles_df):
    members_by_tile = defaultdict(list)
    for row in tiles_df.collect():
        members_by_tile[row.low_block, row.high_block].append((row.set_id, row.block))
    return Counter(
        (left_id, right_id)
        for (low_block, high_block), members in members_by_tile.items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(members), 2
        )
        if low_block == high_block or left_block != right_block
    )


def test_all_pairs_tiles_cover_each_pair_once(spark):
    assert count_compared_pairs(
        build_all_pairs_tiles(assign_blocks(visits(spark, 60), BLOCK_SHINGLES))
    ) == Counter(combinations(range(60), 2))


def test_three_block_ring_covers_all_pairs(spark):
    blocks_df = assign_blocks(visits(spark, 14), BLOCK_SHINGLES)
    assert blocks_df.first().blocks == 3
    assert count_compared_pairs(build_ring_tiles(blocks_df)) == Counter(
        combinations(range(14), 2)
    )
    assert filter_anchors_beyond_ring(blocks_df).isEmpty()


def test_connected_component_needs_only_three_tiles_per_set(spark):
    blocks_df = assign_blocks(visits(spark, 20_000), BLOCK_SHINGLES)
    assert build_ring_tiles(blocks_df).count() == 60_000
    assert build_cross_component_tiles(
        filter_anchors_beyond_ring(blocks_df),
        create_single_component_df(spark, 20_000),
        BLOCK_SHINGLES,
    ).isEmpty()


def test_sets_outside_component_are_compared_with_every_other_set_once(spark):
    pair_counts = count_compared_pairs(
        build_cross_component_tiles(
            visits(spark, 60), create_single_component_df(spark, 45), BLOCK_SHINGLES
        )
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if max(pair) >= 45
    )
