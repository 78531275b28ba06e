"""Tests that the operators match their standard equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.comparing import sort_rows, collect_sorted_rows
from tillroll.operators.components import connected_components
from tillroll.operators.latest import latest_by_key
from tillroll.operators.median import compute_exact_median
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.skew import (
    HotKeys,
    aggregate_and_partition,
    salted_join,
    filter_by_keys,
)
from tillroll.workspace import get_shared_folder

pytestmark = pytest.mark.usefixtures("as_if_huge")

# Key 1 and the null key have a third of the rows each; the other keys have two rows.
SKEWED_ROWS = [
    ([1, None, 2 + position // 6][position % 3], position, position % 7)
    for position in range(1800)
]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(
        SKEWED_ROWS, "key bigint, position bigint, value bigint"
    )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_by_key_selects_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, None, "z"),
        (1, 2, 0, None),
        (2, 1, None, "Z"),
        (2, 1, None, "a"),
    ]
    df = spark.createDataFrame(rows, "key int, clock int, number int, text string")
    latest_df = latest_by_key(df, ["key"], ["clock", "number", "text"], seen=count("*"))
    assert collect_sorted_rows(latest_df) == [(1, 2, 0, None, 3), (2, 1, None, "a", 2)]


def test_detects_hot_keys_including_null(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert collect_sorted_rows(hot_keys.hot_rows(skewed).select("key").distinct()) == [
        (None,),
        (1,),
    ]
    assert not HotKeys.find(skewed, "position")


def test_salted_join_handles_many_hot_keys(spark):
    df = spark.range(1500 * 13).select((col("id") % 1500).alias("key"), "id")
    hot_keys = HotKeys.find(df, "key")
    assert hot_keys.ordinary_rows(df).isEmpty()
    joined_df = salted_join(
        df,
        spark.range(1500).toDF("key"),
        ["key"],
        "inner",
        hot=hot_keys,
        spread_by=["id"],
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )
    salted_df = salted_join(
        skewed,
        lookup_df,
        ["key"],
        how,
        hot=HotKeys.find(skewed, "key"),
        spread_by=["position"],
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_reduces_partition_skew(spark, skewed):
    lookup_df = spark.createDataFrame([(1, "a")], "key bigint, label string")
    salted_df = salted_join(
        skewed,
        lookup_df,
        ["key"],
        "left",
        hot=HotKeys.find(skewed, "key"),
        spread_by=["position"],
    )
    assert (
        get_max_partition_share(salted_df)
        < 1 / 4
        < get_max_partition_share(skewed.join(lookup_df, "key", "left"))
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full", hot=None, spread_by=["position"])


@pytest.mark.parametrize("keys", [[1, 2], [2, 3, None]])
def test_filter_by_keys_keeps_all_matching_rows(spark, skewed, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    filtered_df = filter_by_keys(skewed, keys_df, HotKeys.find(skewed, "key"))
    assert collect_sorted_rows(filtered_df) == sort_rows(
        [row for row in SKEWED_ROWS if row[0] is not None and row[0] in keys]
    )


def test_two_phase_aggregation_matches_direct_aggregation(skewed):
    def sum_positions(df):
        return df.groupBy("key", "value").agg(F.sum("position").alias("position"))

    assert collect_sorted_rows(
        aggregate_and_partition(skewed, "key", sum_positions)
    ) == collect_sorted_rows(sum_positions(skewed))


def test_running_aggregates_carry_across_slices(skewed):
    def add_window_aggregates(df, order):
        running_df = order.before(
            df, so_far=(F.sum, "value"), previous=order.previous_row()
        )
        return order.overall(
            order.within("value").before(running_df, first=(F.min, "position")),
            all=(F.sum, "value"),
        )

    result_df = apply_in_key_order(
        skewed, KeyOrder(["key"], ["position"]), add_window_aggregates
    )

    expected = []
    for key in {key for key, _, _ in SKEWED_ROWS}:
        positions, values = zip(
            *[
                (position, value)
                for row_key, position, value in SKEWED_ROWS
                if row_key == key
            ]
        )
        running_sums = accumulate(values)
        for position, value, prior_sum, previous_position in zip(
            positions, values, [None, *running_sums], [None, *positions]
        ):
            first_position = positions[values.index(value)]
            expected.append(
                (
                    position,
                    prior_sum,
                    previous_position,
                    first_position if first_position < position else None,
                    sum(values),
                )
            )
    assert collect_sorted_rows(
        result_df, "position", "so_far", "previous.position", "first", "all"
    ) == sort_rows(expected)


def test_sliced_key_is_distributed_across_partitions(skewed):
    running_df = KeyOrder(["key"], ["position"], sliced=True).before(
        skewed.filter("key = 1"), so_far=(F.sum, "value")
    )
    assert get_max_partition_share(running_df.filter("so_far >= 0")) < 1 / 2


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(0, 40) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 300, 301)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_exact_median(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(501, 560)]
    edges = [*pairwise(chain), *star, (700, 701), (701, 700), (800, 800), (900, None)]
    members = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(500, 560)),
        {700, 701},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_star_graph_converges_in_two_iterations(spark):
    def count_iterations():
        return len(list(Path(get_shared_folder(spark)).glob("tillroll/leaders-*")))

    initial_count = count_iterations()
    components_df = connected_components(
        spark.range(5000).selectExpr("0L AS a", "id AS b")
    )
    assert count_iterations() - initial_count == 2
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (5000,)
    ]
