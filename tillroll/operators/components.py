"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its leader the node with the smallest hash among itself and its neighbours,
and the graph is contracted onto the leaders. Reseeding the hash each iteration shrinks the graph by a constant
factor regardless of its shape, so even a long chain converges in a logarithmic number of iterations.

In alternate iterations, starting with the first, a node must pick a neighbour. This contracts all leaves of a
high-degree node at once, whereas hash order alone would contract only about half of them per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    xxhash64,
)

from tillroll.functions.columns import record
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by undirected edges (``a``, ``b``).

    Each component is identified by one of its nodes.
    """
    edges = _deduplicate_edges(edges)
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while not edges.isEmpty():
        adjacency = edges.select(
            inline(array(record(node="a", other="b"), record(node="b", other="a")))
        )
        hot_nodes = HotKeys.find(adjacency, "node")
        leaders = _choose_leaders(
            adjacency, seed=len(iterations), may_stay=len(iterations) % 2 == 1
        )
        iterations.append((leaders, hot_nodes))
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", leaders, hot_nodes), "b", leaders, hot_nodes)
        )

    labels = edges.toDF("node", "leader")
    for leaders, hot_nodes in reversed(iterations):
        labels = _relabel(leaders, "leader", labels, hot_nodes)
    return labels.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops."""
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return materialize(canonical_edges.toDF("a", "b").distinct(), "edges")


def _choose_leaders(adjacency: DataFrame, seed: int, may_stay: bool) -> DataFrame:
    node, neighbour = (
        record(draw=xxhash64(lit(seed), column), leader=column)
        for column in ("node", "other")
    )
    candidate = least(node, neighbour) if may_stay else neighbour
    leaders = adjacency.groupBy("node").agg(F.min(candidate)["leader"].alias("leader"))
    return materialize(leaders, "leaders")


def _relabel(
    df: DataFrame, column: str, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without a leader unchanged."""
    label_lookup = leaders.toDF(column, "_label")
    joined = salted_join(
        df,
        label_lookup,
        [column],
        "left",
        hot=hot_nodes.found_in(column),
        spread_by=df.columns,
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
