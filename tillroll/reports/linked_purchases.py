"""Groups of purchases that are linked by shared or reassigned items and must be reprocessed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.operators.components import connected_components
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.plans.states import find_hot_items, join_items
from tillroll.plans.validation import get_valid_events
from tillroll.sources.schemas import PURCHASE
from tillroll.workspace import materialize


def find_linked_groups(purchase_events: DataFrame) -> DataFrame:
    """Return each purchase with its group ID (the group's minimum purchase ID) and group size.

    Each purchase is anchored to its minimum item ID. Only the few purchases that referenced multiple items
    create edges, so the connected components search runs on those edges alone. A hot item is a single node in
    the graph, even if a third of all purchases share it.
    """
    purchase_items = get_valid_events(purchase_events, PURCHASE).select(
        "purchase_id", "prod_item_id"
    )
    min_item_id = F.min("prod_item_id")
    max_item_id = F.max("prod_item_id")
    anchors = materialize(
        purchase_items.groupBy("purchase_id").agg(
            min_item_id.alias("prod_item_id"),
            (min_item_id < max_item_id).alias("moved"),
        ),
        "purchase-anchors",
    )
    edges = salted_join(
        purchase_items.distinct().withColumnRenamed("prod_item_id", "a"),
        anchors.filter("moved").select("purchase_id", col("prod_item_id").alias("b")),
        ["purchase_id"],
        "inner",
        hot=HotKeys.find(purchase_items, "purchase_id"),
        spread_by=["a"],
    )
    components = materialize(connected_components(edges), "item-components")

    with_item = anchors.filter(col("prod_item_id").isNotNull())
    with_component = join_items(
        with_item,
        components.withColumnRenamed("node", "prod_item_id"),
        find_hot_items(with_item),
    )
    members = materialize(
        with_component.select(
            "purchase_id", coalesce("component", "prod_item_id").alias("component")
        ),
        "group-members",
    )
    groups = (
        members.groupBy("component")
        .agg(
            F.min("purchase_id").alias("group_id"), count("*").alias("group_purchases")
        )
        .join(
            components.groupBy("component").agg(count("*").alias("group_items")),
            "component",
            "left",
        )
        .fillna({"group_items": 1})
    )
    hot_components = HotKeys.find(members, "component")
    with_group = salted_join(
        members,
        groups,
        ["component"],
        "inner",
        hot=hot_components,
        spread_by=["purchase_id"],
    )

    without_item = anchors.filter(col("prod_item_id").isNull()).select(
        "purchase_id",
        col("purchase_id").alias("group_id"),
        lit(1).alias("group_purchases"),
        lit(0).alias("group_items"),
    )
    return with_group.drop("component").unionByName(without_item)
