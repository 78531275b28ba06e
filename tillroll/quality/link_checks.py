"""Referential integrity and consistency checks across event sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.columns import is_true
from tillroll.functions.money import to_amount, to_cents
from tillroll.plans.states import get_current_state, find_hot_items, join_items
from tillroll.sources.lake import Sources, union_sources
from tillroll.sources.schemas import PRODUCT_ITEM, PURCHASE, STORED_AT, Table


def orphans(sources: Sources) -> DataFrame:
    """Find foreign keys with no match in the parent table. Some parent records may just be arriving late."""

    def find_orphans(events: DataFrame, table: Table) -> DataFrame:
        parent_id = col(table.parent.key).alias("missing_id")
        referenced_keys = events.groupBy(parent_id).agg(
            count("*").alias("event_count"),
            F.min(STORED_AT).alias("first_seen_at"),
            F.max(STORED_AT).alias("last_seen_at"),
        )
        parent_keys = sources[table.parent].select(parent_id).distinct()
        return referenced_keys.filter(col("missing_id").isNotNull()).join(
            parent_keys, "missing_id", "left_anti"
        )

    child_sources = {
        table: events for table, events in sources.items() if table.parent in sources
    }
    return union_sources(child_sources, find_orphans).withColumnRenamed(
        "source_table", "child_table"
    )


def find_item_mismatches(
    purchase_events: DataFrame, item_events: DataFrame
) -> DataFrame:
    """Find purchases whose item partition or total does not match their item. Rankings omit partition mismatches."""
    purchases = get_current_state(
        purchase_events, PURCHASE, "purchase_total_value"
    ).select(
        "purchase_id",
        "prod_item_id",
        "prod_item_partition",
        to_cents("purchase_total_value").alias("stated"),
    )
    items = get_current_state(item_events, PRODUCT_ITEM, "purchase_value").select(
        "prod_item_id",
        col("prod_item_partition").alias("actual_partition"),
        (to_cents("purchase_value") * col("item_quantity")).alias("expected"),
    )
    return (
        join_items(purchases, items, find_hot_items(purchase_events), "inner")
        .select(
            "purchase_id",
            "prod_item_id",
            (~is_true(col("prod_item_partition") == col("actual_partition"))).alias(
                "partition_mismatch"
            ),
            is_true(col("stated") != col("expected")).alias("total_mismatch"),
            to_amount("stated").alias("stated_total"),
            to_amount("expected").alias("expected_total"),
        )
        .filter(col("partition_mismatch") | col("total_mismatch"))
    )
