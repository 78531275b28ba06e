"""Paid revenue, the metric used to rank producers.

It is less strict than GMV: every paid purchase counts on its release date, even if later refunded, and events
are not validated. Items are joined on both their id and their lake partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.money import to_cents
from tillroll.operators.latest import latest_by_key
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.plans.states import find_hot_items, is_paid
from tillroll.sources.schemas import PRODUCT_ITEM, PURCHASE, Table

ITEM_JOIN_KEYS = ("prod_item_id", "prod_item_partition")


def get_paid_sales(purchase_events: DataFrame, item_events: DataFrame) -> DataFrame:
    """Return the producer, product, release date and ``cents`` of each paid purchase with a matching item."""
    purchases = get_latest_events(purchase_events, PURCHASE, "prod_item_partition")
    items = get_latest_events(item_events, PRODUCT_ITEM, "purchase_value")
    return get_paid_sales_from_states(purchases, items, find_hot_items(purchase_events))


def get_paid_sales_from_states(
    purchases: DataFrame, items: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the same rows as ``get_paid_sales``, given purchases and items from ``get_latest_events``."""
    return salted_join(
        purchases.filter(is_paid()).select(
            "purchase_id", "producer_id", "release_date", *ITEM_JOIN_KEYS
        ),
        items.select(
            *ITEM_JOIN_KEYS, "product_id", to_cents("purchase_value").alias("cents")
        ),
        ITEM_JOIN_KEYS,
        "inner",
        hot=hot,
        spread_by=["purchase_id"],
    )


def get_latest_events(
    events: DataFrame, table: Table, through: str | None = None
) -> DataFrame:
    """Return the latest event for each non-null key, without validating it."""
    return latest_by_key(
        events.filter(col(table.key).isNotNull()),
        [table.key],
        table.precedence(through),
    )
