"""Derive the current state of each purchase from change events and build snapshots from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.dates import start_of_day
from tillroll.functions.money import to_amount, to_cents
from tillroll.operators.latest import latest_by_key
from tillroll.operators.sizing import compute_with_sized_tasks
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.plans.validation import get_valid_events
from tillroll.sources.lake import Events
from tillroll.sources.schemas import (
    APPROVED,
    EXTRA_INFO,
    PRODUCT_ITEM,
    PURCHASE,
    REVERSALS,
    STORED_AT,
    Table,
)


def is_paid() -> Column:
    return col("release_date").isNotNull()


def is_approved() -> Column:
    return col("purchase_status") == APPROVED


def is_reversed() -> Column:
    return col("purchase_status").isin(*REVERSALS)


def counts_as_gmv() -> Column:
    """True if a purchase is paid, approved and has a subsidiary. One without an item counts, with a null value."""
    return is_paid() & is_approved() & col("subsidiary").isNotNull()


def exclusion_reason() -> Column:
    """Return the first ``counts_as_gmv`` condition that a purchase fails, or null if it qualifies."""
    return (
        when(~is_paid(), "unpaid")
        .when(~is_approved(), "not_approved")
        .when(col("subsidiary").isNull(), "no_subsidiary")
    )


def get_current_state(
    events: DataFrame,
    table: Table,
    last_column: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest valid event per key, with columns up to and including ``last_column``.

    Validation runs before deduplication, so an invalid event never supersedes an earlier valid one.
    """
    return latest_by_key(
        get_valid_events(events, table),
        [table.key],
        table.precedence(last_column),
        **extra_aggs,
    )


def deduplicate_by_timestamp(
    events: DataFrame, table: Table, last_column: str | None = None
) -> DataFrame:
    """Keep one event per key and timestamp, using the same tie-breaker as ``get_current_state``."""
    return latest_by_key(
        events, [table.key, table.clock], table.precedence(last_column)
    )


def get_earliest_events(
    events: DataFrame, table: Table, last_column: str | None = None
) -> DataFrame:
    """Return the earliest event per key, using the same tie-breaker as ``get_current_state``."""
    with_sort_key = events.withColumn(
        "earliness", start_of_day(date(1970, 1, 1)) - col(table.clock)
    )
    return latest_by_key(
        with_sort_key, [table.key], ["earliness", *table.precedence(last_column)]
    ).drop("earliness")


def find_hot_items(purchase_events: DataFrame) -> HotKeys:
    """Find skewed item keys, such as a launch offer, with too many purchases to join in a single task."""
    return HotKeys.find(purchase_events, "prod_item_id")


def join_items(
    purchases: DataFrame, items: DataFrame, hot: HotKeys, how: str = "left"
) -> DataFrame:
    return salted_join(
        purchases, items, ["prod_item_id"], how, hot=hot, spread_by=["purchase_id"]
    )


def join_states(
    purchases: DataFrame, items: DataFrame, extras: DataFrame, hot: HotKeys
) -> DataFrame:
    """Left join each purchase state to its subsidiary and item, which may not have arrived yet.

    ``cents`` is the item's value; ``extra_at`` and ``item_at`` are the times the two joined states were stored. The
    subsidiary is joined first because both sides are already partitioned by ``purchase_id``.
    """
    extras = extras.select(
        "purchase_id", "subsidiary", col(STORED_AT).alias("extra_at")
    )
    items = items.select(
        "prod_item_id",
        "product_id",
        "item_quantity",
        to_cents("purchase_value").alias("cents"),
        col(STORED_AT).alias("item_at"),
    )
    return join_items(purchases.join(extras, "purchase_id", "left"), items, hot)


def assemble_purchases(events: Events, details: DataFrame | None = None) -> DataFrame:
    """Return one row per purchase with its joined states and ``first_seen_at``, the time of its first valid event.

    ``details`` holds additional columns keyed by ``purchase_id``. It is joined before the shuffle on the item key.
    """
    purchases = get_current_state(
        events.purchases, PURCHASE, "purchase_status", first_seen_at=F.min(STORED_AT)
    )
    return join_states(
        (
            purchases
            if details is None
            else purchases.join(details, "purchase_id", "left")
        ),
        get_current_state(events.items, PRODUCT_ITEM, "purchase_value"),
        get_current_state(events.extras, EXTRA_INFO, "subsidiary"),
        find_hot_items(events.purchases),
    )


def get_gmv_purchases(events: Events, details: DataFrame | None = None) -> DataFrame:
    return assemble_purchases(events, details).filter(counts_as_gmv())


def to_snapshot(purchases: DataFrame, snapshot_date: date | Column) -> DataFrame:
    """Project joined purchases onto the history table's schema."""
    return purchases.select(
        lit(snapshot_date).alias("snapshot_date"),
        "purchase_id",
        "order_date",
        "release_date",
        "purchase_status",
        to_amount("cents").alias("purchase_value"),
        "subsidiary",
        col("order_date").alias("transaction_date"),
    )


def build_snapshot(events: Events, snapshot_date: date) -> DataFrame:
    """Build a snapshot from all given events, including those stored after ``snapshot_date``."""
    snapshot = to_snapshot(get_gmv_purchases(events), snapshot_date)
    return compute_with_sized_tasks(
        snapshot, *events.sources.values(), purpose="snapshot"
    )


def rebuild_snapshot(events: Events, snapshot_date: date) -> DataFrame:
    """Build a reproducible point-in-time snapshot as of the end of ``snapshot_date``."""
    return build_snapshot(events.known_on(snapshot_date), snapshot_date)
