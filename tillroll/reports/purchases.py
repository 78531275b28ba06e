"""Event-based reports on individual purchases and their lifecycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import differs
from tillroll.functions.dates import truncate_to_date, seconds_between
from tillroll.functions.money import to_amount, to_cents
from tillroll.operators.median import compute_exact_median
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.skew import HotKeys
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import (
    assemble_purchases,
    counts_as_gmv,
    get_earliest_events,
    get_gmv_purchases,
    is_approved,
    is_paid,
    deduplicate_by_timestamp,
)
from tillroll.plans.timeline import build_state_periods
from tillroll.plans.validation import get_valid_events
from tillroll.sources.lake import Events
from tillroll.sources.schemas import PRODUCT_ITEM, PURCHASE, STORED_AT
from tillroll.workspace import materialize


def build_purchase_states(events: Events) -> DataFrame:
    """Return every purchase with its current item and subsidiary, or nulls if they have not arrived."""
    return assemble_purchases(events).select(
        "purchase_id",
        "buyer_id",
        "producer_id",
        "prod_item_id",
        "order_date",
        "release_date",
        "purchase_status",
        "product_id",
        "item_quantity",
        to_amount("cents").alias("purchase_value"),
        "subsidiary",
        col("item_at").isNotNull().alias("has_item"),
        col("extra_at").isNotNull().alias("has_extra_info"),
        counts_as_gmv().alias("in_gmv"),
        greatest(STORED_AT, "item_at", "extra_at").alias("last_event_at"),
    )


def build_timeline(events: Events) -> DataFrame:
    """Build validity intervals per purchase, merging consecutive days with the same state across all three sources."""
    purchase_columns = ["order_date", "release_date", "purchase_status"]
    state = struct(*purchase_columns, "cents", "subsidiary")
    purchase_window = Window.partitionBy("purchase_id").orderBy("starts")
    return (
        build_state_periods(events)
        .withColumn("changed", differs(state, lag(state).over(purchase_window)))
        .filter("changed")
        .select(
            "purchase_id",
            col("starts").alias("valid_from"),
            date_sub(lead("starts").over(purchase_window), 1).alias("valid_to"),
            *purchase_columns,
            to_amount("cents").alias("purchase_value"),
            "subsidiary",
        )
    )


def find_pending_purchases(events: Events, today: date) -> DataFrame:
    """Find paid, approved purchases that are still missing a subsidiary or item, with their age in days."""
    no_subsidiary = col("subsidiary").isNull()
    no_item = col("item_at").isNull()
    return (
        assemble_purchases(events)
        .filter(is_paid() & is_approved() & (no_subsidiary | no_item))
        .select(
            "purchase_id",
            when(no_subsidiary & no_item, "both")
            .when(no_item, "item")
            .otherwise("subsidiary")
            .alias("waiting_for"),
            "producer_id",
            "order_date",
            to_amount("cents").alias("purchase_value"),
            "first_seen_at",
            datediff(lit(today), truncate_to_date("first_seen_at"))
            .cast("bigint")
            .alias("days_waiting"),
        )
    )


def summarize_status_transitions(purchase_events: DataFrame) -> DataFrame:
    """Count status transitions and compute the mean and median time spent in the previous status."""

    def extract_transitions(events: DataFrame, key_order: KeyOrder) -> DataFrame:
        deduplicated = deduplicate_by_timestamp(events, PURCHASE, "purchase_status")
        statuses = deduplicated.select("purchase_id", STORED_AT, "purchase_status")
        previous_row = key_order.previous_row("purchase_status")
        changes = key_order.before(statuses, event=previous_row).filter(
            differs("purchase_status", "event.purchase_status")
        )
        with_previous = key_order.before(
            changes.drop("event"), stay=previous_row
        ).filter(col("stay").isNotNull())
        return with_previous.select(
            "purchase_id",
            col("stay.purchase_status").alias("from_status"),
            col("purchase_status").alias("to_status"),
            seconds_between(col("stay")[STORED_AT], STORED_AT).alias("seconds"),
        )

    event_order = KeyOrder(["purchase_id"], [STORED_AT])
    transitions = materialize(
        apply_in_key_order(
            get_valid_events(purchase_events, PURCHASE),
            event_order,
            extract_transitions,
        ),
        "status-moves",
    )
    group_keys = ["from_status", "to_status"]
    stats = transitions.groupBy(*group_keys).agg(
        count("*").alias("transition_count"),
        count_distinct("purchase_id").alias("purchase_count"),
        (F.sum("seconds").cast("double") / count("*")).alias("mean_seconds"),
    )
    return stats.join(
        compute_exact_median(transitions, group_keys, "seconds").withColumnRenamed(
            "median", "median_seconds"
        ),
        group_keys,
    )


def find_value_drift(purchase_events: DataFrame, item_events: DataFrame) -> DataFrame:
    """Find purchases whose current item value differs from the value at first approval.

    The as-of join unions approvals with item events and sorts them per item, so each approval gets the latest
    preceding value without being joined to every event for its item.
    """
    approved_events = get_valid_events(purchase_events, PURCHASE).filter(
        is_paid() & is_approved()
    )
    first_approvals = get_earliest_events(
        approved_events, PURCHASE, "prod_item_id"
    ).select("prod_item_id", STORED_AT, "purchase_id", lit(True).alias("is_approval"))
    prices = get_valid_events(item_events, PRODUCT_ITEM).select(
        "prod_item_id",
        STORED_AT,
        lit(False).alias("is_approval"),
        struct(*PRODUCT_ITEM.precedence("purchase_value")).alias("price"),
    )

    def add_prices_to_approvals(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        deduplicated = df.groupBy(*key_order.keys, *key_order.order).agg(
            F.max("price").alias("price")
        )
        with_prices = key_order.overall(
            key_order.before(deduplicated, then=(F.max, "price")), now=(F.max, "price")
        )
        return with_prices.filter("is_approval")

    hot_items = HotKeys.find(
        union_by_name(
            [approved_events.select("prod_item_id"), prices.select("prod_item_id")]
        ),
        "prod_item_id",
    )
    prices_and_approvals = union_by_name(
        [prices, first_approvals.filter(col("prod_item_id").isNotNull())]
    )
    prices_first_order = KeyOrder(
        ["prod_item_id"], [STORED_AT, "is_approval", "purchase_id"]
    )
    approval_cents = to_cents("then.purchase_value")
    current_cents = to_cents("now.purchase_value")
    return (
        apply_in_key_order(
            prices_and_approvals, prices_first_order, add_prices_to_approvals, hot_items
        )
        .filter(approval_cents != current_cents)
        .select(
            "purchase_id",
            "prod_item_id",
            col(STORED_AT).alias("approved_at"),
            to_amount(approval_cents).alias("value_at_approval"),
            to_amount(current_cents).alias("current_value"),
            to_amount(current_cents - approval_cents).alias("drift"),
        )
    )


def find_suspected_double_charges(events: Events, max_gap_seconds: int) -> DataFrame:
    """Find GMV purchases first seen within ``max_gap_seconds`` of the previous one for the same buyer and product."""
    gmv_purchases = get_gmv_purchases(events).select(
        "buyer_id", "product_id", "first_seen_at", "purchase_id", "cents"
    )
    with_previous = apply_in_key_order(
        gmv_purchases.dropna(subset=["buyer_id", "product_id"]),
        KeyOrder(["buyer_id", "product_id"], ["first_seen_at", "purchase_id"]),
        lambda df, key_order: key_order.before(df, previous=key_order.previous_row()),
        HotKeys.find(events.purchases.dropna(subset=["buyer_id"]), "buyer_id"),
    )
    gap_seconds = seconds_between("previous.first_seen_at", "first_seen_at")
    return with_previous.filter(gap_seconds <= max_gap_seconds).select(
        "purchase_id",
        col("previous.purchase_id").alias("previous_purchase_id"),
        "buyer_id",
        "product_id",
        gap_seconds.cast("double").alias("gap_seconds"),
        to_amount("cents").alias("purchase_value"),
    )
