"""Trace each purchase's source events, their outcome in the daily job and the next snapshot containing the purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import is_true, or_zero
from tillroll.functions.dates import truncate_to_date
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.sizing import get_task_settings
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import get_current_state, find_hot_items, join_items
from tillroll.plans.validation import is_valid
from tillroll.session import default_settings
from tillroll.sources.lake import Events
from tillroll.sources.schemas import (
    EXTRA_INFO,
    GMV_SOURCES,
    PRODUCT_ITEM,
    PURCHASE,
    STORED_AT,
    Table,
)
from tillroll.workspace import materialize


def build_event_trail(
    events: Events, history: DataFrame, purchase_id: int | None = None
) -> DataFrame:
    """Return the numbered events of one or all purchases, including the events of every item they ever referenced.

    Duplicate rows are collapsed into one event and counted in ``copies``. ``outcome`` is 'rejected' if the event is
    invalid, 'in_force' if it contributes to the purchase's current state, and 'superseded' otherwise.
    """
    purchase_filter = (
        col("purchase_id").isNotNull()
        if purchase_id is None
        else col("purchase_id") == purchase_id
    )
    purchase_events = events.purchases.filter(purchase_filter)
    item_events = events.items
    if purchase_id is not None:
        item_events = item_events.join(
            purchase_events.select("prod_item_id").distinct(),
            "prod_item_id",
            "left_semi",
        )
    purchases = _union_with_states(purchase_events, PURCHASE)
    referenced_items = purchases.groupBy("purchase_id", "prod_item_id").agg(
        _contains_state().alias("is_named_now")
    )
    flagged_items = _deduplicate_and_flag_events(
        _union_with_states(item_events, PRODUCT_ITEM), PRODUCT_ITEM
    )
    items = join_items(
        referenced_items, flagged_items, find_hot_items(purchase_events), "inner"
    )
    # A purchase's row of snapshot dates has a null timestamp, so it sorts first and is in every event's window frame.
    snapshot_dates = _get_snapshot_dates_per_purchase(history.filter(purchase_filter))
    trail_rows = union_by_name(
        [
            _deduplicate_and_flag_events(purchases, PURCHASE),
            _deduplicate_and_flag_events(
                _union_with_states(events.extras.filter(purchase_filter), EXTRA_INFO),
                EXTRA_INFO,
            ),
            items.withColumn("is_state", col("is_state") & col("is_named_now")).drop(
                "prod_item_id"
            ),
            snapshot_dates,
        ]
    )
    with default_settings(
        trail_rows.sparkSession,
        get_task_settings(*events.sources.values()) if purchase_id is None else {},
    ):
        materialized_rows = materialize(trail_rows, "trail")

    def add_running_aggregates(df: DataFrame, order: KeyOrder) -> DataFrame:
        return order.before(
            df,
            earlier=(F.sum, isnotnull(STORED_AT).cast("int")),
            listed_on=(F.max, "dates"),
        )

    event_order = KeyOrder(
        ["purchase_id"],
        [STORED_AT, "source_table", *(table.name for table in GMV_SOURCES)],
    )
    outcome = (
        when(~col("is_valid"), "rejected")
        .when(col("is_state"), "in_force")
        .otherwise("superseded")
    )
    return (
        apply_in_key_order(materialized_rows, event_order, add_running_aggregates)
        .filter(isnotnull(STORED_AT))
        .select(
            "purchase_id",
            (or_zero("earlier") + 1).alias("step"),
            "source_table",
            STORED_AT,
            "copies",
            outcome.alias("outcome"),
            coalesce(
                f"{PURCHASE.name}.prod_item_id", f"{PRODUCT_ITEM.name}.prod_item_id"
            ).alias("prod_item_id"),
            *(
                f"{PURCHASE.name}.{name}"
                for name in ("order_date", "release_date", "purchase_status")
            ),
            f"{PRODUCT_ITEM.name}.purchase_value",
            f"{EXTRA_INFO.name}.subsidiary",
            array_min(
                F.filter(
                    "listed_on",
                    lambda snapshot_date: snapshot_date >= truncate_to_date(STORED_AT),
                )
            ).alias("next_listed_on"),
        )
    )


def _union_with_states(events: DataFrame, table: Table) -> DataFrame:
    """Union the events with the current state of each key, flagged with ``is_state``.

    A state row has the same values as its source event, so grouping matches the two without a join.
    """
    return union_by_name(
        [events, get_current_state(events, table).withColumn("is_state", lit(True))]
    )


def _contains_state() -> Column:
    """Return an aggregate that is true if a group of ``_union_with_states`` rows contains a state row."""
    return is_true(bool_or("is_state"))


def _deduplicate_and_flag_events(
    events_with_states: DataFrame, table: Table
) -> DataFrame:
    """Return each distinct event with its ``copies`` count and its ``is_valid`` and ``is_state`` flags.

    Columns that distinguish a purchase's events at the same timestamp are packed into a struct named after the table.
    """
    event_struct = struct(
        *(name for name in table.columns if name not in ("purchase_id", STORED_AT))
    ).alias(table.name)
    return (
        events_with_states.groupBy(*table.columns)
        .agg(
            count_if(isnull("is_state")).alias("copies"),
            _contains_state().alias("is_state"),
        )
        .select(
            event_struct,
            table.key,
            STORED_AT,
            "copies",
            is_valid(table).alias("is_valid"),
            "is_state",
        )
        .withColumn("source_table", lit(table.name))
    )


def _get_snapshot_dates_per_purchase(history: DataFrame) -> DataFrame:
    """Collect the ``dates`` of the snapshots that contain each purchase.

    ``collect_set`` sorts all rows in a task, and a purchase's rows are spread across different snapshots' files. The
    rows are therefore repartitioned into tasks of bounded size first, which avoids an extra sort in the scan stage.
    """

    def collect_dates(df: DataFrame, order: KeyOrder) -> DataFrame:
        return df.groupBy(*order.keys).agg(collect_set("snapshot_date").alias("dates"))

    snapshot_order = KeyOrder(["purchase_id"], ["snapshot_date"])
    return apply_in_key_order(
        history.select("purchase_id", "snapshot_date"), snapshot_order, collect_dates
    )
