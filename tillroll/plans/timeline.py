"""Build validity periods for the end-of-day states of each purchase in a single pass over the events.

Queries that span many past days read these periods instead of rebuilding a snapshot for each day. A period
runs from ``starts`` (inclusive) to ``ends`` (exclusive, null for the last period). Events are first
deduplicated to one per key and day, so every window partition is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import differs, record
from tillroll.functions.dates import truncate_to_date, truncate_to_month
from tillroll.functions.money import to_cents
from tillroll.operators.latest import latest_by_key
from tillroll.operators.skew import HotKeys, aggregate_and_partition, salted_join
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import counts_as_gmv, find_hot_items
from tillroll.plans.validation import get_valid_events
from tillroll.sources.lake import Events
from tillroll.sources.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE, STORED_AT


def build_state_periods(events: Events, since: date | None = None) -> DataFrame:
    """Build contiguous periods per purchase, each with a constant state, subsidiary and item value in ``cents``.

    Adjacent periods can have the same values, e.g. when a purchase switches to another item with the same price.
    Events before ``since`` are collapsed into the state on that day.
    """
    day = (
        greatest(truncate_to_date(STORED_AT), lit(since))
        if since
        else truncate_to_date(STORED_AT)
    )
    periods = _build_purchase_periods(events, day)
    prices = _build_price_periods(events.items, day)
    return _split_at_price_changes(periods, prices, find_hot_items(events.purchases))


def in_force_on(day: date | Column) -> Column:
    """True for the period in effect at the end of ``day``."""
    return (col("starts") <= day) & (col("ends").isNull() | (col("ends") > day))


def compute_gmv_deltas(events: Events, by: str) -> DataFrame:
    """Return signed ``cents`` and ``purchases`` deltas per ``by`` column, on the ``day`` they entered or left GMV.

    ``by`` is 'subsidiary', 'order_date' or 'order_month'. The cumulative sum of the deltas through a day is GMV as of
    the end of that day. Purchases are counted per item before prices are joined, so a price change on an item with
    millions of purchases produces two rows instead of millions.
    """
    hot = find_hot_items(events.purchases)
    gmv_periods = _build_purchase_periods(events, truncate_to_date(STORED_AT)).filter(
        counts_as_gmv()
    )
    net_changes = aggregate_and_partition(
        _periods_to_deltas(
            gmv_periods.withColumn("order_month", truncate_to_month("order_date")),
            ["prod_item_id", by],
            purchases=lit(1),
        ),
        "prod_item_id",
        lambda df: df.groupBy("prod_item_id", by, "day").agg(
            F.sum("purchases").alias("purchases")
        ),
        hot,
    )
    day_window = Window.partitionBy("prod_item_id", by).orderBy("day")
    running_counts = net_changes.select(
        "prod_item_id",
        by,
        col("day").alias("starts"),
        lead("day").over(day_window).alias("ends"),
        F.sum("purchases").over(day_window).alias("held"),
    )
    purchase_count = col("held")
    priced_periods = _split_at_price_changes(
        running_counts.filter(purchase_count > 0),
        _build_price_periods(events.items, truncate_to_date(STORED_AT)),
        hot,
    )
    return _periods_to_deltas(
        priced_periods,
        [by],
        purchases=purchase_count,
        cents=purchase_count * col("cents"),
    )


def _periods_to_deltas(
    periods: DataFrame, dimensions: list[str], **measures: Column
) -> DataFrame:
    """Emit each period's measures as positive deltas on its start day and negative deltas on its end day."""
    start_delta = record(day="starts", **measures)
    end_delta = record(
        day="ends", **{name: -measure for name, measure in measures.items()}
    )
    return periods.select(*dimensions, inline(array(start_delta, end_delta))).filter(
        col("day").isNotNull()
    )


def _build_purchase_periods(events: Events, day: Column) -> DataFrame:
    """Merge purchase and extra-info events into periods per ``purchase_id``, forward-filling each source."""
    purchases = get_valid_events(events.purchases, PURCHASE).select(
        "purchase_id",
        day.alias("starts"),
        struct(*PURCHASE.precedence("purchase_status")).alias("purchase"),
    )
    extras = get_valid_events(events.extras, EXTRA_INFO).select(
        "purchase_id",
        day.alias("starts"),
        struct(*EXTRA_INFO.precedence("subsidiary")).alias("extra"),
    )
    struct_columns = ("purchase", "extra")
    daily_states = aggregate_and_partition(
        union_by_name([purchases, extras]),
        "purchase_id",
        lambda df: df.groupBy("purchase_id", "starts").agg(
            *[F.max(name).alias(name) for name in struct_columns]
        ),
    )

    day_window = Window.partitionBy("purchase_id").orderBy("starts")
    forward_filled = daily_states.withColumns(
        {name: last(name, ignorenulls=True).over(day_window) for name in struct_columns}
    )
    purchase_fields = [
        f"purchase.{name}"
        for name in ("prod_item_id", "order_date", "release_date", "purchase_status")
    ]
    return (
        forward_filled.filter(col("purchase").isNotNull())
        .select(
            "purchase_id",
            "starts",
            struct(*purchase_fields, "extra.subsidiary").alias("state"),
        )
        .withColumn("changed", differs("state", lag("state").over(day_window)))
        .filter("changed")
        .select(
            "purchase_id",
            "starts",
            lead("starts").over(day_window).alias("ends"),
            "state.*",
        )
    )


def _build_price_periods(item_events: DataFrame, day: Column) -> DataFrame:
    """Build the ``price`` periods of each item. They cover all dates: the first has a null start and value."""
    daily_prices = aggregate_and_partition(
        get_valid_events(item_events, PRODUCT_ITEM).withColumn("day", day),
        "prod_item_id",
        lambda df: latest_by_key(
            df, ["prod_item_id", "day"], PRODUCT_ITEM.precedence("purchase_value")
        ),
    )
    day_window = Window.partitionBy("prod_item_id").orderBy("day")
    priced_period = record(starts="day", ends="next_day", cents="cents")
    unpriced_period = record(starts=lit(None), ends="day", cents=lit(None))
    prices = when(
        col("previous_day").isNull(), array(unpriced_period, priced_period)
    ).otherwise(array(priced_period))
    return (
        daily_prices.select(
            "prod_item_id", "day", to_cents("purchase_value").alias("cents")
        )
        .withColumn("changed", differs("cents", lag("cents").over(day_window)))
        .filter("changed")
        .withColumns(
            {
                "previous_day": lag("day").over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
        .select("prod_item_id", explode(prices).alias("price"))
    )


def _split_at_price_changes(
    periods: DataFrame, prices: DataFrame, hot: HotKeys
) -> DataFrame:
    """Intersect each period with its item's price periods. An item has at most one price per day."""
    overlap_columns = {
        "starts": greatest("starts", "price.starts"),
        "ends": least("ends", "price.ends"),
        "cents": col("price.cents"),
    }
    return (
        salted_join(
            periods,
            prices,
            ["prod_item_id"],
            "left",
            hot=hot,
            spread_by=periods.columns,
        )
        .withColumns(overlap_columns)
        .filter(col("ends").isNull() | (col("starts") < col("ends")))
        .drop("price")
    )
