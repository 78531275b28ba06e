"""Ingestion metrics per source: volume, rejected rows and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    row_number,
    when,
)

from tillroll.functions.columns import is_true, record
from tillroll.functions.dates import truncate_to_date, explode_date_range
from tillroll.plans.states import get_current_state, find_hot_items, join_items
from tillroll.plans.validation import is_valid, get_valid_events
from tillroll.sources.lake import Events, Sources, union_sources
from tillroll.sources.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE, STORED_AT

BASELINE_DAYS = 7


def flag_rejected_events(sources: Sources) -> DataFrame:
    """Return the timestamp and a ``rejected`` flag for every event of every source, batch or streaming."""
    return union_sources(
        sources,
        lambda events, table: events.select(
            STORED_AT, (~is_valid(table)).alias("rejected")
        ),
    )


def compute_daily_volumes(sources: Sources) -> DataFrame:
    """Count rows received and rejected per day, zero-filling gaps between each source's first and last day."""
    next_active_day = lead("day").over(
        Window.partitionBy("source_table").orderBy("day")
    )
    is_active = col("event_day") == col("day")
    return (
        flag_rejected_events(sources)
        .groupBy("source_table", truncate_to_date(STORED_AT).alias("day"))
        .agg(count("*").alias("received"), count_if("rejected").alias("rejected"))
        .withColumn("silent_until", coalesce(date_sub(next_active_day, 1), "day"))
        .withColumn("event_day", explode_date_range("day", "silent_until"))
        .select(
            "source_table",
            "event_day",
            when(is_active, col("received")).otherwise(0).alias("rows_received"),
            when(is_active, col("rejected")).otherwise(0).alias("rows_rejected"),
        )
    )


def compute_volume_alerts(
    sources: Sources, drop_ratio: float, spike_ratio: float, min_rejects: int
) -> DataFrame:
    """Compare daily volumes with the trailing 7-day mean, flagging volume drops and reject spikes."""
    source_window = Window.partitionBy("source_table").orderBy("event_day")
    baseline_window = source_window.rowsBetween(-BASELINE_DAYS, -1)
    has_baseline = row_number().over(source_window) > BASELINE_DAYS
    received = col("rows_received")
    rejected = col("rows_rejected")
    is_spike = (rejected >= min_rejects) & (
        rejected > spike_ratio * col("usual_rejected")
    )
    return (
        compute_daily_volumes(sources)
        .withColumn(
            "usual_received", when(has_baseline, avg(received).over(baseline_window))
        )
        .withColumn(
            "usual_rejected", when(has_baseline, avg(rejected).over(baseline_window))
        )
        .withColumn(
            "volume_drop", is_true(received < drop_ratio * col("usual_received"))
        )
        .withColumn("reject_spike", is_true(is_spike))
    )


def compute_arrival_lag(events: Events) -> DataFrame:
    """Compute the lag distribution, in days, from a purchase to its item and subsidiary; null means never arrived."""
    first_day = truncate_to_date(F.min(STORED_AT))
    purchases = get_current_state(
        events.purchases, PURCHASE, "prod_item_id", purchase=first_day
    )
    items = (
        get_valid_events(events.items, PRODUCT_ITEM)
        .groupBy("prod_item_id")
        .agg(first_day.alias("item"))
    )
    assignments = get_valid_events(events.extras, EXTRA_INFO).filter(
        col("subsidiary").isNotNull()
    )
    subsidiaries = assignments.groupBy("purchase_id").agg(first_day.alias("subsidiary"))
    arrivals = join_items(
        purchases.join(subsidiaries, "purchase_id", "left"),
        items,
        find_hot_items(events.purchases),
    )

    lags = [
        record(
            component=lit(component),
            lag_days=datediff(component, "purchase").cast("bigint"),
        )
        for component in ("item", "subsidiary")
    ]
    component_window = Window.partitionBy("component")
    cumulative_window = component_window.orderBy(asc_nulls_last("lag_days"))
    cumulative_share = F.sum("purchase_count").over(cumulative_window) / F.sum(
        "purchase_count"
    ).over(component_window)
    return (
        arrivals.select(inline(array(*lags)))
        .groupBy("component", "lag_days")
        .agg(count("*").alias("purchase_count"))
        .withColumn(
            "arrived_share", when(col("lag_days").isNotNull(), cumulative_share)
        )
    )
