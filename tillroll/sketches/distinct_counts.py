"""Approximate distinct counts from HyperLogLog sketches, which are nearly exact at low cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from tillroll.functions.dates import (
    truncate_to_date,
    explode_periods,
    truncate_to_month,
)
from tillroll.plans.states import get_current_state
from tillroll.plans.validation import get_valid_events
from tillroll.sources.lake import Sources, union_sources
from tillroll.sources.schemas import PURCHASE, STORED_AT, Table

# 2^16 registers: at most 64 KiB per sketch, with a standard error of 0.4%.
LOG_REGISTERS = 16


def buyer_summaries(purchase_events: DataFrame) -> DataFrame:
    """Return the paid purchase count and an HLL sketch of ``buyers`` per producer and release month."""
    return (
        get_current_state(purchase_events, PURCHASE, "producer_id")
        .dropna(subset=["release_date", "buyer_id", "producer_id"])
        .groupBy(
            "producer_id", truncate_to_month("release_date").alias("release_month")
        )
        .agg(
            count("*").alias("purchase_count"),
            hll_sketch_agg("buyer_id", LOG_REGISTERS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate buyers by month, year and overall from ``buyer_summaries``. A null producer means all producers."""
    period_columns = ["grain", "period_start"]
    return (
        summaries.select(
            "*", explode_periods("release_month", ["month", "year", "all"])
        )
        .groupingSets(
            [[*period_columns, "producer_id"], period_columns],
            *period_columns,
            "producer_id",
        )
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def estimate_dedup_volume(sources: Sources) -> DataFrame:
    """Estimate how many ids a full deduplication would keep, and how many events it would drop, as of each day."""

    def select_valid_ids(events: DataFrame, table: Table) -> DataFrame:
        return get_valid_events(events, table).select(
            truncate_to_date(STORED_AT).alias("event_day"), col(table.key).alias("id")
        )

    cumulative_window = Window.partitionBy("source_table").orderBy("event_day")
    cumulative_events = F.sum("events").over(cumulative_window)
    cumulative_ids = hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window))
    return (
        union_sources(sources, select_valid_ids)
        .groupBy("source_table", "event_day")
        .agg(
            count("*").alias("events"), hll_sketch_agg("id", LOG_REGISTERS).alias("ids")
        )
        .select(
            "source_table",
            "event_day",
            cumulative_events.alias("valid_events_to_date"),
            cumulative_ids.alias("ids_estimate"),
        )
        .withColumn("ids_estimate", least("ids_estimate", "valid_events_to_date"))
        .withColumn(
            "deduplicated_estimate", col("valid_events_to_date") - col("ids_estimate")
        )
    )
