"""Named queries that compute approximate metrics over a lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sketches import distinct_counts, distributions
from tillroll.sources.catalog import publish_table
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import GMV_SOURCES, HISTORY, PURCHASE
from tillroll.workspace import Workspace


def approx_distinct_buyers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate distinct paying buyers per producer and across all producers from stored monthly sketches.

    Monthly distinct counts cannot be summed into a yearly count, but their sketches can be merged.
    """
    workspace = Workspace(spark, "buyer-sketches")
    summaries = publish_table(
        distinct_counts.buyer_summaries(Lake(spark, lake_dir).read(PURCHASE)),
        workspace.table_name("buyer_summaries"),
        workspace.path("buyer_summaries"),
        "HyperLogLog sketch of the paying buyers of each producer and month",
    )
    return distinct_counts.estimate_distinct_buyers(summaries)


def approx_dedup_volume(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate how many ids a full deduplication would keep, and how many events it would drop, as of each day.

    Shows how much of the daily job's input is superseded, and therefore when compaction is worthwhile.
    """
    return distinct_counts.estimate_dedup_volume(
        Lake(spark, lake_dir).sources(GMV_SOURCES)
    )


def approx_value_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate purchase value percentiles per snapshot and subsidiary.

    A distribution shift between snapshots reveals pricing or conversion errors that totals can hide.
    """
    return distributions.estimate_value_quantiles(Lake(spark, lake_dir).read(HISTORY))


def approx_heavy_producers(
    spark: SparkSession, lake_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find the producers that dominate each month's event traffic.

    They are the likely source of traffic spikes and the hot keys that cause data skew.
    """
    return distributions.find_heavy_hitter_producers(
        Lake(spark, lake_dir).read(PURCHASE), min_share
    )
