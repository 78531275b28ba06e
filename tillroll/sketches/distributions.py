"""Approximate purchase value percentiles and heavy-hitter producers by event count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.sources.schemas import STORED_AT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Maximum rank error of a percentile, as a fraction of the group's row count.
RANK_ERROR = 0.0005
# Enough counters to keep the error in a producer's count below 0.1% of the month's events.
TRACKED_PRODUCERS = 3000


def estimate_value_quantiles(history: DataFrame) -> DataFrame:
    """Return the count, min, approximate quantiles and max of purchase values per snapshot and subsidiary."""
    value = col("purchase_value")
    quantiles = percentile_approx(
        value, list(QUANTILES.values()), math.ceil(1 / RANK_ERROR)
    )
    return (
        history.filter(value.isNotNull())
        .groupBy("snapshot_date", "subsidiary")
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(value).alias("max_value"),
        )
    )


def find_heavy_hitter_producers(
    purchase_events: DataFrame, min_share: float
) -> DataFrame:
    """Return the producers whose estimated share of a month's raw events is at least ``min_share``."""
    max_candidates = math.ceil(1 / min_share) + 1
    top_producers = call_function(
        "approx_top_k", col("producer_id"), lit(max_candidates), lit(TRACKED_PRODUCERS)
    )
    return (
        purchase_events.filter(col("producer_id").isNotNull())
        .groupBy(truncate_to_month(STORED_AT).alias("event_month"))
        .agg(count("*").alias("month_events"), top_producers.alias("frequent"))
        .select(
            "event_month",
            "month_events",
            inline("frequent").alias("producer_id", "event_estimate"),
        )
        .filter(col("event_estimate") >= min_share * col("month_events"))
        .select("event_month", "producer_id", "month_events", "event_estimate")
    )
