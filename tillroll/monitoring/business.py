"""Business metrics: purchases included in GMV, and exclusions by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import total
from tillroll.plans.states import assemble_purchases, exclusion_reason, is_approved
from tillroll.sources.lake import Events


def compute_monthly_metrics(events: Events) -> DataFrame:
    """Aggregate GMV, approvals and exclusions by order month, counting each exclusion under its first reason."""
    reason = col("reason")
    in_gmv = reason.isNull()
    return (
        assemble_purchases(events)
        .withColumn("reason", exclusion_reason())
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("purchase_count"),
            count_if(is_approved()).alias("approved_count"),
            count_if(reason == "unpaid").alias("excluded_unpaid"),
            count_if(reason == "not_approved").alias("excluded_status"),
            count_if(reason == "no_subsidiary").alias("excluded_no_subsidiary"),
            count_if(in_gmv).alias("gmv_count"),
            count_if(in_gmv & col("cents").isNull()).alias("gmv_without_value"),
            total("cents", in_gmv).alias("gmv"),
        )
    )
