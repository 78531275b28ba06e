"""Producer and product rankings by paid revenue, and payment outcomes per producer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
)

from tillroll.functions.columns import or_zero
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import to_amount, to_cents
from tillroll.operators.ordered import KeyOrder
from tillroll.operators.skew import salted_join
from tillroll.operators.stacking import union_by_name
from tillroll.plans.revenue import ITEM_JOIN_KEYS, get_paid_sales
from tillroll.plans.states import get_current_state, find_hot_items, is_paid
from tillroll.sources.schemas import CANCELLED, PURCHASE, REFUNDED
from tillroll.workspace import materialize


def top_producers(sales: DataFrame, year: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` producers by revenue released in ``year``."""
    return (
        sales.filter(col("release_date").between(date(year, 1, 1), date(year, 12, 31)))
        .groupBy("producer_id")
        .agg(F.sum("cents").alias("cents"))
        .orderBy(*_revenue_desc_order("producer_id"))
        .limit(top_n)
        .select("producer_id", to_amount("cents").alias("total_revenue"))
    )


def top_products(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue for each producer."""
    rank_window = Window.partitionBy("producer_id").orderBy(
        *_revenue_desc_order("product_id")
    )
    return (
        sales.groupBy("producer_id", "product_id")
        .agg(F.sum("cents").alias("cents"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .orderBy(asc_nulls_last("producer_id"), "position")
        .select("producer_id", "product_id", to_amount("cents").alias("total_revenue"))
    )


def rank_producers_by_month(sales: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top producers with their previous month's rank, even if it was outside the ``top_n``.

    Ranking all producers in a month would sort them in a single task. Instead, only the top producers are ranked,
    and each one's previous rank is the number of producers that sorted at or above it. The broadcast DataFrames
    have at most ``top_n`` rows per calendar month.
    """
    monthly_revenue = materialize(
        sales.filter(col("producer_id").isNotNull())
        .groupBy(
            truncate_to_month("release_date").alias("release_month"), "producer_id"
        )
        .agg(F.sum("cents").alias("cents")),
        "monthly-revenue",
    )
    join_keys = ["release_month", "producer_id"]
    rank_window = Window.partitionBy("release_month").orderBy(
        *_revenue_desc_order("producer_id")
    )
    top_ranked = monthly_revenue.withColumn(
        "revenue_rank", row_number().over(rank_window)
    ).filter(col("revenue_rank") <= top_n)

    sort_key = struct(col("cents").isNull(), -col("cents"), "producer_id").alias(
        "standing"
    )
    previous_month = monthly_revenue.select(
        add_months("release_month", 1).alias("release_month"), "producer_id", sort_key
    )
    thresholds = previous_month.join(
        broadcast(top_ranked), join_keys, "left_semi"
    ).withColumnRenamed("standing", "mark")
    previous_ranks = (
        previous_month.drop("producer_id")
        .join(broadcast(thresholds), "release_month")
        .filter(col("standing") <= col("mark"))
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_rank"))
    )
    return top_ranked.join(previous_ranks, join_keys, "left").select(
        *join_keys,
        to_amount("cents").alias("total_revenue"),
        col("revenue_rank").cast("bigint"),
        "previous_rank",
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Compute how concentrated each year's revenue is among its largest producers.

    Producers with equal revenue form one tier. Running totals over the tiers are computed in slices, highest first.
    """
    tiers = (
        sales.filter(col("producer_id").isNotNull())
        .groupBy(F.year("release_date").alias("release_year"), "producer_id")
        .agg(F.sum("cents").alias("cents"))
        .filter(col("cents") > 0)
        .groupBy("release_year", "cents")
        .agg(count("*").alias("producers"))
        .withColumn("from_top", -col("cents"))
    )
    cents = col("cents")
    tier_size = col("producers")
    year_cents = col("year_cents")
    key_order = KeyOrder(["release_year"], ["from_top"], sliced=True)
    with_running_totals = key_order.before(
        tiers,
        producers_above=(F.sum, tier_size),
        cents_above=(F.sum, cents * tier_size),
    )
    with_year_totals = key_order.overall(
        with_running_totals, year_cents=(F.sum, cents * tier_size)
    )

    def clamp_to_tier_size(producer_count: Column) -> Column:
        return greatest(lit(0), least(tier_size, producer_count))

    cents_for_80_percent = year_cents - _integer_divide(year_cents, lit(5))
    producers_needed = _integer_divide(
        cents_for_80_percent - or_zero("cents_above") + cents - 1, cents
    )
    top_50_count = clamp_to_tier_size(50 - or_zero("producers_above"))
    return with_year_totals.groupBy("release_year").agg(
        F.sum(tier_size).alias("producer_count"),
        to_amount(F.max(year_cents)).alias("total_revenue"),
        F.max(cents / year_cents).alias("top_share"),
        (F.sum(cents * top_50_count) / F.max(year_cents)).alias("top_50_share"),
        F.sum(clamp_to_tier_size(producers_needed)).alias("producers_for_80_percent"),
        F.sum(tier_size * F.pow(cents / year_cents, 2)).alias("concentration_index"),
    )


def compute_resend_inflation(
    purchase_events: DataFrame, item_events: DataFrame
) -> DataFrame:
    """Compute how much each producer's revenue is overstated by joining raw events instead of current states.

    To avoid join fan-out, both sides are pre-aggregated per item and the aggregates are multiplied. The
    resulting amounts can overflow 64 bits, so they are computed as decimals.
    """
    paid_event_counts = (
        purchase_events.filter(is_paid())
        .groupBy(*ITEM_JOIN_KEYS, "producer_id")
        .agg(count("*").alias("sends"))
    )
    item_totals = item_events.groupBy(*ITEM_JOIN_KEYS).agg(
        count("*").alias("item_sends"),
        F.sum(to_cents("purchase_value")).alias("item_cents"),
    )
    joined = salted_join(
        paid_event_counts,
        item_totals,
        ITEM_JOIN_KEYS,
        "inner",
        hot=find_hot_items(purchase_events),
        spread_by=["producer_id"],
    )
    raw_revenue = joined.select(
        "producer_id",
        (col("sends") * col("item_sends")).alias("pairs"),
        (col("sends").cast("decimal(18,0)") * col("item_cents")).alias("raw_cents"),
    )
    raw_cents = F.sum("raw_cents")
    state_cents = F.sum("cents")
    return (
        union_by_name(
            [
                raw_revenue,
                get_paid_sales(purchase_events, item_events).select(
                    "producer_id", "cents"
                ),
            ]
        )
        .groupBy("producer_id")
        .agg(
            F.sum("pairs").alias("raw_pairs"),
            to_amount(raw_cents).alias("raw_revenue"),
            to_amount(state_cents).alias("state_revenue"),
            to_amount(or_zero(raw_cents) - or_zero(state_cents)).alias("inflation"),
        )
        .filter(col("raw_pairs").isNotNull())
    )


def summarize_payment_outcomes(purchase_events: DataFrame) -> DataFrame:
    """Summarize the payment rate, time to payment and reversal rate of paid purchases for each producer."""
    status = col("purchase_status")
    purchase_count = count("*")
    paid_count = count("release_date")
    refunded_count, cancelled_count = (
        count_if(is_paid() & (status == outcome)) for outcome in (REFUNDED, CANCELLED)
    )
    return (
        get_current_state(purchase_events, PURCHASE, "purchase_status")
        .groupBy("producer_id")
        .agg(
            purchase_count.alias("purchase_count"),
            paid_count.alias("paid_count"),
            refunded_count.alias("refunded_count"),
            cancelled_count.alias("cancelled_count"),
            (paid_count / purchase_count).alias("paid_rate"),
            try_divide(refunded_count + cancelled_count, paid_count).alias(
                "reversal_rate"
            ),
            avg(datediff("release_date", "order_date")).alias("mean_days_to_release"),
        )
    )


def _revenue_desc_order(tie_breaker: str) -> list[Column]:
    return [desc_nulls_last("cents"), asc_nulls_last(tie_breaker)]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
