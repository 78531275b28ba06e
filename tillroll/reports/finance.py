"""Event-based GMV reports: daily balances, net of costs, buyer cohorts, and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    first,
    inline,
    lead,
    lit,
    months_between,
)

from tillroll.functions.columns import or_zero, record
from tillroll.functions.dates import (
    truncate_to_date,
    explode_date_range,
    truncate_to_month,
)
from tillroll.functions.money import to_amount, to_cents, total
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import (
    assemble_purchases,
    get_current_state,
    exclusion_reason,
    get_gmv_purchases,
    is_paid,
)
from tillroll.plans.timeline import compute_gmv_deltas
from tillroll.sources.lake import Events
from tillroll.sources.schemas import COSTS, STORED_AT
from tillroll.workspace import materialize


def compute_gmv_as_of_each_day(events: Events) -> DataFrame:
    """Compute cumulative GMV per subsidiary as of the end of each day on which an event was stored."""
    event_dates = union_by_name(
        df.select(truncate_to_date(STORED_AT).alias("known_date"))
        for df in events.sources.values()
    )
    known_dates = materialize(event_dates.distinct(), "known-dates")
    subsidiary_window = Window.partitionBy("subsidiary").orderBy("day")
    balances = (
        compute_gmv_deltas(events, by="subsidiary")
        .groupBy("subsidiary", "day")
        .agg(
            or_zero(F.sum("cents")).alias("cents"),
            F.sum("purchases").alias("purchases"),
        )
        .select(
            "subsidiary",
            "day",
            date_sub(lead("day").over(subsidiary_window), 1).alias("until"),
            to_amount(F.sum("cents").over(subsidiary_window)).alias("gmv"),
            F.sum("purchases").over(subsidiary_window).alias("purchase_count"),
        )
    )
    return (
        balances.filter(col("purchase_count") > 0)
        .withColumn(
            "until", coalesce("until", known_dates.agg(F.max("known_date")).scalar())
        )
        .select(
            explode_date_range("day", "until").alias("known_date"),
            "subsidiary",
            "gmv",
            "purchase_count",
        )
        .join(known_dates, "known_date", "left_semi")
    )


def compute_prior_period_adjustments(events: Events) -> DataFrame:
    """Compute the non-zero changes that each month's events made to the GMV of earlier order months.

    If closed periods are not reopened, these amounts are booked as adjustments in ``booked_month``.
    """
    return (
        compute_gmv_deltas(events, by="order_month")
        .withColumn("booked_month", truncate_to_month("day"))
        .filter(col("booked_month") > col("order_month"))
        .groupBy("booked_month", "order_month")
        .agg(
            total("cents").alias("gmv_change"), F.sum("purchases").alias("count_change")
        )
        .filter((col("gmv_change") != 0) | (col("count_change") != 0))
    )


def compute_gmv_after_costs(events: Events, cost_events: DataFrame) -> DataFrame:
    """Compute monthly GMV per subsidiary, net of each purchase's latest VAT and installment costs."""
    costs = get_current_state(
        cost_events, COSTS, "order_transaction_cost_installment_value"
    ).select(
        "purchase_id",
        or_zero(to_cents("order_transaction_cost_vat_value")).alias("vat"),
        or_zero(to_cents("order_transaction_cost_installment_value")).alias(
            "installment"
        ),
    )
    return (
        get_gmv_purchases(events, details=costs)
        .groupBy(truncate_to_month("order_date").alias("order_month"), "subsidiary")
        .agg(
            total("cents").alias("gmv"),
            total("vat").alias("vat"),
            total("installment").alias("installment_cost"),
            total(or_zero("cents") - or_zero("vat") - or_zero("installment")).alias(
                "net_value"
            ),
            count("*").alias("purchase_count"),
            count_if(col("vat").isNull()).alias("without_cost_count"),
        )
    )


def reconcile_revenue(events: Events) -> DataFrame:
    """Reconcile monthly paid value (by release date) with GMV (by order date).

    gmv = paid_value - not_approved - no_subsidiary - ordered_elsewhere + released_elsewhere, to the cent.
    """
    release_month = truncate_to_month("release_date")
    order_month = truncate_to_month("order_date")
    both_months = array(
        record(month_start=release_month, by_release=lit(True)),
        record(month_start=order_month, by_release=lit(False)),
    )
    paid_purchases = assemble_purchases(events).filter(is_paid())
    entries = paid_purchases.select(
        "cents",
        exclusion_reason().alias("reason"),
        (release_month != order_month).alias("crosses"),
        inline(both_months),
    )
    by_release = col("by_release")
    reason = col("reason")
    months_differ = col("crosses")
    return entries.groupBy("month_start").agg(
        total("cents", by_release).alias("paid_value"),
        total("cents", by_release & (reason == "not_approved")).alias("not_approved"),
        total("cents", by_release & (reason == "no_subsidiary")).alias("no_subsidiary"),
        total("cents", by_release & reason.isNull() & months_differ).alias(
            "ordered_elsewhere"
        ),
        total("cents", ~by_release & reason.isNull() & months_differ).alias(
            "released_elsewhere"
        ),
        total("cents", ~by_release & reason.isNull()).alias("gmv"),
    )


def compute_buyer_cohorts(events: Events) -> DataFrame:
    """Compute monthly GMV and retention per cohort, defined by the buyer's first purchase month.

    Purchases are pre-aggregated by buyer and month to limit skew from high-volume resellers.
    """
    buyer_months = (
        get_gmv_purchases(events)
        .filter(col("buyer_id").isNotNull())
        .groupBy("buyer_id", truncate_to_month("order_date").alias("month"))
        .agg(count("*").alias("purchases"), F.sum("cents").alias("cents"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    )
    cohort_size = first("buyer_count").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        buyer_months.withColumn(
            "months_since", months_between("month", "cohort_month").cast("bigint")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("buyer_count"),
            F.sum("purchases").alias("purchase_count"),
            total("cents").alias("gmv"),
        )
        .withColumn("retention", col("buyer_count") / cohort_size)
    )
