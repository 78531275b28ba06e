"""Forecast daily GMV and estimate the settled GMV of recent days.

Both models are fitted on daily aggregates, so window sizes are bounded by the date range, not the purchase count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tillroll.functions.columns import or_zero, record
from tillroll.functions.dates import explode_date_range
from tillroll.functions.money import to_amount, total
from tillroll.operators.stacking import union_by_name
from tillroll.plans.timeline import compute_gmv_deltas
from tillroll.reports.gmv import compute_daily_totals
from tillroll.sources.lake import Events
from tillroll.sources.schemas import SUBSIDIARIES

# Training values are capped at this quantile so that peaks, such as launches, do not inflate the trend.
PEAK_QUANTILE = 0.95


def forecast_daily_gmv(
    history: DataFrame,
    first_day: date,
    last_day: date,
    band_deviations: float,
    training_weeks: int = 26,
) -> DataFrame:
    """Return actual and forecast daily GMV per subsidiary for a period, training on the preceding ``training_weeks``.

    The model is a linear trend plus an offset per weekday, fitted to the square root of GMV to stabilise the
    variance. The prediction band spans ``band_deviations`` residual standard deviations on either side.
    """
    training_start = first_day - timedelta(weeks=training_weeks)
    date_spine = (
        history.sparkSession.range(1, numPartitions=1)
        .select(
            explode_date_range(lit(training_start), lit(last_day)).alias("order_date")
        )
        .withColumn("subsidiary", explode(lit(list(SUBSIDIARIES))))
    )
    totals = compute_daily_totals(history).filter(
        col("subsidiary").isin(*SUBSIDIARIES)
        & col("order_date").between(training_start, last_day)
    )
    series = (
        union_by_name([date_spine, totals])
        .groupBy("order_date", "subsidiary")
        .agg(total("cents").alias("actual_gmv"))
    )

    subsidiary_window = Window.partitionBy("subsidiary")
    weekday_window = Window.partitionBy("subsidiary", dayofweek("order_date"))
    day_index = datediff("order_date", lit(first_day))
    sqrt_gmv = when(day_index < 0, sqrt("actual_gmv"))
    adjusted = col("capped") - col("offset")
    trend = (
        regr_intercept(adjusted, day_index).over(subsidiary_window)
        + regr_slope(adjusted, day_index).over(subsidiary_window) * day_index
    )
    fitted = (
        series.withColumn(
            "capped",
            when(
                day_index < 0,
                least(
                    sqrt_gmv,
                    percentile(sqrt_gmv, PEAK_QUANTILE).over(subsidiary_window),
                ),
            ),
        )
        .withColumn(
            "offset",
            avg("capped").over(weekday_window) - avg("capped").over(subsidiary_window),
        )
        .withColumn("fit", trend + col("offset"))
        .withColumn(
            "margin",
            band_deviations
            * stddev_pop(col("capped") - col("fit")).over(subsidiary_window),
        )
    )

    def to_gmv(sqrt_value: Column) -> Column:
        return F.round(F.pow(greatest(sqrt_value, lit(0.0)), 2), 2)

    fit, margin = col("fit"), col("margin")
    return (
        fitted.filter(day_index >= 0)
        .select(
            "order_date",
            "subsidiary",
            "actual_gmv",
            to_gmv(fit).alias("expected_gmv"),
            to_gmv(fit - margin).alias("lower_gmv"),
            to_gmv(fit + margin).alias("upper_gmv"),
        )
        .withColumn(
            "diverges", ~col("actual_gmv").between(col("lower_gmv"), col("upper_gmv"))
        )
    )


def settled_estimate(events: Events, last_day: date, settles_after: int) -> DataFrame:
    """Estimate the settled GMV of each order date under ``settles_after`` days old, using the chain-ladder method.

    Settled dates give a cumulative development factor for each age. An unsettled date's GMV as of
    the end of ``last_day`` is multiplied by the factor for its age.
    """
    current_age = datediff(lit(last_day), "order_date")
    age_at_delta = greatest(datediff("day", "order_date"), lit(0))
    settled_delta = record(age_days=age_at_delta, settled="cents", young=lit(0))
    unsettled_delta = record(age_days=current_age, settled=lit(0), young="cents")
    deltas = (
        compute_gmv_deltas(events.known_on(last_day), by="order_date")
        .select(
            when(current_age >= settles_after, settled_delta)
            .otherwise(unsettled_delta)
            .alias("movement")
        )
        .select("movement.*")
        .filter(col("age_days").between(0, settles_after))
    )
    age_spine = events.purchases.sparkSession.range(
        settles_after + 1, numPartitions=1
    ).toDF("age_days")
    totals_by_age = (
        union_by_name([age_spine, deltas])
        .groupBy("age_days")
        .agg(
            or_zero(F.sum("settled")).alias("settled"),
            or_zero(F.sum("young")).alias("young"),
        )
    )
    cumulative_window = Window.orderBy("age_days")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        totals_by_age.withColumn(
            "factor",
            try_divide(
                F.sum("settled").over(unbounded_window),
                F.sum("settled").over(cumulative_window),
            ),
        )
        .filter(col("age_days") < settles_after)
        .select(
            date_sub(lit(last_day), col("age_days").cast("int")).alias("order_date"),
            "age_days",
            to_amount("young").alias("known_gmv"),
            "factor",
            (to_amount("young") * col("factor")).alias("settled_estimate"),
        )
    )
