"""Current, point-in-time and per-period GMV reports from the snapshot history.

Unless noted otherwise, subsidiary names are not normalized, so misspelled values form separate groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.columns import or_zero, record
from tillroll.functions.dates import (
    explode_date_range,
    explode_periods,
    truncate_to_month,
)
from tillroll.functions.money import to_amount, sum_amount_or_null, unrounded_cents
from tillroll.functions.text import normalize_to_allowed_value
from tillroll.plans.history import (
    known_on,
    latest_snapshot_date,
    newest_rows,
    deduplicate_and_partition_history,
)
from tillroll.sources.schemas import HISTORY, SUBSIDIARIES

YEAR_OVER_YEAR_OFFSET_DAYS = 364
ROLLUP_COMMENT = "Current GMV per period. Pick a grain and a period_start; a null subsidiary is the total of all"


def current(history: DataFrame) -> DataFrame:
    """Compute daily GMV from the latest row of each purchase.

    This also works on a history that stores only changes. The trade-off is that a refunded purchase, which is
    absent from later snapshots, is still counted from its last row; ``compute_current_net`` excludes it.
    """
    return _build_daily_report(newest_rows(history, "subsidiary"))


def compute_current_net(
    history: DataFrame, reference_date: date | None = None
) -> DataFrame:
    """Compute daily GMV from the latest snapshot, as of ``reference_date`` if given. Requires a full snapshot."""
    if reference_date:
        history = known_on(history, reference_date)
    latest_snapshot = history.filter(
        col("snapshot_date") == latest_snapshot_date(history)
    )
    return _build_daily_report(newest_rows(latest_snapshot, "subsidiary"))


def compute_as_of(
    history: DataFrame, reference_date: date, first_day: date, last_day: date
) -> DataFrame:
    """Compute a period's daily GMV as of ``reference_date``, reading only the period's partitions.

    A purchase whose order date was later moved out of the period is still counted from its last row in the period.
    """
    period_rows = known_on(history, reference_date).filter(
        col("transaction_date").between(first_day, last_day)
    )
    return _build_daily_report(newest_rows(period_rows, "subsidiary")).drop(
        "last_processed_at"
    )


def compute_as_of_strict(
    history: DataFrame, reference_date: date, first_day: date, last_day: date
) -> DataFrame:
    """Like ``compute_as_of``, but never count a purchase in two periods. Requires scanning all order dates."""
    latest_rows = newest_rows(known_on(history, reference_date))
    period_rows = latest_rows.filter(
        col("transaction_date").between(first_day, last_day)
    )
    return _build_daily_report(period_rows).drop("last_processed_at")


def compute_daily_totals(history: DataFrame) -> DataFrame:
    """Aggregate current GMV by order date and subsidiary into additive measures: ``cents``, ``purchases``, ``valued``.

    ``cents`` is rounded to an integer; sum ``unrounded`` for multi-day totals.
    """
    value_cents = unrounded_cents("purchase_value")
    return (
        newest_rows(history, "subsidiary")
        .groupBy("order_date", "subsidiary")
        .agg(
            F.sum(value_cents).alias("unrounded"),
            count("*").alias("purchases"),
            count(value_cents).alias("valued"),
        )
        .withColumn("cents", F.round("unrounded").cast("bigint"))
    )


def compute_by_normalized_subsidiary(history: DataFrame) -> DataFrame:
    """Compute current daily GMV by normalized subsidiary. Names without a clear match become null."""
    was_normalized = col("spelling") != col("subsidiary")
    return (
        compute_daily_totals(history)
        .withColumnRenamed("subsidiary", "spelling")
        .withColumn("subsidiary", normalize_to_allowed_value("spelling", SUBSIDIARIES))
        .groupBy("order_date", "subsidiary")
        .agg(
            sum_amount_or_null("unrounded").alias("gmv"),
            F.sum("purchases").alias("purchase_count"),
            or_zero(F.sum(when(was_normalized, col("purchases")))).alias(
                "respelt_count"
            ),
        )
    )


def build_period_rollup(history: DataFrame) -> DataFrame:
    """Roll up current GMV by day, month, year and overall. A null subsidiary marks the total across subsidiaries."""
    period_columns = ["grain", "period_start"]
    return (
        compute_daily_totals(history)
        .select("*", explode_periods("order_date", ["day", "month", "year", "all"]))
        .groupingSets(
            [[*period_columns, "subsidiary"], period_columns],
            *period_columns,
            "subsidiary",
        )
        .agg(
            sum_amount_or_null("unrounded").alias("gmv"),
            F.sum("purchases").alias("purchase_count"),
            try_divide(to_amount(F.sum("unrounded")), F.sum("valued")).alias(
                "average_value"
            ),
        )
    )


def compute_running_totals(history: DataFrame) -> DataFrame:
    """Compute current daily GMV with month-to-date, trailing 7-day and prior-year (same weekday) totals."""
    total_cents = F.sum(or_zero("unrounded"))
    daily_window = Window.partitionBy("subsidiary").orderBy(unix_date("order_date"))
    month_to_date_window = Window.partitionBy(
        "subsidiary", truncate_to_month("order_date")
    ).orderBy("order_date")
    prior_year_window = daily_window.rangeBetween(
        -YEAR_OVER_YEAR_OFFSET_DAYS, -YEAR_OVER_YEAR_OFFSET_DAYS
    )
    return compute_daily_totals(history).select(
        "order_date",
        "subsidiary",
        to_amount(or_zero("cents")).alias("gmv"),
        to_amount(F.round(total_cents.over(month_to_date_window))).alias(
            "month_to_date"
        ),
        to_amount(F.round(total_cents.over(daily_window.rangeBetween(-6, 0)))).alias(
            "trailing_7_days"
        ),
        to_amount(F.round(total_cents.over(prior_year_window))).alias("year_ago_gmv"),
    )


def compute_restatement(history: DataFrame, close_date: date) -> DataFrame:
    """Compare daily GMV as reported on ``close_date`` with current GMV, for order dates up to the close."""
    row = struct(*HISTORY.precedence("subsidiary"))
    versions = history.groupBy("purchase_id").agg(
        F.max(when(col("snapshot_date") <= close_date, row)).alias("closed"),
        F.max(row).alias("current"),
    )
    unpivoted = versions.select(
        inline(
            array(*[record(view=lit(view), row=view) for view in ("closed", "current")])
        )
    )

    def build_aggregates(view: str) -> list[Column]:
        in_view = col("view") == view
        cents = or_zero(
            F.round(F.sum(when(in_view, unrounded_cents("purchase_value"))))
        )
        return [cents.alias(f"{view}_cents"), count_if(in_view).alias(f"{view}_count")]

    difference = col("current_cents") - col("closed_cents")
    return (
        unpivoted.select("view", "row.*")
        .filter(col("order_date") <= close_date)
        .groupBy("order_date", "subsidiary")
        .agg(*build_aggregates("closed"), *build_aggregates("current"))
        .select(
            "order_date",
            "subsidiary",
            to_amount("closed_cents").alias("closed_gmv"),
            to_amount("current_cents").alias("current_gmv"),
            to_amount(difference).alias("difference"),
            "closed_count",
            "current_count",
            ((difference != 0) | (col("closed_count") != col("current_count"))).alias(
                "restated"
            ),
        )
    )


def build_vintage_matrix(
    history: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute each order month's GMV as of every date in a range.

    A row is valid until the purchase's next row. Rows are pre-aggregated by validity interval, so only the
    totals are exploded by date.
    """
    next_snapshot_date = lead("snapshot_date").over(
        Window.partitionBy("purchase_id").orderBy("snapshot_date")
    )
    interval_totals = (
        deduplicate_and_partition_history(known_on(history, last_date))
        .withColumn("since", greatest("snapshot_date", lit(first_date)))
        .withColumn("until", least(date_sub(next_snapshot_date, 1), lit(last_date)))
        .filter(col("since") <= col("until"))
        .groupBy(
            "since",
            "until",
            truncate_to_month("order_date").alias("order_month"),
            "subsidiary",
        )
        .agg(
            F.sum(unrounded_cents("purchase_value")).alias("cents"),
            count("*").alias("purchases"),
        )
    )
    return (
        interval_totals.withColumn(
            "reference_date", explode_date_range("since", "until")
        )
        .groupBy("reference_date", "order_month", "subsidiary")
        .agg(
            sum_amount_or_null("cents").alias("gmv"),
            F.sum("purchases").alias("purchase_count"),
        )
    )


def _build_daily_report(deduplicated_purchases: DataFrame) -> DataFrame:
    return (
        deduplicated_purchases.groupBy(
            col("order_date").alias("transaction_date"), "subsidiary"
        )
        .agg(
            sum_amount_or_null(unrounded_cents("purchase_value")).alias("gmv"),
            count("*").alias("purchase_count"),
            F.max("snapshot_date").alias("last_processed_at"),
        )
        .orderBy("transaction_date", "subsidiary")
    )
