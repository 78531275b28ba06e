"""Run-over-run comparisons of the snapshots written by the daily job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    lag,
    lead,
    size,
    try_divide,
    when,
)

from tillroll.functions.columns import is_true
from tillroll.functions.money import to_amount, sum_amount_or_null, unrounded_cents
from tillroll.plans.history import (
    compute_totals_per_run,
    with_adjacent_runs,
    deduplicate_history,
)


def compute_run_variation(history: DataFrame, threshold: float) -> DataFrame:
    """Return each run's volume and GMV, flagging relative volume drops and GMV changes above ``threshold``."""
    run_totals = compute_totals_per_run(history).fillna(0, ["cents"])
    run_window = Window.orderBy("snapshot_date")
    previous_date = lag("snapshot_date").over(run_window)

    def relative_change(metric: str) -> Column:
        previous = lag(metric).over(run_window)
        return try_divide(col(metric) - previous, previous)

    return run_totals.select(
        "snapshot_date",
        "purchase_count",
        to_amount("cents").alias("gmv"),
        previous_date.alias("previous_date"),
        (datediff("snapshot_date", previous_date) - 1)
        .cast("bigint")
        .alias("missed_days"),
        relative_change("purchase_count").alias("count_change"),
        relative_change("cents").alias("gmv_change"),
        is_true(relative_change("purchase_count") < -threshold).alias("volume_drop"),
        is_true(F.abs(relative_change("cents")) > threshold).alias("gmv_alert"),
    )


def compute_subsidiary_shares(history: DataFrame) -> DataFrame:
    """Return each subsidiary's share of purchases per snapshot, along with its share in the previous run."""
    shares = (
        compute_totals_per_run(history, "subsidiary")
        .withColumn("gmv", to_amount("cents"))
        .withColumn(
            "listed", F.sum("purchase_count").over(Window.partitionBy("snapshot_date"))
        )
        .withColumn("share", col("purchase_count") / col("listed"))
    )
    window = Window.partitionBy("subsidiary").orderBy("snapshot_date")
    in_previous_run = lag("snapshot_date").over(window) == col("previous_run")
    previous_share = when(in_previous_run, lag("share").over(window)).when(
        col("previous_run").isNotNull(), 0.0
    )
    return with_adjacent_runs(shares, history).select(
        "snapshot_date",
        "subsidiary",
        "purchase_count",
        "gmv",
        "share",
        previous_share.alias("previous_share"),
    )


def find_missing_partitions(history: DataFrame) -> DataFrame:
    """Find order-date partitions missing from a snapshot but present in both an earlier and a later one.

    Partitions missing from the latest snapshot but present in the previous one are also reported, with a null
    ``back_on``. Expected totals come from the last snapshot that contained the partition.

    Reversals can temporarily empty a low-volume date, but many missing dates in one snapshot indicate an
    incomplete run.
    """
    gmv = sum_amount_or_null(unrounded_cents("purchase_value"))
    window = Window.partitionBy("transaction_date").orderBy("snapshot_date")
    all_runs = (
        history.select("snapshot_date")
        .distinct()
        .agg(collect_list("snapshot_date"))
        .scalar()
    )
    partitions = (
        deduplicate_history(history)
        .groupBy("snapshot_date", "transaction_date")
        .agg(count("*").alias("expected_purchases"), gmv.alias("expected_gmv"))
        .withColumn("back_on", lead("snapshot_date").over(window))
        .withColumnRenamed("snapshot_date", "last_seen_on")
        .withColumn("all_runs", all_runs)
    )
    later_runs = F.filter("all_runs", lambda run: run > col("last_seen_on"))
    is_newly_missing = col("back_on").isNull() & (size(later_runs) == 1)
    affected_runs = when(is_newly_missing, later_runs).otherwise(
        F.filter(later_runs, lambda run: run < col("back_on"))
    )
    return partitions.select(
        explode(affected_runs).alias("snapshot_date"),
        "transaction_date",
        "last_seen_on",
        "back_on",
        "expected_purchases",
        "expected_gmv",
    )
