"""Alerts, delivery SLA tracking and failure incidents, derived from the daily job's run log across lakes.

Runs logged more than once are deduplicated by latest finish time. Only the exact status SUCCESS counts as a success.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.columns import any_of, is_true, record
from tillroll.functions.dates import (
    truncate_to_date,
    explode_date_range,
    seconds_between,
)
from tillroll.operators.latest import latest_by_key
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.skew import HotKeys
from tillroll.operators.stacking import union_by_name
from tillroll.sources.schemas import SUCCESS
from tillroll.workspace import materialize

RUN_ORDER = ("started_at", "run_id")
ALERTS = ("failed", "over_time_limit", "volume_drop", "reject_growth", "gmv_swing")


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds for run duration and for metric changes since the last successful run."""

    time_limit_seconds: float = 7200.0
    max_volume_drop: float = 0.1
    max_gmv_swing: float = 0.1
    max_reject_ratio: float = 3.0
    min_rejects: int = 5


def flag_run_alerts(run_log: DataFrame, thresholds: AlertLimits) -> DataFrame:
    """Return each run with its baseline, one flag per entry in ``ALERTS`` and an overall ``alert`` flag.

    The baseline is the lake's previous successful run. A flag is false if the metrics it needs are missing.
    """
    runs = _with_last_success(run_log, "rows_written", "rows_discarded", "gmv")
    baseline = col("last_success")
    discarded = col("rows_discarded")
    volume_change = try_divide(
        (_widen_count(col("rows_written")) - baseline["rows_written"]).cast("double"),
        baseline["rows_written"],
    )
    gmv_change = try_divide(col("gmv") - baseline["gmv"], baseline["gmv"])
    reject_limit = _widen_count(baseline["rows_discarded"]) * Decimal(
        str(thresholds.max_reject_ratio)
    )
    conditions = (
        ~_is_successful(),
        col("duration_seconds") > thresholds.time_limit_seconds,
        volume_change < -thresholds.max_volume_drop,
        (discarded >= thresholds.min_rejects) & (discarded > reject_limit),
        F.abs(gmv_change) > thresholds.max_gmv_swing,
    )
    flags = dict(zip(ALERTS, map(is_true, conditions)))
    metrics = {
        "baseline_run_id": baseline["run_id"],
        "volume_change": volume_change,
        "gmv_change": gmv_change,
    }
    return runs.withColumns({**metrics, **flags, "alert": any_of(flags.values())}).drop(
        "last_success"
    )


def build_delivery_calendar(
    run_log: DataFrame, scheduled_hour: int, time_limit_seconds: float
) -> DataFrame:
    """Return the delivery outcome and the latest snapshot available at the deadline, per lake and date.

    Covers every date from a lake's first snapshot to its last. A snapshot is due the next day, at the scheduled hour
    plus the time limit. Runs are aggregated by date first, so the number of dates bounds each window partition.
    """
    sla_offset = lit(
        timedelta(days=1, hours=scheduled_hour, seconds=time_limit_seconds)
    )
    snapshot_date = col("snapshot_date")
    delivered_at = col("delivered_at")
    lake_window = Window.partitionBy("lake_id").orderBy("snapshot_date")
    daily_runs = (
        _deduplicate_runs(run_log)
        .groupBy("lake_id", "snapshot_date")
        .agg(
            F.count("*").alias("run_count"),
            count_if(_is_successful()).alias("success_count"),
            F.min(when(_is_successful(), col("finished_at"))).alias("delivered_at"),
        )
        .withColumn(
            "until",
            coalesce(date_sub(lead(snapshot_date).over(lake_window), 1), snapshot_date),
        )
    )
    metric_columns = ("run_count", "success_count", "delivered_at")
    calendar = daily_runs.withColumn(
        "day", explode_date_range(snapshot_date, "until")
    ).select(
        "lake_id",
        "day",
        when(col("day") == snapshot_date, struct(*metric_columns)).alias("runs"),
    )
    first_deadline_met = date_add(
        truncate_to_date(delivered_at - sla_offset - lit(timedelta(microseconds=1))), 1
    )
    deliveries = daily_runs.filter(delivered_at.isNotNull()).select(
        "lake_id",
        greatest(snapshot_date, first_deadline_met).alias("day"),
        snapshot_date.alias("arrived"),
    )
    outcome = (
        when(col("run_count") == 0, "missed")
        .when(delivered_at.isNull(), "undelivered")
        .when(
            delivered_at <= snapshot_date.cast("timestamp_ntz") + sla_offset, "on_time"
        )
        .otherwise("late")
    )
    return (
        union_by_name([calendar, deliveries])
        .withColumnRenamed("day", "snapshot_date")
        .withColumn("newest_available", F.max("arrived").over(lake_window))
        .filter(col("arrived").isNull())
        .select("*", "runs.*")
        .fillna(0, ["run_count", "success_count"])
        .select(
            "lake_id",
            "snapshot_date",
            *metric_columns,
            outcome.alias("outcome"),
            "newest_available",
        )
    )


def find_failure_incidents(run_log: DataFrame) -> DataFrame:
    """Group each lake's consecutive failed runs into incidents, with the most frequent error, recovery and lost dates.

    An incident's failed runs and its recovery run share the same previous success, which serves as the grouping key.
    """
    incident_keys = ["lake_id", "last_success"]
    columns = (
        *incident_keys,
        *RUN_ORDER,
        "snapshot_date",
        "status",
        "finished_at",
        "error_message",
    )
    runs = materialize(_with_last_success(run_log).select(*columns), "runs")
    failures = runs.filter(~_is_successful())
    successes = runs.filter(_is_successful())

    error_counts = failures.groupBy(*incident_keys, "error_message").agg(
        F.count("*").alias("runs"), F.min(struct(*RUN_ORDER)).alias("first")
    )
    delivered = successes.select(
        "lake_id", "snapshot_date", lit(True).alias("made_up")
    ).distinct()
    affected_dates = (
        failures.select(*incident_keys, "snapshot_date")
        .distinct()
        .join(delivered, ["lake_id", "snapshot_date"], "left")
    )
    recoveries = successes.select(
        *incident_keys, struct("run_id", "finished_at").alias("recovery")
    )

    error_sort_key = when(
        isnotnull("error_message"), record(rarity=-col("runs"), text="error_message")
    )
    first_failure = F.min("first")
    recovery = F.min("recovery")
    return (
        union_by_name([error_counts, affected_dates, recoveries])
        .groupBy(*incident_keys)
        .agg(
            first_failure["run_id"].alias("first_run_id"),
            first_failure["started_at"].alias("opened_at"),
            F.sum("runs").alias("failed_runs"),
            F.count("snapshot_date").alias("affected_dates"),
            (F.count("snapshot_date") - F.count("made_up")).alias("lost_dates"),
            F.min(error_sort_key)["text"].alias("main_error"),
            recovery["run_id"].alias("recovery_run_id"),
            seconds_between(first_failure["started_at"], recovery["finished_at"])
            .cast("double")
            .alias("recovery_seconds"),
        )
        .filter(col("failed_runs") > 0)
        .drop("last_success")
    )


def _is_successful() -> Column:
    return col("status").eqNullSafe(SUCCESS)


def _widen_count(count: Column) -> Column:
    """Cast a 64-bit count to decimal to avoid arithmetic overflow."""
    return count.cast("decimal(20,0)")


def _deduplicate_runs(run_log: DataFrame) -> DataFrame:
    return latest_by_key(
        run_log, ["run_id"], ["finished_at", *run_log.drop("finished_at").columns]
    )


def _with_last_success(run_log: DataFrame, *metric_columns: str) -> DataFrame:
    """Add ``last_success`` to each run: the start time, id and metrics of the lake's previous successful run."""

    def add_last_success(runs: DataFrame, key_order: KeyOrder) -> DataFrame:
        return key_order.before(
            runs,
            last_success=(
                F.max,
                when(_is_successful(), struct(*RUN_ORDER, *metric_columns)),
            ),
        )

    lake_order = KeyOrder(["lake_id"], RUN_ORDER)
    return apply_in_key_order(
        _deduplicate_runs(run_log),
        lake_order,
        add_last_success,
        HotKeys.find(run_log, "lake_id"),
    )
