"""Named queries that compute the monitoring metrics for a lake directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.monitoring import business, ingestion, run_log, runs
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import GMV_SOURCES, HISTORY, RUN_LOG


def business_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return GMV, approved purchases and exclusions by reason, per order month.

    A spike in one exclusion reason points to the source that is late or broken.
    """
    return business.compute_monthly_metrics(Lake(spark, lake_dir).events())


def subsidiary_distribution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each snapshot's subsidiary distribution with that of the previous run.

    The distribution changes slowly, so a sudden shift suggests a fault in the subsidiary events.
    """
    return runs.compute_subsidiary_shares(Lake(spark, lake_dir).read(HISTORY))


def run_variation(
    spark: SparkSession, lake_dir: str, *, threshold: float = 0.1
) -> DataFrame:
    """Detect missed days, volume drops and GMV swings between consecutive runs.

    Snapshots are cumulative and differ little from day to day, so a large change suggests a faulty run.
    """
    return runs.compute_run_variation(Lake(spark, lake_dir).read(HISTORY), threshold)


def snapshot_missing_partitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find order dates missing from a snapshot but present in the surrounding runs, or dropped by the latest run.

    This shows which snapshots need reprocessing, and how much GMV they are missing.
    """
    return runs.find_missing_partitions(Lake(spark, lake_dir).read(HISTORY))


def ingest_anomaly_alerts(
    spark: SparkSession,
    lake_dir: str,
    *,
    drop_ratio: float = 0.5,
    spike_ratio: float = 3.0,
    min_rejects: int = 5,
) -> DataFrame:
    """Flag days on which a source's volume dropped or its rejected rows spiked.

    Days without any events are included, so an outage shows as a row instead of as a gap.
    """
    return ingestion.compute_volume_alerts(
        Lake(spark, lake_dir).sources(GMV_SOURCES), drop_ratio, spike_ratio, min_rejects
    )


def source_arrival_lag(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report how many days before or after a purchase its item and subsidiary arrive in the lake.

    This indicates how long to wait before a day's GMV can be considered complete.
    """
    return ingestion.compute_arrival_lag(Lake(spark, lake_dir).events())


def run_log_alerts(
    spark: SparkSession,
    lake_dir: str,
    *,
    time_limit_seconds: float = 7200.0,
    max_volume_drop: float = 0.1,
    max_gmv_swing: float = 0.1,
    max_reject_ratio: float = 3.0,
    min_rejects: int = 5,
) -> DataFrame:
    """Compare every logged run with the previous successful run on the same lake.

    A run is flagged if it failed or exceeded the threshold for duration, volume drop, rejected rows or GMV change.
    """
    thresholds = run_log.AlertLimits(
        time_limit_seconds,
        max_volume_drop,
        max_gmv_swing,
        max_reject_ratio,
        min_rejects,
    )
    return run_log.flag_run_alerts(
        Lake(spark, lake_dir).read(RUN_LOG), thresholds
    ).select(
        *(
            "run_id",
            "lake_id",
            "snapshot_date",
            "started_at",
            "baseline_run_id",
            "volume_change",
            "gmv_change",
        ),
        *run_log.ALERTS,
        *("alert", "error_message"),
    )


def run_delivery_calendar(
    spark: SparkSession,
    lake_dir: str,
    *,
    scheduled_hour: int = 6,
    time_limit_seconds: float = 7200.0,
) -> DataFrame:
    """Report delivery status (on time, late or missing) and the latest snapshot at the deadline, per lake and date.

    A day on which the job never started has no run log entry, but still gets a row here.
    """
    return run_log.build_delivery_calendar(
        Lake(spark, lake_dir).read(RUN_LOG), scheduled_hour, time_limit_seconds
    )


def run_failure_incidents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group failed runs and their retries into incidents, with the main error and the time to recovery.

    Lost dates are snapshot dates that no run ever recovered, and that need a backfill.
    """
    return run_log.find_failure_incidents(Lake(spark, lake_dir).read(RUN_LOG))
