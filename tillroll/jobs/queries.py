"""Jobs exposed as named queries: each reads a lake directory, writes to a new workspace and returns its result.

Use them to preview a job without modifying production tables. Scheduled runs use the CLI,
which takes the production locations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillroll.functions.dates import start_of_day
from tillroll.functions.money import sum_amount_or_null, unrounded_cents
from tillroll.jobs import compaction, daily, incremental, repair
from tillroll.jobs.monitored import MonitoredJob, RunLog
from tillroll.jobs.quarantine import quarantine_invalid_events
from tillroll.jobs.relational_load import load_tables
from tillroll.plans.history import partition_totals, collect_snapshot_dates
from tillroll.plans.validation import get_valid_events
from tillroll.sources.history_table import HistoryTable, Layout
from tillroll.sources.keyed_tables import NewestEventTable
from tillroll.sources.lake import Lake, union_sources
from tillroll.sources.schemas import (
    EVENT_TABLES,
    EXTRA_INFO,
    GMV_SOURCES,
    HISTORY,
    PURCHASE,
    STORED_AT,
)
from tillroll.workspace import Workspace

RUN_DATE = date(2023, 2, 15)


def new_history_table(
    spark: SparkSession, layout: Layout = Layout.SNAPSHOT
) -> HistoryTable:
    """Return a history table with a unique name and location, not yet registered in the catalog."""
    workspace = Workspace(spark, "history")
    return HistoryTable(
        spark, workspace.table_name(HISTORY.name), workspace.path(HISTORY.name), layout
    )


def daily_snapshot_job(
    spark: SparkSession, lake_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job against an empty history table and return that table's rows.

    The snapshot is dated the day before the run and contains every paid, approved purchase that has a subsidiary.
    Keeping one snapshot per day enables point-in-time reporting.
    """
    history = new_history_table(spark, Layout.SNAPSHOT_AND_DAY)
    daily.run_snapshot(Lake(spark, lake_dir).event_folders(), history, run_date)
    return history.read()


def events_to_gmv_report(
    spark: SparkSession, lake_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full daily pipeline on a copy of the history and return current GMV.

    A scheduler runs these steps each morning: write the snapshot, register partitions, then build the report from the
    catalog table.
    """
    lake = Lake(spark, lake_dir)
    history = new_history_table(spark).create_from(lake.read(HISTORY), shuffle=False)
    return daily.run_flow(lake.event_folders(), history, run_date)


def monitored_snapshot_run(
    spark: SparkSession, lake_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job with data quality checks and return its run log record.

    The record tracks the events read and the rows written, so a bad run is detected before its GMV is consumed.
    """
    job = MonitoredJob(
        Lake(spark, lake_dir).event_folders(),
        new_history_table(spark),
        _new_run_log(spark),
    )
    return job.run(run_date).record.drop("run_id", "alerts")


def snapshot_post_write_checks(
    spark: SparkSession,
    lake_dir: str,
    *,
    run_date: date = RUN_DATE,
    cut_off: bool = True,
    threshold: float = 0.1,
    fail_on_alert: bool = False,
) -> DataFrame:
    """Write a snapshot and compare it with the previous one, per subsidiary and in total (null subsidiary).

    A late or broken source shows up the same morning as a drop in volume or a swing in GMV.
    """
    lake = Lake(spark, lake_dir)
    history = new_history_table(spark)
    run_log = _new_run_log(spark)
    job = MonitoredJob(
        lake.event_folders(),
        history,
        run_log,
        cut_off,
        threshold,
        fail_on_alert,
        lake.read(HISTORY),
    )
    return job.run(run_date).comparison


def change_only_snapshot_append(
    spark: SparkSession, lake_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Append and return only the purchases that are new or changed since their latest history row.

    A change-only history grows with the number of changes rather than with purchases times days.
    """
    lake = Lake(spark, lake_dir)
    snapshot_date = daily.get_snapshot_date(run_date)
    return daily.append_changes(
        lake.events(),
        new_history_table(spark),
        snapshot_date,
        archive=lake.read(HISTORY),
    )


def snapshot_backfill(
    spark: SparkSession,
    lake_dir: str,
    *,
    first_date: date = date(2023, 1, 25),
    last_date: date = date(2023, 2, 14),
) -> DataFrame:
    """Backfill and return the snapshots for dates missing from the history.

    Each is built from the events known by the end of its day, as if the job had run on schedule.
    """
    lake = Lake(spark, lake_dir)
    history = new_history_table(spark)
    repair.backfill(
        lake.events(), history, first_date, last_date, archive=lake.read(HISTORY)
    )
    return history.read()


def snapshot_reprocess_replace(
    spark: SparkSession, lake_dir: str, *, snapshot_date: date = date(2023, 2, 7)
) -> DataFrame:
    """Rebuild one snapshot in a copy of the history and return the copy's control totals.

    This repairs a partial or duplicate run. All other snapshots are left unchanged.
    """
    lake = Lake(spark, lake_dir)
    history = new_history_table(spark).create_from(lake.read(HISTORY), shuffle=False)
    repair.reprocess(lake.events(), history, snapshot_date)
    return partition_totals(history.read(), without=["null_value_count"])


def history_table_registration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Register a table over the older snapshots' files, insert the latest snapshot, and aggregate by day.

    This exposes files written by another job as a table that SQL users can query by transaction date.
    """
    history_df = Lake(spark, lake_dir).read(HISTORY)
    is_latest = col("snapshot_date") == max(
        collect_snapshot_dates(history_df), default=date.max
    )
    history = new_history_table(spark, Layout.DAY).create_from(
        history_df.filter(~is_latest)
    )
    history.insert(history_df.filter(is_latest))
    grouped_by_day = history.read().groupBy("transaction_date")
    return grouped_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("snapshot_date").alias("snapshot_count"),
        F.max("snapshot_date").alias("last_snapshot_date"),
        sum_amount_or_null(unrounded_cents("purchase_value")).alias("value_sum"),
    )


def history_compaction(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copy the history without the duplicates added by reruns, and return the copy's control totals.

    The copy has far fewer files and a unique key, so summing one of its snapshots does not double count.
    """
    compacted_table = new_history_table(spark, Layout.DAY)
    row_count = compaction.compact_history(
        Lake(spark, lake_dir).read(HISTORY), compacted_table
    )
    return partition_totals(
        compacted_table.read(), without=["purchase_count"], row_count=row_count
    )


def history_change_only_copy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write and return a copy of the history with only the rows in which a purchase is new or changed.

    It yields the same current and historical GMV with a fraction of the rows to store and scan.
    """
    compacted_table = new_history_table(spark)
    compaction.compact_history(
        Lake(spark, lake_dir).read(HISTORY), compacted_table, changes_only=True
    )
    return compacted_table.read()


def event_log_compaction(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copy the purchase events without redelivered duplicates, and return the remaining versions.

    Every past state can still be rebuilt from the copy, and a full replay scans less data.
    """
    output_dir = Workspace(spark, "event-log").path(PURCHASE.name)
    compacted_df = compaction.compact_event_log(
        Lake(spark, lake_dir).read(PURCHASE), PURCHASE, output_dir
    )
    return compacted_df.select(
        "purchase_id",
        "version",
        STORED_AT,
        "purchase_status",
        "release_date",
        "last_sent_at",
    )


def source_table_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the events into four constrained tables and count the input rows by load outcome.

    Unlike the lake, these tables satisfy not-null, length and key constraints, so they are safe to join as is.
    """
    workspace = Workspace(spark, "relational")
    return load_tables(
        Lake(spark, lake_dir).sources(EVENT_TABLES),
        workspace.root,
        workspace.table_name,
    )


def event_validation_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Split the sources into valid and rejected events, and return the rejected ones with their reasons.

    The daily job silently skips invalid events; the quarantine gives upstream producers what they need to fix them.
    """
    workspace = Workspace(spark, "validation")
    sources = Lake(spark, lake_dir).sources(GMV_SOURCES)
    return union_sources(
        quarantine_invalid_events(
            spark, sources, workspace.path("clean"), workspace.path("quarantine")
        ),
        lambda rejected_df, table: rejected_df.select(
            col(table.key).alias("entity_id"), STORED_AT, "reasons"
        ),
    )


def subsidiary_state_upsert(
    spark: SparkSession,
    lake_dir: str,
    *,
    gap_from: date = date(2023, 2, 1),
    gap_until: date = date(2023, 2, 8),
) -> DataFrame:
    """Build the subsidiary state table by upserting out-of-order batches, one of them twice.

    The initial load contains the events before the gap. The batch after the gap is upserted next, then the
    late-arriving events within the gap, and finally the batch after the gap is replayed.
    """
    events_df = get_valid_events(Lake(spark, lake_dir).read(EXTRA_INFO), EXTRA_INFO)
    before_gap = col(STORED_AT) < start_of_day(gap_from)
    after_gap = col(STORED_AT) >= start_of_day(gap_until)
    state_table = NewestEventTable(
        spark, Workspace(spark, "subsidiaries").root, EXTRA_INFO
    )
    initial_df = state_table.upsert(events_df.filter(before_gap))
    for batch_filter in (after_gap, ~before_gap & ~after_gap, after_gap):
        state_table.upsert(events_df.filter(batch_filter))
    return incremental.compare_subsidiary_states(initial_df, state_table.read())


def gmv_incremental_refresh(
    spark: SparkSession, lake_dir: str, *, built_on: date = date(2023, 2, 12)
) -> DataFrame:
    """Build the GMV table as of the end of ``built_on``, refresh it with later events, and compare the two versions.

    The refresh reads only new events, but their refunds and corrections can affect any past transaction date.
    """
    events = Lake(spark, lake_dir).events()
    gmv_table = incremental.IncrementalGmv(spark, Workspace(spark, "live-gmv").root)
    initial_version = gmv_table.apply(events.known_on(built_on))
    gmv_table.apply(events.stored_after(built_on))
    return incremental.compare_reports(
        gmv_table.report(initial_version), gmv_table.report()
    )


def _new_run_log(spark: SparkSession) -> RunLog:
    workspace = Workspace(spark, "run-log")
    return RunLog(
        spark, workspace.table_name("snapshot_runs"), workspace.path("snapshot_runs")
    )
