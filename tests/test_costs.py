"""Tests per-task I/O and shuffle volumes using Spark's event log. All jobs run with default settings."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit, sequence

from tests.comparing import collect_sorted_rows
from tests.made_up import (
    day,
    write_inbox_file,
    events,
    extra,
    create_df,
    item,
    make_history_row,
    purchase,
    write_lake,
)
from tillroll.jobs.compaction import compact_event_log
from tillroll.jobs.incremental import IncrementalGmv
from tillroll.jobs.queries import history_compaction, monitored_snapshot_run
from tillroll.plans.states import is_reversed
from tillroll.sources.history_table import Layout
from tillroll.sources.lake import Lake, read_table
from tillroll.sources.schemas import GMV_SOURCES, HISTORY, PURCHASE
from tillroll.streaming.alerts import ResendBursts, ReversalAlerts
from tillroll.streaming.current_state import StreamingGmv
from tillroll.streaming.ingestion import EventLanding

HOT_KEY_ROW_COUNT = 3_000_000


@dataclass
class TaskRowMetrics:
    """Per-task row counts for input (``read``), shuffle read (``shuffled``) and output (``written``).

    ``held`` counts input plus shuffle-read rows for each task that used execution memory to sort or aggregate.
    """

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    written: list[int] = field(default_factory=list)
    held: list[int] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskRowMetrics]:
    """Collect metrics for the tasks run in the block. The yielded metrics are populated only on exit."""
    (log_path,), metrics = (
        Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*"),
        TaskRowMetrics(),
    )
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield metrics
        drain_listener_bus()
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics.read.append(task_metrics["Input Metrics"]["Records Read"])
                metrics.shuffled.append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics.written.append(
                    task_metrics["Output Metrics"]["Records Written"]
                )
                if task_metrics["Peak Execution Memory"]:
                    metrics.held.append(metrics.read[-1] + metrics.shuffled[-1])


def read_with_hot_key_rows(spark, lake_dir, table, row, output_dir):
    """Copy a lake table, append millions of duplicates of ``row`` as a single small file, and read it back."""
    Lake(spark, lake_dir).read(table).write.parquet(output_dir)
    duplicates_df = create_df(spark, table, [row]).withColumn(
        "copy", explode(sequence(lit(1), lit(HOT_KEY_ROW_COUNT)))
    )
    duplicates_df.drop("copy").write.mode("append").parquet(output_dir)
    return read_table(spark, table, output_dir)


def test_event_compaction_avoids_shuffle_skew_from_duplicates(
    spark, sample_lake, tmp_path
):
    skewed_df = read_with_hot_key_rows(
        spark,
        sample_lake,
        PURCHASE,
        purchase(1, "2023-01-20"),
        str(tmp_path / "events"),
    )
    with measured(spark) as metrics:
        compact_event_log(skewed_df, PURCHASE, str(tmp_path / "compacted"))
    assert max(metrics.shuffled) < HOT_KEY_ROW_COUNT / 100


def test_history_write_spreads_hot_key_across_tasks(
    spark, sample_lake, tmp_path, new_history
):
    skewed_df = read_with_hot_key_rows(
        spark,
        sample_lake,
        HISTORY,
        make_history_row("2023-01-31", 1, 1.0),
        str(tmp_path / "rows"),
    )
    skewed_df = skewed_df.filter("transaction_date >= '2023-01-01'")
    with measured(spark) as metrics:
        history = new_history(Layout.DAY).create_from(skewed_df)
    assert history.read().count() == skewed_df.count()
    assert (
        HOT_KEY_ROW_COUNT / 8
        <= max(metrics.shuffled + metrics.written)
        < 2 * HOT_KEY_ROW_COUNT / 8
    )


def test_monitored_run_writes_snapshot_once(spark, sample_lake):
    with measured(spark) as metrics:
        run_record = monitored_snapshot_run(spark, sample_lake).first()
    assert sum(metrics.written) < 1.1 * run_record.rows_written
    assert sum(metrics.shuffled) < run_record.rows_received


def test_compacted_history_is_rescanned_only_for_key_and_totals(spark, tmp_path):
    snapshot_date, ids = "2023-01-31", range(1, 1001)
    retry_rows = [
        make_history_row(snapshot_date, 1, 1.0),
        make_history_row(snapshot_date, 2, None),
        make_history_row(snapshot_date, 3, None, ordered="2023-01-21"),
    ]
    rows = [*(make_history_row(snapshot_date, key, 1.0) for key in ids), *retry_rows]
    with measured(spark) as metrics:
        totals = collect_sorted_rows(
            history_compaction(spark, write_lake(tmp_path, {HISTORY: rows}))
        )
    assert totals == [
        (day(snapshot_date), day("2023-01-20"), 999, 0, 999.0),
        (day(snapshot_date), day("2023-01-21"), 1, 1, None),
    ]
    assert sum(metrics.read) < len(rows) + 2.1 * len(ids)


def test_small_incremental_gmv_batch_reads_fraction_of_state(
    spark, large_lake, tmp_path
):
    initial_events = Lake(spark, large_lake).events()
    incremental_gmv = IncrementalGmv(spark, str(tmp_path))
    with measured(spark) as initial_metrics:
        incremental_gmv.apply(initial_events)
    existing_purchase = initial_events.purchases.dropna().first()
    batch = [purchase(existing_purchase.purchase_id, "2023-03-01", "CANCELADA")], [
        item(existing_purchase.prod_item_id, "2023-03-01", 1.0)
    ]
    with measured(spark) as update_metrics:
        incremental_gmv.apply(events(spark, *batch))
    assert sum(update_metrics.read) < sum(initial_metrics.written) / 20


def test_incremental_gmv_computes_changed_keys_once_and_unpersists_them(
    spark, tmp_path
):
    ids = range(1, 2001)
    incremental_gmv = IncrementalGmv(spark, str(tmp_path))
    event_date = "2023-01-20"
    incremental_gmv.apply(
        events(
            spark,
            [
                purchase(1, event_date),
                purchase(2, event_date, prod_item_id=None),
                purchase(None, event_date),
            ],
        )
    )
    batch_keys = [*ids, 1, None]
    batch = events(
        spark,
        items=[item(key, event_date, 2.0) for key in batch_keys],
        extras=[extra(key, event_date) for key in batch_keys],
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with measured(spark) as metrics:
        incremental_gmv.apply(batch)
    assert collect_sorted_rows(incremental_gmv.report()) == [
        (day(event_date), "nacional", 2.0, 2)
    ]
    # Each new state row is read twice: once for its key and once for its values.
    assert sum(metrics.read) < 2.1 * 2 * len(ids)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    incremental_gmv.apply(events(spark))
    assert collect_sorted_rows(incremental_gmv.report()) == [
        (day(event_date), "nacional", 2.0, 2)
    ]


def test_gmv_micro_batch_does_not_rescan_files_per_source(
    spark, sample_lake, tmp_path, monkeypatch
):
    lake = Lake(spark, sample_lake)
    job = StreamingGmv(spark, str(tmp_path))
    measurements = []

    def count_source_rows(batch):
        with measured(spark) as metrics:
            counts = [df.count() for df in batch.sources.values()]
        measurements.append((counts, sum(metrics.read)))

    monkeypatch.setattr(job.gmv, "apply", count_source_rows)
    job.catch_up(lake.event_folders().by_table)
    ((counts, records_read),) = measurements
    assert counts == [lake.read(table).count() for table in GMV_SOURCES]
    assert records_read < sum(counts) / 100


@pytest.mark.parametrize("job_type", [ReversalAlerts, ResendBursts, EventLanding])
def test_single_event_micro_batch_reads_fraction_of_stored_rows(
    spark, large_lake, tmp_path, job_type
):
    purchases_df = Lake(spark, large_lake).read(PURCHASE)
    inbox = tmp_path / "inbox"
    job = job_type(spark, str(tmp_path))
    purchases_df.write.parquet(str(inbox))
    job.catch_up({PURCHASE: str(inbox)})
    write_inbox_file(
        inbox,
        PURCHASE,
        [
            purchase(
                purchases_df.dropna().filter(is_reversed()).first().purchase_id,
                "2022-03-01",
            )
        ],
    )
    with measured(spark) as metrics:
        job.catch_up({PURCHASE: str(inbox)})
    assert 0 < sum(metrics.read) < purchases_df.count() / 20
