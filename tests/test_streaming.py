"""Tests that streaming results are unaffected by arrival order, batch boundaries, restarts and batch replays."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    day,
    write_inbox_file,
    extra,
    item,
    generate_messy_tables,
    parse_timestamp,
    purchase,
    stop,
    write_lake,
)
from tillroll.plain_sql import statement
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE
from tillroll.streaming.alerts import LateSubsidiaryAlerts, ResendBursts, ReversalAlerts
from tillroll.streaming.current_state import CurrentRecords, ItemState, StreamingGmv
from tillroll.streaming.ingestion import EventLanding, QualityWindows

JOBS = {
    "stream_event_landing": EventLanding,
    "stream_quality_windows": QualityWindows,
    "stream_item_state": ItemState,
    "stream_current_records": CurrentRecords,
    "stream_gmv": StreamingGmv,
    "stream_late_subsidiary_alerts": LateSubsidiaryAlerts,
    "stream_reversal_alerts": ReversalAlerts,
    "stream_resend_bursts": ResendBursts,
}


def get_inbox_paths(job):
    return {table: f"{job.location}/inbox/{table.name}" for table in job.tables}


def write_input_batch(job, tables):
    for table, inbox in get_inbox_paths(job).items():
        write_inbox_file(Path(inbox), table, tables.get(table, []))


def process_batch_and_collect(job, tables):
    write_input_batch(job, tables)
    job.catch_up(get_inbox_paths(job))
    return collect_sorted_rows(job.result())


def delete_last_commit(job):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for commits_dir in Path(job.location).glob("checkpoints/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_events_and_batch_replay(
    spark, tmp_path, name
):
    rng = random.Random(name)
    tables = generate_messy_tables(seed=5)
    shuffled = {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
    first_batch, second_batch, third_batch = (
        {table: rows[i::3] for table, rows in shuffled.items()} for i in range(3)
    )

    job = JOBS[name](spark, str(tmp_path / "job"))
    write_input_batch(job, first_batch)
    write_input_batch(job, second_batch)
    job.catch_up(get_inbox_paths(job), files_per_batch=1)
    delete_last_commit(job)

    restarted_job = JOBS[name](spark, job.location)
    write_input_batch(restarted_job, third_batch)
    restarted_job.catch_up(get_inbox_paths(restarted_job))
    assert_matches_sql(
        restarted_job.result(),
        statement("streaming", name),
        write_lake(tmp_path / "lake", tables),
    )


def test_purchase_is_added_to_gmv_when_missing_events_arrive(spark, tmp_path):
    job = StreamingGmv(spark, str(tmp_path))
    event_time = "2023-01-20 10:00"
    group_key = (day("2023-01-20"), "nacional")
    assert process_batch_and_collect(job, {PURCHASE: [purchase(1, event_time)]}) == []
    assert process_batch_and_collect(job, {EXTRA_INFO: [extra(1, event_time)]}) == [
        (*group_key, None, 1)
    ]
    assert process_batch_and_collect(
        job, {PRODUCT_ITEM: [item(1, event_time, 10.0)]}
    ) == [(*group_key, 10.0, 1)]


def test_alert_fires_after_event_time_deadline_and_is_retracted_by_late_event(
    spark, tmp_path, monkeypatch
):
    job = LateSubsidiaryAlerts(spark, str(tmp_path))
    approved_at = "2023-01-20 10:00"
    deadline = "2023-01-23 10:00"
    assert (
        process_batch_and_collect(
            job, {PURCHASE: [purchase(1, approved_at), purchase(None, deadline)]}
        )
        == []
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="MadeUpStop"
    ):
        patch.setattr(job.alerts, "upsert", stop)
        process_batch_and_collect(
            job, {EXTRA_INFO: [extra(None, "2023-01-23 10:00:00.000001")]}
        )
    assert process_batch_and_collect(job, {}) == [
        (1, parse_timestamp(approved_at), None, "missing")
    ]

    assert process_batch_and_collect(job, {EXTRA_INFO: [extra(1, deadline)]}) == []


def test_late_event_between_approval_and_refund_retracts_reversal_alert(
    spark, tmp_path
):
    job = ReversalAlerts(spark, str(tmp_path))
    approved_at = "2023-01-20"
    refunded_at = "2023-01-22"
    purchase_rows = [purchase(1, approved_at), purchase(1, refunded_at, "REEMBOLSADA")]
    assert process_batch_and_collect(job, {PURCHASE: purchase_rows}) == [
        (
            1,
            parse_timestamp(refunded_at),
            "REEMBOLSADA",
            1,
            parse_timestamp(approved_at),
        )
    ]
    assert (
        process_batch_and_collect(
            job, {PURCHASE: [purchase(1, "2023-01-21", "INICIADA")]}
        )
        == []
    )


def test_late_event_merges_two_bursts(spark, tmp_path):
    job = ResendBursts(spark, str(tmp_path))
    start_time = "2023-01-20 10:00"
    end_time = "2023-01-20 11:00"
    assert (
        len(
            process_batch_and_collect(
                job, {PURCHASE: [purchase(1, start_time), purchase(1, end_time)] * 6}
            )
        )
        == 2
    )
    assert process_batch_and_collect(
        job, {PURCHASE: [purchase(1, "2023-01-20 10:30")]}
    ) == [(1, parse_timestamp(start_time), parse_timestamp(end_time), 13)]


def test_streams_from_single_file_table(spark, messy_lake, tmp_path):
    job = ItemState(spark, str(tmp_path))
    job.catch_up({PRODUCT_ITEM: Lake(spark, messy_lake).path(PRODUCT_ITEM)})
    assert_matches_sql(
        job.result(), statement("streaming", "stream_item_state"), messy_lake
    )


def test_running_job_processes_new_files(spark, tmp_path):
    job = ItemState(spark, str(tmp_path))
    process_batch_and_collect(job, {PRODUCT_ITEM: [item(1, "2023-01-20", 10.0)]})
    (query,) = job.start(get_inbox_paths(job), every="1 second")
    try:
        write_input_batch(
            job,
            {PRODUCT_ITEM: [item(1, "2023-01-21", 11.0), item(1, "2023-01-19", 9.0)]},
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "purchase_value", "event_count") == [
        (11.0, 3)
    ]
