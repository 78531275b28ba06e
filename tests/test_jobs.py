"""Tests for the persisted output of batch jobs, including reruns and failures."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows, read_parquet_bytes
from tests.made_up import (
    MadeUpStop,
    day,
    events,
    extra,
    create_df,
    item,
    make_history_row,
    purchase,
    stop,
    write_lake,
)
from tillroll.jobs import compaction, daily, repair
from tillroll.jobs.incremental import IncrementalGmv
from tillroll.jobs.monitored import (
    AlertError,
    MonitoredJob,
    RunLog,
    WriteValidationError,
)
from tillroll.jobs.quarantine import quarantine_invalid_events
from tillroll.jobs.relational_load import load_tables
from tillroll.plans.states import get_current_state
from tillroll.reports import gmv
from tillroll.sources.catalog import TableNameConflictError, publish_table
from tillroll.sources.drift import MissingColumnsError
from tillroll.sources.history_table import HistoryTable, Layout, LayoutError
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import (
    EVENT_TABLES,
    EXTRA_INFO,
    GMV_SOURCES,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    STORED_AT,
)

# Purchases 1 to 3 count toward GMV from the 20th. Item 1 is repriced on the 21st; purchase 2 is refunded on the 22nd.
TABLES = {
    PURCHASE: [
        *(purchase(purchase_id, "2023-01-20 10:00") for purchase_id in (1, 2, 3, None)),
        purchase(2, "2023-01-22 10:00", "REEMBOLSADA"),
    ],
    PRODUCT_ITEM: [
        *(item(item_id, "2023-01-20 10:00", 10.0) for item_id in (1, 2)),
        item(1, "2023-01-21 10:00", 12.5),
    ],
    EXTRA_INFO: [extra(purchase_id, "2023-01-20 10:00") for purchase_id in (1, 2, 3)],
}
RUN_DATE = day("2023-01-23")
SNAPSHOT_DATE = day("2023-01-22")


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return Lake(spark, write_lake(tmp_path_factory.mktemp("lake"), TABLES))


@pytest.fixture
def folders_without_status(lake, tmp_path):
    lake.read(PURCHASE).drop("purchase_status").write.parquet(str(tmp_path / "narrow"))
    return replace(lake.event_folders(), purchases=str(tmp_path / "narrow"))


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, f"runs_{uuid.uuid4().hex}", str(tmp_path / "runs"))


def collect_history_rows(history):
    rows = collect_sorted_rows(
        history.read(), "snapshot_date", "purchase_id", "purchase_value"
    )
    return [
        (snapshot_date.day, purchase_id, value)
        for snapshot_date, purchase_id, value in rows
    ]


def test_daily_job_writes_one_snapshot_per_date(lake, new_history):
    history = new_history()
    daily.run_snapshot(lake.event_folders(), history, day("2023-01-21"), cut_off=True)
    for _ in range(2):
        daily.run_snapshot(lake.event_folders(), history, RUN_DATE)
    assert collect_history_rows(history) == [
        (20, 1, 10.0),
        (20, 2, 10.0),
        (20, 3, None),
        (22, 1, 12.5),
        (22, 3, None),
    ]


def test_missing_column_fails_job_before_table_creation(
    spark, folders_without_status, new_history
):
    history = new_history()
    with pytest.raises(MissingColumnsError, match="purchase_status"):
        daily.run_snapshot(folders_without_status, history, RUN_DATE)
    assert not spark.catalog.tableExists(history.name)


def test_flow_aborts_and_reports_failed_stage(
    lake, folders_without_status, new_history, monkeypatch
):
    report_calls = []
    monkeypatch.setattr(gmv, "current", report_calls.append)
    monkeypatch.setattr(HistoryTable, "register_snapshots", stop)
    with pytest.raises(
        daily.StageFailedError, match="'snapshot' failed.*purchase_status"
    ):
        daily.run_flow(folders_without_status, new_history(), RUN_DATE)
    with pytest.raises(daily.StageFailedError, match="'partition registration' failed"):
        daily.run_flow(lake.event_folders(), new_history(), RUN_DATE)
    assert report_calls == []


def test_every_run_is_logged_with_metrics(lake, new_history, run_log):
    history = new_history()
    for _ in range(2):
        (record,) = (
            MonitoredJob(lake.event_folders(), history, run_log)
            .run(RUN_DATE)
            .record.drop("run_id")
            .collect()
        )
    assert record[:7] == (SNAPSHOT_DATE, "SUCCESS", 11, 1, 2, 2, 12.5)
    assert record.error_message is None
    assert (
        timedelta(seconds=record.duration_seconds)
        == record.finished_at - record.started_at
    )
    assert run_log.read().count() == 2


def test_failed_run_logs_and_reraises_error(
    folders_without_status, new_history, run_log
):
    with pytest.raises(MissingColumnsError):
        MonitoredJob(folders_without_status, new_history(), run_log).run(RUN_DATE)
    (record,) = run_log.read().collect()
    assert record.status == "FAILURE" and "purchase_status" in record.error_message


@pytest.mark.parametrize(
    "stored",
    [
        [(1, 12.5, "nacional"), (3, None, "nacional"), (9, 1.0, "nacional")],
        [(1, 12.5, "nacional"), (3, None, "other")],
    ],
    ids=["stray row", "right totals under a wrong subsidiary"],
)
def test_write_validation_fails_when_stored_rows_differ(
    spark, lake, new_history, run_log, monkeypatch, stored
):
    rows = [
        make_history_row(str(SNAPSHOT_DATE), purchase_id, value, subsidiary=subsidiary)
        for purchase_id, value, subsidiary in stored
    ]
    history = new_history().create_from(create_df(spark, HISTORY, rows))
    monkeypatch.setattr(HistoryTable, "publish", lambda *args: None)
    with pytest.raises(WriteValidationError, match="nacional"):
        MonitoredJob(lake.event_folders(), history, run_log).run(RUN_DATE)
    assert collect_sorted_rows(run_log.read(), "status", "rows_written") == [
        ("FAILURE", len(stored))
    ]


def test_volume_drop_logs_alert_and_optionally_fails_job(lake, new_history, run_log):
    job = MonitoredJob(lake.event_folders(), new_history(), run_log, cut_off=True)
    job.run(day("2023-01-22"))
    expected_metrics = (day("2023-01-21"), 2, 3, 12.5, 22.5, False, True)
    assert collect_sorted_rows(
        replace(job, threshold=0.4).run(RUN_DATE).comparison
    ) == [(None, *expected_metrics), ("nacional", *expected_metrics)]
    with pytest.raises(AlertError, match="volume_drop,gmv_swing"):
        replace(job, fail_on_alert=True).run_flow(RUN_DATE)
    logged_runs = [
        (status, alerts)
        for _, status, alerts in collect_sorted_rows(
            run_log.read(), "started_at", "status", "alerts"
        )
    ]
    assert logged_runs == [
        ("SUCCESS", "gmv_swing"),
        ("SUCCESS", "gmv_swing"),
        ("SUCCESS", "volume_drop,gmv_swing"),
    ]


def test_append_changes_writes_only_changed_rows_and_is_idempotent(lake, new_history):
    history = new_history()
    daily.append_changes(
        lake.events().known_on(day("2023-01-20")), history, day("2023-01-20")
    )
    for _ in range(2):
        changes_df = daily.append_changes(lake.events(), history, SNAPSHOT_DATE)
        assert collect_sorted_rows(changes_df, "purchase_id", "change_type") == [
            (1, "changed")
        ]
    assert collect_history_rows(history) == [
        (20, 1, 10.0),
        (20, 2, 10.0),
        (20, 3, None),
        (22, 1, 12.5),
    ]


def test_backfill_writes_only_missing_dates(spark, lake, new_history):
    history = new_history().create_from(
        create_df(spark, HISTORY, [make_history_row("2023-01-21", 9, 1.0)])
    )
    start_date = day("2023-01-20")
    assert repair.backfill(lake.events(), history, start_date, SNAPSHOT_DATE) == [
        start_date,
        SNAPSHOT_DATE,
    ]
    assert repair.backfill(lake.events(), history, start_date, SNAPSHOT_DATE) == []
    first_day_rows = [(20, 1, 10.0), (20, 2, 10.0), (20, 3, None)]
    last_day_rows = [(22, 1, 12.5), (22, 3, None)]
    assert collect_history_rows(history) == [
        *first_day_rows,
        (21, 9, 1.0),
        *last_day_rows,
    ]


def test_reprocessing_replaces_one_snapshot(spark, lake, new_history):
    incorrect_rows = [
        make_history_row("2023-01-21", 9, 1.0),
        make_history_row("2023-01-22", 9, 1.0, ordered="2023-01-05"),
    ] * 2
    history = new_history().create_from(create_df(spark, HISTORY, incorrect_rows))
    repair.reprocess(lake.events(), history, SNAPSHOT_DATE)
    assert collect_history_rows(history) == [
        (21, 9, 1.0),
        (21, 9, 1.0),
        (22, 1, 12.5),
        (22, 3, None),
    ]
    with pytest.raises(LayoutError):
        repair.reprocess(lake.events(), new_history(Layout.DAY), SNAPSHOT_DATE)


def test_compaction_is_idempotent_and_preserves_source_files(
    spark, messy_lake, new_history
):
    original_files = read_parquet_bytes(messy_lake)
    compacted = new_history(Layout.DAY)
    recompacted = new_history(Layout.DAY)
    compaction.compact_history(Lake(spark, messy_lake).read(HISTORY), compacted)
    compaction.compact_history(compacted.read(), recompacted)
    assert collect_sorted_rows(recompacted.read()) == collect_sorted_rows(
        compacted.read()
    )
    assert read_parquet_bytes(messy_lake) == original_files


@pytest.mark.parametrize(
    ("purchase_ids", "kept"), [([], 0), ([1, 1, 2, None, None], 3)]
)
def test_compaction_returns_output_row_count(spark, new_history, purchase_ids, kept):
    rows = [
        make_history_row("2023-01-21", purchase_id, None)
        for purchase_id in purchase_ids
    ]
    target = new_history(Layout.DAY)
    assert (
        compaction.compact_history(create_df(spark, HISTORY, rows), target)
        == target.read().count()
        == kept
    )


def test_require_unique_key_raises_on_duplicates(spark, new_history):
    history = new_history().create_from(
        create_df(spark, HISTORY, [make_history_row("2023-01-21", 1, 1.0)] * 2)
    )
    with pytest.raises(compaction.DuplicateKeyError):
        compaction.require_unique_key(history)


def test_change_only_history_matches_full_history_gmv_on_every_date(spark, messy_lake):
    history_df = Lake(spark, messy_lake).read(HISTORY)
    date_range = (day("2023-01-24"), day("2023-02-15"))
    changes_df = compaction.get_changed_rows(history_df)
    assert collect_sorted_rows(
        gmv.build_vintage_matrix(changes_df, *date_range)
    ) == collect_sorted_rows(gmv.build_vintage_matrix(history_df, *date_range))


@pytest.mark.parametrize("table", EVENT_TABLES, ids=lambda table: table.name)
def test_event_log_compaction_preserves_historical_state(
    spark, messy_lake, tmp_path, table
):
    def collect_historical_state(df):
        return collect_sorted_rows(
            get_current_state(df.filter(col(STORED_AT) < "2023-01-30"), table),
            table.key,
            *table.payload,
        )

    events_df = Lake(spark, messy_lake).read(table)
    compacted_df = compaction.compact_event_log(
        events_df, table, str(tmp_path / "compacted")
    )
    assert collect_historical_state(compacted_df) == collect_historical_state(events_df)
    assert compacted_df.count() < events_df.count()


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy_lake, tmp_path):
    sources = Lake(spark, messy_lake).sources(GMV_SOURCES)
    clean_lake = Lake(spark, str(tmp_path / "clean"))
    for table, rejected_df in quarantine_invalid_events(
        spark, sources, clean_lake.root, str(tmp_path / "quarantine")
    ).items():
        assert collect_sorted_rows(
            clean_lake.read(table).union(rejected_df.drop("reasons"))
        ) == collect_sorted_rows(sources[table])
    with pytest.raises(AnalysisException, match="already exists"):
        quarantine_invalid_events(
            spark, sources, clean_lake.root, str(tmp_path / "quarantine")
        )


def test_load_tables_is_idempotent_and_satisfies_constraints(
    spark, messy_lake, tmp_path
):
    prefix = f"loaded_{uuid.uuid4().hex}_"
    sources = Lake(spark, messy_lake).sources(EVENT_TABLES)
    load_results = []
    for _ in range(2):
        load_tables(sources, str(tmp_path), lambda name: prefix + name)
        load_results.append(
            {
                table: collect_sorted_rows(spark.table(prefix + table.name))
                for table in EVENT_TABLES
            }
        )
    assert load_results[0] == load_results[1]

    columns_by_table = {
        table: dict(zip(table.columns, zip(*rows)))
        for table, rows in load_results[1].items()
    }
    for table, values in columns_by_table.items():
        assert all(None not in values[name] for name in table.not_null)
        assert all(
            len(text or "") <= max_length
            for name, max_length in table.max_lengths.items()
            for text in values[name]
        )
        if table in (PURCHASE, PRODUCT_ITEM):
            assert len(set(values[table.key])) == len(values[table.key])
        if table.parent:
            assert set(values[table.parent.key]) <= set(
                columns_by_table[table.parent][table.parent.key]
            )


def test_publish_table_rejects_name_registered_at_different_location(
    spark, new_history, tmp_path
):
    history = new_history().create_from(
        create_df(spark, HISTORY, [make_history_row("2023-01-21", 9, 1.0)])
    )
    with pytest.raises(TableNameConflictError):
        publish_table(
            spark.range(3), history.name, str(tmp_path / "published"), "Three numbers"
        )
    assert collect_history_rows(history) == [(21, 9, 1.0)]


def test_incremental_gmv_applies_corrections_and_ignores_replayed_events(
    spark, lake, tmp_path
):
    job = IncrementalGmv(spark, str(tmp_path))
    start_date = day("2023-01-20")
    job.apply(lake.events().known_on(start_date))
    assert collect_sorted_rows(job.report()) == [(start_date, "nacional", 20.0, 3)]
    job.apply(lake.events().stored_after(start_date))
    assert collect_sorted_rows(job.report()) == [(start_date, "nacional", 12.5, 2)]

    version = job.apply(lake.events())
    assert job.totals.keys_changed_after(version - 1).isEmpty()

    job.apply(
        events(
            spark,
            extras=[
                extra(1, "2023-01-25", None),
                extra(3, "2023-01-25", "internacional"),
            ],
        )
    )
    assert collect_sorted_rows(job.report()) == [(start_date, "internacional", None, 1)]


@pytest.mark.parametrize("stops_at", ["items", "holdings", "totals"])
def test_incremental_gmv_recovers_from_failure_between_table_writes(
    spark, lake, tmp_path, monkeypatch, stops_at
):
    job = IncrementalGmv(spark, str(tmp_path))
    start_date = day("2023-01-20")
    job.apply(lake.events().known_on(start_date))
    patch_targets = {
        "items": (job.states[PRODUCT_ITEM], "upsert"),
        "holdings": (job.holdings, "add"),
        "totals": (job.totals, "upsert"),
    }
    monkeypatch.setattr(*patch_targets[stops_at], stop)
    with pytest.raises(MadeUpStop):
        job.apply(lake.events().stored_after(start_date))

    restarted_job = IncrementalGmv(spark, str(tmp_path))
    assert collect_sorted_rows(restarted_job.report()) == [
        (start_date, "nacional", 20.0, 3)
    ]
    restarted_job.apply(lake.events().stored_after(start_date))
    assert collect_sorted_rows(restarted_job.report()) == [
        (start_date, "nacional", 12.5, 2)
    ]
