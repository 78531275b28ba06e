"""Tests every CLI command against a small data lake."""

from __future__ import annotations

import shlex
import subprocess
import sys
import uuid

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import day, write_inbox_file, extra, item, purchase
from tillroll.cli import main
from tillroll.jobs.monitored import AlertError
from tillroll.named_queries import discover_queries
from tillroll.sources.schemas import COSTS, EXTRA_INFO, HISTORY, PRODUCT_ITEM, PURCHASE

TABLES = {
    PURCHASE: [
        purchase(1, "2023-01-20"),
        purchase(1, "2023-01-21"),
        purchase(None, "2023-01-20"),
    ],
    PRODUCT_ITEM: [item(1, "2023-01-20", 10.0), item(1, "2023-01-22", 12.5)],
    EXTRA_INFO: [extra(1, "2023-01-20")],
    COSTS: [],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for a fresh lake. ``{tmp}`` expands to ``tmp_path`` and ``{db}`` to a new database."""
    for table, rows in TABLES.items():
        write_inbox_file(tmp_path / "lake" / f"{table.name}.parquet", table, rows)
    database = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return lambda command: main(
        [
            *shlex.split(command.format(tmp=tmp_path, db=database)),
            "--lake",
            f"{tmp_path}/lake",
        ]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda relative_path, *columns: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / relative_path)), *columns
    )


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if not line.startswith(" ")] == list(
        discover_queries()
    )
    assert "top_producers year=2021 count=50" in lines


def test_readme_lists_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_history_maintenance_commands(run, stored):
    run("snapshot --table {db}.history --run-date 2023-01-21")
    run("query snapshot_fingerprints --output {tmp}/fingerprints")
    run(
        "monitored-snapshot --table {db}.history --run-date 2023-01-23 --run-log {tmp}/log --output {tmp}/runs"
    )
    run("backfill 2023-01-20 2023-01-22 --table {db}.history")
    run(
        "flow --table {db}.history --run-date 2023-01-24 --run-log {tmp}/log --fail-on-alert --output {tmp}/report"
    )
    run("append-changes --table {db}.history --run-date 2023-01-25")
    run("verify-history --fingerprints {tmp}/fingerprints")
    assert stored("runs", "status", "alerts", "alert") == [("SUCCESS", "", False)]
    assert stored("log", "snapshot_date", "alerts") == [
        (day("2023-01-22"), ""),
        (day("2023-01-23"), ""),
    ]
    assert stored("report") == [
        (day("2023-01-20"), "nacional", 12.5, 1, day("2023-01-23"))
    ]

    run("reprocess 2023-01-20 --table {db}.history")
    with pytest.raises(SystemExit, match="2023-01-20$"):
        run("verify-history --fingerprints {tmp}/fingerprints")
    history = stored(f"lake/{HISTORY.name}.parquet", "snapshot_date", "purchase_value")
    assert [value for _, value in history] == [10.0, 10.0, 12.5, 12.5]

    run("stream current-records --folder {tmp}/records")
    run("stream-result current-records --folder {tmp}/records --output {tmp}/newest")
    assert stored("newest", "first_snapshot_date", "snapshot_date") == [
        (day("2023-01-20"), day("2023-01-23"))
    ]

    run(
        "compact-history --table {db}.changes --folder {tmp}/changes --layout day --changes-only"
    )
    run("register --table {db}.again")
    run("publish-rollup --database {db} --folder {tmp}/rollup")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {{db}}.{name}) {name}"
        for name in ("changes", "again", "gmv_by_period")
    )
    run(f"sql 'SELECT {count_subqueries}' --output {{tmp}}/counts")
    assert stored("counts") == [(2, 4, 8)]


def test_event_validation_compaction_and_load_commands(run, stored):
    run("validate --folder {tmp}/checked")
    assert stored("checked/quarantine/purchase.parquet", "reasons") == [
        ("null_purchase_id",)
    ]
    run("compact-events purchase --folder {tmp}/compacted")
    assert stored("compacted", "purchase_id", "version") == [(1, 1)]
    run("load --database {db} --folder {tmp}/loaded")
    run(
        "sql 'SELECT count(*) AS pairs FROM {db}.purchase JOIN product_item USING (prod_item_id)' --output {tmp}/pairs"
    )
    assert stored("pairs") == [(2,)]


def test_refresh_and_streaming_commands(run, stored):
    run("refresh-gmv --folder {tmp}/live --output {tmp}/gmv")
    assert stored("gmv", "gmv") == [(12.5,)]
    run("stream item-state --folder {tmp}/items")
    run("stream-result item-state --folder {tmp}/items --output {tmp}/values")
    assert stored("values", "purchase_value", "event_count") == [(12.5, 2)]


def test_query_command_accepts_typed_parameters(run, stored):
    run("query top_producers --set year=2023 --output {tmp}/top")
    assert stored("top") == [(1, 12.5)]
    run(
        "query snapshot_rebuild_past_date --set snapshot_date=2023-01-21 --output {tmp}/past"
    )
    assert stored("past", "purchase_value") == [(10.0,)]
    with pytest.raises(ValueError, match="no parameter month"):
        run("query top_producers --set month=1")


def test_flow_supports_cutoff_default_run_log_and_fail_on_alert(run, stored):
    run(
        "flow --table {db}.history --run-date 2023-01-21 --cut-off --output {tmp}/report"
    )
    assert stored("report", "gmv") == [(10.0,)]
    with pytest.raises(AlertError, match="gmv_swing"):
        run(
            "monitored-snapshot --table {db}.history --run-date 2023-01-23 --cut-off --fail-on-alert"
        )
    assert stored(f"lake/{HISTORY.name}.parquet/_runs/log", "gmv") == [(10.0,), (12.5,)]

    run("trail 1 --output {tmp}/trail")
    outcomes = [outcome for _, outcome in stored("trail/events", "step", "outcome")]
    assert outcomes == ["superseded"] * 2 + ["in_force"] * 3
    assert stored("trail/history", "version", "purchase_value") == [
        (1, 10.0),
        (2, 12.5),
    ]
    run("query purchase_history --set purchase_id=2 --output {tmp}/other")
    assert stored("other") == []


def test_separate_process_reads_latest_published_reports(
    run, stored, tmp_path, pytestconfig
):
    for run_date in ("2023-01-21", "2023-01-23"):
        run(f"snapshot --table {{db}}.history --run-date {run_date} --cut-off")
        run("publish-reports --folder {tmp}/reports")
    run("publish-rollup --database {db} --folder {tmp}/tables/rollup")
    statement = """
        SELECT (SELECT gmv FROM gmv_current) now, (SELECT gmv FROM gmv_as_of) earlier,
               (SELECT total_revenue FROM top_producers) revenue, (SELECT max(gmv) FROM gmv_by_period) total
    """
    options = f"--published {tmp_path}/reports --published {tmp_path}/tables --output {tmp_path}/read".split()
    options += "--set reference_date=2023-01-21 --set revenue_year=2023".split()
    command = [
        sys.executable,
        "-m",
        "tillroll",
        "--conf",
        "spark.sql.shuffle.partitions=2",
        "sql",
        statement,
        *options,
    ]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=300)
    assert stored("read") == [(12.5, 10.0, 12.5, 12.5)]
