"""Command line for the jobs, streams and named queries. A failure ends with a non-zero exit status."""

from __future__ import annotations

import logging
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tillroll.jobs import compaction, daily, repair
from tillroll.jobs.incremental import IncrementalGmv
from tillroll.jobs.monitored import AlertError, MonitoredJob, RunLog
from tillroll.jobs.quarantine import quarantine_invalid_events
from tillroll.jobs.relational_load import load_tables
from tillroll.monitoring.run_log import ALERTS, AlertLimits, flag_run_alerts
from tillroll.named_queries import (
    get_default_parameters,
    discover_queries,
    parse_parameters,
)
from tillroll.plans.history import collect_snapshot_dates
from tillroll.quality.history_checks import find_altered_snapshots
from tillroll.reports import sql_layer
from tillroll.reports.audit_trail import build_unchanged_periods
from tillroll.reports.event_trail import build_event_trail
from tillroll.reports.gmv import ROLLUP_COMMENT, build_period_rollup
from tillroll.session import get_session
from tillroll.sources.catalog import publish_table
from tillroll.sources.history_table import HistoryTable, Layout
from tillroll.sources.lake import EventFolders, Lake, read_table
from tillroll.sources.schemas import (
    ALL_TABLES,
    EVENT_TABLES,
    GMV_SOURCES,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    Table,
)
from tillroll.streaming.alerts import LateSubsidiaryAlerts, ResendBursts, ReversalAlerts
from tillroll.streaming.current_state import CurrentRecords, ItemState, StreamingGmv
from tillroll.streaming.ingestion import EventLanding, QualityWindows
from tillroll.streaming.job import await_queries

log = logging.getLogger("tillroll")

TABLES = {table.name: table for table in ALL_TABLES}
STREAM_JOBS = {
    "event-landing": EventLanding,
    "quality-windows": QualityWindows,
    "item-state": ItemState,
    "current-records": CurrentRecords,
    "gmv": StreamingGmv,
    "late-subsidiary-alerts": LateSubsidiaryAlerts,
    "reversal-alerts": ReversalAlerts,
    "resend-bursts": ResendBursts,
}


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        _print_queries(options.containing)
    else:
        options.run(get_session(settings=dict(options.conf)), options)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Add yesterday's snapshot to the history."""
    daily.run_snapshot(
        _resolve_event_folders(spark, options),
        _build_history_table(spark, options),
        options.run_date,
        cut_off=options.cut_off,
    )


def monitored_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Add yesterday's snapshot, check it, log the run, and list the logged runs with their alerts."""
    job = _build_monitored_job(spark, options)
    job.run(options.run_date)
    _write_or_show(_check_run_alerts(job), options)


def flow(spark: SparkSession, options: Namespace) -> None:
    """Add yesterday's snapshot, check it, report current GMV, and log the run."""
    job = _build_monitored_job(spark, options)
    report = job.run_flow(options.run_date)
    _check_run_alerts(job)
    _write_or_show(report, options)


def append_changes(spark: SparkSession, options: Namespace) -> None:
    """Add only yesterday's new and changed purchases to the history."""
    events = _resolve_event_folders(spark, options).read(spark)
    daily.append_changes(
        events,
        _build_history_table(spark, options),
        daily.get_snapshot_date(options.run_date),
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Write the snapshots that the history lacks in a range of dates."""
    events = _resolve_event_folders(spark, options).read(spark)
    written = repair.backfill(
        events,
        _build_history_table(spark, options),
        options.first_date,
        options.last_date,
    )
    log.info("wrote %d snapshots: %s", len(written), ", ".join(map(str, written)))


def reprocess(spark: SparkSession, options: Namespace) -> None:
    """Replace one snapshot by its rebuild from the events."""
    repair.reprocess(
        _resolve_event_folders(spark, options).read(spark),
        _build_history_table(spark, options),
        options.snapshot_date,
    )


def register(spark: SparkSession, options: Namespace) -> None:
    """Declare the history table over its folder and register all partitions found there."""
    _build_history_table(spark, options).declare().register_all()


def verify_history(spark: SparkSession, options: Namespace) -> None:
    """Fail if a snapshot has changed since the query snapshot_fingerprints was saved."""
    altered = find_altered_snapshots(
        _read_input_table(spark, options, HISTORY),
        spark.read.parquet(options.fingerprints),
    )
    if dates := sorted(collect_snapshot_dates(altered)):
        raise SystemExit(
            f"these snapshots have changed or vanished: {', '.join(map(str, dates))}"
        )


def compact_history(spark: SparkSession, options: Namespace) -> None:
    """Copy the history without repeated rows into a new table of the chosen layout."""
    copy = HistoryTable(
        spark, options.table, options.folder, Layout[options.layout.upper()]
    )
    compaction.compact_history(
        _read_input_table(spark, options, HISTORY),
        copy,
        changes_only=options.changes_only,
    )


def compact_events(spark: SparkSession, options: Namespace) -> None:
    """Copy one event table without its resends."""
    table = TABLES[options.source]
    compaction.compact_event_log(
        _read_input_table(spark, options, table), table, options.folder
    )


def validate(spark: SparkSession, options: Namespace) -> None:
    """Split the event sources into a clean lake and a quarantine."""
    sources = {table: _read_input_table(spark, options, table) for table in GMV_SOURCES}
    quarantine_invalid_events(
        spark, sources, f"{options.folder}/clean", f"{options.folder}/quarantine"
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the events into four catalog tables that keep the declared constraints."""
    sources = {
        table: _read_input_table(spark, options, table) for table in EVENT_TABLES
    }
    _write_or_show(
        load_tables(sources, options.folder, lambda name: f"{options.database}.{name}"),
        options,
    )


def publish_rollup(spark: SparkSession, options: Namespace) -> None:
    """Publish current GMV by day, month and year as the table gmv_by_period."""
    rollup = build_period_rollup(_read_input_table(spark, options, HISTORY))
    publish_table(
        rollup, f"{options.database}.gmv_by_period", options.folder, ROLLUP_COMMENT
    )


def publish_reports(spark: SparkSession, options: Namespace) -> None:
    """Publish the current states and the headline reports for the command sql."""
    sql_layer.publish(
        *(
            _read_input_table(spark, options, table)
            for table in (PURCHASE, PRODUCT_ITEM, HISTORY)
        ),
        options.folder,
    )


def trail(spark: SparkSession, options: Namespace) -> None:
    """Show all events about one purchase, and then its periods in the history."""
    events = _resolve_event_folders(spark, options).read(spark)
    history = _read_input_table(spark, options, HISTORY)
    parts = {
        "events": build_event_trail(events, history, options.purchase_id).orderBy(
            "step"
        ),
        "history": build_unchanged_periods(history, options.purchase_id).orderBy(
            "version"
        ),
    }
    for name, rows in parts.items():
        _write_or_show(rows, options, subfolder=name)


def refresh_gmv(spark: SparkSession, options: Namespace) -> None:
    """Apply events to the incrementally kept GMV table. Events that were applied before change nothing."""
    events = _resolve_event_folders(spark, options).read(spark)
    live = IncrementalGmv(spark, options.folder)
    live.apply(
        events.stored_after(options.stored_after) if options.stored_after else events
    )
    _write_or_show(live.report(), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Follow the table folders with a streaming job, until caught up or at an interval."""
    job = STREAM_JOBS[options.job](spark, options.folder)
    await_queries(
        job.start(
            {table: _resolve_table_path(spark, options, table) for table in job.tables},
            options.every,
        )
    )


def stream_result(spark: SparkSession, options: Namespace) -> None:
    """Read what a streaming job has stored so far; the job may be running."""
    _write_or_show(STREAM_JOBS[options.job](spark, options.folder).result(), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a lake folder."""
    function = discover_queries()[options.name]
    _write_or_show(
        function(spark, options.lake, **parse_parameters(function, dict(options.set))),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over a lake's tables and over what was published, all of which it can use by name."""
    if options.lake:
        Lake(spark, options.lake).create_views()
    for folder in options.published:
        sql_layer.register_tables_and_views(spark, folder)
    sql_layer.set_variables(spark, dict(options.set))
    _write_or_show(spark.sql(options.statement), options)


def _build_parser() -> ArgumentParser:
    def shared(*flags: str, **details: object) -> ArgumentParser:
        group = ArgumentParser(add_help=False)
        group.add_argument(*flags, **details)
        return group

    lake = shared(
        "--lake", required=True, help="folder that holds each table as <table>.parquet"
    )
    paths = shared(
        "--lake",
        help="folder that holds each table as <table>.parquet, unless its path is given",
    )
    for name in TABLES:
        paths.add_argument(_format_table_flag(name), metavar="PATH")
    history = shared(
        "--table", default=HISTORY.name, help="catalog name of the history table"
    )
    history.add_argument(
        "--layout",
        choices=[layout.name.lower() for layout in Layout],
        default="snapshot_and_day",
    )
    run_date = shared(
        "--run-date", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    output = shared(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    cut_off = shared(
        "--cut-off",
        action="store_true",
        help="ignore events stored after the snapshot's day",
    )
    checks = shared(
        "--run-log",
        metavar="PATH",
        help="folder of the run log; by default _runs/log in the history's",
    )
    checks.add_argument(
        "--threshold",
        type=float,
        default=0.1,
        help="the change in volume or GMV that is an alert",
    )
    checks.add_argument(
        "--fail-on-alert",
        action="store_true",
        help="end with a failure if the run raises an alert",
    )
    settings = shared(
        "--set", action="append", default=[], type=_pair, metavar="PARAMETER=VALUE"
    )
    folder = shared(
        "--folder", required=True, help="where the job keeps what it writes"
    )
    database = shared("--database", default="default")
    stream_job = shared("job", choices=STREAM_JOBS)

    parser = ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    listing = commands.add_parser(
        "list", help="Describe the named queries, or those whose name contains a text."
    )
    listing.add_argument("containing", nargs="?", default="")

    def command(
        run: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(snapshot, paths, history, run_date, cut_off)
    command(monitored_snapshot, paths, history, run_date, cut_off, checks, output)
    command(flow, paths, history, run_date, cut_off, checks, output)
    command(append_changes, paths, history, run_date)
    command(
        backfill,
        paths,
        history,
        *(shared(end, type=date.fromisoformat) for end in ("first_date", "last_date")),
    )
    command(reprocess, paths, history).add_argument(
        "snapshot_date", type=date.fromisoformat
    )
    command(register, paths, history)
    command(verify_history, paths).add_argument(
        "--fingerprints", required=True, metavar="PATH"
    )
    command(compact_history, paths, history, folder).add_argument(
        "--changes-only",
        action="store_true",
        help="also leave out rows that repeat the purchase's row before",
    )
    command(compact_events, paths, folder).add_argument(
        "source", choices=[table.name for table in EVENT_TABLES]
    )
    command(validate, paths, folder)
    command(load, paths, folder, database, output)
    command(publish_rollup, paths, folder, database)
    command(publish_reports, paths, folder)
    command(trail, paths, output).add_argument("purchase_id", type=int)
    command(refresh_gmv, paths, folder, output).add_argument(
        "--stored-after", type=date.fromisoformat
    )
    command(stream, paths, folder, stream_job).add_argument(
        "--every", metavar="'1 hour'"
    )
    command(stream_result, paths, folder, stream_job, output)
    command(
        query,
        lake,
        settings,
        output,
        shared("name", choices=discover_queries(), metavar="name"),
    )
    published = shared(
        "--published",
        action="append",
        default=[],
        metavar="FOLDER",
        help="where a job has published",
    )
    command(sql, shared("--lake"), published, settings, output).add_argument(
        "statement"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _print_queries(containing: str) -> None:
    for name, function in discover_queries().items():
        if containing in name:
            parameters = "".join(
                f" {parameter}={value}"
                for parameter, value in get_default_parameters(function).items()
            )
            description = textwrap.fill(" ".join(function.__doc__.split()), width=100)
            print(f"{name}{parameters}\n{textwrap.indent(description, '    ')}")


def _format_table_flag(table_name: str) -> str:
    return "--" + table_name.replace("_", "-")


def _resolve_table_path(spark: SparkSession, options: Namespace, table: Table) -> str:
    own_path = getattr(options, table.name)
    if not own_path and not options.lake:
        raise SystemExit(f"give --lake or {_format_table_flag(table.name)}")
    return own_path or Lake(spark, options.lake).path(table)


def _read_input_table(
    spark: SparkSession, options: Namespace, table: Table
) -> DataFrame:
    return read_table(spark, table, _resolve_table_path(spark, options, table))


def _resolve_event_folders(spark: SparkSession, options: Namespace) -> EventFolders:
    return EventFolders(
        *(_resolve_table_path(spark, options, table) for table in GMV_SOURCES)
    )


def _build_history_table(spark: SparkSession, options: Namespace) -> HistoryTable:
    return HistoryTable(
        spark,
        options.table,
        _resolve_table_path(spark, options, HISTORY),
        Layout[options.layout.upper()],
    )


def _build_monitored_job(spark: SparkSession, options: Namespace) -> MonitoredJob:
    history = _build_history_table(spark, options)
    run_log = RunLog(
        spark,
        f"{options.table}_runs",
        options.run_log or f"{history.location}/_runs/log",
    )
    settings = {
        name: getattr(options, name)
        for name in ("cut_off", "threshold", "fail_on_alert")
    }
    return MonitoredJob(
        _resolve_event_folders(spark, options), history, run_log, **settings
    )


def _check_run_alerts(job: MonitoredJob) -> DataFrame:
    """The job's logged runs with their alerts, newest first. If the job is to, it fails on an alert of the newest."""
    limits = AlertLimits(max_volume_drop=job.threshold, max_gmv_swing=job.threshold)
    runs = flag_run_alerts(
        job.log.read().withColumn("lake_id", lit(0)), limits
    ).orderBy(desc("started_at"))
    newest = runs.first()
    if raised := ",".join(name for name in ALERTS if newest[name]):
        if job.fail_on_alert:
            raise AlertError(f"snapshot {newest.snapshot_date} raised {raised}")
        log.warning("snapshot %s raised %s", newest.snapshot_date, raised)
    return runs.drop("lake_id")


def _write_or_show(result: DataFrame, options: Namespace, subfolder: str = "") -> None:
    if options.output:
        result.write.parquet(f"{options.output}/{subfolder}", compression="snappy")
    else:
        result.show(options.rows, truncate=False)
