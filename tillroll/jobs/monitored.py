"""Daily snapshot job with post-write validation and one log record per run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.columns import concat_true_condition_names, or_zero
from tillroll.functions.money import to_amount, unrounded_cents
from tillroll.jobs.daily import run_report_stage, get_snapshot_date, stage
from tillroll.operators.stacking import union_by_name
from tillroll.plans.history import newest_rows
from tillroll.plans.states import (
    to_snapshot,
    counts_as_gmv,
    find_hot_items,
    join_states,
)
from tillroll.plans.validation import is_valid
from tillroll.sources.catalog import create_table_if_not_exists
from tillroll.sources.history_table import HistoryTable
from tillroll.sources.lake import EventFolders
from tillroll.sources.schemas import FAILURE, SUCCESS, Table
from tillroll.workspace import cached, materialize

RUN_LOG_SCHEMA = """
    run_id string, snapshot_date date, status string,
    rows_received bigint, rows_discarded bigint, rows_deduplicated bigint, rows_written bigint, gmv double,
    started_at timestamp, finished_at timestamp, duration_seconds double, error_message string, alerts string
"""


class WriteValidationError(RuntimeError):
    """Raised when the stored snapshot does not match the computed one."""


class AlertError(RuntimeError):
    """Raised when the change from the previous snapshot exceeds a threshold. The snapshot is already written and logged."""


class RunResult(NamedTuple):
    """A run's log record and per-subsidiary comparison with the previous snapshot. A null subsidiary marks the grand total."""

    record: DataFrame
    comparison: DataFrame


@dataclass(frozen=True)
class RunLog:
    """An append-only catalog table of runs. Failed runs have nulls for metrics that were not computed."""

    spark: SparkSession
    name: str
    location: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, record: Mapping[str, object]) -> None:
        schema = StructType.fromDDL(RUN_LOG_SCHEMA)
        create_table_if_not_exists(
            self.spark,
            self.name,
            schema,
            self.location,
            "One record per run of the daily snapshot",
        )
        values = [lit(record.get(field.name)).cast(field.dataType) for field in schema]
        self.spark.range(1, numPartitions=1).select(*values).write.insertInto(self.name)

    @contextmanager
    def recording(self, snapshot_date: date) -> Iterator[dict[str, object]]:
        """Yield a run record for the caller to populate, and append it to the log on success or failure."""
        started_at = datetime.now(timezone.utc)
        record = {
            "run_id": uuid.uuid4().hex,
            "snapshot_date": snapshot_date,
            "status": FAILURE,
        }
        try:
            yield record
            record["status"] = SUCCESS
        except Exception as error:
            record["error_message"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            finished_at = max(datetime.now(timezone.utc), started_at)
            duration = (finished_at - started_at).total_seconds()
            self.append(
                {
                    **record,
                    "started_at": started_at,
                    "finished_at": finished_at,
                    "duration_seconds": duration,
                }
            )


@dataclass(frozen=True)
class MonitoredJob:
    """Write a snapshot, read it back, and fail if any subsidiary's row count or GMV differs from the computed value.

    An alert fires when the purchase count drops or GMV changes by more than ``threshold`` relative to the previous
    snapshot, per subsidiary or overall. With ``fail_on_alert``, the job then fails after logging the run. ``archive``
    holds older history stored outside the table.
    """

    folders: EventFolders
    history: HistoryTable
    log: RunLog
    cut_off: bool = False
    threshold: float = 0.1
    fail_on_alert: bool = False
    archive: DataFrame | None = None

    def run(self, run_date: date) -> RunResult:
        """Run the daily snapshot. Failures are logged and re-raised."""
        with self._logged(run_date) as record:
            comparison_df = self._write_and_check(record)
        return RunResult(
            self.log.read().filter(col("run_id") == record["run_id"]), comparison_df
        )

    def run_flow(self, run_date: date) -> DataFrame:
        """Run the daily snapshot and return current GMV, logging both stages as a single run."""
        with self._logged(run_date) as record:
            with stage("snapshot"):
                self._write_and_check(record)
            return run_report_stage(self.history)

    @contextmanager
    def _logged(self, run_date: date) -> Iterator[dict[str, object]]:
        with self.log.recording(get_snapshot_date(run_date)) as record:
            yield record
        if self.fail_on_alert and record["alerts"]:
            raise AlertError(
                f"snapshot {record['snapshot_date']} raised {record['alerts']}"
            )

    def _write_and_check(self, record: dict[str, object]) -> DataFrame:
        """Write and validate the snapshot. Each source is shuffled once into a summary reused for the snapshot and input metrics."""
        snapshot_date, events = record["snapshot_date"], self.folders.read(
            self.history.spark
        )
        if self.cut_off:
            events = events.known_on(snapshot_date)
        with ExitStack() as stack:
            summary_dfs = [
                stack.enter_context(cached(_summarize_events_by_id(df, table)))
                for table, df in events.sources.items()
            ]
            record.update(_collect_input_metrics(summary_dfs).asDict())
            state_dfs = (
                summary_df.filter(col("valid") > 0).select(
                    summary_df.columns[0], "state.*"
                )
                for summary_df in summary_dfs
            )
            gmv_purchases_df = join_states(
                *state_dfs, find_hot_items(events.purchases)
            ).filter(counts_as_gmv())
            snapshot_df = stack.enter_context(
                cached(to_snapshot(gmv_purchases_df, snapshot_date))
            )
            self.history.publish(snapshot_df, snapshot_date)
            comparison_df = materialize(
                self._compare(snapshot_df, snapshot_date), "run-checks"
            )

        is_total_row = col("subsidiary").isNull()
        metrics = comparison_df.agg(
            F.max(when(is_total_row, col("purchase_count"))).alias("rows_written"),
            F.max(when(is_total_row, col("gmv"))).alias("gmv"),
            concat_true_condition_names(
                {alert: bool_or(alert) for alert in ("volume_drop", "gmv_swing")}
            ).alias("alerts"),
            F.min(when(~col("as_computed"), col("subsidiary"))).alias("mismatch"),
        ).first()
        record.update(metrics.asDict())
        if metrics.mismatch is not None:
            raise WriteValidationError(
                f"snapshot {snapshot_date} is not stored as computed for {metrics.mismatch!r}"
            )
        return comparison_df.drop("as_computed")

    def _compare(self, computed_df: DataFrame, snapshot_date: date) -> DataFrame:
        history_df = self.history.read()
        full_history_df = (
            history_df if self.archive is None else history_df.unionByName(self.archive)
        )
        previous_date = (
            full_history_df.filter(col("snapshot_date") < snapshot_date)
            .agg(F.max("snapshot_date"))
            .first()[0]
        )
        snapshots = {
            "computed": computed_df,
            "stored": self.history.snapshots(snapshot_date),
            "previous": newest_rows(
                full_history_df.filter(col("snapshot_date") == previous_date),
                "subsidiary",
            ),
        }
        subtotals_df = union_by_name(
            df.groupBy("subsidiary").agg(
                count("*").alias(f"{label}_count"),
                F.sum(unrounded_cents("purchase_value")).alias(f"{label}_cents"),
            )
            for label, df in snapshots.items()
        )
        with_totals_df = subtotals_df.withColumn(
            "subsidiary", explode(array("subsidiary", lit(None)))
        )
        with_placeholder_df = union_by_name(
            [with_totals_df, self.history.spark.range(1, numPartitions=1).select()]
        )
        counts = {label: or_zero(F.sum(f"{label}_count")) for label in snapshots}
        cents = {
            label: or_zero(F.round(F.sum(f"{label}_cents"))) for label in snapshots
        }
        return with_placeholder_df.groupBy("subsidiary").agg(
            lit(previous_date).cast("date").alias("previous_date"),
            counts["stored"].alias("purchase_count"),
            counts["previous"].alias("previous_count"),
            to_amount(cents["stored"]).alias("gmv"),
            to_amount(cents["previous"]).alias("previous_gmv"),
            (
                counts["previous"] - counts["stored"]
                > counts["previous"] * self.threshold
            ).alias("volume_drop"),
            (
                F.abs(cents["stored"] - cents["previous"])
                > F.abs(cents["previous"]) * self.threshold
            ).alias("gmv_swing"),
            (
                (counts["stored"] == counts["computed"])
                & (cents["stored"] == cents["computed"])
            ).alias("as_computed"),
        )


def _summarize_events_by_id(events_df: DataFrame, table: Table) -> DataFrame:
    """Return the ``received`` and ``valid`` event counts and the latest valid ``state`` per ID, including null IDs."""
    latest_state = F.max(
        when(is_valid(table), struct(*table.precedence(table.payload[-1])))
    )
    return events_df.groupBy(table.key).agg(
        latest_state.alias("state"),
        count("*").alias("received"),
        count_if(is_valid(table)).alias("valid"),
    )


def _collect_input_metrics(summary_dfs: list[DataFrame]) -> Row:
    received_count = or_zero(F.sum("received"))
    valid_count = or_zero(F.sum("valid"))
    return (
        union_by_name(
            summary_df.select("received", "valid") for summary_df in summary_dfs
        )
        .agg(
            received_count.alias("rows_received"),
            (received_count - valid_count).alias("rows_discarded"),
            (valid_count - count_if(col("valid") > 0)).alias("rows_deduplicated"),
        )
        .first()
    )
