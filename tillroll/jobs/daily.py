"""Daily snapshot job, run standalone or as part of the daily pipeline.

Every run rereads all events, so late-arriving corrections reach the snapshot regardless of the delay.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillroll.functions.columns import differs
from tillroll.functions.dates import ONE_DAY
from tillroll.plans.history import newest_rows, tracked_state
from tillroll.plans.states import build_snapshot, rebuild_snapshot
from tillroll.reports import gmv
from tillroll.sources.history_table import HistoryTable
from tillroll.sources.lake import EventFolders, Events
from tillroll.sources.schemas import HISTORY
from tillroll.workspace import materialize


class StageFailedError(RuntimeError):
    """Raised when a stage of the daily pipeline fails. Downstream stages do not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def get_snapshot_date(run_date: date) -> date:
    """Return the snapshot date, which is the day before ``run_date``."""
    return run_date - ONE_DAY


def run_snapshot(
    folders: EventFolders,
    history: HistoryTable,
    run_date: date,
    *,
    cut_off: bool = False,
) -> None:
    """Add the run's snapshot to the history table, creating the table if needed.

    Events stored between midnight and the run are included by default. Setting ``cut_off`` excludes them, so a
    rerun on a later day produces an identical snapshot.
    """
    snapshot_date = get_snapshot_date(run_date)
    build_fn = rebuild_snapshot if cut_off else build_snapshot
    snapshot_df = build_fn(folders.read(history.spark), snapshot_date)
    history.publish(snapshot_df, snapshot_date)


def run_flow(
    folders: EventFolders,
    history: HistoryTable,
    run_date: date,
    *,
    cut_off: bool = False,
) -> DataFrame:
    """Write the snapshot, register its partitions, and return current GMV from the catalog table."""
    snapshot_date = get_snapshot_date(run_date)
    with stage("snapshot"):
        build_fn = rebuild_snapshot if cut_off else build_snapshot
        history.write_snapshots(
            build_fn(folders.read(history.spark), snapshot_date), snapshot_date
        )
    with stage("partition registration"):
        history.register_snapshots(snapshot_date)
    return run_report_stage(history)


def run_report_stage(history: HistoryTable) -> DataFrame:
    with stage("report"):
        return materialize(gmv.current(history.read()), "gmv-report").orderBy(
            "transaction_date", "subsidiary"
        )


def append_changes(
    events: Events,
    history: HistoryTable,
    snapshot_date: date,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Write only purchases that are new or differ from their latest row, and return them with a ``change_type``.

    ``archive`` holds older history stored outside the table. No tombstone is written when a purchase stops counting
    toward GMV, so always read this history by latest row per purchase, never by latest snapshot.
    """
    history_df = history.declare().read()
    prior_history_df = (
        history_df if archive is None else history_df.unionByName(archive)
    ).filter(col("snapshot_date") < snapshot_date)
    last_known_df = newest_rows(prior_history_df, "subsidiary").select(
        "purchase_id", tracked_state().alias("last_known")
    )
    change_type = when(col("last_known").isNull(), "new").otherwise("changed")
    changes_df = materialize(
        build_snapshot(events, snapshot_date)
        .join(last_known_df, "purchase_id", "left")
        .filter(differs(tracked_state(), "last_known"))
        .select(*HISTORY.columns, change_type.alias("change_type")),
        "snapshot-changes",
    )
    history.publish(changes_df, snapshot_date)
    return changes_df


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap exceptions from the block in a ``StageFailedError`` that identifies the pipeline stage."""
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
