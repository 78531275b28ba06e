"""Repair the history from events: backfill missing snapshots and reprocess incorrect ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tillroll.functions.dates import dates_between
from tillroll.plans.history import collect_snapshot_dates
from tillroll.plans.states import to_snapshot, counts_as_gmv, rebuild_snapshot
from tillroll.plans.timeline import in_force_on, build_state_periods
from tillroll.sources.history_table import HistoryTable, Layout, LayoutError
from tillroll.sources.lake import Events


def backfill(
    events: Events,
    history: HistoryTable,
    first_date: date,
    last_date: date,
    archive: DataFrame | None = None,
) -> list[date]:
    """Write a snapshot for each missing date in the range, and return those dates.

    ``archive`` holds history stored outside the table; its dates are not backfilled. The events are read
    and shuffled once, regardless of how many dates are missing.
    """
    existing_df = history.declare().read()
    if archive is not None:
        existing_df = existing_df.unionByName(archive)
    existing_dates = collect_snapshot_dates(
        existing_df.filter(col("snapshot_date").between(first_date, last_date))
    )
    missing_dates = [
        day for day in dates_between(first_date, last_date) if day not in existing_dates
    ]
    if missing_dates:
        periods_df = build_state_periods(
            events.known_on(missing_dates[-1]), since=missing_dates[0]
        ).filter(counts_as_gmv())
        daily_states_df = periods_df.withColumn(
            "listed_on", explode(F.filter(lit(missing_dates), in_force_on))
        )
        history.publish(to_snapshot(daily_states_df, col("listed_on")), *missing_dates)
    return missing_dates


def reprocess(events: Events, history: HistoryTable, snapshot_date: date) -> None:
    """Rebuild and overwrite one snapshot using the events known at the end of its day."""
    if history.layout is Layout.DAY:
        raise LayoutError(
            f"{history.name} mixes all snapshots in its files; compact it into another layout first"
        )
    history.publish(rebuild_snapshot(events, snapshot_date), snapshot_date)
