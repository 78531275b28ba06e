"""Queries over the snapshot history, where every run records each purchase again and reruns can add duplicates."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    from_json,
    get,
    getbit,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.functions.columns import differs, or_zero, record
from tillroll.functions.dates import date_array, dates_between
from tillroll.functions.money import to_cents, sum_amount_or_null, unrounded_cents
from tillroll.operators.latest import latest_by_key, top_row_by_key
from tillroll.operators.sizing import compute_with_sized_tasks
from tillroll.operators.skew import aggregate_and_partition
from tillroll.sources.schemas import HISTORY

# The columns that determine a purchase's contribution to GMV.
TRACKED_COLUMNS = ("order_date", "release_date", "purchase_value", "subsidiary")
RUNS_PER_MASK = 62


def newest_rows(history: DataFrame, through: str | None = None) -> DataFrame:
    """Return each purchase's row from the latest snapshot containing it, with the columns up to ``through``."""
    latest_rows = top_row_by_key(history, ["purchase_id"], HISTORY.precedence(through))
    return compute_with_sized_tasks(latest_rows, history, purpose="newest-rows")


def deduplicate_history(history: DataFrame, through: str | None = None) -> DataFrame:
    """Remove duplicates left by reruns, keeping one row per purchase and snapshot."""
    return latest_by_key(
        history, ["purchase_id", "snapshot_date"], HISTORY.precedence(through)
    )


def deduplicate_and_partition_history(
    history: DataFrame, through: str | None = "subsidiary"
) -> DataFrame:
    """Apply ``deduplicate_history`` and partition for windows over a purchase, which has at most one row per run."""
    return aggregate_and_partition(
        history, "purchase_id", lambda df: deduplicate_history(df, through)
    )


def get_state_run_ranges(history: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return each purchase's states with the ranges of consecutive runs that contain them.

    ``first_run`` and ``last_run`` are inclusive indexes into the sorted ``run_dates``. Rows are first reduced to
    bitmasks with one bit per run, using a hash aggregate that removes duplicates without sorting, so later steps
    process about one row per purchase. Long ranges are split every ``RUNS_PER_MASK`` runs.
    """
    start_date = run_dates[0] if run_dates else date.min
    index_by_day = [
        bisect_left(run_dates, day)
        for day in dates_between(start_date, max(run_dates, default=start_date))
    ]
    run_index = from_json(lit(json.dumps(index_by_day)), "array<int>")[
        datediff("snapshot_date", lit(start_date))
    ]
    run_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), run_index % RUNS_PER_MASK
    )
    state_groups = history.groupBy(
        "purchase_id",
        *HISTORY.payload,
        (run_index - run_index % RUNS_PER_MASK).alias("base"),
    )
    # If a rerun wrote conflicting states, keep the one that sorts highest.
    state_window = Window.partitionBy("purchase_id", "base").orderBy(
        *map(desc_nulls_last, HISTORY.payload)
    )
    superseded_mask = or_zero(
        bit_or("listed").over(state_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    active_mask = col("held")

    def find_boundary_runs(neighbour_mask: Column) -> Column:
        boundary_mask = active_mask.bitwiseAND(bitwise_not(neighbour_mask))
        positions = sequence(lit(0), lit(min(len(run_dates), RUNS_PER_MASK)))
        return transform(
            F.filter(positions, lambda i: getbit(boundary_mask, i) == 1),
            lambda i: col("base") + i,
        )

    boundaries = (
        find_boundary_runs(shiftleft(active_mask, 1)),
        find_boundary_runs(shiftright(active_mask, 1)),
    )
    return (
        state_groups.agg(bit_or(run_bit).alias("listed"))
        .repartition("purchase_id")
        .withColumn("held", col("listed").bitwiseAND(bitwise_not(superseded_mask)))
        .select(
            "*",
            inline(
                zip_with(
                    *boundaries,
                    lambda first, last: record(first_run=first, last_run=last),
                )
            ),
        )
        .drop("base", "listed", "held")
    )


def compute_totals_per_run(
    history: DataFrame,
    *columns: str,
    in_cents: Callable[[str], Column] = unrounded_cents,
) -> DataFrame:
    """Return the deduplicated ``purchase_count`` and rounded total ``cents`` per ``snapshot_date`` and ``columns``.

    Run ranges are aggregated first, so only their totals are exploded to one row per run.
    """
    run_dates = sorted(collect_snapshot_dates(history))
    first_run = col("first_run")
    last_run = col("last_run")
    return (
        get_state_run_ranges(history, run_dates)
        .groupBy(first_run, last_run, *columns)
        .agg(
            count("*").alias("purchases"),
            F.sum(in_cents("purchase_value")).alias("cents"),
        )
        .withColumn(
            "snapshot_date",
            explode(
                F.slice(date_array(run_dates), first_run + 1, last_run - first_run + 1)
            ),
        )
        .groupBy("snapshot_date", *columns)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            F.round(F.sum("cents")).cast("bigint").alias("cents"),
        )
    )


def known_on(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the snapshots up to and including ``as_of_date``."""
    return history.filter(col("snapshot_date") <= as_of_date)


def latest_snapshot_date(history: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery that allows partition pruning."""
    return history.agg(F.max("snapshot_date")).scalar()


def collect_snapshot_dates(history: DataFrame) -> set[date]:
    """Collect the distinct snapshot dates to the driver; at most one value per calendar day is fetched."""
    return {day for (day,) in history.select("snapshot_date").distinct().collect()}


def with_adjacent_runs(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``previous_run`` and ``next_run``, the snapshot dates in ``history`` just before and after each row's.

    The lookup table has only one row per run date, so it is safe to broadcast.
    """
    run_dates = (
        history.select("snapshot_date")
        .distinct()
        .agg(sort_array(collect_list("snapshot_date")).alias("all"))
    )
    adjacent_runs = run_dates.select(
        "all", posexplode("all").alias("position", "snapshot_date")
    ).select(
        "snapshot_date",
        get("all", col("position") - 1).alias("previous_run"),
        get("all", col("position") + 1).alias("next_run"),
    )
    return df.join(broadcast(adjacent_runs), "snapshot_date")


def diff_consecutive_runs(history: DataFrame) -> DataFrame:
    """Return each purchase's ``old`` and ``new`` tracked columns wherever they differ between consecutive runs.

    A side is null if the purchase is absent from that run. Changes occur only at run range boundaries, so each range
    uses ``lag`` to get its old state and ``lead`` to detect whether the next run dropped the purchase.
    """
    run_dates = sorted(collect_snapshot_dates(history))
    window = Window.partitionBy("purchase_id").orderBy("first_run")
    state = struct(*TRACKED_COLUMNS)
    first_run = col("first_run")
    last_run = col("last_run")
    run_index = col("run")
    run_ranges = get_state_run_ranges(history, run_dates).withColumns(
        {
            "before": when(
                lag(last_run).over(window) == first_run - 1, lag(state).over(window)
            ),
            "dropped_by": when(
                differs(lead(first_run).over(window), last_run + 1), last_run + 1
            ),
        }
    )
    transitions = array(
        record(run=first_run, old="before", new=state),
        record(run="dropped_by", old=state, new=lit(None)),
    )
    return (
        run_ranges.select("purchase_id", inline(transitions))
        .filter(run_index.between(1, len(run_dates) - 1) & differs("old", "new"))
        .withColumns(
            {
                "snapshot_date": get(date_array(run_dates), run_index),
                "previous_date": get(date_array(run_dates), run_index - 1),
            }
        )
    )


def tracked_state() -> Column:
    """Return the tracked columns as a comparable struct, with the purchase value in cents."""
    return struct(
        "order_date",
        "release_date",
        to_cents("purchase_value").alias("cents"),
        "subsidiary",
    )


def partition_totals(
    history: DataFrame, without: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Return control totals of the stored rows, including duplicates, per snapshot and order date.

    Totals named in ``without`` are skipped; only ``purchase_count`` requires shuffling every purchase.
    Pass the full history's ``row_count`` if known, to avoid an extra scan for task sizing.
    """
    totals = history.groupBy("snapshot_date", "transaction_date").agg(
        count("*").alias("row_count"),
        count_distinct("purchase_id").alias("purchase_count"),
        count_if(col("purchase_value").isNull()).alias("null_value_count"),
        sum_amount_or_null(unrounded_cents("purchase_value")).alias("value_sum"),
    )
    return compute_with_sized_tasks(
        totals.drop(*without), history, purpose="partition-totals", row_count=row_count
    )
