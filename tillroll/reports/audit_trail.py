"""Audit reports on each purchase's snapshot history and the changes between consecutive runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from tillroll.functions.columns import differs, concat_true_condition_names, record
from tillroll.functions.dates import date_array, truncate_to_month
from tillroll.functions.money import to_cents, total
from tillroll.operators.stacking import union_by_name
from tillroll.plans.history import (
    TRACKED_COLUMNS,
    known_on,
    latest_snapshot_date,
    get_state_run_ranges,
    newest_rows,
    collect_snapshot_dates,
    diff_consecutive_runs,
    compute_totals_per_run,
    with_adjacent_runs,
    deduplicate_history,
)
from tillroll.sources.schemas import HISTORY


def get_state_as_of(history: DataFrame, reference_date: date) -> DataFrame:
    """Return each purchase's latest row as of a date, flagging whether it is in the latest snapshot as of that date."""
    history_as_of = known_on(history, reference_date)
    in_latest_snapshot = col("snapshot_date") == latest_snapshot_date(history_as_of)
    return newest_rows(history_as_of).select(
        *HISTORY.columns, in_latest_snapshot.alias("still_listed")
    )


def build_unchanged_periods(
    history: DataFrame, purchase_id: int | None = None
) -> DataFrame:
    """Collapse the snapshot rows of one or all purchases into periods of unchanged state (SCD Type 2).

    A run that omits the purchase ends a period; a day without a run does not.
    """
    snapshot_rows = (
        history
        if purchase_id is None
        else history.filter(col("purchase_id") == purchase_id)
    )
    run_dates = sorted(collect_snapshot_dates(history))
    run_date_array = date_array(run_dates)
    run_window = Window.partitionBy("purchase_id").orderBy("first_run")
    state = struct(*HISTORY.payload)
    follows_gap = differs(col("first_run") - 1, lag("last_run").over(run_window))
    return (
        get_state_run_ranges(snapshot_rows, run_dates)
        .withColumn(
            "opens_period", follows_gap | differs(state, lag(state).over(run_window))
        )
        .withColumn("version", count_if("opens_period").over(run_window))
        .groupBy("purchase_id", "version", *HISTORY.payload)
        .agg(
            run_date_array[F.min("first_run")].alias("first_snapshot_date"),
            run_date_array[F.max("last_run")].alias("last_snapshot_date"),
            F.sum(col("last_run") - col("first_run") + 1).alias("snapshot_count"),
            (F.max("last_run") == len(run_dates) - 1).alias("is_current"),
        )
        .select(
            "purchase_id",
            "version",
            "first_snapshot_date",
            "last_snapshot_date",
            "snapshot_count",
            *HISTORY.payload,
            "is_current",
        )
    )


def get_changes_between_runs(history: DataFrame) -> DataFrame:
    """Return the purchases that each run added, removed or changed."""
    old, new = col("old"), col("new")
    changed_columns = concat_true_condition_names(
        {name: differs(old[name], new[name]) for name in TRACKED_COLUMNS}
    )
    return diff_consecutive_runs(history).select(
        "snapshot_date",
        "purchase_id",
        "previous_date",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old.purchase_value.alias("old_value"),
        new.purchase_value.alias("new_value"),
    )


def build_change_bridge(history: DataFrame) -> DataFrame:
    """Reconcile each subsidiary's opening and closing GMV between consecutive runs.

    closing = opening + added + moved_in + repriced - removed - moved_out, to the cent.
    """

    def build_entry(side: str, other_side: str) -> Column:
        return record(
            side=lit(side), row=side, other_subsidiary=f"{other_side}.subsidiary"
        )

    is_new = col("side") == "new"
    cents = to_cents("row.purchase_value")
    same_subsidiary = col("other_subsidiary") == col("row.subsidiary")
    bridge_line = (
        when(
            col("other_subsidiary").isNull(), when(is_new, "added").otherwise("removed")
        )
        .when(same_subsidiary, "repriced")
        .otherwise(when(is_new, "moved_in").otherwise("moved_out"))
    )
    changes = (
        diff_consecutive_runs(history)
        .select(
            "snapshot_date",
            inline(array(build_entry("old", "new"), build_entry("new", "old"))),
        )
        .filter(col("row").isNotNull())
        .withColumns(
            {
                "line": bridge_line,
                "cents": when(same_subsidiary & ~is_new, -cents).otherwise(cents),
            }
        )
        .select("snapshot_date", "row.subsidiary", "line", "cents")
    )
    closing = record(
        line=lit("closing"),
        snapshot_date=when(isnotnull("previous_run"), col("snapshot_date")),
    )
    opening = record(line=lit("opening"), snapshot_date="next_run")
    balances = with_adjacent_runs(
        compute_totals_per_run(history, "subsidiary", in_cents=to_cents), history
    ).select("subsidiary", "cents", inline(array(closing, opening)))
    line_names = (
        "opening",
        "added",
        "removed",
        "moved_in",
        "moved_out",
        "repriced",
        "closing",
    )
    return (
        union_by_name([changes, balances.dropna(subset=["snapshot_date"])])
        .groupBy("snapshot_date", "subsidiary")
        .agg(*(total("cents", col("line") == name).alias(name) for name in line_names))
    )


def draw_audit_sample(
    history: DataFrame, snapshot_date: date, per_stratum: int
) -> DataFrame:
    """Draw a weighted sample from one snapshot, stratified by order month and subsidiary.

    Selects the purchases whose ids have the smallest SHA-256 hashes, so an auditor can reproduce it with any tool.
    Each task keeps only its local top ``per_stratum`` rows for each stratum before the shuffle.
    """
    stratum_columns = ["order_month", "subsidiary"]
    snapshot = deduplicate_history(
        history.filter(col("snapshot_date") == snapshot_date), "subsidiary"
    )
    population = snapshot.withColumn("order_month", truncate_to_month("order_date"))
    hash_window = Window.partitionBy(*stratum_columns).orderBy(
        sha2(col("purchase_id").cast("string"), 256)
    )
    sample = population.withColumn("position", row_number().over(hash_window)).filter(
        col("position") <= per_stratum
    )
    stratum_size = col("stratum_size")
    return sample.join(
        population.groupBy(*stratum_columns).agg(count("*").alias("stratum_size")),
        stratum_columns,
    ).select(
        "purchase_id",
        *stratum_columns,
        "purchase_value",
        stratum_size,
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
    )
