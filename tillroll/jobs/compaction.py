"""Write compacted copies of the history table and event logs without modifying the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from tillroll.functions.columns import differs, or_zero
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.plans.history import (
    deduplicate_and_partition_history,
    deduplicate_history,
)
from tillroll.plans.states import deduplicate_by_timestamp
from tillroll.plans.validation import get_valid_events
from tillroll.sources.history_table import HistoryTable
from tillroll.sources.schemas import HISTORY, STORED_AT, Table
from tillroll.workspace import cached


class DuplicateKeyError(RuntimeError):
    """Raised when a purchase appears more than once in a snapshot."""


def compact_history(
    history_df: DataFrame, target_table: HistoryTable, *, changes_only: bool = False
) -> int:
    """Write the history to a new table, dropping duplicates from reruns, and validate key uniqueness.

    With ``changes_only``, also drop rows that are unchanged from the purchase's previous row.
    Returns the target table's row count, as measured during validation.
    """
    with cached(
        get_changed_rows(history_df)
        if changes_only
        else deduplicate_history(history_df)
    ) as compacted_df:
        target_table.create_from(compacted_df)
    return require_unique_key(target_table)


def get_changed_rows(history_df: DataFrame) -> DataFrame:
    """Return each purchase's first row and every row that differs from the previous one.

    Reports that use the latest row per purchase produce the same GMV from this result as from the full history,
    for any as-of date. The result no longer shows when a purchase dropped out of the snapshots.
    """
    state = struct(*HISTORY.payload, "transaction_date")
    previous_state = lag(state).over(
        Window.partitionBy("purchase_id").orderBy("snapshot_date")
    )
    deduplicated_df = deduplicate_and_partition_history(history_df, through=None)
    return (
        deduplicated_df.withColumn("changed", differs(state, previous_state))
        .filter("changed")
        .select(*HISTORY.columns)
    )


def require_unique_key(history: HistoryTable) -> int:
    """Return the row count, or raise ``DuplicateKeyError`` if (``snapshot_date``, ``purchase_id``) is not unique."""
    key_counts_df = history.read().groupBy("snapshot_date", "purchase_id").count()
    key_count, duplicate_key_count = key_counts_df.agg(
        count("*"), count_if(col("count") > 1)
    ).first()
    if duplicate_key_count:
        raise DuplicateKeyError(
            f"{history.name} repeats {duplicate_key_count} pairs of snapshot date and purchase"
        )
    return key_count


def compact_event_log(
    events_df: DataFrame, table: Table, output_path: str
) -> DataFrame:
    """Write the result of ``deduplicate_consecutive_events`` to a new folder and read it back."""
    changes_df = deduplicate_consecutive_events(events_df, table)
    changes_df.write.parquet(output_path, compression="snappy")
    return events_df.sparkSession.read.schema(changes_df.schema).parquet(output_path)


def deduplicate_consecutive_events(events_df: DataFrame, table: Table) -> DataFrame:
    """Return valid events whose payload differs from the key's previous event, preserving every historical state.

    Each row includes its ``version`` within the key and ``last_sent_at``, the time of its last consecutive resend.
    """

    def collapse_duplicate_runs(df: DataFrame, order: KeyOrder) -> DataFrame:
        deduplicated_df = deduplicate_by_timestamp(df, table).select(
            table.key,
            STORED_AT,
            "transaction_date",
            struct(*table.payload).alias("payload"),
        )
        is_change = differs("payload", "previous.payload").cast("bigint")
        change_counts_df = order.before(
            order.before(deduplicated_df, previous=order.previous_row("payload")),
            changes=(F.sum, is_change),
        )
        return change_counts_df.groupBy(
            table.key, (or_zero("changes") + is_change).alias("version")
        ).agg(
            F.min(struct(STORED_AT, "transaction_date", "payload.*")).alias("first"),
            F.max(STORED_AT).alias("last_sent_at"),
        )

    versions_df = apply_in_key_order(
        get_valid_events(events_df, table),
        KeyOrder([table.key], [STORED_AT]),
        collapse_duplicate_runs,
    )
    return versions_df.select("*", "first.*").select(
        *table.columns, "version", "last_sent_at"
    )
