"""Checks on the snapshot history: key uniqueness, immutability and reconciliation with the source events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, xxhash64

from tillroll.functions.columns import differs
from tillroll.functions.money import to_amount, to_cents, total
from tillroll.plans.history import newest_rows, tracked_state
from tillroll.plans.states import get_current_state, exclusion_reason, rebuild_snapshot
from tillroll.sources.lake import Events
from tillroll.sources.schemas import EXTRA_INFO, HISTORY, PURCHASE


def count_key_violations(history: DataFrame) -> DataFrame:
    """Count the duplicated purchases in each snapshot and compute the value that a plain sum would double-count."""
    row = struct(*HISTORY.payload, "transaction_date")
    cents = to_cents("purchase_value")
    key_stats = history.groupBy("purchase_id", "snapshot_date").agg(
        count("*").alias("copies"),
        differs(F.min(row), F.max(row)).alias("conflicting"),
        (F.sum(cents) - F.max(cents)).alias("surplus"),
    )
    duplicate_key_count = count_if(col("copies") > 1)
    return key_stats.groupBy("snapshot_date").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("purchase_count"),
        duplicate_key_count.alias("repeated_purchases"),
        count_if("conflicting").alias("conflicting_purchases"),
        total("surplus").alias("surplus_value"),
        (duplicate_key_count == 0).alias("key_holds"),
    )


def fingerprints(history: DataFrame) -> DataFrame:
    """Compute a checksum of each snapshot's rows, including duplicates, independent of row order and file layout.

    The checksum is the sum of the 64-bit row hashes, so it costs little more than a scan. It detects accidental
    changes but does not protect against deliberate tampering.
    """
    row_hash = xxhash64(*HISTORY.columns).cast("decimal(28,0)")
    return history.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        F.sum(row_hash).cast("string").alias("fingerprint"),
    )


def find_altered_snapshots(
    history: DataFrame, saved_fingerprints: DataFrame
) -> DataFrame:
    """Return the saved ``fingerprints`` of snapshots that have since been modified or deleted."""
    return saved_fingerprints.join(
        fingerprints(history),
        ["snapshot_date", "row_count", "fingerprint"],
        "left_anti",
    )


def find_stale_purchases(
    history: DataFrame, purchase_events: DataFrame, extra_events: DataFrame
) -> DataFrame:
    """Find purchases that no longer qualify but whose latest history row still counts toward current GMV."""
    states = get_current_state(purchase_events, PURCHASE, "purchase_status").join(
        get_current_state(extra_events, EXTRA_INFO, "subsidiary").select(
            "purchase_id", "subsidiary"
        ),
        "purchase_id",
        "left",
    )
    eligibility = states.select(
        "purchase_id",
        exclusion_reason().alias("reason"),
        col("purchase_status").alias("current_status"),
    )
    return (
        newest_rows(history, "subsidiary")
        .join(eligibility, "purchase_id", "left")
        .select(
            "purchase_id",
            when(col("current_status").isNull(), "no_purchase")
            .otherwise(col("reason"))
            .alias("reason"),
            "current_status",
            col("snapshot_date").alias("last_snapshot_date"),
            "order_date",
            "subsidiary",
            col("purchase_value").alias("counted_value"),
        )
        .filter(col("reason").isNotNull())
    )


def diff_snapshot_against_replay(
    history: DataFrame, events: Events, snapshot_date: date
) -> DataFrame:
    """Return the purchases that differ between a stored snapshot and the same snapshot rebuilt from the events."""
    stored_rows = newest_rows(
        history.filter(col("snapshot_date") == snapshot_date), "subsidiary"
    )
    rebuilt_rows = rebuild_snapshot(events, snapshot_date)
    stored = col("stored")
    rebuilt = col("rebuilt")
    diff_type = (
        when(rebuilt.isNull(), "only_stored")
        .when(stored.isNull(), "only_rebuilt")
        .otherwise("differs")
    )
    return (
        stored_rows.select(
            "purchase_id", "purchase_value", tracked_state().alias("stored")
        )
        .join(
            rebuilt_rows.select("purchase_id", tracked_state().alias("rebuilt")),
            "purchase_id",
            "full",
        )
        .filter(differs(stored, rebuilt))
        .select(
            "purchase_id",
            diff_type.alias("finding"),
            col("purchase_value").alias("stored_value"),
            to_amount(rebuilt.cents).alias("rebuilt_value"),
            stored.subsidiary.alias("stored_subsidiary"),
            rebuilt.subsidiary.alias("rebuilt_subsidiary"),
        )
    )
