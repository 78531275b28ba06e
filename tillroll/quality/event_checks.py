"""Data quality checks for individual event sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import percent, record
from tillroll.functions.dates import truncate_to_date, truncate_to_month
from tillroll.functions.text import normalize_to_allowed_value
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.operators.stacking import union_by_name
from tillroll.plans.validation import is_valid, get_valid_events
from tillroll.sources.lake import Sources, union_sources
from tillroll.sources.schemas import STATUSES, STORED_AT, SUBSIDIARIES, Table

ALLOWED_VALUES = {"purchase_status": STATUSES, "subsidiary": SUBSIDIARIES}


def compute_source_metrics(sources: Sources) -> DataFrame:
    """Count the events received, discarded as invalid, deduplicated and kept as current state, per source."""

    def count_events(events: DataFrame, table: Table) -> DataFrame:
        received_count = count("*")
        valid_count = count_if(is_valid(table))
        valid_key_count = count_distinct(when(is_valid(table), col(table.key)))
        return events.agg(
            received_count.alias("rows_received"),
            (received_count - valid_count).alias("rows_discarded"),
            percent(received_count - valid_count, received_count).alias(
                "invalid_percent"
            ),
            (valid_count - valid_key_count).alias("events_deduplicated"),
            valid_key_count.alias("rows_kept"),
        )

    return union_sources(sources, count_events)


def count_required_nulls(sources: Sources) -> DataFrame:
    """Count nulls in every column declared not null or required by validation, in one scan per source."""

    def count_nulls(events: DataFrame, table: Table) -> DataFrame:
        column_metrics = [
            record(
                column_name=lit(name),
                row_count=count("*"),
                null_count=count_if(isnull(name)),
                null_percent=percent(count_if(isnull(name)), count("*")),
                last_null_at=F.max(when(isnull(name), col(STORED_AT))),
            )
            for name in table.columns
            if name in table.not_null + table.mandatory
        ]
        return events.agg(array(*column_metrics).alias("figures")).select(
            inline("figures")
        )

    return union_sources(sources, count_nulls)


def find_conflicting_events(sources: Sources) -> DataFrame:
    """Find keys with conflicting valid events at the same timestamp, where the tie-breaker decides the state."""

    def find_conflicts(events: DataFrame, table: Table) -> DataFrame:
        def find_conflicting_timestamps(df: DataFrame, order: KeyOrder) -> DataFrame:
            variants = df.groupBy(table.key, STORED_AT, *table.payload).count()
            counts_by_timestamp = variants.groupBy(table.key, STORED_AT).agg(
                F.sum("count").alias("event_count"), count("*").alias("variant_count")
            )
            return order.overall(
                counts_by_timestamp, last_at=(F.max, STORED_AT)
            ).filter(col("variant_count") > 1)

        conflicts = apply_in_key_order(
            get_valid_events(events, table),
            KeyOrder([table.key], [STORED_AT]),
            find_conflicting_timestamps,
        )
        is_latest = (col(STORED_AT) == col("last_at")).alias("is_newest")
        entity_id = col(table.key).alias("entity_id")
        return conflicts.select(
            entity_id, STORED_AT, "event_count", "variant_count", is_latest
        )

    return union_sources(sources, find_conflicts)


def find_unknown_values(sources: Sources) -> DataFrame:
    """Find statuses and subsidiaries outside the allowed values, suggesting a correction where unambiguous."""

    def check_column(events: DataFrame, table: Table, name: str) -> DataFrame:
        allowed_values = ALLOWED_VALUES[name]
        return (
            events.filter(~col(name).isin(*allowed_values))
            .groupBy(lit(name).alias("column_name"), col(name).alias("raw_value"))
            .agg(
                count("*").alias("event_count"),
                count_distinct(table.key).alias("purchase_count"),
            )
            .withColumn("too_long", length("raw_value") > table.max_lengths[name])
            .withColumn(
                "suggested_value",
                normalize_to_allowed_value("raw_value", allowed_values),
            )
        )

    return union_by_name(
        check_column(events, table, name)
        for table, events in sources.items()
        for name in ALLOWED_VALUES
        if name in table.columns
    )


def count_misfiled_events(sources: Sources) -> DataFrame:
    """Count events in the wrong date partition, per source and day. Reading only that day's partition misses them."""
    days_behind = datediff(truncate_to_date(STORED_AT), "transaction_date").cast(
        "bigint"
    )
    return (
        union_sources(
            sources, lambda events, _: events.select(STORED_AT, "transaction_date")
        )
        .groupBy("source_table", truncate_to_date(STORED_AT).alias("event_day"))
        .agg(
            count("*").alias("rows_received"),
            count_if(days_behind != 0).alias("rows_misfiled"),
            greatest(F.max(days_behind), lit(0)).alias("most_days_behind"),
            greatest(F.max(-days_behind), lit(0)).alias("most_days_ahead"),
        )
        .filter(col("rows_misfiled") > 0)
    )


def find_masked_updates(sources: Sources) -> DataFrame:
    """Find keys whose latest events were all rejected, leaving reports with a stale or missing state."""

    def find_masked_keys(events: DataFrame, table: Table) -> DataFrame:
        flagged_events = events.select(
            col(table.key).alias("entity_id"), STORED_AT, is_valid(table).alias("valid")
        )
        flagged_events = flagged_events.filter(col("entity_id").isNotNull())
        valid = col("valid")
        last_valid_at = col("last_valid_at")
        last_valid_times = (
            flagged_events.filter(valid)
            .groupBy("entity_id")
            .agg(F.max(STORED_AT).alias("last_valid_at"))
        )
        rejected_counts = (
            flagged_events.filter(~valid).groupBy("entity_id", STORED_AT).count()
        )
        hot_keys = HotKeys.find(flagged_events.filter(~valid), "entity_id")
        return (
            salted_join(
                rejected_counts,
                last_valid_times,
                ["entity_id"],
                "left",
                hot=hot_keys,
                spread_by=[STORED_AT],
            )
            .filter(last_valid_at.isNull() | (col(STORED_AT) > last_valid_at))
            .groupBy("entity_id", "last_valid_at")
            .agg(
                F.max(STORED_AT).alias("last_invalid_at"),
                F.sum("count").alias("rejected_since"),
            )
        )

    return union_sources(sources, find_masked_keys)


def profile_corrections(sources: Sources) -> DataFrame:
    """Count first events, unchanged resends, corrections and reversions to an earlier payload, per source and month."""
    return (
        union_sources(sources, _classify_events)
        .groupBy("source_table", "event_month", "kind")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("id_count"),
            F.max("age_days").cast("bigint").alias("max_age_days"),
        )
    )


def _classify_events(events: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, month and event kind, with the ``events`` count and maximum ``age_days``."""

    def classify(df: DataFrame, order: KeyOrder) -> DataFrame:
        event_counts = df.groupBy(table.key, STORED_AT, *table.payload).count()
        distinct_events = event_counts.select(
            table.key, STORED_AT, struct(*table.payload).alias("payload"), "count"
        )
        distinct_events = order.before(
            distinct_events, previous=order.previous_row(), first_at=(F.min, STORED_AT)
        )
        distinct_events = order.within("payload").before(
            distinct_events, seen_at=(F.min, STORED_AT)
        )
        kind = (
            when(col("previous").isNull(), "first")
            .when(col("previous.payload") == col("payload"), "resend")
            .when(col("seen_at").isNotNull(), "reversion")
            .otherwise("correction")
        )
        first_occurrence = record(kind=kind, events=lit(1))
        duplicates = record(kind=lit("resend"), events=col("count") - 1)
        age_days = datediff(
            truncate_to_date(STORED_AT),
            truncate_to_date(coalesce("first_at", STORED_AT)),
        )
        return (
            distinct_events.select("*", inline(array(first_occurrence, duplicates)))
            .filter(col("events") > 0)
            .groupBy(
                table.key, truncate_to_month(STORED_AT).alias("event_month"), "kind"
            )
            .agg(F.sum("events").alias("events"), F.max(age_days).alias("age_days"))
            .drop(table.key)
        )

    return apply_in_key_order(
        get_valid_events(events, table),
        KeyOrder([table.key], [STORED_AT, "payload"]),
        classify,
    )
