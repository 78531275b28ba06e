"""Purchase alerts. A late event can raise, update or retract an alert, so they are stored in tables, not logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lag, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.columns import is_true
from tillroll.functions.dates import epoch_seconds
from tillroll.operators.ordered import KeyOrder, apply_in_key_order
from tillroll.operators.skew import HotKeys
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import is_approved, is_paid, is_reversed
from tillroll.plans.validation import is_valid, get_valid_events
from tillroll.sources.keyed_tables import KeySet, NewestEventTable, UpsertTable
from tillroll.sources.lake import Sources
from tillroll.sources.schemas import APPROVED, EXTRA_INFO, PURCHASE, STORED_AT
from tillroll.streaming.job import StreamJob, for_each_batch
from tillroll.workspace import cached


class LateSubsidiaryAlerts(StreamJob):
    """Lists approved purchases whose subsidiary had not arrived when the grace period expired.

    The clock is the timestamp of the latest event seen. Purchases without an on-time subsidiary are tracked in a
    watch list and raise an alert once the clock passes their deadline.
    """

    tables = (PURCHASE, EXTRA_INFO)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        grace_period: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, location)
        self.grace = grace_period
        milestone_schema = (
            "purchase_id bigint, approved_at timestamp_ntz, subsidiary_at timestamp_ntz"
        )
        self.watch_list = UpsertTable(
            spark, f"{location}/watch_list", milestone_schema, ["purchase_id"]
        )
        self.alerts = UpsertTable(
            spark,
            f"{location}/alerts",
            f"{milestone_schema}, alert string",
            ["purchase_id"],
        )
        self.clock = UpsertTable(
            spark,
            f"{location}/clock",
            "id int, last_event_at timestamp_ntz",
            ["id"],
            buckets=1,
        )

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        stored_at = col(STORED_AT)
        approved_at = when(
            is_valid(PURCHASE) & is_paid() & is_approved(), stored_at
        ).alias("approved_at")
        subsidiary_at = when(col("subsidiary").isNotNull(), stored_at).alias(
            "subsidiary_at"
        )
        events = union_by_name(
            [
                streams[PURCHASE].select("purchase_id", stored_at, approved_at),
                streams[EXTRA_INFO].select("purchase_id", stored_at, subsidiary_at),
            ]
        )
        milestones = events.groupBy("purchase_id").agg(
            F.min("approved_at").alias("approved_at"),
            F.min("subsidiary_at").alias("subsidiary_at"),
            F.max(stored_at).alias("last_event_at"),
        )
        return {"alerts": for_each_batch(milestones, self._store)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, milestones: DataFrame) -> None:
        """Update the watch list and alerts. The clock is written last, so a replay rechecks the same deadlines."""
        deadline = col("approved_at") + lit(self.grace)
        is_watched = col("approved_at").isNotNull() & ~is_true(
            col("subsidiary_at") <= deadline
        )
        previous_time = _last_event_at(self.clock.uncombined())
        with cached(milestones):
            current_time = greatest(previous_time, _last_event_at(milestones))
            updated_df = self.watch_list.upsert(
                milestones.dropna(subset=["purchase_id"]), delete_where=~is_watched
            )

        newly_overdue_df = self.watch_list.read().filter(
            (deadline >= previous_time) & (deadline < current_time)
        )
        candidates = union_by_name([updated_df, newly_overdue_df]).distinct()
        self.alerts.upsert(
            candidates.withColumn(
                "alert",
                when(col("subsidiary_at").isNull(), "missing").otherwise("late"),
            ),
            delete_where=~(is_watched & (deadline < current_time)),
        )
        self.clock.upsert(
            self.spark.range(1, numPartitions=1).select(
                lit(0).alias("id"), current_time.alias("last_event_at")
            )
        )


class ReversalAlerts(StreamJob):
    """Lists every cancellation or refund that directly follows an approval.

    A late event can fall between any two others, so all events are retained. Of the purchases in a batch, only the
    few that were ever cancelled or refunded are reprocessed.
    """

    tables = (PURCHASE,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.events = NewestEventTable(
            spark, f"{location}/events", PURCHASE, keys=["purchase_id", STORED_AT]
        )
        self.ever_reversed = UpsertTable(
            spark,
            f"{location}/ever_reversed",
            "purchase_id bigint, reversed boolean",
            ["purchase_id"],
        )
        schema = """
            purchase_id bigint, reversed_at timestamp_ntz, new_status string, producer_id bigint,
            last_approved_at timestamp_ntz
        """
        self.reversals = UpsertTable(
            spark, f"{location}/reversals", schema, ["purchase_id", "reversed_at"]
        )

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        return {
            "reversals": for_each_batch(
                get_valid_events(streams[PURCHASE], PURCHASE), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.reversals.read()

    def _store(self, batch_df: DataFrame) -> None:
        upserted_df = self.events.upsert(batch_df)
        reversed_df = upserted_df.filter(is_reversed()).select(
            "purchase_id", lit(True).alias("reversed")
        )
        self.ever_reversed.upsert(reversed_df.distinct())
        affected_keys = KeySet.of(upserted_df.select("purchase_id"))
        with cached(
            self.ever_reversed.lookup(affected_keys).select("purchase_id")
        ) as candidate_ids:
            candidate_keys = KeySet.of(candidate_ids)
            hot = HotKeys.find(
                self.events.uncombined().filter(candidate_keys.ranges), "purchase_id"
            )
            self.reversals.replace_matching(
                candidate_keys,
                _find_reversals(self.events.lookup(candidate_keys, hot), hot),
                hot,
            )


class ResendBursts(StreamJob):
    """Lists bursts of ``min_events`` or more events for one purchase with no gap longer than ``max_pause``.

    The stream counts events per purchase and time slot. A slot is ``max_pause`` long, so its events always belong
    to the same burst, and even a sender that floods the stream produces only one row per slot to sessionize.
    """

    tables = (PURCHASE,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_pause: timedelta = timedelta(minutes=30),
        min_events: int = 6,
    ) -> None:
        super().__init__(spark, location)
        self.max_pause = max_pause
        self.min_events = min_events
        schema = "purchase_id bigint, first_event_at timestamp_ntz, last_event_at timestamp_ntz, event_count bigint"
        create_table = partial(UpsertTable, spark, bucket_by=["purchase_id"])
        self.slots = create_table(
            f"{location}/slots", f"{schema}, slot bigint", ["purchase_id", "slot"]
        )
        self.bursts = create_table(
            f"{location}/bursts", schema, ["purchase_id", "first_event_at"]
        )

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        slot = floor(epoch_seconds(STORED_AT) / int(self.max_pause.total_seconds()))
        slots = (
            streams[PURCHASE]
            .filter(col("purchase_id").isNotNull())
            .groupBy("purchase_id", slot.alias("slot"))
            .agg(
                F.min(STORED_AT).alias("first_event_at"),
                F.max(STORED_AT).alias("last_event_at"),
                count("*").alias("event_count"),
            )
        )
        return {"bursts": for_each_batch(slots, self._store)}

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _store(self, updated_slots: DataFrame) -> None:
        affected_keys = KeySet.of(
            self.slots.upsert(updated_slots).select("purchase_id")
        )
        slot_window = Window.partitionBy("purchase_id").orderBy("slot")
        gap = col("first_event_at") - lag("last_event_at").over(slot_window)
        bursts = (
            self.slots.lookup(affected_keys)
            .withColumn("after_long_pause", gap > lit(self.max_pause))
            .withColumn("burst", count_if("after_long_pause").over(slot_window))
            .groupBy("purchase_id", "burst")
            .agg(
                F.min("first_event_at").alias("first_event_at"),
                F.max("last_event_at").alias("last_event_at"),
                F.sum("event_count").alias("event_count"),
            )
        )
        self.bursts.replace_matching(
            affected_keys, bursts.filter(col("event_count") >= self.min_events)
        )


def _find_reversals(deduplicated_events: DataFrame, hot: HotKeys) -> DataFrame:
    with_previous_df = apply_in_key_order(
        deduplicated_events.select(
            "purchase_id", STORED_AT, "purchase_status", "producer_id"
        ),
        KeyOrder(["purchase_id"], [STORED_AT]),
        lambda events, order: order.before(
            events, previous=order.previous_row("purchase_status")
        ),
        hot,
    )
    return with_previous_df.filter(
        is_reversed() & (col("previous.purchase_status") == APPROVED)
    ).select(
        "purchase_id",
        col(STORED_AT).alias("reversed_at"),
        col("purchase_status").alias("new_status"),
        "producer_id",
        col("previous")[STORED_AT].alias("last_approved_at"),
    )


def _last_event_at(df: DataFrame) -> Column:
    """Return the maximum ``last_event_at`` as a literal, collected as a string to avoid time zone conversion."""
    return lit(df.agg(F.max("last_event_at").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
