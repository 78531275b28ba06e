"""Streaming jobs that ingest events into the lake and monitor their volume and quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, window
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.columns import percent
from tillroll.functions.dates import truncate_to_month
from tillroll.monitoring.ingestion import flag_rejected_events
from tillroll.operators.stacking import union_by_name
from tillroll.plans.validation import get_rejected_events, get_valid_events
from tillroll.sources import files
from tillroll.sources.keyed_tables import FEW_BUCKETS, UpsertTable
from tillroll.sources.lake import Sources
from tillroll.sources.schemas import GMV_SOURCES, PURCHASE, STORED_AT
from tillroll.streaming.job import StreamJob, for_each_batch


class EventLanding(StreamJob):
    """Appends deduplicated valid purchase events to ``landed`` and invalid events to ``quarantine``.

    Duplicates share a ``transaction_date``, so the output is partitioned by month and sorted by date, and each batch
    is deduplicated against only the landed events for its own dates. The stream is stateless and needs no watermark,
    which would drop late rows.
    """

    tables = (PURCHASE,)

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        quarantine_writer = get_rejected_events(
            streams[PURCHASE], PURCHASE
        ).writeStream.format("parquet")
        return {
            "landed": get_valid_events(
                streams[PURCHASE], PURCHASE
            ).writeStream.foreachBatch(self._land),
            "quarantine": quarantine_writer.options(
                path=f"{self.location}/quarantine", compression="snappy"
            ),
        }

    def result(self) -> DataFrame:
        """Return the landed row, purchase and quarantined row counts per ``transaction_date``."""
        landed_df, quarantined_df = (
            self.spark.read.schema(PURCHASE.schema).parquet(f"{self.location}/{name}")
            for name in ("landed", "quarantine")
        )
        combined_df = union_by_name(
            [
                landed_df.select("transaction_date", "purchase_id"),
                quarantined_df.select("transaction_date"),
            ]
        )
        return combined_df.groupBy("transaction_date").agg(
            count("purchase_id").alias("landed_rows"),
            count_distinct("purchase_id").alias("purchase_count"),
            count_if(col("purchase_id").isNull()).alias("quarantined_rows"),
        )

    def _land(self, events: DataFrame, batch_id: int) -> None:
        """Write the batch's new events. Its folder is published atomically, so replaying the batch is a no-op."""
        landed_path = f"{self.location}/landed"
        staging_path = f"{self.location}/staging/{files.generate_folder_name()}"
        if files.exists(self.spark, f"{landed_path}/batch={batch_id}"):
            return
        files.make_folder(self.spark, landed_path)
        batch_dates = [
            day for (day,) in events.select("transaction_date").distinct().collect()
        ]
        landed_df = events.sparkSession.read.schema(
            f"{PURCHASE.schema.toDDL()}, month date"
        ).parquet(landed_path)
        existing_df = landed_df.filter(
            col("month").isin({day.replace(day=1) for day in batch_dates})
            & col("transaction_date").isin(batch_dates)
        )
        event_struct = struct(*PURCHASE.columns).alias("event")
        new_df = (
            events.select(event_struct)
            .distinct()
            .join(existing_df.select(event_struct), "event", "left_anti")
            .select("event.*")
        )
        rebalanced_df = new_df.withColumn(
            "month", truncate_to_month("transaction_date")
        ).hint("rebalance", "month")
        sorted_df = rebalanced_df.sortWithinPartitions(
            "month", "transaction_date", STORED_AT
        )
        sorted_df.write.partitionBy("month").parquet(staging_path, compression="snappy")
        files.move_if_present(
            self.spark, staging_path, f"{landed_path}/batch={batch_id}"
        )


class QualityWindows(StreamJob):
    """Maintains received and rejected row counts per source in hourly tumbling windows."""

    tables = GMV_SOURCES

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = """
            source_table string, window_start timestamp_ntz,
            rows_received bigint, rows_rejected bigint, invalid_percent double
        """
        keys = ["source_table", "window_start"]
        self.hours = UpsertTable(
            spark, f"{location}/hours", schema, keys, buckets=FEW_BUCKETS
        )

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        hourly_metrics = (
            flag_rejected_events(streams)
            .groupBy("source_table", window(STORED_AT, "1 hour"))
            .agg(
                count("*").alias("rows_received"),
                count_if("rejected").alias("rows_rejected"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("invalid_percent", percent("rows_rejected", "rows_received"))
        )
        return {"hours": for_each_batch(hourly_metrics, self.hours.upsert)}

    def result(self) -> DataFrame:
        return self.hours.read()
