"""Streaming jobs that maintain current-state tables for items, history records and GMV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.money import to_amount, to_cents
from tillroll.jobs.incremental import IncrementalGmv
from tillroll.operators.latest import latest_by_key
from tillroll.plans.states import get_current_state
from tillroll.sources.keyed_tables import UpsertTable
from tillroll.sources.lake import Events, Sources, union_sources
from tillroll.sources.schemas import GMV_SOURCES, HISTORY, PRODUCT_ITEM
from tillroll.streaming.job import StreamJob, for_each_batch
from tillroll.workspace import cached


class ItemState(StreamJob):
    """Maintains the current product, quantity, value and valid event count of every item."""

    tables = (PRODUCT_ITEM,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = """
            prod_item_id bigint, product_id bigint, item_quantity int, purchase_value double,
            transaction_datetime timestamp_ntz, event_count bigint
        """
        self.items = UpsertTable(spark, f"{location}/items", schema, ["prod_item_id"])

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        states = get_current_state(
            streams[PRODUCT_ITEM],
            PRODUCT_ITEM,
            "purchase_value",
            event_count=count("*"),
        )
        rounded_df = states.withColumn(
            "purchase_value", to_amount(to_cents("purchase_value"))
        )
        return {"items": for_each_batch(rounded_df, self.items.upsert)}

    def result(self) -> DataFrame:
        return self.items.read()


class CurrentRecords(StreamJob):
    """Maintains the latest history row per purchase, so that readers need not scan every snapshot for it.

    The stream sees inserts but not deletes. After reprocessing a snapshot, rerun the job from scratch in a new folder.
    """

    tables = (HISTORY,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = f"{HISTORY.schema.toDDL()}, first_snapshot_date date"
        self.records = UpsertTable(
            spark, f"{location}/records", schema, ["purchase_id"]
        )

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        first_snapshot_date = F.min("snapshot_date")
        latest_df = latest_by_key(
            streams[HISTORY],
            [HISTORY.key],
            HISTORY.precedence(),
            first_snapshot_date=first_snapshot_date,
        )
        return {"records": for_each_batch(latest_df, self.records.upsert)}

    def result(self) -> DataFrame:
        return self.records.read()


class StreamingGmv(StreamJob):
    """Maintains daily GMV per subsidiary, subtracting refunds and applying corrections as they arrive.

    A stream-stream join can neither retract a row nor wait years for a match, so the three streams are unioned into
    one query, whose micro-batches update the same state tables as the incremental batch job.
    """

    tables = GMV_SOURCES

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.gmv = IncrementalGmv(spark, location)

    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        return {
            "gmv": for_each_batch(
                union_sources(streams, lambda events, _: events), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.gmv.report()

    def _store(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Materialize the cache first: the sources are merged concurrently and would otherwise each read the files.
            batch_df.count()
            source_dfs = (
                batch_df.filter(col("source_table") == table.name).select(
                    *table.columns
                )
                for table in self.tables
            )
            self.gmv.apply(Events(*source_dfs))
