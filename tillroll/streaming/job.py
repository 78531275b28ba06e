"""Base class and shared helpers for streaming jobs: sources, checkpoints and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, date_from_unix_date, percentile, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.dates import truncate_to_date
from tillroll.session import default_settings, get_shuffle_partitions, run_concurrently
from tillroll.sources import files
from tillroll.sources.drift import fail_on_sentinels, schema_with_sentinels
from tillroll.sources.lake import Sources, union_sources
from tillroll.sources.schemas import Table

STATE_STORE = "spark.sql.streaming.stateStore"
MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A streaming job that reads ``tables`` and writes its outputs and checkpoints under ``location``.

    A new instance with the same location resumes from the existing checkpoints.
    """

    tables: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def writers(self, streams: Sources) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self,
        input_paths: Mapping[Table, str],
        every: str | None = None,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. '1 hour'), or ``availableNow`` if omitted."""
        streams = {
            table: _read_stream(self.spark, table, input_paths[table], files_per_batch)
            for table in self.tables
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(
            self.spark, _get_state_store_settings(self.spark, keeps_running=bool(every))
        ):
            return [
                writer.option(
                    "checkpointLocation", f"{self.location}/checkpoints/{name}"
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(streams).items()
            ]

    def catch_up(
        self,
        input_paths: Mapping[Table, str],
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> None:
        """Process all files that have arrived since the last run, then stop."""
        await_queries(self.start(input_paths, files_per_batch=files_per_batch))

    def replay(self, sources: Sources, num_chunks: int = 3) -> DataFrame:
        """Replay batch tables through the job in chronological chunks and return its result.

        The job stops after each chunk and resumes from its checkpoint for the next, as it does between
        scheduled runs.
        """
        input_paths = {
            table: f"{self.location}/inbox/{table.name}" for table in self.tables
        }

        def write_chunk(table: Table, since: date | None, until: date | None) -> None:
            df = sources[table]
            df = df.filter(col(table.clock) >= since) if since else df
            df = df.filter(col(table.clock) < until) if until else df
            df.write.mode("append").parquet(input_paths[table])

        for since, until in pairwise(
            [None, *_find_split_dates(sources, num_chunks), None]
        ):
            run_concurrently(
                self.spark, partial(write_chunk, since=since, until=until), self.tables
            )
            self.catch_up(input_paths)
        return self.result()


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        write_batch(batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _read_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files regardless of file age. A file with a missing column fails its micro-batch."""
    if files.is_file(spark, path):
        # Spark can only stream a single file through a glob, so build one that matches exactly this file.
        parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{files.escape_glob(name)}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return fail_on_sentinels(
        reader.schema(schema_with_sentinels(table)).parquet(path), table
    )


def _get_state_store_settings(
    spark: SparkSession, keeps_running: bool
) -> dict[str, str]:
    """Return settings that keep state on disk in RocksDB, since it grows with the number of ids.

    Long-running jobs use changelog checkpointing. An ``availableNow`` job would have to replay the changelog
    at every start, so it checkpoints RocksDB snapshots instead.
    """
    return {
        f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
        f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }


def _find_split_dates(sources: Sources, num_chunks: int) -> list[date]:
    """Return the boundary dates that split the rows into roughly equal chunks. Each date starts a new chunk."""
    dates_df = union_sources(
        sources, lambda df, table: df.select(truncate_to_date(table.clock).alias("day"))
    )
    rows_per_day = dates_df.groupBy(unix_date("day").alias("day")).count()
    quantiles = [
        ceil(percentile("day", i / num_chunks, col("count"))).cast("int")
        for i in range(num_chunks)
    ]
    _, *split_dates = rows_per_day.agg(*map(date_from_unix_date, quantiles)).first()
    return sorted({day for day in split_dates if day})
