"""The snapshot history as a partitioned catalog table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillroll.operators.sizing import get_task_settings
from tillroll.operators.skew import rebalance_duplicates
from tillroll.session import default_settings, get_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.catalog import create_table_if_not_exists, get_table_storage
from tillroll.sources.schemas import HISTORY
from tillroll.sources.swaps import (
    STAGING_FOLDER,
    PartitionSwap,
    list_open_swaps,
    require_no_open_swap,
)
from tillroll.workspace import materialize

MAX_ROWS_PER_FILE = 10_000_000
COMMENT = "Purchases that counted towards GMV, as known on each snapshot date"

# Per-file overhead dominates for small daily files, so avoid coalescing small shuffle partitions into one task.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class Layout(Enum):
    """The partition columns of a history table."""

    # One partition per snapshot and order day: allows partition pruning on either date.
    SNAPSHOT_AND_DAY = ("snapshot_date", "transaction_date")
    # One partition per snapshot, sorted by order day: far fewer files, and days are skipped using file statistics.
    SNAPSHOT = ("snapshot_date",)
    # One partition per order day, shared by all snapshots: snapshots can be appended or completed, but not replaced.
    DAY = ("transaction_date",)


class LayoutError(ValueError):
    """The existing table's partition layout or location does not match what the job expects."""


class SnapshotConflictError(LayoutError):
    """A table in the ``DAY`` layout contains snapshot rows that are missing from the new write attempt."""


@dataclass(frozen=True)
class HistoryTable:
    """A table with one row per snapshot date and purchase. Assumes a single writer and never deletes files."""

    spark: SparkSession
    name: str
    location: str
    layout: Layout = Layout.SNAPSHOT_AND_DAY

    def declare(self) -> HistoryTable:
        """Create the table over any existing files if needed, and finish any interrupted partition swaps."""
        if self.spark.catalog.tableExists(self.name):
            existing_storage = get_table_storage(self.spark, self.name)
            if existing_storage != (
                files.qualify_path(self.spark, self.location),
                self.layout.value,
            ):
                raise LayoutError(
                    f"{self.name} is already declared with location and partitions {existing_storage}"
                )
        else:
            self._check_folder()
            create_table_if_not_exists(
                self.spark,
                self.name,
                HISTORY.schema,
                self.location,
                COMMENT,
                self.layout.value,
            )
            self.register_all()
        for swap in list_open_swaps(self.spark, self.location):
            swap.move_folders()
            self.register_snapshots(date.fromisoformat(swap.partition.split("=")[1]))
        return self

    def read(self) -> DataFrame:
        """Read the table. Raises if a partition swap is incomplete."""
        require_no_open_swap(self.spark, self.location)
        return self.spark.table(self.name).select(*HISTORY.columns)

    def snapshots(self, *snapshot_dates: date) -> DataFrame:
        return self.read().filter(col("snapshot_date").isin(*snapshot_dates))

    def create_from(self, rows: DataFrame, *, shuffle: bool = True) -> HistoryTable:
        """Write ``rows`` to the table location, which must not exist yet, and register the table.

        With ``shuffle=False``, each task sorts and writes the rows it reads, so large inputs are read with more
        tasks. This suits copying existing files that each span only a few of the table's partitions.
        """
        with default_settings(self.spark, {} if shuffle else get_task_settings(rows)):
            writer = self._writer(self._in_ranges(rows) if shuffle else rows)
            writer.partitionBy(*self.layout.value).parquet(self.location)
        return self.declare()

    def insert(self, rows: DataFrame) -> None:
        """Append ``rows`` through the catalog, which registers their partitions."""
        self._writer(self._in_ranges(rows)).insertInto(self.name)

    def publish(self, rows: DataFrame, *snapshot_dates: date) -> None:
        """Idempotently write and register the snapshots for the given dates."""
        self.write_snapshots(rows, *snapshot_dates)
        self.register_snapshots(*snapshot_dates)

    def write_snapshots(self, rows: DataFrame, *snapshot_dates: date) -> None:
        """Write the given snapshots, replacing any earlier attempts. Other snapshots are not modified.

        Each attempt writes to its own hidden staging directory and is moved into place only when complete, so a
        failed write neither exposes partial data nor corrupts existing rows. Replaced snapshots are kept under
        ``_superseded`` for audit and rollback. Reads fail until the replacement has been registered.

        The ``DAY`` layout can only append a snapshot's missing rows. It raises without writing anything if rows from
        an earlier attempt would have to be deleted.
        """
        rows = rows.filter(col("snapshot_date").isin(*snapshot_dates)).select(
            *HISTORY.columns
        )
        self.declare()
        if self.layout is Layout.DAY:
            self._complete(materialize(rows, "snapshots"), snapshot_dates)
            return
        attempt_id = files.generate_folder_name()
        # Like range partitioning, rebalancing splits a skewed day across tasks, but without computing the rows twice.
        rebalanced = rows.hint("rebalance", "snapshot_date", "transaction_date")
        with default_settings(
            self.spark,
            PARALLEL_WRITE_SETTINGS if self.layout is Layout.SNAPSHOT_AND_DAY else {},
        ):
            writer = self._writer(rebalanced).partitionBy(*self.layout.value)
            writer.parquet(f"{self.location}/{STAGING_FOLDER}/{attempt_id}")
        for snapshot_date in snapshot_dates:
            PartitionSwap(
                self.spark, self.location, attempt_id, f"snapshot_date={snapshot_date}"
            ).begin()

    def register_snapshots(self, *snapshot_dates: date) -> None:
        """Sync catalog partitions with the directories of the given snapshots, without listing other snapshots."""
        if self.layout is Layout.DAY:
            return
        stored, registered = set(), set()
        subpartition_glob = "".join(f"/{column}=*" for column in self.layout.value[1:])
        snapshot_dirs = [
            f"snapshot_date={snapshot_date}" for snapshot_date in snapshot_dates
        ]
        for snapshot_dir in snapshot_dirs:
            stored.update(
                files.find(self.spark, self.location, snapshot_dir + subpartition_glob)
            )
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.name} {_format_partition_clauses([snapshot_dir])}"
            )
            registered.update(partition for (partition,) in partitions.collect())
        if stored - registered:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {_format_partition_clauses(stored - registered)}"
            )
        if registered - stored:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {_format_partition_clauses(registered - stored, ', ')}"
            )
        self.spark.catalog.refreshTable(self.name)
        for swap in list_open_swaps(self.spark, self.location):
            if swap.partition in snapshot_dirs:
                swap.close()

    def register_all(self) -> None:
        """Add every partition found under the table location to the catalog."""
        if files.exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)

    def _check_folder(self) -> None:
        """Validate the partition layout by walking a single path down the directory tree."""
        if files.is_file(self.spark, self.location):
            raise LayoutError(
                f"{self.location} is a single file; compact it into a partitioned table first"
            )
        path_segments: list[str] = []
        while visible_entries := files.find(
            self.spark, "/".join([self.location, *path_segments]), "[!_.]*"
        ):
            path_segments.append(visible_entries[0])
        partition_columns = tuple(
            segment.split("=")[0] for segment in path_segments if "=" in segment
        )
        if path_segments and partition_columns != self.layout.value:
            raise LayoutError(
                f"{self.location} is partitioned by {partition_columns}, not by {self.layout.value}"
            )

    def _complete(self, rows: DataFrame, snapshot_dates: Iterable[date]) -> None:
        self.register_all()
        existing_rows = self.snapshots(*snapshot_dates)
        for conflict in existing_rows.subtract(rows).take(1):
            raise SnapshotConflictError(
                f"{self.name} holds purchase {conflict.purchase_id} of snapshot {conflict.snapshot_date} differently from "
                "this run, and cannot replace it; compact the table into another layout first"
            )
        self.insert(
            rows.join(
                existing_rows.distinct(), ["snapshot_date", "purchase_id"], "left_anti"
            )
        )

    @property
    def _file_order(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*self.layout.value, "transaction_date", "snapshot_date", "purchase_id"]
            )
        )

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows evenly across tasks.

        A low-volume day becomes one file, while a day with a third of all purchases is split across a third of the
        tasks. Even exact duplicates are split. Layouts partitioned by day keep the full shuffle partition count,
        since per-file overhead outweighs data size there.
        """
        num_partitions_args = (
            []
            if self.layout is Layout.SNAPSHOT
            else [get_shuffle_partitions(self.spark)]
        )
        salted = rebalance_duplicates(rows.select(*HISTORY.columns)).withColumn(
            "origin", spark_partition_id()
        )
        return salted.repartitionByRange(
            *num_partitions_args, *self._file_order, "origin"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that produces sorted files of at most ``MAX_ROWS_PER_FILE`` rows."""
        partition_columns = self.layout.value
        table_columns = [
            *(name for name in HISTORY.columns if name not in partition_columns),
            *partition_columns,
        ]
        sorted_rows = rows.select(*table_columns).sortWithinPartitions(
            *self._file_order
        )
        return sorted_rows.write.options(
            compression="snappy", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )


def _format_partition_clauses(
    partition_paths: Iterable[str], separator: str = " "
) -> str:
    """Format paths like ``a=2023-01-31/b=2023-01-02`` as ``PARTITION (a = '2023-01-31', b = '2023-01-02')``."""

    def format_partition_spec(path: str) -> str:
        key_value_pairs = (segment.split("=") for segment in path.split("/"))
        return ", ".join(
            f"{column} = '{date.fromisoformat(value)}'"
            for column, value in key_value_pairs
        )

    return separator.join(
        f"PARTITION ({format_partition_spec(path)})" for path in sorted(partition_paths)
    )
