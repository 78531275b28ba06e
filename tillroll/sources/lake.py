"""Read lake tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import ONE_DAY, start_of_day
from tillroll.operators.stacking import union_by_name
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.drift import require_columns, require_columns_in_all_files
from tillroll.sources.schemas import (
    ALL_TABLES,
    EXTRA_INFO,
    GMV_SOURCES,
    PRODUCT_ITEM,
    PURCHASE,
    STORED_AT,
    Table,
)
from tillroll.sources.swaps import require_no_open_swap

Sources = Mapping[Table, DataFrame]


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a Parquet file or folder, partitioned or not, with the schema of ``table``.

    Raises if any file lacks a declared column, or if a partition swap is incomplete.
    """
    if not files.is_file(spark, path):
        require_no_open_swap(spark, path)
        require_columns_in_all_files(spark, table, path)
    require_columns(spark, table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def union_sources(
    sources: Sources, transform: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each source and union the results, tagged with a ``source_table`` column."""
    return union_by_name(
        transform(df, table).select(lit(table.name).alias("source_table"), "*")
        for table, df in sources.items()
    )


@dataclass(frozen=True)
class Events:
    """The three raw change-event sources used to compute GMV."""

    purchases: DataFrame
    items: DataFrame
    extras: DataFrame

    @property
    def sources(self) -> Sources:
        return {
            PURCHASE: self.purchases,
            PRODUCT_ITEM: self.items,
            EXTRA_INFO: self.extras,
        }

    def known_on(self, day: date) -> Events:
        """Return the events ingested by the end of ``day``."""
        return self._where(col(STORED_AT) < start_of_day(day + ONE_DAY))

    def stored_after(self, day: date) -> Events:
        """Return the events ingested after ``day``, which ``known_on(day)`` excludes."""
        return self._where(col(STORED_AT) >= start_of_day(day + ONE_DAY))

    def _where(self, condition: Column) -> Events:
        return Events(*(df.filter(condition) for df in self.sources.values()))


@dataclass(frozen=True)
class EventFolders:
    """Paths of the three change-event sources."""

    purchases: str
    items: str
    extras: str

    @property
    def by_table(self) -> Mapping[Table, str]:
        return {
            PURCHASE: self.purchases,
            PRODUCT_ITEM: self.items,
            EXTRA_INFO: self.extras,
        }

    def read(self, spark: SparkSession) -> Events:
        return Events(
            *run_concurrently(
                spark,
                lambda table: read_table(spark, table, self.by_table[table]),
                GMV_SOURCES,
            )
        )


@dataclass(frozen=True)
class Lake:
    """A root folder that contains each table as a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root.rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, table, self.path(table))

    def sources(self, tables: Sequence[Table]) -> Sources:
        return dict(zip(tables, run_concurrently(self.spark, self.read, tables)))

    def event_folders(self) -> EventFolders:
        return EventFolders(*(self.path(table) for table in GMV_SOURCES))

    def events(self) -> Events:
        return self.event_folders().read(self.spark)

    def create_views(self) -> None:
        """Register each table that exists in the lake as a temporary view of the same name."""
        for table in ALL_TABLES:
            if files.exists(self.spark, self.path(table)):
                self.read(table).createOrReplaceTempView(table.name)
