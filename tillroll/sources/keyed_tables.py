"""Bucketed Parquet tables with updates by key, used to store the state of incremental and streaming jobs.

Plain Parquet has no MERGE. Each commit is therefore appended as its own partition, at a cost that depends only on
the batch, and each key's changes are merged on read by a single aggregate. The three table types differ in that
aggregate. Files are bucketed and sorted by key, so a lookup reads only the pages that can contain its keys.
"""

from __future__ import annotations

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.columns import any_of, differs, record
from tillroll.operators.latest import latest_by_key
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.catalog import create_table_if_not_exists
from tillroll.sources.schemas import Table
from tillroll.workspace import cached

# Enough for a table whose size is bounded by the number of dates, such as daily totals.
FEW_BUCKETS = 2
KEY_RANGES = 32
METADATA_COLUMNS = "_version bigint, _deleted boolean, change string"


class Commit(NamedTuple):
    """A fully written partition: either the rows changed by one version or a full snapshot of the table."""

    version: int
    is_full: bool
    partition: str


class KeySet(NamedTuple):
    """Distinct lookup keys, with a range predicate on their first column that covers them all and prunes scans."""

    keys: DataFrame
    ranges: Column

    @classmethod
    def of(cls, df: DataFrame) -> KeySet:
        """Build a key set split into ``KEY_RANGES`` ranges, so that fewer keys mean fewer stored rows are read."""
        keys = df.distinct()
        leading_col = col(df.columns[0])
        bounds = (
            keys.repartitionByRange(KEY_RANGES, leading_col)
            .groupBy(spark_partition_id())
            .agg(F.min(leading_col), F.max(leading_col))
        )
        # Spark prunes buckets for an equality predicate, but not for a single-value range.
        ranges = [
            leading_col == low if low == high else leading_col.between(low, high)
            for _, low, high in bounds.collect()
        ]
        return cls(keys, any_of(ranges))

    @classmethod
    @contextmanager
    def kept(cls, df: DataFrame) -> Iterator[KeySet]:
        """Like ``of``, but ``df`` is read once: the ranges and all lookups in the block use the cached keys."""
        with cached(df.distinct()):
            yield cls.of(df)


class KeyedTable(ABC):
    """A single-writer table with one current row per non-null key.

    A commit becomes visible once its partition has a success marker. Nothing is overwritten, so an interrupted write
    leaves the latest version readable. After ``max_changes`` partitions the current rows are compacted into a full
    snapshot, and readers skip all earlier commits.

    Files are bucketed by ``bucket_by``, by default the keys, so that reads and lookups avoid shuffling the stored
    rows. The number of ``buckets`` is fixed by the first write and defaults to the number of shuffle partitions.
    Tables that change together can be kept in sync by passing an explicit ``version`` for each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.bucket_by = list(bucket_by or keys)
        self.max_changes = max_changes
        bucket_counts = [
            int(folder.removeprefix("buckets-"))
            for folder in files.find(spark, location, "buckets-*")
        ]
        self.buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or get_shuffle_partitions(spark)
        )
        self._folder = files.qualify_path(spark, f"{location}/buckets-{self.buckets}")
        self._stored_schema = StructType(
            [*self.schema, *StructType.fromDDL(METADATA_COLUMNS)]
        )
        self._registered: set[Commit] = set()

    def version(self) -> int:
        """Return the latest committed version, or 0 for a new table."""
        return max((commit.version for commit in self._changes()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the rows as of ``version``, by default the latest."""
        return self._combine(self._scan(self._changes_behind(version)))

    def uncombined(self) -> DataFrame:
        """Return the unmerged rows of the commits that make up the table, for when a plain scan is enough."""
        return self._scan(self._changes_behind()).select(*self.schema.names)

    def lookup(self, key_set: KeySet, hot: HotKeys | None = None) -> DataFrame:
        """Return the current rows that match ``key_set``, whose columns are some or all of the key columns.

        Unless these are the bucket columns, stored rows may be shuffled; in that case, pass skewed keys as ``hot``.
        """
        stored_df = self._scan(self._changes_behind()).filter(key_set.ranges)
        matched_df = salted_join(
            stored_df,
            key_set.keys,
            key_set.keys.columns,
            "left_semi",
            hot=hot,
            spread_by=self.keys,
        )
        return self._combine(matched_df)

    def keys_changed_after(self, version: int) -> DataFrame:
        """Return the keys written after ``version``, once for each version that wrote them."""
        return self._scan(self._changes_after(version)).select(*self.keys)

    def then_and_now(self, version: int, key_set: KeySet | None = None) -> DataFrame:
        """Return all keys, or those in ``key_set``, with their values at ``version`` and at the latest version.

        The values are in the ``then`` and ``now`` structs respectively, which are null where the key is absent.
        """
        stored_df = self._scan(
            self._changes_behind(version) + self._changes_after(version)
        )
        if key_set is not None:
            stored_df = stored_df.filter(key_set.ranges).join(
                key_set.keys, key_set.keys.columns, "left_semi"
            )
        previous = self._values_from(col("_version") <= version)
        current = self._values_from(lit(True))
        return stored_df.groupBy(*self.keys).agg(
            previous.alias("then"), current.alias("now")
        )

    @abstractmethod
    def _values_from(self, condition: Column) -> Column:
        """Aggregate a key's changes that meet ``condition`` into a struct of values, or null if no row results."""

    def _change(
        self, df: DataFrame, version: int | None, delete_where: Column | None = None
    ) -> DataFrame:
        """Commit ``df``, which must have one row per key, as a new version and return the written rows."""
        version = version or self.version() + 1
        is_deleted = lit(False) if delete_where is None else delete_where
        commit = self._append(
            df.withColumn("_deleted", is_deleted), version, is_full=False
        )
        if len(self._changes_behind()) > self.max_changes:
            self._append(
                self.read().withColumn("_deleted", lit(False)), version, is_full=True
            )
        return self._scan([commit]).select(*self.schema.names)

    def _append(self, df: DataFrame, version: int, is_full: bool) -> Commit:
        commit = Commit(
            version,
            is_full,
            f"{version:010d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex[:12]}",
        )
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema], "_deleted"
        )
        bucketed_df = typed_df.repartition(
            self.buckets, *self.bucket_by
        )  # Write one file per bucket.
        output_df = bucketed_df.select(
            *self.schema.names, lit(version), "_deleted", lit(commit.partition)
        )
        output_df.write.insertInto(self._name)
        files.touch(self.spark, f"{self._folder}/change={commit.partition}/_SUCCESS")
        self._registered.add(commit)
        return commit

    @cached_property
    def _name(self) -> str:
        """The catalog table name, registered on first use because Spark reads buckets only through the catalog."""
        name = f"keyed_{hashlib.sha256(self._folder.encode()).hexdigest()[:16]}"
        comment = "The changes of a keyed table; only partitions that are marked complete count"
        layout = {
            "partition_by": ["change"],
            "bucket_by": self.bucket_by,
            "buckets": self.buckets,
        }
        create_table_if_not_exists(
            self.spark,
            name,
            self._stored_schema,
            self._folder,
            comment,
            **layout,
            sort_by=self.keys,
        )
        return name

    def _changes(self) -> list[Commit]:
        commits = []
        for marker in files.find(self.spark, self._folder, "change=*/_SUCCESS"):
            partition = marker.removeprefix("change=").removesuffix("/_SUCCESS")
            version, commit_type, _ = partition.split("-")
            commits.append(Commit(int(version), commit_type == "full", partition))
        return sorted(commits)

    def _changes_behind(self, version: int | None = None) -> list[Commit]:
        """Return the latest full snapshot, if any, and the commits that follow it, up to ``version``."""
        commits = [
            commit
            for commit in self._changes()
            if version is None or commit.version <= version
        ]
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.is_full),
                default=0,
            ) :
        ]

    def _changes_after(self, version: int) -> list[Commit]:
        return [
            commit
            for commit in self._changes()
            if commit.version > version and not commit.is_full
        ]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        if unregistered := set(commits) - self._registered:
            partitions = " ".join(
                f"PARTITION (change = '{commit.partition}')" for commit in unregistered
            )
            self.spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partitions}")
            self._registered |= unregistered
        return self.spark.table(self._name).filter(
            col("change").isin([commit.partition for commit in commits])
        )

    def _combine(self, stored_df: DataFrame) -> DataFrame:
        merged_df = stored_df.groupBy(*self.keys).agg(
            self._values_from(lit(True)).alias("_values")
        )
        return (
            merged_df.filter(isnotnull("_values"))
            .select(*self.keys, "_values.*")
            .select(*self.schema.names)
        )


class UpsertTable(KeyedTable):
    """A keyed table with last-write-wins semantics."""

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_where: Column | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        Rows that match ``delete_where`` delete their key instead.
        """
        return self._change(df, version, delete_where)

    def replace_matching(
        self, key_set: KeySet, df: DataFrame, hot: HotKeys | None = None
    ) -> None:
        """Replace the rows that match ``key_set`` (see ``lookup``) with ``df``, writing only the differences."""
        row_struct = struct(*self.schema.names)
        old_df = self.lookup(key_set, hot).select(*self.keys, row_struct.alias("old"))
        new_df = df.select(*self.keys, row_struct.alias("new"))
        changed_df = old_df.join(new_df, self.keys, "full").filter(
            differs("old", "new")
        )
        flagged_df = changed_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("_gone")
        )
        self.upsert(flagged_df.select("row.*", "_gone"), delete_where=col("_gone"))

    def _values_from(self, condition: Column) -> Column:
        versioned_values = record(
            version="_version",
            values=when(col("_deleted"), None).otherwise(struct(*self.values)),
        )
        return F.max(when(condition, versioned_values))["values"]


class NewestEventTable(KeyedTable):
    """A keyed table that keeps the latest event per key, so batches may be replayed or arrive out of order."""

    def __init__(
        self, spark: SparkSession, location: str, table: Table, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, location, table.schema, keys or [table.key])
        self.precedence = [name for name in table.precedence() if name not in self.keys]

    def upsert(self, events: DataFrame, *, version: int | None = None) -> DataFrame:
        """Write and return the latest of ``events`` per key. Newer stored events still take precedence on read."""
        return self._change(latest_by_key(events, self.keys, self.precedence), version)

    def _values_from(self, condition: Column) -> Column:
        return F.max(when(condition, struct(*self.precedence)))


class CounterTable(KeyedTable):
    """A keyed table that sums the deltas added for each key. Keys whose sums are all zero are omitted."""

    def add(self, deltas: DataFrame, *, version: int | None = None) -> None:
        """Add signed ``deltas``, one row per key. Unlike an upsert, this is not idempotent and must not be replayed."""
        self._change(deltas, version)

    def _values_from(self, condition: Column) -> Column:
        sums = {name: F.sum(when(condition, col(name))) for name in self.values}
        return when(any_of(total != 0 for total in sums.values()), record(**sums))
