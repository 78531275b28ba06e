"""Data skew handling: detect hot keys that are too large for one task and redistribute their rows.

Classifying a key as hot only affects its execution path. Every row is processed, and both paths produce
the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.session import get_shuffle_partitions
from tillroll.workspace import materialize

HOT_ROWS_SETTING = "spark.tillroll.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# A key cannot cause skew if an evenly sized partition would hold this many keys of its size.
KEYS_PER_FAIR_SHARE = 256
SAMPLED_ROWS_PER_HOT_KEY = 100
SALT_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``, materialized in ``lanes`` as a table of key hashes and salt bucket counts.

    A key is hot if it has at least ``HOT_ROWS_SETTING`` rows and is large enough to skew a task. The second condition
    caps the table at ``KEYS_PER_FAIR_SHARE`` rows per task regardless of the data, so it is safe to broadcast.

    ``row_count`` is the estimated total number of rows across all keys, hot or not.
    """

    columns: tuple[str, ...]
    lanes: DataFrame | None = None
    row_count: int = 0

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys with a lightweight sampling job, like the one Spark runs before range partitioning.

        Only ``columns`` are read, so pass a stored table instead of a derived DataFrame where possible.
        """
        spark = df.sparkSession
        hot_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        sample_threshold = min(hot_threshold, SAMPLED_ROWS_PER_HOT_KEY)
        sample = df.select(*columns).sample(
            fraction=sample_threshold / hot_threshold, seed=0
        )
        key_size = col("count")
        key_sizes = sample.groupBy(xxhash64(*columns).alias("_digest")).count()
        sample_size, max_key_size = (
            value or 0
            for value in key_sizes.agg(F.sum(key_size), F.max(key_size)).first()
        )
        row_count = sample_size * hot_threshold // sample_threshold
        if max_key_size < sample_threshold:
            return cls(columns, row_count=row_count)
        task_count = get_shuffle_partitions(spark)
        hot = key_sizes.filter(
            (key_size >= sample_threshold)
            & (key_size * task_count * KEYS_PER_FAIR_SHARE >= sample_size)
        )
        bucket_count = SALT_BUCKETS_PER_TASK * least(
            ceil(key_size / sample_threshold), lit(task_count)
        )
        hot_key_table = materialize(
            hot.select("_digest", bucket_count.cast("int").alias("_lanes")), "hot-keys"
        )
        return cls(columns, hot_key_table, row_count)

    def __bool__(self) -> bool:
        return self.lanes is not None

    def found_in(self, *columns: str) -> HotKeys:
        """Return the same hot keys bound to different column names."""
        return replace(self, columns=columns)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Null keys can also be hot."""
        return self._joined(df, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def with_lane_count(self, df: DataFrame) -> DataFrame:
        """Add ``_lanes``, the key's salt bucket count, which is 1 for non-hot keys."""
        return self._joined(df, "left").withColumn("_lanes", coalesce("_lanes", lit(1)))

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("_digest", xxhash64(*self.columns))
        return hashed.join(broadcast(self.lanes), "_digest", how).drop("_digest")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot: HotKeys | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join the skewed side, ``many``, to ``few``, which has few rows per join key.

    Hot-key rows are salted with a hash of ``spread_by``, so the salt is deterministic across task retries.
    Only the hot-key rows of ``few`` are replicated, once per salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched rows")
    if not hot:
        return many.join(few, list(on), how)
    bucket_count = col("_lanes")
    salted = hot.with_lane_count(many).withColumn(
        "_lane", pmod(F.hash(*spread_by), bucket_count)
    )
    replicated = hot.with_lane_count(few).withColumn(
        "_lane", explode(sequence(lit(0), bucket_count - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*on, "_lane"], how)
        .drop("_lane")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, a DataFrame of distinct keys.

    Exact duplicates have the same hash, so salting cannot separate them. Instead, hot-key rows skip the shuffle and
    are semi-joined to a broadcast of the hot keys in ``keys_df``, whose size is bounded by the number of hot keys.
    """
    if not hot:
        return df.join(keys_df, keys_df.columns, "left_semi")
    non_hot_matches = hot.ordinary_rows(df).join(keys_df, keys_df.columns, "left_semi")
    return non_hot_matches.unionByName(
        df.join(broadcast(hot.hot_rows(keys_df)), keys_df.columns, "left_semi")
    )


def rebalance_duplicates(df: DataFrame) -> DataFrame:
    """Return the same rows, with heavily duplicated ones distributed evenly across tasks.

    Exact duplicates have the same hash, so salting cannot separate them. Instead, they are counted and each salt
    bucket regenerates its share.
    """
    hot = HotKeys.find(df, *df.columns)
    if not hot:
        return df
    bucket_count = col("_lanes")
    duplicate_counts = hot.with_lane_count(
        hot.hot_rows(df).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    salted = duplicate_counts.withColumn(
        "_lane", explode(sequence(lit(0), bucket_count - 1))
    )
    bucket_size = call_function(
        "div", col("_copies") + col("_lane"), bucket_count
    ).cast("int")
    rebalanced = salted.repartition(
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        *df.columns,
        "_lane",
    )
    return hot.ordinary_rows(df).unionByName(
        rebalanced.select(inline(array_repeat(struct(*df.columns), bucket_size)))
    )


def aggregate_and_partition(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply a grouping that leaves few rows per key, and leave the result partitioned by ``key``.

    Windows over the key then share the grouping's one shuffle. Rows of hot keys are reduced beforehand as
    well, so ``reduce`` must accept its own output.
    """
    if hot is None:
        hot = HotKeys.find(df, key)
    if hot:
        pre_aggregated = aggregate(hot.hot_rows(df))
        df = (
            hot.ordinary_rows(df)
            .select(*pre_aggregated.columns)
            .unionByName(pre_aggregated)
        )
    return aggregate(df.repartition(key))
