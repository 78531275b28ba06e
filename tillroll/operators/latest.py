"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the ``precedence`` columns of each key's top row, ordered by those columns descending, nulls last.

    Uses an aggregate rather than a window: partial aggregation reduces each task to one row per key before the
    shuffle, so a key holding a third of the table costs no more than any other. The named aggregates in
    ``extra_aggs`` are computed in the same shuffle.
    """
    latest_row = F.max(
        struct(*[name for name in precedence if name not in keys])
    ).alias("winner")
    extra_columns = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *extra_columns)
        .select(*keys, "winner.*", *extra_aggs)
    )


def top_row_by_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``latest_by_key`` using a ranking window.

    This is faster when keys have many rows, but does not support streaming. Spark also applies the one-row limit
    within each task, so hot keys are still reduced before the shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, precedence))
    ranked = rows.select(
        *keys, *precedence, row_number().over(rank_window).alias("_place")
    )
    return ranked.filter(col("_place") == 1).drop("_place")
