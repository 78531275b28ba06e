"""Skew-tolerant running aggregates over each key's ordered rows.

A window sends all rows of a key to one task. To avoid this, hot keys are range-partitioned into slices of consecutive
rows. Each slice is aggregated, the partial aggregates are accumulated, and each slice gets a carry-in row holding the
aggregate of all preceding slices. The same window then runs on the slices in parallel and gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.sizing import estimate_task_count
from tillroll.operators.skew import HotKeys
from tillroll.operators.stacking import union_by_name
from tillroll.session import get_shuffle_partitions
from tillroll.workspace import materialize

# An aggregate function that can merge its own partial results (sum, min or max), paired with its input column.
Aggregate = Callable[[ColumnOrName], Column]
AggregateSpec = tuple[Aggregate, ColumnOrName]

SLICE_COLUMN = "_slice"

# Aggregations and sorts next to a window run in the same task, and each buffers another copy of the task's rows.
COPIES_IN_MEMORY = 4


@dataclass(frozen=True)
class KeyOrder:
    """A window spec partitioned by ``keys`` and sorted ascending by ``order``, nulls first. Ties are not allowed.

    If ``sliced``, each key's rows are distributed across tasks, at the cost of materializing them once. Use this for
    keys with many rows, such as hot keys or calendar years.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def within(self, *keys: str) -> KeyOrder:
        """Return the same ordering with additional partition keys."""
        return replace(self, keys=[*self.keys, *keys])

    def before(self, df: DataFrame, **agg_specs: AggregateSpec) -> DataFrame:
        """Add a column for each aggregate over the key's preceding rows; null in the key's first row.

        Sliced rows keep their slice id in ``SLICE_COLUMN``, so later calls can skip the range partitioning.
        """
        input_columns = {
            name: as_column(column) for name, (_, column) in agg_specs.items()
        }
        aggregates = {name: agg_fn for name, (agg_fn, _) in agg_specs.items()}
        if not self.sliced:
            return _aggregate_preceding_rows(
                df.withColumns(input_columns), self.keys, self.order, aggregates
            )

        data_rows = self._in_slices(df).withColumns(input_columns)
        partials = data_rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        )
        carry_in = _aggregate_preceding_rows(
            partials, self.keys, [SLICE_COLUMN], aggregates
        )
        combined = union_by_name(
            [
                data_rows.withColumn("_own", lit(True)),
                carry_in.withColumn("_own", lit(False)),
            ]
        )
        return (
            _aggregate_preceding_rows(
                combined, [*self.keys, SLICE_COLUMN], ["_own", *self.order], aggregates
            )
            .filter("_own")
            .drop("_own")
        )

    def previous_row(self, *columns: str) -> AggregateSpec:
        """Return an aggregate spec that yields the previous row's order columns and ``columns`` as a struct."""
        return F.max, struct(*self.order, *columns)

    def overall(self, df: DataFrame, **agg_specs: AggregateSpec) -> DataFrame:
        """Add a column for each aggregate over all rows of the key."""
        agg_exprs = {
            name: agg_fn(column) for name, (agg_fn, column) in agg_specs.items()
        }
        if not self.sliced:
            key_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(key_window) for name, expr in agg_exprs.items()}
            )
        keyed = (df if SLICE_COLUMN in df.columns else self._in_slices(df)).withColumn(
            "_key", struct(*self.keys)
        )
        partials = keyed.groupBy("_key", SLICE_COLUMN).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        merge_window = Window.partitionBy("_key")
        totals = partials.withColumns(
            {
                name: agg_fn(name).over(merge_window)
                for name, (agg_fn, _) in agg_specs.items()
            }
        )
        return keyed.join(totals, ["_key", SLICE_COLUMN]).drop("_key")

    def _in_slices(self, df: DataFrame) -> DataFrame:
        """Assign slice ids if missing, then materialize, because Spark resamples range boundaries for every job."""
        if SLICE_COLUMN not in df.columns:
            df = df.repartitionByRange(*self.keys, *self.order).withColumn(
                SLICE_COLUMN, spark_partition_id()
            )
        return materialize(df, "sliced-rows")


def apply_in_key_order(
    df: DataFrame,
    key_order: KeyOrder,
    transform: Callable[[DataFrame, KeyOrder], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply a per-key transform, processing non-hot keys in a single shuffle and hot keys in slices.

    ``transform`` should first collapse rows that tie in the sort order, such as duplicate events.
    """
    if hot is None:
        hot = HotKeys.find(df, *key_order.keys)
    # Windows cost far more than their input size suggests, so set the task count explicitly instead of relying on AQE.
    task_count = max(
        get_shuffle_partitions(df.sparkSession),
        estimate_task_count(df.sparkSession, COPIES_IN_MEMORY * hot.row_count),
    )
    if not hot:
        return transform(df.repartition(task_count, *key_order.keys), key_order)
    non_hot_result = transform(
        hot.ordinary_rows(df).repartition(task_count, *key_order.keys), key_order
    )
    return non_hot_result.unionByName(
        transform(hot.hot_rows(df), replace(key_order, sliced=True)).drop(SLICE_COLUMN)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its aggregate over the key's preceding rows."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregates.items()
        }
    )
