"""Exact medians that, unlike the built-in aggregate, do not buffer a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tillroll.functions.columns import or_zero
from tillroll.operators.ordered import KeyOrder, apply_in_key_order


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``median`` of each key's non-null values, averaging the middle two if the count is even."""

    def select_middle_values(subset: DataFrame, key_order: KeyOrder) -> DataFrame:
        counts = subset.groupBy(*keys, value_column).count()
        cumulative = key_order.overall(
            key_order.before(counts, below=(F.sum, "count")), size=(F.sum, "count")
        )
        count_below = or_zero("below")
        total = col("size")
        return cumulative.filter(
            (2 * count_below <= total) & (2 * (count_below + col("count")) >= total)
        )

    non_null_values = df.select(*keys, value_column).filter(
        col(value_column).isNotNull()
    )
    middle_values = apply_in_key_order(
        non_null_values, KeyOrder(keys, [value_column]), select_middle_values
    )
    return middle_values.groupBy(*keys).agg(
        avg(value_column).cast("double").alias("median")
    )
