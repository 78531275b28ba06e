"""Detect item values that pass validation but are outliers for their product."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply

from tillroll.functions.money import to_amount, to_cents
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import get_current_state
from tillroll.sources.schemas import PRODUCT_ITEM
from tillroll.workspace import materialize

EXACT_DECIMAL_TYPE = "decimal(38,0)"


def find_value_outliers(item_events: DataFrame, deviations: float) -> DataFrame:
    """Find items more than ``deviations`` standard deviations from their product's mean by iterative sigma clipping.

    An extreme value inflates the standard deviation and masks smaller outliers, so clipping repeats until none
    remain. Each iteration needs only three sums per product, and only products with an outlier go on to the next.
    """
    states = get_current_state(item_events, PRODUCT_ITEM, "purchase_value")
    items = materialize(
        states.select(
            "prod_item_id", "product_id", to_cents("purchase_value").alias("cents")
        ).dropna(),
        "item-values",
    )
    hot_keys = HotKeys.find(items, "product_id")

    def join_product_stats(df: DataFrame, product_stats: DataFrame) -> DataFrame:
        return salted_join(
            df,
            product_stats,
            ["product_id"],
            "inner",
            hot=hot_keys,
            spread_by=["prod_item_id"],
        )

    remaining, outlier_dfs = items, []
    for iteration in count(1):
        stats = _aggregate_product_stats(remaining)
        affected_products = stats.filter(
            _is_outlier("least", deviations) | _is_outlier("greatest", deviations)
        )
        flagged = join_product_stats(remaining, affected_products).select(
            *items.columns, _is_outlier("cents", deviations).alias("out")
        )
        flagged = materialize(flagged, "judged-items")
        outlier_dfs.append(
            flagged.filter("out").withColumn(
                "removed_in_round", lit(iteration).cast("bigint")
            )
        )
        if flagged.isEmpty():
            break
        remaining = flagged.filter(~col("out"))

    outliers = union_by_name(outlier_dfs)
    signed = union_by_name(
        [items.withColumn("sign", lit(1)), outliers.withColumn("sign", lit(-1))]
    )
    inlier_mean_cents = try_divide(F.sum(col("sign") * col("cents")), F.sum("sign"))
    inlier_means = signed.groupBy("product_id").agg(
        to_amount(inlier_mean_cents).alias("typical_value")
    )
    return join_product_stats(outliers, inlier_means).select(
        "prod_item_id",
        "product_id",
        to_amount("cents").alias("purchase_value"),
        "removed_in_round",
        "typical_value",
    )


def _aggregate_product_stats(items: DataFrame) -> DataFrame:
    cents = col("cents").cast(EXACT_DECIMAL_TYPE)
    return items.groupBy("product_id").agg(
        F.count("*").alias("size"),
        F.sum(cents).alias("total"),
        F.sum(cents * cents).alias("squares"),
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
    )


def _is_outlier(value_column: str, deviations: float) -> Column:
    """Test |x - mean| > k sigma as (n x - sum)^2 > k^2 (n squares - sum^2), avoiding division and square roots.

    The comparison uses exact integer arithmetic, so a value exactly on the threshold is not an outlier. It falls
    back to floating point only when 38 digits overflow.
    """
    threshold_squared = Fraction(str(deviations)) ** 2

    def exceeds_threshold(numeric_type: str) -> Column:
        x, n, total, sum_squares = (
            col(name).cast(numeric_type)
            for name in (value_column, "size", "total", "squares")
        )
        multiply = try_multiply
        scaled_diff = multiply(n, x) - total
        scaled_variance = multiply(n, sum_squares) - multiply(total, total)
        return multiply(
            multiply(scaled_diff, scaled_diff), lit(threshold_squared.denominator)
        ) > multiply(scaled_variance, lit(threshold_squared.numerator))

    return coalesce(
        exceeds_threshold(EXACT_DECIMAL_TYPE),
        exceeds_threshold("double") & (col("least") < col("greatest")),
    )
