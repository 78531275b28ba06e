"""Binary classifier for purchases: logistic regression with target-encoded producer and buyer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, pmod, when

from tillroll.functions.columns import or_zero
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.workspace import materialize

NUM_FOLDS = 5
TARGET_ENCODING_COLUMNS = ("producer_id", "buyer_id")
# Smoothing weights, in purchases, that shrink a group's rate towards the overall rate. The best one depends on the
# target, so the regression gets one feature per weight and learns their coefficients from the training rows only.
PRIOR_WEIGHTS = (1, 4, 16, 64)


def predict_unlabelled(
    purchases: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Train on the purchases with a boolean ``label`` and predict a ``probability`` for the unlabelled ones.

    ``feature_columns`` must be numeric and non-null. Unless both classes are present, training is skipped
    and every unlabelled purchase gets the overall rate.
    """
    purchases = materialize(
        purchases.withColumn("label", col("label").cast("double")), "examples"
    )
    overall_rate = purchases.agg(or_zero(avg("label"))).first()[0]
    is_labelled = col("label").isNotNull()
    if overall_rate in (0, 1):
        return purchases.filter(~is_labelled).withColumn(
            "probability", lit(float(overall_rate))
        )

    with_folds = purchases.withColumn(
        "fold",
        when(is_labelled, pmod(F.hash("purchase_id"), NUM_FOLDS)).otherwise(NUM_FOLDS),
    )
    encoded = with_folds
    for group in TARGET_ENCODING_COLUMNS:
        encodings = _compute_target_encodings(with_folds, group, overall_rate)
        hot_keys = HotKeys.find(purchases, group)
        encoded = salted_join(
            encoded,
            encodings,
            [group, "fold"],
            "left",
            hot=hot_keys,
            spread_by=["purchase_id"],
        )
    inputs = [
        *feature_columns,
        *[
            or_zero(f"{group}_lift_{weight}")
            for group in TARGET_ENCODING_COLUMNS
            for weight in PRIOR_WEIGHTS
        ],
    ]
    encoded = materialize(encoded.withColumn("inputs", array(*inputs)), "features")
    encoded = encoded.withColumn("features", array_to_vector(col("inputs")))

    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(
        encoded.filter(is_labelled)
    )
    scored = model.transform(encoded.filter(~is_labelled))
    return scored.select(
        *purchases.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def _compute_target_encodings(
    purchases: DataFrame, group: str, overall_rate: float
) -> DataFrame:
    """Compute out-of-fold target encodings: per group and fold, the smoothed log-odds minus the overall log-odds.

    Excluding a row's own fold prevents target leakage. Unlabelled rows form a separate fold, which uses all labels.
    """
    group_window = Window.partitionBy(group)
    oof_labelled, oof_positive = (
        F.sum(name).over(group_window) - col(name) for name in ("labelled", "positive")
    )

    def compute_lift(prior_weight: int) -> Column:
        rate = (oof_positive + prior_weight * overall_rate) / (
            oof_labelled + prior_weight
        )
        return log(rate / (1 - rate) * (1 - overall_rate) / overall_rate).alias(
            f"{group}_lift_{prior_weight}"
        )

    return (
        purchases.filter(col(group).isNotNull())
        .groupBy(group, "fold")
        .agg(
            count("label").alias("labelled"), or_zero(F.sum("label")).alias("positive")
        )
        .select(group, "fold", *map(compute_lift, PRIOR_WEIGHTS))
    )
