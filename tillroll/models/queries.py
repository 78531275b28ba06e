"""Named queries that run the models against a lake directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import anomalies, forecasts, outliers, purchase_scores
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import EXTRA_INFO, HISTORY, PRODUCT_ITEM, PURCHASE


def item_value_outliers(
    spark: SparkSession, lake_dir: str, *, deviations: float = 3.5
) -> DataFrame:
    """Find item values that are outliers for their product, including those masked by larger outliers.

    Validation accepts any positive value, so a misplaced decimal point would go straight into GMV.
    """
    return outliers.find_value_outliers(
        Lake(spark, lake_dir).read(PRODUCT_ITEM), deviations
    )


def reversal_risk_model(
    spark: SparkSession, lake_dir: str, *, score_from: date = date(2022, 10, 1)
) -> DataFrame:
    """Predict the risk that each recent approval is cancelled or refunded within 30 days.

    This indicates how much recent GMV is likely to be reversed. The outcome observed so far is also returned.
    """
    return purchase_scores.predict_reversal_risk(
        Lake(spark, lake_dir).read(PURCHASE), score_from
    )


def subsidiary_prediction(
    spark: SparkSession, lake_dir: str, *, train_before: date = date(2022, 12, 1)
) -> DataFrame:
    """Predict the subsidiary of purchases that lack one, and of recent purchases as a holdout set.

    This allows GMV excluded for a missing subsidiary to be assigned provisionally.
    """
    sources = Lake(spark, lake_dir).sources([PURCHASE, EXTRA_INFO])
    return purchase_scores.predict_subsidiary(
        sources[PURCHASE], sources[EXTRA_INFO], train_before
    )


def gmv_daily_forecast(
    spark: SparkSession,
    lake_dir: str,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 1, 31),
    band_deviations: float = 3.0,
    training_weeks: int = 26,
) -> DataFrame:
    """Forecast daily GMV per subsidiary and flag the days outside the prediction band.

    Unlike a fixed threshold, the band accounts for growth and weekly seasonality. A linear trend only holds over a
    limited range, so the model is trained on the last ``training_weeks`` before the period.
    """
    history = Lake(spark, lake_dir).read(HISTORY)
    return forecasts.forecast_daily_gmv(
        history, first_day, last_day, band_deviations, training_weeks
    )


def gmv_settled_estimate(
    spark: SparkSession,
    lake_dir: str,
    *,
    last_day: date = date(2023, 2, 14),
    settles_after: int = 30,
) -> DataFrame:
    """Estimate the settled GMV of recent days, after late-arriving events and refunds.

    A recent day's GMV is incomplete, so it is not directly comparable with that of older days.
    """
    return forecasts.settled_estimate(
        Lake(spark, lake_dir).events(), last_day, settles_after
    )


def run_anomaly_model(
    spark: SparkSession, lake_dir: str, *, false_alarm_rate: float = 1e-5
) -> DataFrame:
    """Score each day across all monitored signals and attribute anomalies to a source or producer.

    Per-signal thresholds miss faults that only show up in the correlation between signals.
    """
    lake = Lake(spark, lake_dir)
    return anomalies.detect_daily_anomalies(
        lake.events(), lake.read(HISTORY), false_alarm_rate
    )
