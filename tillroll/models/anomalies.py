"""Detect anomalous days across the lake and attribute them to a source or producer.

Each day is described by a few signals: the volume, rejects and resends of every source, the share of
international assignments, and the GMV ordered. Each signal is compared with its own weekday-adjusted rolling
baseline. The deviations are then scored jointly by Mahalanobis distance, so correlated changes across sources
on a slow day raise no alert, while one source diverging from the others does.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofweek,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    percentile,
    posexplode,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from tillroll.functions.columns import ColumnOrName, as_column, or_zero, record
from tillroll.functions.dates import (
    ONE_DAY,
    truncate_to_date,
    explode_date_range,
    seconds_between,
)
from tillroll.functions.money import to_amount
from tillroll.operators.latest import latest_by_key
from tillroll.operators.stacking import union_by_name
from tillroll.plans.history import latest_snapshot_date
from tillroll.plans.validation import is_valid
from tillroll.reports.gmv import compute_daily_totals
from tillroll.sources.lake import Events
from tillroll.sources.schemas import (
    EXTRA_INFO,
    GMV_SOURCES,
    HISTORY,
    INTERNATIONAL,
    PURCHASE,
    STORED_AT,
    Table,
)
from tillroll.workspace import materialize

PURCHASE_VOLUME = f"{PURCHASE.name}.volume"
INTERNATIONAL_SHARE = f"{EXTRA_INFO.name}.international"
ORDERED_GMV = f"{HISTORY.name}.gmv"
SIGNALS = sorted(
    [
        f"{table.name}.{measure}"
        for table in GMV_SOURCES
        for measure in ("volume", "rejects", "resends")
    ]
    + [INTERNATIONAL_SHARE, ORDERED_GMV]
)

BASELINE_DAYS = 28
WARM_UP_DAYS = 7
# Keep anomalies from biasing the fit: rates are capped at this quantile, deviations at this many sigmas.
INLIER_LEVEL_QUANTILE = 0.98
INLIER_SIGMAS = 3.0
# Poisson noise floor: the minimum standard deviation of the square root of a count.
COUNTING_NOISE = 0.5
# Keeps the covariance matrix invertible when signals are constant or collinear.
SHRINKAGE = 0.2
# A producer is reported if it accounts for at least this share of a spike in purchase events.
MIN_PRODUCER_SHARE = 0.25


def detect_daily_anomalies(
    events: Events, history: DataFrame, false_alarm_rate: float
) -> DataFrame:
    """Return each day's ``anomaly_score`` and its top contributing signal, with observed and expected values.

    Anomalous days also report the signal's source table and, if one producer drove a spike in
    purchase events, that producer and its share of the spike.
    """
    deviations = materialize(
        _compute_deviations(_compute_daily_signals(events, history)), "daily-deviations"
    )
    z_scores = col("signals.sigmas")
    weighted = transform(
        lit(_estimate_precision_matrix(deviations).tolist()),
        lambda row: _array_sum(zip_with(row, z_scores, _multiply)),
    )
    scored = deviations.withColumn(
        "contributions", zip_with(z_scores, weighted, _multiply)
    )

    top_signal = element_at(
        "signals",
        array_position("contributions", array_max("contributions")).cast("int"),
    )
    volume = col("signals")[SIGNALS.index(PURCHASE_VOLUME)]
    is_abnormal = _array_sum("contributions") > _chi_squared_quantile(
        1 - false_alarm_rate, len(SIGNALS)
    )
    share = least(try_divide("excess", volume.observed - volume.expected), lit(1.0))
    is_producer_spike = (
        is_abnormal
        & (volume.sigmas > INLIER_SIGMAS)
        & (col("excess") > 0)
        & (share >= MIN_PRODUCER_SHARE)
    )
    return scored.join(
        _find_top_spiking_producers(events.purchases), "event_day", "left"
    ).select(
        "event_day",
        sqrt(_array_sum("contributions")).alias("anomaly_score"),
        is_abnormal.alias("is_abnormal"),
        top_signal.signal.alias("top_signal"),
        top_signal.observed.alias("observed"),
        top_signal.expected.alias("expected"),
        when(is_abnormal, substring_index(top_signal.signal, ".", 1)).alias(
            "suspect_source"
        ),
        when(is_producer_spike, col("producer_id")).alias("suspect_producer_id"),
        when(is_producer_spike, share).alias("suspect_producer_share"),
    )


def _compute_daily_signals(events: Events, history: DataFrame) -> DataFrame:
    """Compute ``observed`` and its denominator ``out_of`` (rows or days) per signal and day in the events' range."""
    signal_dfs = [
        _compute_source_signals(df, table) for table, df in events.sources.items()
    ]
    assignments = events.extras.filter(col("subsidiary").isNotNull())
    signal_dfs.append(
        assignments.select(
            truncate_to_date(STORED_AT).alias("event_day"),
            inline(
                array(
                    _build_signal_struct(
                        INTERNATIONAL_SHARE, col("subsidiary") == INTERNATIONAL, lit(1)
                    )
                )
            ),
        )
    )
    signal_dfs.append(
        compute_daily_totals(history).select(
            col("order_date").alias("event_day"),
            inline(array(_build_signal_struct(ORDERED_GMV, to_amount("cents")))),
        )
    )
    signal_dfs.append(
        _build_date_spine(events).withColumn("signal", explode(lit(SIGNALS)))
    )

    signal = col("signal")
    elapsed_days = when(signal.endswith(".volume"), col("elapsed")).when(
        signal == ORDERED_GMV, 1.0
    )
    is_available = (signal != ORDERED_GMV) | (
        col("event_day") <= latest_snapshot_date(history)
    )
    return (
        union_by_name(signal_dfs)
        .groupBy("event_day", "signal")
        .agg(
            F.sum("observed").alias("observed"),
            F.sum("out_of").alias("out_of"),
            F.max("elapsed").alias("elapsed"),
        )
        .filter(col("elapsed").isNotNull())
        .withColumn("observed", when(is_available, or_zero("observed")))
        .withColumn("out_of", coalesce(elapsed_days, "out_of"))
    )


def _build_date_spine(events: Events) -> DataFrame:
    """Return every date from the first event to the last, with the fraction of it ``elapsed`` by the last event."""
    timestamps = union_by_name(df.select(STORED_AT) for df in events.sources.values())
    bounds = timestamps.agg(
        F.min(STORED_AT).alias("first"), F.max(STORED_AT).alias("last")
    )
    date_spine = bounds.withColumn(
        "event_day",
        explode_date_range(truncate_to_date("first"), truncate_to_date("last")),
    )
    elapsed = (
        seconds_between(col("event_day").cast("timestamp_ntz"), "last")
        / ONE_DAY.total_seconds()
    )
    return date_spine.select("event_day", least(elapsed, lit(1.0)).alias("elapsed"))


def _compute_source_signals(events: DataFrame, table: Table) -> DataFrame:
    """Count a source's daily volume, rejects and resends (same-day duplicates of valid events)."""
    event_counts = events.groupBy(
        truncate_to_date(STORED_AT).alias("event_day"), table.key, *table.payload
    ).count()
    row_count, valid = col("count"), is_valid(table)
    signals = array(
        _build_signal_struct(f"{table.name}.volume", F.sum(row_count)),
        _build_signal_struct(
            f"{table.name}.rejects", F.sum(when(~valid, row_count)), F.sum(row_count)
        ),
        _build_signal_struct(
            f"{table.name}.resends", F.sum(when(valid, row_count - 1)), F.sum(row_count)
        ),
    )
    return (
        event_counts.groupBy("event_day")
        .agg(signals.alias("readings"))
        .select("event_day", inline("readings"))
    )


def _build_signal_struct(
    signal: str, observed: Column, denominator: Column | None = None
) -> Column:
    return record(
        signal=lit(signal),
        observed=observed.cast("double"),
        out_of=lit(denominator).cast("double"),
    )


def _compute_deviations(signals: DataFrame) -> DataFrame:
    """Return each day's ``signals``, sorted by name, with observed value, expected value and z-score (``sigmas``)."""
    signal_window = Window.partitionBy("signal")
    weekday_window = Window.partitionBy("signal", dayofweek("event_day"))
    baseline_window = signal_window.orderBy("event_day").rowsBetween(-BASELINE_DAYS, -1)

    rate = try_divide("observed", "out_of")
    capped_rate = when(
        rate.isNotNull(),
        least(rate, percentile(rate, INLIER_LEVEL_QUANTILE).over(signal_window)),
    )
    weekday_factor = try_divide(
        avg("usual").over(weekday_window), avg("usual").over(signal_window)
    )
    expected = (
        col("out_of")
        * avg("usual").over(baseline_window)
        * coalesce(weekday_factor, lit(1.0))
    )
    # Robust scale estimate: 90% of normally distributed deviations fall within 1.645 sigmas.
    sigma = greatest(
        percentile(F.abs("deviation"), 0.9).over(signal_window) / 1.645,
        lit(COUNTING_NOISE),
    )
    return (
        signals.withColumn("usual", capped_rate)
        .withColumn(
            "expected",
            when(count("usual").over(baseline_window) >= WARM_UP_DAYS, expected),
        )
        .withColumn(
            "deviation",
            _anscombe_transform("observed") - _anscombe_transform("expected"),
        )
        .withColumn("sigmas", or_zero(col("deviation") / sigma))
        .groupBy("event_day")
        .agg(
            sort_array(
                collect_list(struct("signal", "observed", "expected", "sigmas"))
            ).alias("signals")
        )
    )


def _estimate_precision_matrix(deviations: DataFrame) -> np.ndarray:
    """Estimate the signals' inverse covariance matrix, capping z-scores to limit the influence of anomalies."""
    capped = transform(
        "signals.sigmas",
        lambda x: greatest(least(x, lit(INLIER_SIGMAS)), lit(-INLIER_SIGMAS)),
    )
    outer_product = flatten(
        transform(
            "capped", lambda left: transform("capped", lambda right: left * right)
        )
    )
    entries = (
        deviations.select(capped.alias("capped"))
        .select(posexplode(outer_product))
        .groupBy("pos")
        .agg(avg("col"))
    )
    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    for position, mean_product in entries.collect():
        covariance.flat[position] = mean_product
    return np.linalg.inv(
        (1 - SHRINKAGE) * covariance + SHRINKAGE * np.eye(len(SIGNALS))
    )


def _find_top_spiking_producers(purchase_events: DataFrame) -> DataFrame:
    """Return, for each day, the producer with the largest ``excess`` of events over its own rolling daily mean."""
    baseline_window = (
        Window.partitionBy("producer_id")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_excess = (
        purchase_events.filter(col("producer_id").isNotNull())
        .groupBy("producer_id", truncate_to_date(STORED_AT).alias("event_day"))
        .count()
        .withColumn(
            "excess",
            col("count")
            - or_zero(F.sum("count").over(baseline_window)) / BASELINE_DAYS,
        )
    )
    return latest_by_key(daily_excess, ["event_day"], ["excess", "producer_id"])


def _chi_squared_quantile(probability: float, dof: int) -> float:
    """Estimate a chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _anscombe_transform(count_column: str) -> Column:
    """Apply the Anscombe transform, which gives small and large counts about the same variance."""
    return sqrt(F.abs(count_column) + 3 / 8)


def _multiply(left: Column, right: Column) -> Column:
    return left * right


def _array_sum(values: ColumnOrName) -> Column:
    return aggregate(as_column(values), lit(0.0), lambda acc, x: acc + x)
