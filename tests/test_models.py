"""Tests for the models using brute-force references, simple baselines on holdout data, and injected anomalies."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import count
from statistics import fmean, median

import pandas as pd
import pytest

from tests.comparing import answer, assert_same_rows, collect_sorted_rows
from tests.made_up import (
    day,
    extra,
    create_df,
    item,
    make_history_row,
    parse_timestamp,
    purchase,
    write_lake,
)
from tillroll.functions.dates import dates_between
from tillroll.models import queries
from tillroll.models.forecasts import forecast_daily_gmv
from tillroll.models.outliers import find_value_outliers
from tillroll.models.purchase_scores import predict_reversal_risk
from tillroll.sources.schemas import (
    EXTRA_INFO,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    SUBSIDIARIES,
)

TRAINING_SAMPLE_SIZE = 2000


@pytest.fixture(params=["sample_lake", "large_lake", "messy_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def reference_sigma_clipping(items):
    amounts_by_product = defaultdict(dict)
    outliers = []
    for prod_item_id, product_id, amount in items:
        amounts_by_product[product_id][prod_item_id] = Fraction(amount)
    for product_id, remaining in amounts_by_product.items():
        product_outliers = []
        for iteration in count(1):
            mean = sum(remaining.values()) / len(remaining)
            squared_threshold = (
                Fraction(7, 2) ** 2
                * sum((value - mean) ** 2 for value in remaining.values())
                / len(remaining)
            )
            outlier_ids = [
                item_id
                for item_id, value in remaining.items()
                if (value - mean) ** 2 > squared_threshold
            ]
            if not outlier_ids:
                break
            product_outliers += [
                (item_id, product_id, float(remaining.pop(item_id)), iteration)
                for item_id in outlier_ids
            ]
        outliers += [(*row, float(mean)) for row in product_outliers]
    return outliers


def compute_rates_by_producer(samples):
    labels_by_producer = defaultdict(list)
    for producer_id, label in samples:
        labels_by_producer[producer_id].append(label)
    return {
        producer_id: fmean(labels)
        for producer_id, labels in labels_by_producer.items()
        if producer_id is not None
    }


def compute_roc_auc(scores, labels):
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_outliers_match_reference_implementation(spark, lake):
    items = answer(
        "SELECT prod_item_id, product_id, amount FROM item_state WHERE product_id IS NOT NULL",
        lake,
    )
    assert_same_rows(
        queries.item_value_outliers(spark, lake).collect(),
        reference_sigma_clipping(items),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_sigma_clipping_finds_masked_outliers_and_keeps_values_at_threshold(spark):
    boundary_values = [10.0] * 49 + [20.0] * 4
    amounts_by_product = {
        1: [10.0] * 30 + [50.0, 5000.0],
        2: boundary_values,
        3: [0.1] * 20,
        None: [10.0] * 30 + [5000.0],
    }
    item_ids = count()
    item_events = [
        item(next(item_ids), "2023-01-20", value, product_id=product_id)
        for product_id in amounts_by_product
        for value in amounts_by_product[product_id]
    ]
    outliers_df = find_value_outliers(
        create_df(spark, PRODUCT_ITEM, item_events), deviations=3.5
    )
    assert collect_sorted_rows(outliers_df) == [
        (30, 1, 50.0, 2, 10.0),
        (31, 1, 5000.0, 1, 10.0),
    ]


def test_reversal_risk_auc_is_comparable_to_producer_rate_baseline(spark, lake):
    sql = """
        SELECT purchase_id, transaction_datetime, producer_id, EXISTS (
            FROM valid_purchase r WHERE r.purchase_id = a.purchase_id
            AND r.purchase_status IN ('CANCELADA', 'REEMBOLSADA') AND r.transaction_datetime > a.transaction_datetime
            AND r.transaction_datetime <= a.transaction_datetime + INTERVAL 720 HOUR)
        FROM purchase_seq a WHERE purchase_status = 'APROVADA'
        QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime, seq DESC) = 1
    """
    approvals = sorted(answer(sql, lake))
    training_rows = [
        (producer_id, label)
        for _, approved_at, producer_id, label in approvals
        if approved_at < parse_timestamp("2022-09-01")
    ]
    holdout_rows = [
        approval
        for approval in approvals
        if approval[1] >= parse_timestamp("2022-10-01")
    ]
    predictions = collect_sorted_rows(queries.reversal_risk_model(spark, lake))
    assert [row[:3] for row in predictions] == [
        (purchase_id, approved_at, label)
        for purchase_id, approved_at, _, label in holdout_rows
    ]
    assert all(0 <= risk <= 1 for *_, risk in predictions)

    if len(training_rows) >= TRAINING_SAMPLE_SIZE:
        rates = compute_rates_by_producer(training_rows)
        overall_rate = fmean(label for _, label in training_rows)
        labels = [label for *_, label in holdout_rows]
        baseline_auc = compute_roc_auc(
            [
                rates.get(producer_id, overall_rate)
                for _, _, producer_id, _ in holdout_rows
            ],
            labels,
        )
        assert (
            compute_roc_auc([risk for *_, risk in predictions], labels)
            >= baseline_auc - 0.02
        )


def test_reversal_risk_has_no_leakage_from_post_approval_events(spark):
    training_events = [
        purchase(purchase_id, "2022-01-10", producer_id=purchase_id % 2)
        for purchase_id in range(40)
    ]
    training_events += [
        purchase(purchase_id, "2022-01-20", "CANCELADA")
        for purchase_id in range(0, 40, 4)
    ]
    approvals = [
        purchase(purchase_id, "2022-11-01", producer_id=purchase_id % 2)
        for purchase_id in (50, 52, 53)
    ]
    purchases_df = create_df(
        spark,
        PURCHASE,
        [
            *training_events,
            *approvals,
            purchase(52, "2022-11-02", "REEMBOLSADA", producer_id=1),
        ],
    )
    risks = dict(
        collect_sorted_rows(
            predict_reversal_risk(purchases_df, day("2022-10-01")),
            "purchase_id",
            "risk",
        )
    )
    assert risks[50] == risks[52] > risks[53]


def test_subsidiary_prediction_accuracy_is_comparable_to_producer_majority_baseline(
    spark, lake
):
    sql = """
        SELECT purchase_id, producer_id, if(subsidiary IN ('nacional', 'internacional'), subsidiary, NULL) AS known,
               known IS NOT NULL AND order_date < DATE '2022-12-01'
        FROM purchase_state LEFT JOIN extra_state USING (purchase_id)
    """
    states = answer(sql, lake)
    training_rows = [
        (producer_id, label == "internacional")
        for _, producer_id, label, is_training in states
        if is_training
    ]
    purchases_to_score = {
        purchase_id: (producer_id, label)
        for purchase_id, producer_id, label, is_training in states
        if not is_training
    }
    rates = compute_rates_by_producer(training_rows)
    model_correct = []
    baseline_correct = []
    for row in queries.subsidiary_prediction(spark, lake).collect():
        producer_id, label = purchases_to_score.pop(row.purchase_id)
        assert row.known_subsidiary == label and 0 <= row.international_probability <= 1
        assert (
            row.predicted_subsidiary
            == SUBSIDIARIES[row.international_probability >= 0.5]
        )
        if label:
            model_correct.append(row.predicted_subsidiary == label)
            baseline_correct.append(
                SUBSIDIARIES[rates.get(producer_id, 0) > 0.5] == label
            )
    assert not purchases_to_score
    if len(training_rows) >= TRAINING_SAMPLE_SIZE:
        assert fmean(model_correct) >= fmean(baseline_correct) - 0.02


def test_forecast_error_is_comparable_to_previous_month_mean_baseline(spark, lake):
    gmv_expr = "coalesce(round(sum(amount), 2), 0)::DOUBLE"
    sql = f"SELECT order_date, subsidiary, {gmv_expr}, count(*) FROM newest_row GROUP BY ALL"
    totals = answer(sql, lake)
    actual_gmv = defaultdict(float, {row[:2]: row[2] for row in totals})
    rows = queries.gmv_daily_forecast(spark, lake).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 62
    for row in rows:
        assert row.actual_gmv == actual_gmv[row[:2]]
        assert 0 <= row.lower_gmv <= row.expected_gmv <= row.upper_gmv
        assert row.diverges == (not row.lower_gmv <= row.actual_gmv <= row.upper_gmv)

    if (
        sum(
            purchase_count
            for order_date, *_, purchase_count in totals
            if order_date.year < 2023
        )
        >= TRAINING_SAMPLE_SIZE
    ):
        december_dates = dates_between(day("2022-12-01"), day("2022-12-31"))
        december_means = {
            subsidiary: fmean(
                actual_gmv[order_date, subsidiary] for order_date in december_dates
            )
            for subsidiary in SUBSIDIARIES
        }
        baseline_error = median(
            abs(row.actual_gmv - december_means[row.subsidiary]) for row in rows
        )
        assert (
            median(abs(row.actual_gmv - row.expected_gmv) for row in rows)
            <= 1.25 * baseline_error
        )


def test_forecast_learns_weekly_seasonality_and_flags_only_spike(spark):
    rng = random.Random(6)
    spike_date = day("2023-01-24")

    def generate_daily_gmv(order_date):
        return (
            9000.0
            if order_date == spike_date
            else (400.0 if order_date.weekday() > 4 else 1000.0) + rng.randint(-30, 30)
        )

    order_dates = dates_between(day("2022-06-01"), day("2023-01-31"))
    history_rows = [
        make_history_row(
            "2023-02-01", purchase_id, generate_daily_gmv(order_date), str(order_date)
        )
        for purchase_id, order_date in enumerate(order_dates)
    ]
    forecast_df = forecast_daily_gmv(
        create_df(spark, HISTORY, history_rows),
        day("2023-01-01"),
        day("2023-01-31"),
        band_deviations=3,
    )
    assert collect_sorted_rows(
        forecast_df.where("diverges"), "order_date", "subsidiary"
    ) == [(spike_date, "nacional")]


def test_injected_anomalies_are_attributed_to_source_and_producer(spark, tmp_path):
    outage_date = day("2022-03-02")
    zero_price_date = day("2022-03-22")
    duplicate_burst_date = day("2022-04-12")
    rng = random.Random(7)
    purchase_ids = count()
    tables = defaultdict(list)
    incomplete_date = day("2022-05-01")
    for event_date in dates_between(day("2022-01-01"), incomplete_date):
        event_time = f"{event_date} 06:00"
        for _ in range(15 if event_date == incomplete_date else rng.randint(55, 65)):
            purchase_id = next(purchase_ids)
            is_priced = event_date != zero_price_date or rng.random() < 0.5
            tables[PURCHASE].append(
                purchase(purchase_id, event_time, producer_id=rng.randint(1, 10))
            )
            tables[PRODUCT_ITEM].append(
                item(purchase_id, event_time, 10.0 if is_priced else 0.0)
            )
            tables[HISTORY].append(
                make_history_row("2022-04-30", purchase_id, 10.0, str(event_date))
            )
            if event_date != outage_date:
                tables[EXTRA_INFO].append(
                    extra(purchase_id, event_time, rng.choice(SUBSIDIARIES))
                )
    tables[PURCHASE] += [
        purchase(next(purchase_ids), f"{duplicate_burst_date} 12:00", producer_id=4)
    ] * 200

    daily_scores_df = queries.run_anomaly_model(spark, write_lake(tmp_path, tables))
    assert collect_sorted_rows(
        daily_scores_df.where("is_abnormal"),
        "event_day",
        "suspect_source",
        "suspect_producer_id",
    ) == [
        (outage_date, EXTRA_INFO.name, None),
        (zero_price_date, PRODUCT_ITEM.name, None),
        (duplicate_burst_date, PURCHASE.name, 4),
    ]


def test_anomaly_model_scores_every_day_with_low_anomaly_rate(spark, lake):
    sql = "SELECT coalesce(max(day) - min(day) + 1, 0) FROM event_day"
    daily_scores = queries.run_anomaly_model(spark, lake).collect()
    assert (
        [(len({row.event_day for row in daily_scores}),)]
        == [(len(daily_scores),)]
        == answer(sql, lake)
    )
    assert all(row.anomaly_score >= 0 for row in daily_scores)
    assert sum(row.is_abnormal for row in daily_scores) <= 0.1 * len(daily_scores)
