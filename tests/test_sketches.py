"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import answer
from tillroll.sketches import queries
from tillroll.sketches.distributions import (
    QUANTILES,
    TRACKED_PRODUCERS,
    find_heavy_hitter_producers,
)


@pytest.fixture(params=["large_lake", "messy_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, lake):
    sql = """
        SELECT grain, period_start, producer_id, count(*), count(DISTINCT buyer_id)
        FROM purchase_state, (VALUES
            ('month', date_trunc('month', release_date)::DATE),
            ('year', date_trunc('year', release_date)::DATE),
            ('all', NULL)
        ) periods(grain, period_start)
        WHERE release_date IS NOT NULL AND buyer_id IS NOT NULL AND producer_id IS NOT NULL
        GROUP BY grain, period_start, ROLLUP (producer_id)
    """
    exact = {row[:3]: row[3:] for row in answer(sql, lake)}
    for row in queries.approx_distinct_buyers(spark, lake).collect():
        purchase_count, buyer_count = exact.pop(
            (row.grain, row.period_start, row.producer_id)
        )
        assert row.purchase_count == purchase_count
        assert row.buyer_estimate == pytest.approx(buyer_count, rel=0.02, abs=1)
    assert not exact


def test_dedup_volume(spark, lake):
    sql = """
        SELECT source_table, day, sum(count(*)) OVER to_date, sum(count_if(is_first)) OVER to_date
        FROM (
            SELECT source_table, transaction_datetime::DATE AS day,
                   row_number() OVER (PARTITION BY source_table, entity_id ORDER BY day) = 1 AS is_first
            FROM any_event WHERE is_valid
        )
        GROUP BY source_table, day WINDOW to_date AS (PARTITION BY source_table ORDER BY day)
    """
    exact = {row[:2]: row[2:] for row in answer(sql, lake)}
    for row in queries.approx_dedup_volume(spark, lake).collect():
        event_count, id_count = exact.pop((row.source_table, row.event_day))
        assert (
            row.valid_events_to_date
            == event_count
            == row.ids_estimate + row.deduplicated_estimate
        )
        assert row.ids_estimate == pytest.approx(id_count, rel=0.02, abs=1)
        assert row.deduplicated_estimate >= 0
    assert not exact


def test_value_quantiles(spark, lake):
    sql = """
        SELECT snapshot_date, subsidiary, list(purchase_value ORDER BY purchase_value)
        FROM gmv_purchase_snapshot WHERE purchase_value IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in answer(sql, lake)}
    for row in queries.approx_value_quantiles(spark, lake).collect():
        values = exact.pop((row.snapshot_date, row.subsidiary))
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        rank_tolerance = 0.001 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
    assert not exact


def test_heavy_hitter_producers(spark, lake):
    sql = """
        SELECT month, producer_id, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT date_trunc('month', transaction_datetime)::DATE AS month, producer_id FROM purchase)
        WHERE producer_id IS NOT NULL GROUP BY month, producer_id
    """
    exact = {row[:2]: row[2:] for row in answer(sql, lake)}
    for row in queries.approx_heavy_producers(spark, lake).collect():
        event_count, month_total = exact.pop((row.event_month, row.producer_id))
        assert row.month_events == month_total and event_count >= 0.01 * month_total
        assert row.event_estimate == pytest.approx(event_count, abs=0.002 * month_total)
    assert all(
        event_count < 0.02 * month_total for event_count, month_total in exact.values()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    event_count = 100 * TRACKED_PRODUCERS
    producer_id = (
        when(col("id") % 50 == 0, -1)
        .when(col("id") % 125 == 1, -2)
        .otherwise(col("id"))
    )
    event_time = lit("2023-01-20").cast("timestamp_ntz")
    events_df = spark.range(event_count).select(
        producer_id.alias("producer_id"), event_time.alias("transaction_datetime")
    )
    (heavy_hitter,) = find_heavy_hitter_producers(events_df, min_share=0.015).collect()
    assert heavy_hitter.producer_id == -1
    assert heavy_hitter.event_estimate == pytest.approx(
        event_count / 50, abs=0.002 * event_count
    )
