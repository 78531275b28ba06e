"""Tests for the reports, using small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import (
    day,
    events,
    extra,
    create_df,
    item,
    make_history_row,
    purchase,
    write_lake,
)
from tillroll.models.forecasts import settled_estimate
from tillroll.monitoring.ingestion import compute_arrival_lag
from tillroll.plans.revenue import get_paid_sales
from tillroll.quality.queries import correction_profile
from tillroll.reports import audit_trail, finance, gmv, producers, purchases
from tillroll.reports.linked_purchases import find_linked_groups
from tillroll.reports.queries import status_transitions
from tillroll.sources.schemas import COSTS, HISTORY, PRODUCT_ITEM, PURCHASE

JANUARY = (day("2023-01-01"), day("2023-01-31"))
FIRST_RUN, SECOND_RUN = "2023-01-31", "2023-02-03"
EARLY = "2023-01-20 10:00"
LATE = "2023-02-02 10:00"


@pytest.fixture(scope="module")
def history(spark):
    """Return two snapshots: purchase 1 is repriced, 2 is refunded, 3 moves to February, 4 arrives late with no value."""
    first_run = [
        make_history_row(FIRST_RUN, 1, 100.0, "2023-01-10"),
        make_history_row(FIRST_RUN, 2, 20.0, "2023-01-10"),
        make_history_row(FIRST_RUN, 3, 3.0, "2023-01-31"),
    ]
    second_run = [
        make_history_row(SECOND_RUN, 1, 90.0, "2023-01-10"),
        make_history_row(SECOND_RUN, 3, 3.0, "2023-02-01"),
        make_history_row(SECOND_RUN, 4, None, "2023-01-15"),
    ]
    return create_df(spark, HISTORY, first_run + second_run * 2)


def collect_gmv_by_day(report_df):
    return {
        str(row.transaction_date): (row.gmv, row.purchase_count)
        for row in report_df.collect()
    }


def test_current_gmv_includes_purchase_missing_from_latest_snapshot(history):
    assert collect_gmv_by_day(gmv.current(history)) == {
        "2023-01-10": (110.0, 2),
        "2023-01-15": (None, 1),
        "2023-02-01": (3.0, 1),
    }


def test_current_gmv_is_sorted_by_day(history):
    assert list(collect_gmv_by_day(gmv.current(history))) == [
        "2023-01-10",
        "2023-01-15",
        "2023-02-01",
    ]


def test_net_gmv_excludes_purchase_missing_from_latest_snapshot(history):
    assert collect_gmv_by_day(gmv.compute_current_net(history))["2023-01-10"] == (
        90.0,
        1,
    )
    assert collect_gmv_by_day(gmv.compute_current_net(history, day("2023-02-02")))[
        "2023-01-10"
    ] == (120.0, 2)


def test_as_of_report_ignores_later_snapshots(history):
    assert collect_gmv_by_day(
        gmv.compute_as_of(history, day("2023-02-02"), *JANUARY)
    ) == {"2023-01-10": (120.0, 2), "2023-01-31": (3.0, 1)}
    assert (
        collect_gmv_by_day(gmv.compute_as_of(history, day("2023-01-30"), *JANUARY))
        == {}
    )


def test_only_strict_report_excludes_purchase_moved_out_of_period(history):
    assert "2023-01-31" in collect_gmv_by_day(
        gmv.compute_as_of(history, day(SECOND_RUN), *JANUARY)
    )
    assert "2023-01-31" not in collect_gmv_by_day(
        gmv.compute_as_of_strict(history, day(SECOND_RUN), *JANUARY)
    )


def test_changes_between_runs(history):
    assert collect_sorted_rows(
        audit_trail.get_changes_between_runs(history),
        "purchase_id",
        "change_type",
        "changed_columns",
    ) == [
        (1, "changed", "purchase_value"),
        (2, "removed", None),
        (3, "changed", "order_date,release_date"),
        (4, "added", None),
    ]


def test_change_bridge_reconciles_opening_and_closing_totals(history):
    bridge = collect_sorted_rows(
        audit_trail.build_change_bridge(history),
        "opening",
        "removed",
        "repriced",
        "closing",
    )
    assert bridge == [(123.0, 20.0, -10.0, 93.0)]


def test_single_purchase_audit_trail_considers_all_runs(history):
    periods_df = audit_trail.build_unchanged_periods(history, purchase_id=2)
    assert collect_sorted_rows(
        periods_df, "purchase_id", "last_snapshot_date", "is_current"
    ) == [(2, day(FIRST_RUN), False)]


def test_revenue_deduplicates_resends_includes_refunds_and_requires_matching_item_partition(
    spark,
):
    purchase_rows = [
        *[purchase(1, EARLY), purchase(1, EARLY), purchase(1, LATE)],
        purchase(2, EARLY, "REEMBOLSADA"),
        purchase(3, EARLY, prod_item_partition=None),
        purchase(4, EARLY, release_date=None),
        purchase(5, EARLY, release_date=day("2022-12-31")),
    ]
    item_rows = [
        item(item_id, EARLY, 10.0**item_id, item_quantity=2) for item_id in range(1, 6)
    ]
    sales_df = get_paid_sales(
        create_df(spark, PURCHASE, purchase_rows),
        create_df(spark, PRODUCT_ITEM, item_rows * 2),
    )
    assert collect_sorted_rows(producers.top_producers(sales_df, 2023, 50)) == [
        (1, 110.0)
    ]


def test_ranking_breaks_ties_by_lowest_id_with_nulls_last(spark):
    rows = [
        (producer_id, product_id, day("2023-01-20"), 100)
        for producer_id in (None, 2, 1)
        for product_id in (None, 8, 7)
    ]
    sales_df = spark.createDataFrame(
        rows, "producer_id bigint, product_id bigint, release_date date, cents bigint"
    )
    assert [
        row.producer_id for row in producers.top_producers(sales_df, 2023, 2).collect()
    ] == [1, 2]
    top_products = [row[:2] for row in producers.top_products(sales_df, 2).collect()]
    assert top_products == [(1, 7), (1, 8), (2, 7), (2, 8), (None, 7), (None, 8)]


def test_double_charge_max_gap_is_inclusive(spark):
    start_times = {
        1: "2023-01-20 10:00",
        2: "2023-01-20 11:00",
        3: "2023-01-20 12:00:00.000001",
    }
    source_events = events(
        spark,
        [
            purchase(purchase_id, event_time)
            for purchase_id, event_time in start_times.items()
        ],
        [item(item_id, EARLY, 10.0) for item_id in start_times],
        [extra(purchase_id, EARLY) for purchase_id in start_times],
    )
    double_charges_df = purchases.find_suspected_double_charges(
        source_events, max_gap_seconds=3600
    )
    assert collect_sorted_rows(
        double_charges_df, "purchase_id", "previous_purchase_id", "gap_seconds"
    ) == [(2, 1, 3600.0)]


def test_refund_is_booked_in_refund_month_against_order_month(spark):
    purchase_rows = [purchase(1, EARLY), purchase(1, LATE, "REEMBOLSADA")]
    adjustments_df = finance.compute_prior_period_adjustments(
        events(spark, purchase_rows, [item(1, EARLY, 10.0)], [extra(1, EARLY)])
    )
    assert collect_sorted_rows(adjustments_df) == [
        (day("2023-02-01"), day("2023-01-01"), -10.0, -1)
    ]


def test_purchases_are_linked_by_shared_items_not_id_collisions(spark):
    links = [(1, 10), (2, 10), (2, 11), (3, 11), (10, 1), (11, None)]
    purchases_df = create_df(
        spark,
        PURCHASE,
        [
            purchase(purchase_id, EARLY, prod_item_id=item_id)
            for purchase_id, item_id in links
        ],
    )
    assert collect_sorted_rows(find_linked_groups(purchases_df)) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (10, 10, 1, 1),
        (11, 11, 1, 0),
    ]


def test_fractional_cents_are_rounded_after_aggregation(spark):
    history_df = create_df(
        spark,
        HISTORY,
        [
            make_history_row(FIRST_RUN, purchase_id, 10.004)
            for purchase_id in range(100)
        ],
    )
    assert collect_sorted_rows(gmv.current(history_df), "gmv") == [(1000.40,)]


def test_unchanged_periods_across_hundreds_of_runs(spark):
    run_dates = [day("2022-01-01") + timedelta(days=2 * i) for i in range(200)]
    rows = [make_history_row(str(run_date), 1, 10.0) for run_date in run_dates]
    rows += [
        make_history_row(str(run_date), 2, 10.0 + (i >= 124))
        for i, run_date in enumerate(run_dates[:-1])
        if i != 61
    ]
    rows += [
        make_history_row(str(run_dates[5]), 1, 9.0),
        make_history_row(str(run_dates[150]), 1, 12.0),
    ]
    periods_df = audit_trail.build_unchanged_periods(create_df(spark, HISTORY, rows))
    assert collect_sorted_rows(
        periods_df,
        "purchase_id",
        "version",
        "first_snapshot_date",
        "snapshot_count",
        "is_current",
    ) == [
        (1, 1, run_dates[0], 150, False),
        (1, 2, run_dates[150], 1, False),
        (1, 3, run_dates[151], 49, True),
        (2, 1, run_dates[0], 61, False),
        (2, 2, run_dates[62], 62, False),
        (2, 3, run_dates[124], 75, False),
    ]


def test_correction_profile_classifies_resends_corrections_and_reversions(
    spark, tmp_path
):
    values = {
        "01-20": 10.0,
        "01-21": 10.0,
        "01-22": -1.0,
        "01-25": 12.0,
        "02-01": 10.0,
        "02-02": 10.0,
    }
    lake = write_lake(
        tmp_path,
        {
            PRODUCT_ITEM: [
                item(1, f"2023-{month_day}", value)
                for month_day, value in values.items()
            ]
        },
    )
    assert [
        (month.month, *metrics)
        for _, month, *metrics in collect_sorted_rows(correction_profile(spark, lake))
    ] == [
        (1, "correction", 1, 1, 5),
        (1, "first", 1, 1, 0),
        (1, "resend", 1, 1, 1),
        (2, "resend", 1, 1, 13),
        (2, "reversion", 1, 1, 12),
    ]


def test_status_duration_is_measured_from_first_event_in_status(spark, tmp_path):
    purchase_rows = [
        purchase(purchase_id, "2023-01-20 10:00", "INICIADA")
        for purchase_id in (1, 2, 3)
    ]
    purchase_rows += [
        purchase(3, "2023-01-20 10:05", "INICIADA"),
        purchase(1, "2023-01-20 11:01", "CANCELADA"),
    ]
    purchase_rows += [
        purchase(purchase_id, f"2023-01-20 10:0{minute}")
        for purchase_id, minute in ((1, 1), (2, 2), (3, 9))
    ]
    assert collect_sorted_rows(
        status_transitions(spark, write_lake(tmp_path, {PURCHASE: purchase_rows}))
    ) == [
        ("APROVADA", "CANCELADA", 1, 1, 3600.0, 3600.0),
        ("INICIADA", "APROVADA", 3, 3, 240.0, 120.0),
    ]


def test_arrival_lag_handles_early_late_and_missing_events(spark):
    item_rows = [
        item(1, "2023-01-19", 1.0),
        item(2, "2023-01-19", 0.0),
        item(2, "2023-01-22", 1.0),
    ]
    extra_rows = [extra(1, "2023-01-20", None), extra(1, "2023-01-23")]
    assert collect_sorted_rows(
        compute_arrival_lag(
            events(
                spark, [purchase(1, EARLY), purchase(2, EARLY)], item_rows, extra_rows
            )
        )
    ) == [
        ("item", -1, 1, 0.5),
        ("item", 2, 1, 1.0),
        ("subsidiary", None, 1, None),
        ("subsidiary", 3, 1, 0.5),
    ]


def test_only_latest_costs_of_gmv_purchases_are_deducted(spark):
    def make_cost_row(purchase_id, event_time, vat, installment_cost):
        amounts = {
            "order_transaction_cost_vat_value": vat,
            "order_transaction_cost_installment_value": installment_cost,
        }
        return extra(purchase_id, event_time, **amounts)

    purchase_rows = [
        purchase(1, EARLY),
        purchase(2, EARLY),
        purchase(3, EARLY, "CANCELADA"),
    ]
    source_events = events(
        spark,
        purchase_rows,
        [item(i, EARLY, 100.0) for i in (1, 2, 3)],
        [extra(i, EARLY) for i in (1, 2, 3)],
    )
    costs_df = create_df(
        spark,
        COSTS,
        [
            make_cost_row(1, EARLY, 9.0, None),
            make_cost_row(1, LATE, -2.0, 3.125),
            make_cost_row(3, EARLY, 50.0, 50.0),
        ],
    )
    assert collect_sorted_rows(
        finance.compute_gmv_after_costs(source_events, costs_df)
    ) == [(JANUARY[0], "nacional", 200.0, -2.0, 3.13, 198.87, 2, 1)]


def test_buyer_cohorts_report_monthly_retention(spark):
    orders = [
        (1, "2022-11-30"),
        (2, "2022-11-01"),
        (1, "2023-01-01"),
        (1, "2023-01-02"),
        (None, "2022-10-01"),
    ]
    purchase_rows = [
        purchase(i, LATE, buyer_id=buyer_id, order_date=day(order_date))
        for i, (buyer_id, order_date) in enumerate(orders)
    ]
    source_events = events(
        spark,
        purchase_rows,
        [item(i, LATE, 10.0) for i in range(3)],
        [extra(i, LATE) for i in range(5)],
    )
    cohort = day("2022-11-01")
    assert collect_sorted_rows(finance.compute_buyer_cohorts(source_events)) == [
        (cohort, 0, 2, 2, 20.0, 1.0),
        (cohort, 2, 1, 2, 10.0, 0.5),
    ]


def test_settled_estimate_applies_historical_growth_to_recent_days(spark):
    arrivals = [
        ("20", "20", 40.0),
        ("20", "21", 40.0),
        ("20", "22", 20.0),
        ("20", "23", 7.0),
        ("25", "25", 10.0),
    ]
    purchase_rows = [
        purchase(i, f"2023-01-{arrival_day}", order_date=day(f"2023-01-{order_day}"))
        for i, (order_day, arrival_day, _) in enumerate(arrivals)
    ]
    item_rows = [
        item(i, "2023-01-01", value) for i, (_, _, value) in enumerate(arrivals)
    ]
    source_events = events(
        spark, purchase_rows, item_rows, [extra(i, "2023-01-01") for i in range(5)]
    )
    assert collect_sorted_rows(
        settled_estimate(source_events, day("2023-01-25"), settles_after=2)
    ) == [
        (day("2023-01-24"), 1, 0.0, 1.25, 0.0),
        (day("2023-01-25"), 0, 10.0, 2.5, 25.0),
    ]
