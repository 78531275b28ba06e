"""Tests for snapshot inclusion rules and column values, with hand-calculated expected results."""

from __future__ import annotations

import random

from tests.comparing import collect_sorted_rows
from tests.made_up import day, events, extra, item, generate_messy_tables, purchase
from tillroll.plans.states import (
    to_snapshot,
    build_snapshot,
    counts_as_gmv,
    rebuild_snapshot,
)
from tillroll.plans.timeline import in_force_on, build_state_periods
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import GMV_SOURCES

EARLY = "2023-01-20 10:00"
LATE = "2023-01-25 10:00"
TODAY = day("2023-01-31")


def listed(snapshot_df):
    return collect_sorted_rows(
        snapshot_df, "purchase_id", "purchase_value", "subsidiary"
    )


def test_row_has_snapshot_date_and_uses_order_date_as_transaction_date(spark):
    source_events = events(
        spark,
        [purchase(1, LATE, release_date=day("2023-01-22"))],
        [item(1, EARLY, 19.996)],
        [extra(1, EARLY)],
    )
    order_date = day("2023-01-20")
    release_date = day("2023-01-22")
    (row,) = collect_sorted_rows(build_snapshot(source_events, TODAY))
    assert row == (
        TODAY,
        1,
        order_date,
        release_date,
        "APROVADA",
        20.0,
        "nacional",
        order_date,
    )


def test_includes_only_paid_approved_purchases_with_subsidiary(spark):
    purchase_rows = [
        purchase(1, EARLY),
        purchase(2, EARLY, release_date=None),
        purchase(3, EARLY, "INICIADA"),
        purchase(4, EARLY, "CANCELADA"),
        purchase(5, EARLY, "REEMBOLSADA"),
        purchase(6, EARLY, "aprovada"),
        purchase(7, EARLY),
        purchase(8, EARLY),
    ]
    extra_rows = [
        *(extra(purchase_id, EARLY) for purchase_id in range(1, 7)),
        extra(7, EARLY, None),
    ]
    assert collect_sorted_rows(
        build_snapshot(events(spark, purchase_rows, [], extra_rows), TODAY),
        "purchase_id",
    ) == [(1,)]


def test_uses_latest_event_per_source_and_carries_forward_unchanged_sources(spark):
    ids = range(1, 5)
    source_events = events(
        spark,
        [
            *(purchase(purchase_id, EARLY) for purchase_id in ids),
            purchase(1, LATE, "REEMBOLSADA"),
            purchase(4, LATE),
        ],
        [*(item(item_id, EARLY, 10.0) for item_id in ids), item(2, LATE, 8.0)],
        [
            *(extra(purchase_id, EARLY) for purchase_id in ids),
            extra(3, LATE, "internacional"),
        ],
    )
    snapshot_df = build_snapshot(source_events, TODAY)
    assert listed(snapshot_df) == [
        (2, 8.0, "nacional"),
        (3, 10.0, "internacional"),
        (4, 10.0, "nacional"),
    ]


def test_invalid_event_does_not_overwrite_previous_valid_event(spark):
    source_events = events(
        spark,
        [
            purchase(1, EARLY),
            purchase(1, LATE, None),
            purchase(1, LATE, "CANCELADA", order_date=None),
        ],
        [
            item(1, EARLY, 10.0),
            item(1, LATE, None),
            item(1, LATE, 0.0),
            item(1, LATE, -10.0),
        ],
        [extra(1, EARLY), extra(None, LATE, "internacional")],
    )
    assert listed(build_snapshot(source_events, TODAY)) == [(1, 10.0, "nacional")]


def test_newer_null_overwrites_subsidiary(spark):
    source_events = events(
        spark,
        [purchase(1, EARLY)],
        [item(1, EARLY, 10.0)],
        [extra(1, EARLY), extra(1, LATE, None)],
    )
    assert listed(build_snapshot(source_events, TODAY)) == []


def test_purchase_without_item_is_included_with_null_value(spark):
    purchase_rows = [purchase(1, EARLY), purchase(2, EARLY, prod_item_id=None)]
    source_events = events(
        spark,
        purchase_rows,
        [item(None, EARLY, 10.0)],
        [extra(1, EARLY), extra(2, EARLY)],
    )
    assert listed(build_snapshot(source_events, TODAY)) == [
        (1, None, "nacional"),
        (2, None, "nacional"),
    ]


def test_rebuild_cuts_off_at_midnight_by_event_time_not_transaction_date(spark):
    extra_rows = [
        extra(1, "2023-01-23 23:59:59.999999"),
        extra(
            1, "2023-01-24 00:00", "internacional", transaction_date=day("2023-01-23")
        ),
    ]
    source_events = events(
        spark, [purchase(1, EARLY)], [item(1, EARLY, 10.0)], extra_rows
    )
    assert listed(rebuild_snapshot(source_events, day("2023-01-22"))) == []
    assert listed(rebuild_snapshot(source_events, day("2023-01-23"))) == [
        (1, 10.0, "nacional")
    ]
    assert listed(rebuild_snapshot(source_events, day("2023-01-24"))) == [
        (1, 10.0, "internacional")
    ]
    assert listed(build_snapshot(source_events, day("2023-01-22"))) == [
        (1, 10.0, "internacional")
    ]


def test_snapshot_is_unaffected_by_duplicate_and_out_of_order_events(spark):
    rng = random.Random(4)
    tables = generate_messy_tables(seed=4)
    original_events = events(spark, *(tables[table] for table in GMV_SOURCES))
    duplicated_events = events(
        spark,
        *(
            rng.sample(tables[table] * 2, 2 * len(tables[table]))
            for table in GMV_SOURCES
        ),
    )
    assert (
        collect_sorted_rows(build_snapshot(duplicated_events, TODAY))
        == collect_sorted_rows(build_snapshot(original_events, TODAY))
        != []
    )


def test_timeline_matches_rebuilt_snapshots(spark, messy_lake):
    source_events = Lake(spark, messy_lake).events()
    periods_df = build_state_periods(source_events).filter(counts_as_gmv())
    for as_of_date in (day("2022-12-31"), day("2023-02-03")):
        assert collect_sorted_rows(
            to_snapshot(periods_df.filter(in_force_on(as_of_date)), as_of_date)
        ) == collect_sorted_rows(rebuild_snapshot(source_events, as_of_date))
