"""Tests the purchase event trail on edge cases: nulls, duplicates, ties and empty input."""

from __future__ import annotations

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
)
from tillroll.reports.event_trail import build_event_trail
from tillroll.session import default_settings
from tillroll.sources.schemas import HISTORY

EARLY, LATE = "2023-01-20", "2023-01-22"


@pytest.mark.parametrize(
    ("purchase_id", "is_hot"), [(None, False), (None, True), (1, False)]
)
def test_event_trail_orders_events_with_nulls_duplicates_and_ties(
    spark, huge_settings, purchase_id, is_hot
):
    source_events = events(
        spark,
        [
            purchase(1, EARLY, prod_item_id=None),
            *[
                purchase(1, EARLY, release_date=None, purchase_total_value=total)
                for total in (0.0, -0.0)
            ],
            purchase(1, LATE, None, prod_item_id=2),
            purchase(None, LATE),
        ],
        [
            *[item(1, EARLY, float("nan"))] * 3,
            item(1, LATE, None),
            item(2, EARLY, 5.0),
            item(None, EARLY, 1.0),
        ],
        [extra(1, EARLY), extra(1, LATE, None), extra(None, LATE)],
    )
    history_df = create_df(
        spark,
        HISTORY,
        [
            *[make_history_row("2023-01-21", 1, None)] * 20,
            make_history_row(LATE, 2, 1.0),
        ],
    )
    with default_settings(spark, huge_settings if is_hot else {}):
        trail_df = build_event_trail(source_events, history_df, purchase_id)
        steps = collect_sorted_rows(
            trail_df,
            "step",
            "source_table",
            "prod_item_id",
            "copies",
            "outcome",
            "next_listed_on",
        )
    snapshot_date = day("2023-01-21")
    assert steps == [
        (1, "product_item", 1, 3, "in_force", snapshot_date),
        (2, "product_item", 2, 1, "superseded", snapshot_date),
        (3, "purchase", None, 1, "superseded", snapshot_date),
        (4, "purchase", 1, 2, "in_force", snapshot_date),
        (5, "purchase_extra_info", None, 1, "superseded", snapshot_date),
        (6, "product_item", 1, 1, "rejected", None),
        (7, "purchase", 2, 1, "rejected", None),
        (8, "purchase_extra_info", None, 1, "in_force", None),
    ]


def test_empty_input_returns_empty_trail(spark):
    assert build_event_trail(events(spark), create_df(spark, HISTORY, [])).isEmpty()
