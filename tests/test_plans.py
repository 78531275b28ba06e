"""Physical plan tests for the main queries: shuffles, broadcasts, predicate pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows, read_parquet_bytes
from tests.made_up import day, create_df, make_history_row
from tillroll.named_queries import discover_queries
from tillroll.reports import gmv
from tillroll.session import default_settings
from tillroll.sources.schemas import HISTORY

# Number of hash-partitioned shuffles per query. The last shuffle usually moves only partial sums.
EXPECTED_SHUFFLES = {
    "purchase_current_state": 1,
    "snapshot_rebuild_past_date": 4,
    "purchase_assembled_state": 4,
    "gmv_current": 2,
    "gmv_as_of": 2,
    "gmv_restatement": 2,
    "top_producers": 5,
    "stale_gmv_purchases": 3,
    "source_key_violations": 3,
    "approx_value_quantiles": 1,
}


@pytest.fixture
def plan(spark, sample_lake):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with default_settings(spark, settings):
        yield lambda name: get_physical_plan(
            discover_queries()[name](spark, sample_lake)
        )


def extract_plan_details(plan_text, label):
    return re.findall(rf"{label}: (\[.*?\]|struct<.*?>)", plan_text)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") == EXPECTED_SHUFFLES[name]
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_text)


def test_validation_and_cutoff_filters_are_pushed_down(plan):
    filters = extract_plan_details(plan("snapshot_rebuild_past_date"), "PushedFilters")
    assert len(filters) == 3 and all(
        "LessThan(transaction_datetime,2023-01-01" in pushed for pushed in filters
    )
    assert any("GreaterThan(purchase_value,0.0)" in pushed for pushed in filters)


def test_gmv_filters_are_not_pushed_below_latest_event_selection(plan):
    filters = "".join(
        extract_plan_details(plan("snapshot_rebuild_past_date"), "DataFilters")
    )
    assert not re.search("APROVADA|release_date|subsidiary", filters)


def test_unused_columns_are_pruned(plan):
    assert "purchase_status" not in "".join(
        extract_plan_details(plan("top_producers"), "ReadSchema")
    )
    assert extract_plan_details(plan("approx_heavy_producers"), "ReadSchema") == [
        "struct<producer_id:bigint,transaction_datetime:timestamp_ntz>"
    ]


@pytest.mark.parametrize("name", ["top_products_per_producer", "snapshot_audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_as_of_report_prunes_partitions(spark, new_history):
    dates = ["2022-12-31", "2023-01-31", "2023-02-01"]
    rows = [
        make_history_row(snapshot_date, 1, 1.0, order_date)
        for snapshot_date in dates
        for order_date in dates
    ]
    history = new_history().create_from(create_df(spark, HISTORY, rows))
    for path in read_parquet_bytes(history.location):
        if "snapshot_date=2023-02" in str(
            path
        ) or "transaction_date=2023-01" not in str(path):
            # Corrupt the file so the query fails if this partition is not pruned.
            path.write_bytes(b"not parquet")
    report_df = gmv.compute_as_of(
        history.read(), day("2023-01-31"), day("2023-01-01"), day("2023-01-31")
    )
    assert collect_sorted_rows(report_df) == [(day("2023-01-31"), "nacional", 1.0, 1)]
