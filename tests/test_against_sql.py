"""Tests that each named query with an equivalent SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillroll.named_queries import PACKAGES, discover_queries
from tillroll.plain_sql import list_sql_queries, statement
from tillroll.session import default_settings

SQL_STATEMENTS = {
    name: statement(package, name)
    for package in PACKAGES
    for name in list_sql_queries(package)
}
QUERIES_WITH_FIXED_ROWS_OR_WRITES = [
    "source_quality_metrics",
    "required_field_nulls",
    "gmv_settled_estimate",
    "gmv_period_rollup",
    "daily_snapshot_job",
    "history_compaction",
    "linked_purchase_groups",
    "stream_late_subsidiary_alerts",
]
CASES = [
    *[(name, "sample") for name in SQL_STATEMENTS],
    *[(name, "messy_with_hot_keys") for name in SQL_STATEMENTS],
    *[(name, "empty") for name in QUERIES_WITH_FIXED_ROWS_OR_WRITES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, messy_lake, empty_lake, huge_settings):
    """Run the selected cases concurrently and yield their futures. A single case leaves most cores idle."""
    lake_configs = {
        "sample": (str(data_dir / "sf0.001"), {}),
        "messy_with_hot_keys": (messy_lake, huge_settings),
        "empty": (empty_lake, {}),
    }
    queries = discover_queries()

    def run_comparison(name, lake):
        (lake_dir, settings), session = lake_configs[lake], spark.newSession()
        with default_settings(session, settings):
            assert_matches_sql(
                queries[name](session, lake_dir), SQL_STATEMENTS[name], lake_dir
            )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["lake"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "lake"), CASES)
def test_query_matches_reference_sql(comparisons, name, lake):
    comparisons[name, lake].result()
