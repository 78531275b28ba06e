"""Check each corpus report that has a reference SQL query against DuckDB's result."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tillroll.llm import queries
from tillroll.plain_sql import list_sql_queries, statement


@pytest.mark.parametrize("name", list_sql_queries("llm"))
def test_report_matches_reference_sql(spark, sample_lake, name):
    sql = f"WITH documents AS (FROM '{sample_lake}/documents.parquet') FROM ({statement('llm', name)})"
    assert_matches_sql(getattr(queries, name)(spark, sample_lake), sql, sample_lake)
