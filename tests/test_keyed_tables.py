"""Tests for tables that support upserts, deletes and increments by key."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import MadeUpStop, extra, create_df, stop
from tillroll.sources import files
from tillroll.sources.keyed_tables import (
    CounterTable,
    KeySet,
    NewestEventTable,
    UpsertTable,
)
from tillroll.sources.schemas import EXTRA_INFO

TABLE_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), TABLE_SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(UpsertTable, spark, str(tmp_path), TABLE_SCHEMA, ["id"], buckets=2)


def test_new_table_is_empty_and_read_creates_no_files(open_table, tmp_path):
    table = open_table()
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [])
    assert list(tmp_path.iterdir()) == []


def test_upsert_is_last_write_wins_and_retains_all_versions(open_table, rows):
    table = open_table(max_changes=2)
    table.upsert(rows((1, 10), (2, 20)))
    table.upsert(rows((1, None), (3, 30)))
    table.upsert(rows((2, 20), (3, 3)), delete_where=col("id") == 2)
    table.upsert(rows((2, 2)))

    reopened = open_table(buckets=5)
    assert [collect_sorted_rows(reopened.read(version)) for version in range(1, 5)] == [
        [(1, 10), (2, 20)],
        [(1, None), (2, 20), (3, 30)],
        [(1, None), (3, 3)],
        [(1, None), (2, 2), (3, 3)],
    ]
    changes_since_v1 = collect_sorted_rows(
        reopened.then_and_now(1), "id", "then.value", "now.value"
    )
    assert changes_since_v1 == [(1, 10, None), (2, 20, 2), (3, None, 3)]
    assert collect_sorted_rows(reopened.keys_changed_after(2)) == [(2,), (2,), (3,)]
    assert reopened.uncombined().count() == 3


def test_uncommitted_upsert_is_never_visible(open_table, rows, monkeypatch):
    open_table().upsert(rows((1, 10)))
    with monkeypatch.context() as patch, pytest.raises(MadeUpStop):
        patch.setattr(files, "touch", stop)
        open_table().upsert(rows((1, 11), (2, 20)))
    assert collect_sorted_rows(open_table().read()) == [(1, 10)]
    open_table().upsert(rows((3, 30)))
    assert collect_sorted_rows(open_table().read()) == [(1, 10), (3, 30)]


def test_replace_matching_writes_only_changed_rows(spark, tmp_path, rows):
    schema = "id bigint, part bigint, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id", "part"], bucket_by=["id"], buckets=2
    )
    table.upsert(
        spark.createDataFrame([(1, 1, 0), (1, 2, 0), (1, 3, 0), (2, 1, 0)], schema)
    )
    keys_to_replace = KeySet.of(rows((1, 0)).select("id"))
    table.replace_matching(
        keys_to_replace,
        spark.createDataFrame([(1, 1, 0), (1, 2, 5), (1, 4, 0)], schema),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 1, 0),
        (1, 2, 5),
        (1, 4, 0),
        (2, 1, 0),
    ]
    assert collect_sorted_rows(table.keys_changed_after(1)) == [(1, 2), (1, 3), (1, 4)]


@pytest.mark.usefixtures("as_if_huge")
def test_merge_on_read_does_not_shuffle(open_table, rows):
    table = open_table()
    table.upsert(rows((1, 10)))
    table.upsert(rows((1, 11)))
    assert "Exchange" not in get_physical_plan(table.read())


def test_older_event_never_overwrites_newer_event(spark, tmp_path):
    newer_df = create_df(
        spark,
        EXTRA_INFO,
        [extra(1, "2023-01-22", None), extra(2, "2023-01-20", "nacional")],
    )
    older_df = create_df(
        spark,
        EXTRA_INFO,
        [extra(1, "2023-01-20"), extra(2, "2023-01-20", "internacional")],
    )
    table = NewestEventTable(spark, str(tmp_path), EXTRA_INFO)
    table.max_changes = 2
    for batch_df in (newer_df, older_df, newer_df, older_df):
        table.upsert(batch_df)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(newer_df)


def test_counter_table_sums_deltas_and_drops_zero_counts(spark, tmp_path, rows):
    table = CounterTable(
        spark, str(tmp_path), TABLE_SCHEMA, ["id"], buckets=2, max_changes=2
    )
    for deltas in ([(1, 2), (2, 1)], [(1, -1)], [(2, -1), (3, 4)], [(1, 5)]):
        table.add(rows(*deltas))
    assert collect_sorted_rows(table.read()) == [(1, 6), (3, 4)]
    assert collect_sorted_rows(
        table.then_and_now(2), "id", "then.value", "now.value"
    ) == [(1, 1, 6), (2, 1, None), (3, None, 4)]
