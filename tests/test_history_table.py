"""Tests for the history table's files and catalog entry, including retried and interrupted writes."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import collect_sorted_rows, read_parquet_bytes
from tests.made_up import MadeUpStop, day, create_df, make_history_row, stop
from tillroll.sources import files, history_table
from tillroll.sources.history_table import Layout, LayoutError, SnapshotConflictError
from tillroll.sources.lake import read_table
from tillroll.sources.schemas import HISTORY
from tillroll.sources.swaps import SUPERSEDED_FOLDER, UnfinishedSwapError

OLD, NEW = "2023-01-30", "2023-01-31"
OLD_ROWS = [
    make_history_row(OLD, 1, 10.0),
    make_history_row(OLD, 1, 10.0),
    make_history_row(OLD, 2, None, "2023-01-21"),
]
NEW_ROWS = [
    make_history_row(NEW, 1, 11.0),
    make_history_row(NEW, 2, 20.0, "2023-01-21"),
]
REPLACEABLE_LAYOUTS = [Layout.SNAPSHOT_AND_DAY, Layout.SNAPSHOT]


def assert_history_equals(history, expected_rows):
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        create_df(history.spark, HISTORY, expected_rows)
    )


@pytest.mark.parametrize("layout", Layout)
def test_publish_completes_partial_snapshot_idempotently_and_preserves_existing_files(
    spark, new_history, layout
):
    history = new_history(layout).create_from(create_df(spark, HISTORY, OLD_ROWS))
    original_files = read_parquet_bytes(history.location)
    for attempt_rows in (NEW_ROWS[:1], NEW_ROWS, NEW_ROWS):
        history.publish(create_df(spark, HISTORY, attempt_rows), day(NEW))
    assert_history_equals(history, OLD_ROWS + NEW_ROWS)
    assert original_files.items() <= read_parquet_bytes(history.location).items()
    assert spark.read.parquet(history.location).count() == len(OLD_ROWS + NEW_ROWS)


@pytest.mark.parametrize("layout", REPLACEABLE_LAYOUTS)
@pytest.mark.parametrize("remaining", [NEW_ROWS[:1], []])
def test_publish_replaces_snapshot_and_archives_superseded_rows(
    spark, new_history, layout, remaining
):
    history = new_history(layout).create_from(
        create_df(spark, HISTORY, OLD_ROWS + NEW_ROWS)
    )
    history.publish(create_df(spark, HISTORY, remaining), day(NEW))
    assert_history_equals(history, OLD_ROWS + remaining)
    superseded_files = read_parquet_bytes(Path(history.location, SUPERSEDED_FOLDER))
    assert sum(pq.read_metadata(path).num_rows for path in superseded_files) == len(
        NEW_ROWS
    )


@pytest.mark.parametrize("layout", Layout)
def test_failed_write_leaves_table_unchanged(spark, new_history, layout):
    history = new_history(layout).create_from(create_df(spark, HISTORY, OLD_ROWS))
    failing_expr = when(
        col("purchase_id") == 2, raise_error("made-up failure")
    ).otherwise("nacional")
    with pytest.raises(Exception, match="made-up failure"):
        history.publish(
            create_df(spark, HISTORY, NEW_ROWS).withColumn("subsidiary", failing_expr),
            day(NEW),
        )
    history.register_all()
    assert_history_equals(history, OLD_ROWS)


@pytest.mark.parametrize("moves_before_stop", [0, 1])
def test_retry_recovers_from_interrupted_swap(
    spark, new_history, monkeypatch, moves_before_stop
):
    history = new_history().create_from(
        create_df(spark, HISTORY, OLD_ROWS + NEW_ROWS[:1])
    )
    side_effects = iter([files.move_if_present] * moves_before_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(MadeUpStop):
        patch.setattr(files, "move_if_present", lambda *args: next(side_effects)(*args))
        history.publish(create_df(spark, HISTORY, NEW_ROWS), day(NEW))
    history.publish(create_df(spark, HISTORY, NEW_ROWS), day(NEW))
    history.register_all()
    assert_history_equals(history, OLD_ROWS + NEW_ROWS)


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2])
def test_reads_fail_until_interrupted_swap_is_completed(
    spark, new_history, monkeypatch, moves_before_stop
):
    history = new_history().create_from(
        create_df(spark, HISTORY, OLD_ROWS + NEW_ROWS[:1])
    )
    side_effects = iter([files.move_if_present] * moves_before_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(MadeUpStop):
        patch.setattr(files, "move_if_present", lambda *args: next(side_effects)(*args))
        history.publish(create_df(spark, HISTORY, NEW_ROWS), day(NEW))
    for read in (history.read, lambda: read_table(spark, HISTORY, history.location)):
        with pytest.raises(UnfinishedSwapError, match=NEW):
            read()
    assert_history_equals(history.declare(), OLD_ROWS + NEW_ROWS)


@pytest.mark.parametrize("layout", Layout)
def test_retry_with_different_rows_replaces_snapshot_or_raises_conflict(
    spark, new_history, layout
):
    initial_rows = [make_history_row(NEW, 1, 10.0), make_history_row(NEW, 9, 5.0)]
    retry_rows = [make_history_row(NEW, 1, 12.0), make_history_row(NEW, 2, 7.0)]
    history = new_history(layout)
    history.publish(create_df(spark, HISTORY, initial_rows), day(NEW))
    with (
        pytest.raises(SnapshotConflictError) if layout is Layout.DAY else nullcontext()
    ):
        history.publish(create_df(spark, HISTORY, retry_rows), day(NEW))
    assert_history_equals(history, initial_rows if layout is Layout.DAY else retry_rows)


def test_externally_written_partitions_are_registered_idempotently(spark, new_history):
    history = new_history(Layout.DAY)
    create_df(spark, HISTORY, OLD_ROWS).write.partitionBy("transaction_date").parquet(
        history.location
    )
    history.declare().insert(create_df(spark, HISTORY, NEW_ROWS))
    history.declare().register_all()
    assert_history_equals(history, OLD_ROWS + NEW_ROWS)


def test_table_is_external_snappy_parquet_with_comments(spark, new_history):
    history = new_history().create_from(create_df(spark, HISTORY, OLD_ROWS))
    table = spark.catalog.getTable(history.name)
    columns = spark.catalog.listColumns(history.name)
    assert table.tableType == "EXTERNAL" and table.description
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == [
        "snapshot_date",
        "transaction_date",
    ]
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in read_parquet_bytes(history.location)
    }
    assert codecs == {"SNAPPY"}


def test_only_skewed_partitions_are_split_across_files(spark, new_history):
    low_volume_rows = [
        make_history_row(OLD, purchase_id, 1.0, f"2023-01-{1 + purchase_id % 10:02d}")
        for purchase_id in range(1000)
    ]
    skewed_rows = [
        make_history_row(OLD, purchase_id, 1.0, "2023-01-24")
        for purchase_id in range(1000, 2000)
    ]
    duplicate_rows = [make_history_row(OLD, 0, 1.0, "2023-01-25")] * 1000
    df = create_df(
        spark, HISTORY, low_volume_rows + skewed_rows + duplicate_rows
    ).repartition(8)
    history = new_history(Layout.DAY).create_from(df)
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in read_parquet_bytes(history.location)
    ]
    assert sum(file_row_counts) == 3000 and max(file_row_counts) < 600
    assert len(file_row_counts) < 12 + 8


def test_write_respects_max_rows_per_file(spark, new_history, monkeypatch):
    monkeypatch.setattr(history_table, "MAX_ROWS_PER_FILE", 10)
    df = create_df(
        spark,
        HISTORY,
        [make_history_row(OLD, purchase_id, 1.0) for purchase_id in range(200)],
    )
    history = new_history(Layout.SNAPSHOT).create_from(df, shuffle=False)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in read_parquet_bytes(history.location)
        )
        == 10
    )


def test_declare_rejects_unpartitioned_or_single_file_location(spark, new_history):
    history = new_history()
    create_df(spark, HISTORY, OLD_ROWS).write.parquet(history.location)
    with pytest.raises(LayoutError, match=r"partitioned by \(\)"):
        history.declare()
    with pytest.raises(LayoutError, match="single file"):
        replace(
            history, location=str(min(read_parquet_bytes(history.location)))
        ).declare()


def test_declare_and_create_reject_conflicts_with_existing_table(spark, new_history):
    history = new_history(Layout.DAY).create_from(create_df(spark, HISTORY, OLD_ROWS))
    with pytest.raises(LayoutError, match="already declared"):
        replace(history, location=f"{history.location}-elsewhere").declare()
    with pytest.raises(LayoutError, match="partitioned by"):
        replace(history, name=f"{history.name}_again", layout=Layout.SNAPSHOT).declare()
    with pytest.raises(AnalysisException, match="already exists"):
        history.create_from(create_df(spark, HISTORY, NEW_ROWS))
