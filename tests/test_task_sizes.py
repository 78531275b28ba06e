"""Tests that inputs too large for the session's parallelism are split into more tasks with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.made_up import day, extra, create_df, item, make_history_row, purchase
from tests.test_costs import measured
from tillroll.plans.history import partition_totals
from tillroll.plans.states import build_snapshot
from tillroll.quality import event_checks
from tillroll.reports import gmv
from tillroll.reports.event_trail import build_event_trail
from tillroll.session import default_settings
from tillroll.sources.history_table import Layout
from tillroll.sources.lake import Events, read_table
from tillroll.sources.schemas import EXTRA_INFO, HISTORY, PRODUCT_ITEM, PURCHASE

NUM_IDS = 40_000
TASK_ROWS = 5_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Configure Spark to partition kilobyte-sized files and shuffles as it would large ones."""
    settings = {
        "spark.tillroll.taskRows": str(TASK_ROWS),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def two_shuffle_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def for_every_id(spark, tmp_path):
    """Return a factory that writes the given rows for each of ``NUM_IDS`` ids to one file with small row groups."""

    def create_table(table, rows):
        id_columns = {
            name: col("id")
            for name in ("purchase_id", "prod_item_id")
            if name in table.columns
        }
        replicated_df = (
            spark.range(NUM_IDS)
            .crossJoin(create_df(spark, table, rows))
            .withColumns(id_columns)
            .select(*table.columns)
        )
        path = str(tmp_path / table.name)
        replicated_df.coalesce(1).write.option(
            "parquet.block.row.count.limit", 500
        ).parquet(path)
        return read_table(spark, table, path)

    return create_table


@pytest.fixture
def listings(for_every_id):
    return for_every_id(
        HISTORY,
        [make_history_row(f"2023-02-0{run}", 1, float(run)) for run in range(1, 5)],
    )


def test_correction_profile_has_bounded_task_size(spark, for_every_id):
    statuses = {
        "2023-01-20": "APROVADA",
        "2023-01-21": "CANCELADA",
        "2023-01-23": "APROVADA",
    }
    purchases_df = for_every_id(
        PURCHASE,
        [purchase(1, event_time, status) for event_time, status in statuses.items()],
    )
    with measured(spark) as task_metrics:
        profile = collect_sorted_rows(
            event_checks.profile_corrections({PURCHASE: purchases_df}),
            "kind",
            "id_count",
            "max_age_days",
        )
    assert profile == [
        ("correction", NUM_IDS, 1),
        ("first", NUM_IDS, 0),
        ("reversion", NUM_IDS, 3),
    ]
    assert max(task_metrics.shuffled) < TASK_ROWS


def test_history_copy_has_bounded_task_size(spark, listings, new_history):
    with measured(spark) as task_metrics:
        history_copy = new_history(Layout.SNAPSHOT).create_from(listings, shuffle=False)
    assert (
        history_copy.read().count() == 4 * NUM_IDS
        and listings.exceptAll(history_copy.read()).isEmpty()
    )
    assert max(task_metrics.written) < 2 * TASK_ROWS


def test_current_gmv_has_bounded_task_size_and_preserves_session_config(
    spark, listings
):
    original_settings = spark.conf.getAll
    with measured(spark) as task_metrics:
        report = collect_sorted_rows(gmv.current(listings))
    assert report == [
        (day("2023-01-20"), "nacional", 4.0 * NUM_IDS, NUM_IDS, day("2023-02-04"))
    ]
    assert max(task_metrics.held) < 2 * TASK_ROWS
    assert spark.conf.getAll == original_settings


def test_snapshot_build_has_bounded_task_size(
    spark, for_every_id, two_shuffle_partitions
):
    initiated_rows = [
        purchase(1, f"2023-01-20 0{hour}:00", "INICIADA") for hour in range(3)
    ]
    events = Events(
        for_every_id(PURCHASE, [*initiated_rows, purchase(1, "2023-01-21")]),
        for_every_id(PRODUCT_ITEM, [item(1, "2023-01-20", 2.0)]),
        for_every_id(EXTRA_INFO, [extra(1, "2023-01-20")]),
    )
    with measured(spark) as task_metrics:
        value_counts = collect_sorted_rows(
            build_snapshot(events, day("2023-01-31")).groupBy("purchase_value").count()
        )
    assert value_counts == [(2.0, NUM_IDS)]
    assert max(task_metrics.shuffled) < 2 * TASK_ROWS


def test_partition_totals_have_bounded_task_size(spark, for_every_id):
    history_df = for_every_id(
        HISTORY, [make_history_row(f"2023-02-0{run}", 1, 1.5) for run in (1, 2, 2, 3)]
    )
    with measured(spark) as task_metrics:
        totals = collect_sorted_rows(
            partition_totals(history_df),
            "snapshot_date",
            "row_count",
            "purchase_count",
            "value_sum",
        )
    assert totals == [
        (day("2023-02-01"), NUM_IDS, NUM_IDS, 1.5 * NUM_IDS),
        (day("2023-02-02"), 2 * NUM_IDS, NUM_IDS, 3.0 * NUM_IDS),
        (day("2023-02-03"), NUM_IDS, NUM_IDS, 1.5 * NUM_IDS),
    ]
    assert max(task_metrics.held) < 2 * TASK_ROWS


def test_conflict_detection_has_bounded_task_size(spark, for_every_id):
    tied_rows = [
        purchase(1, "2023-01-20", status)
        for status in ("APROVADA", "APROVADA", "CANCELADA")
    ]
    sources = {
        PURCHASE: for_every_id(PURCHASE, [*tied_rows, purchase(1, "2023-01-21")]),
        EXTRA_INFO: for_every_id(
            EXTRA_INFO, [extra(1, "2023-01-20"), extra(1, "2023-01-20", None)]
        ),
    }
    with measured(spark) as task_metrics:
        conflicts_df = event_checks.find_conflicting_events(sources)
        conflict_counts = collect_sorted_rows(
            conflicts_df.groupBy(
                "source_table", "event_count", "variant_count", "is_newest"
            ).count()
        )
    assert conflict_counts == [
        ("purchase", 3, 2, False, NUM_IDS),
        ("purchase_extra_info", 2, 2, True, NUM_IDS),
    ]
    assert max(task_metrics.shuffled) < TASK_ROWS


def test_event_trail_has_bounded_task_size(
    spark, for_every_id, listings, two_shuffle_partitions
):
    events = Events(
        for_every_id(
            PURCHASE,
            [*[purchase(1, "2023-01-20", "INICIADA")] * 2, purchase(1, "2023-02-03")],
        ),
        for_every_id(PRODUCT_ITEM, [item(1, "2023-01-21", 2.0)]),
        for_every_id(EXTRA_INFO, [extra(1, "2023-02-05")]),
    )
    with measured(spark) as task_metrics:
        steps = collect_sorted_rows(
            build_event_trail(events, listings)
            .groupBy("step", "copies", "outcome", "next_listed_on")
            .count()
        )
    assert steps == [
        (1, 2, "superseded", day("2023-02-01"), NUM_IDS),
        (2, 1, "in_force", day("2023-02-01"), NUM_IDS),
        (3, 1, "in_force", day("2023-02-03"), NUM_IDS),
        (4, 1, "in_force", None, NUM_IDS),
    ]
    assert max(task_metrics.shuffled) < 3 * TASK_ROWS
