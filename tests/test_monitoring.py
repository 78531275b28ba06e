"""Tests for run log alerts and snapshot consistency checks."""

from __future__ import annotations

import struct
from collections import Counter
from datetime import date

from xxhash import xxh64_intdigest

from tests.comparing import answer, collect_sorted_rows
from tests.made_up import (
    day,
    create_df,
    make_history_row,
    make_run_log_record,
    parse_timestamp,
)
from tillroll.functions.columns import concat_true_condition_names
from tillroll.monitoring.run_log import (
    ALERTS,
    AlertLimits,
    build_delivery_calendar,
    find_failure_incidents,
    flag_run_alerts,
)
from tillroll.monitoring.runs import find_missing_partitions
from tillroll.quality.history_checks import find_altered_snapshots, fingerprints
from tillroll.quality.queries import snapshot_fingerprints
from tillroll.sources.schemas import HISTORY, RUN_LOG


def test_alerts_use_last_successful_run_as_baseline(spark):
    runs = [
        ("SUCCESS", 1, 100, 10, 1000.0, None, ""),
        ("FAILURE", 150, None, None, None, 0, "failed,over_time_limit"),
        ("SUCCESS", 120, 80, 31, 1050.0, 0, "volume_drop,reject_growth"),
        ("SUCCESS", 1, 72, 93, 2000.0, 2, "gmv_swing"),
    ]
    records = [
        make_run_log_record(
            run_id,
            f"2023-01-2{run_id}",
            status,
            minutes,
            rows_written=rows_written,
            rows_discarded=rows_discarded,
            gmv=gmv,
        )
        for run_id, (
            status,
            minutes,
            rows_written,
            rows_discarded,
            gmv,
            _,
            _,
        ) in enumerate(runs)
    ]
    flagged_df = flag_run_alerts(create_df(spark, RUN_LOG, records * 2), AlertLimits())
    alerts_df = flagged_df.withColumn(
        "alerts",
        concat_true_condition_names({name: flagged_df[name] for name in ALERTS}),
    )
    assert collect_sorted_rows(alerts_df, "run_id", "baseline_run_id", "alerts") == [
        (run_id, *run[-2:]) for run_id, run in enumerate(runs)
    ]


def test_builds_delivery_calendar_and_failure_incidents_from_run_log(spark):
    records = [
        make_run_log_record(1, "2023-01-02 06:00", minutes=120),
        make_run_log_record(2, "2023-01-03 06:00", "FAILURE", minutes=120),
        make_run_log_record(2, "2023-01-03 06:00", minutes=130),
        make_run_log_record(3, "2023-01-05 06:00", "FAILURE", error_message="timeout"),
        make_run_log_record(4, "2023-01-06 06:00", None, error_message="timeout"),
        make_run_log_record(5, "2023-01-06 06:20", "FAILURE", error_message="disk"),
        make_run_log_record(6, "2023-01-06 06:40"),
        make_run_log_record(7, "2023-01-07 06:00", "FAILURE"),
    ]
    run_log_df = create_df(spark, RUN_LOG, records)
    calendar = collect_sorted_rows(
        build_delivery_calendar(run_log_df, 6, 7200),
        "snapshot_date",
        "run_count",
        "outcome",
        "newest_available",
    )
    assert [
        (snapshot_date.day, run_count, outcome, latest_available.day)
        for snapshot_date, run_count, outcome, latest_available in calendar
    ] == [
        (1, 1, "on_time", 1),
        (2, 1, "late", 1),
        (3, 0, "missed", 2),
        (4, 1, "undelivered", 2),
        (5, 3, "on_time", 5),
        (6, 1, "undelivered", 5),
    ]
    assert collect_sorted_rows(find_failure_incidents(run_log_df)) == [
        (
            1,
            3,
            parse_timestamp("2023-01-05 06:00"),
            3,
            2,
            1,
            "timeout",
            6,
            86_400.0 + 50 * 60,
        ),
        (1, 7, parse_timestamp("2023-01-07 06:00"), 1, 1, 1, None, None, None),
    ]


def test_dropped_partition_is_reported_if_it_reappears_or_latest_snapshot_dropped_it(
    spark,
):
    days_by_snapshot = {
        "2023-01-25": ["01", "02", "03"],
        "2023-01-26": ["01", "04"],
        "2023-01-28": ["01", "02"],
    }
    rows = [
        make_history_row(snapshot_date, int(order_day), 5.0, f"2023-01-{order_day}")
        for snapshot_date in days_by_snapshot
        for order_day in days_by_snapshot[snapshot_date]
    ]
    assert collect_sorted_rows(
        find_missing_partitions(create_df(spark, HISTORY, rows))
    ) == [
        (
            day("2023-01-26"),
            day("2023-01-02"),
            day("2023-01-25"),
            day("2023-01-28"),
            1,
            5.0,
        ),
        (day("2023-01-28"), day("2023-01-04"), day("2023-01-26"), None, 1, 5.0),
    ]


def reference_row_hash(row):
    """Return the row's signed xxHash64, hashing each non-null value with the previous digest as the seed."""
    encoders = {
        date: lambda value: struct.pack("<i", (value - day("1970-01-01")).days),
        int: struct.Struct("<q").pack,
        float: struct.Struct("<d").pack,
        str: str.encode,
    }
    digest = 42
    for value in row:
        if value is not None:
            digest = xxh64_intdigest(encoders[type(value)](value), seed=digest)
    return digest - 2**64 * (digest >= 2**63)


def test_fingerprints_match_reference_implementation(spark, messy_lake):
    row_counts, hash_sums = Counter(), Counter()
    for row in answer("SELECT * FROM gmv_purchase_snapshot", messy_lake):
        row_counts[row[0]] += 1
        hash_sums[row[0]] += reference_row_hash(row)
    expected = sorted(
        (snapshot_date, row_counts[snapshot_date], str(hash_sums[snapshot_date]))
        for snapshot_date in hash_sums
    )
    assert collect_sorted_rows(snapshot_fingerprints(spark, messy_lake)) == expected


def test_fingerprints_detect_updates_duplicates_and_deletes_but_ignore_row_order(spark):
    rows = [
        make_history_row(f"2023-01-{snapshot_day}", purchase_id, 5.0)
        for snapshot_day in (25, 26, 27, 28)
        for purchase_id in (1, 2)
    ]
    baseline_df = fingerprints(create_df(spark, HISTORY, rows))
    reordered = [rows[1], rows[0]]
    repriced = [rows[2], {**rows[3], "purchase_value": 5.01}]
    duplicated = rows[4:6] * 2
    current_rows = [
        *reordered,
        *repriced,
        *duplicated,
        make_history_row("2023-01-29", 1, 5.0),
    ]
    altered_df = find_altered_snapshots(
        create_df(spark, HISTORY, current_rows), baseline_df
    )
    assert [
        snapshot_date.day
        for (snapshot_date,) in collect_sorted_rows(altered_df, "snapshot_date")
    ] == [26, 27, 28]
