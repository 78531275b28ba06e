"""Tests for monetary, date/time and string column expressions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import collect_sorted_rows
from tests.made_up import day, parse_timestamp
from tillroll.functions.columns import differs, concat_true_condition_names, percent
from tillroll.functions.dates import explode_date_range, epoch_seconds, seconds_between
from tillroll.functions.money import (
    to_cents,
    total,
    sum_amount_or_null,
    unrounded_cents,
)
from tillroll.functions.text import normalize_to_allowed_value


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_to_cents_rounds_stored_value_half_up(spark):
    rng = random.Random(1)
    amounts = [
        0.125,
        -0.125,
        1.005,
        0.004,
        *(round(rng.uniform(-500, 50_000), 3) for _ in range(2000)),
    ]
    float32_amounts = [float(np.float32(amount)) for amount in amounts]
    expected = [
        int(Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        for amount in float32_amounts
    ]
    assert (
        evaluate_expression(spark, float32_amounts, "float", to_cents("x")) == expected
    )


def test_to_cents_returns_null_for_null_and_non_finite_values(spark):
    assert evaluate_expression(
        spark, [None, float("nan"), float("inf")], "float", to_cents("x")
    ) == [None, None, None]


def test_large_amounts_convert_exactly_or_raise_on_overflow(spark):
    assert evaluate_expression(spark, [2.0**56], "float", to_cents("x")) == [
        2**56 * 100
    ]
    for convert, amount in ((to_cents, 1e17), (unrounded_cents, -1e19)):
        with pytest.raises(Exception, match="too large"):
            evaluate_expression(spark, [amount], "float", convert("x"))


def test_sums_are_exact_and_differ_only_for_all_null_groups(spark):
    df = spark.createDataFrame(
        [("dimes", 0.1)] * 3 + [("unknown", None)], "name string, amount double"
    )
    cents = to_cents("amount")
    totals_df = df.groupBy("name").agg(
        total(cents).alias("or_zero"), sum_amount_or_null(cents).alias("or_null")
    )
    assert collect_sorted_rows(totals_df) == [
        ("dimes", 0.3, 0.3),
        ("unknown", 0.0, None),
    ]


def test_durations_ignore_dst_transitions(spark):
    intervals = [
        (
            parse_timestamp("2021-03-14 01:30:00"),
            parse_timestamp("2021-03-14 03:30:00.000001"),
        )
    ]
    df = spark.createDataFrame(intervals, "start timestamp_ntz, end timestamp_ntz")
    exact_seconds, whole_seconds = df.select(
        seconds_between("start", "end"), epoch_seconds("end") - epoch_seconds("start")
    ).first()
    assert (exact_seconds, whole_seconds) == (Decimal("7200.000001"), 7200)


def test_date_range_is_empty_when_end_precedes_start(spark):
    day_before = day("2023-01-30")
    start_date = day("2023-01-31")
    day_after = day("2023-02-01")
    assert evaluate_expression(
        spark, [day_after, day_before], "date", explode_date_range(lit(start_date), "x")
    ) == [start_date, day_after]


def test_differs_is_null_safe(spark):
    assert evaluate_expression(spark, [None, 1], "int", differs("x", lit(None))) == [
        False,
        True,
    ]


def test_percent_returns_null_for_zero_denominator(spark):
    assert evaluate_expression(spark, [0, 8], "int", percent(lit(2), "x")) == [
        None,
        25.0,
    ]


def test_concat_true_condition_names_preserves_order(spark):
    names = concat_true_condition_names(
        {"positive": col("x") > 0, "even": col("x") % 2 == 0}
    )
    assert evaluate_expression(spark, [2, -2, None], "int", names) == [
        "positive,even",
        "even",
        "",
    ]


def test_normalizes_only_padding_and_ascii_case(spark):
    # Synthetic misspellings; the last one contains a Cyrillic homoglyph.
    spellings = [
        " NACIONAL\N{NO-BREAK SPACE}",
        "nacional\t",
        "",
        None,
        "n\N{CYRILLIC SMALL LETTER A}cional",
    ]
    assert evaluate_expression(
        spark, spellings, "string", normalize_to_allowed_value("x", ["nacional"])
    ) == ["nacional", None, None, None, None]
