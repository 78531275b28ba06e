"""Date and ``timestamp_ntz`` arithmetic. Results are independent of the session time zone."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    trunc,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column, record

ONE_DAY = timedelta(days=1)


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array from a single JSON literal, regardless of the number of dates."""
    return from_json(
        lit(json.dumps([day.isoformat() for day in dates])), "array<string>"
    ).cast("array<date>")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_date(timestamp), "month")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds of wall-clock time since 1970-01-01."""
    return (as_column(timestamp) - start_of_day(date(1970, 1, 1))).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per date in the inclusive range, or no rows if ``end_date`` is before ``start_date``."""
    start_date = as_column(start_date)
    end_date = as_column(end_date)
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def explode_periods(day: ColumnOrName, grains: Iterable[str]) -> Column:
    """Generate a (``grain``, ``period_start``) row for each period containing ``day``. The 'all' grain has a null start."""
    period_starts = {
        "day": as_column(day),
        "month": trunc(day, "month"),
        "year": trunc(day, "year"),
        "all": lit(None).cast("date"),
    }
    return inline(
        array(
            *[
                record(grain=lit(grain), period_start=period_starts[grain])
                for grain in grains
            ]
        )
    )
