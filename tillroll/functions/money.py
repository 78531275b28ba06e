"""Monetary arithmetic in integer cents.

Amounts are stored as floating-point numbers, whose sums depend on row order. They are converted to 64-bit
integer cents before any arithmetic and converted back only for output. This makes totals exact and
deterministic without the cost of wide decimals. Other jobs may have written fractional cents to the history
table, so sums over it preserve those fractions and round once at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, signum, when

from tillroll.functions.columns import ColumnOrName, as_column, or_zero


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents, rounding half away from zero. NaN and infinities become null; overflow raises an error."""
    scaled = as_column(amount).cast("double") * 100
    return _raise_on_overflow(
        (scaled + signum(scaled) * 0.5).try_cast("bigint"), amount
    )


def unrounded_cents(amount: ColumnOrName) -> Column:
    """Convert like ``to_cents``, but return an exact decimal that preserves four decimal places."""
    return _raise_on_overflow(as_column(amount).try_cast("decimal(24,6)") * 100, amount)


def to_amount(cents: ColumnOrName) -> Column:
    return as_column(cents).cast("double") / 100


def sum_amount_or_null(cents: ColumnOrName) -> Column:
    """Sum the cents and convert to an amount. Returns null if all inputs are null."""
    return to_amount(F.round(F.sum(cents)))


def total(cents: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the cents, optionally filtered by ``where``, and convert to an amount. Returns zero if there is nothing to sum."""
    filtered_cents = (
        as_column(cents) if where is None else when(where, as_column(cents))
    )
    return or_zero(sum_amount_or_null(filtered_cents))


def _raise_on_overflow(cents: Column, amount: ColumnOrName) -> Column:
    error_message = concat(
        lit("an amount is too large to be counted in cents: "),
        as_column(amount).cast("string"),
    )
    return coalesce(cents, when(F.abs(amount) < math.inf, raise_error(error_message)))
