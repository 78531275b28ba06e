"""General column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality. The result is never null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def or_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order, as a comma-separated string."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)
