"""Column expressions for text and arrays. All run in the JVM, in roughly linear time."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    greatest,
    inline,
    lit,
    log,
    shiftrightunsigned,
    size,
    split,
    transform,
    translate,
    xxhash64,
)

from tillroll.functions.columns import ColumnOrName

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: ColumnOrName, separator: str = WHITESPACE) -> Column:
    """Split text into non-empty words on the regex class ``separator``. Null text yields an empty array."""
    return array_remove(split(null_to_empty(text), f"{separator}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def inline_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns with a generator, so later filters and projections don't recompute it."""
    return inline(array(struct))


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, start)`` to each sliding window of ``items``, which should be bound with ``let``."""
    first_items = F.slice(items, 1, greatest(size(items) - window_size + 1, lit(0)))
    return transform(
        first_items,
        lambda first, start: func(
            [first, *(items[start + i] for i in range(1, window_size))], start
        ),
    )


def deterministic_exponential(*cols: ColumnOrName) -> Column:
    """Return a positive exponential sample with mean 1, derived only from ``cols`` so it is stable across retries."""
    return -log((shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52)
