"""Normalization of inconsistently formatted strings to their allowed values."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, translate, when

from tillroll.functions.columns import ColumnOrName

PADDING_CHARS = " \N{NO-BREAK SPACE}"


def normalize_to_allowed_value(
    text: ColumnOrName, allowed_values: Iterable[str]
) -> Column:
    """Return the allowed value matching ``text``, ignoring padding and ASCII case, or null if none matches."""
    normalized = translate(
        btrim(text, lit(PADDING_CHARS)), string.ascii_uppercase, string.ascii_lowercase
    )
    return coalesce(
        *[when(normalized == value.lower(), value) for value in allowed_values]
    )
