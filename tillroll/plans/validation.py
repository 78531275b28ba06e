"""Event validation rules. Empty or unrecognized strings are valid, as is a missing subsidiary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.functions.columns import all_of, concat_true_condition_names
from tillroll.sources.schemas import Table


def is_valid(table: Table) -> Column:
    """Return the table's validation predicate, which is never null and supports Parquet predicate pushdown."""
    has_required_fields = all_of(col(name).isNotNull() for name in table.mandatory)
    return (
        has_required_fields & (col(table.positive) > 0)
        if table.positive
        else has_required_fields
    )


def get_valid_events(events: DataFrame, table: Table) -> DataFrame:
    return events.filter(is_valid(table))


def rejection_reasons(table: Table) -> Column:
    """Return the comma-separated names of the validation rules that an event violates."""
    violations = {f"null_{name}": col(name).isNull() for name in table.mandatory}
    if table.positive:
        violations["non_positive_value"] = col(table.positive) <= 0
    return concat_true_condition_names(violations)


def get_rejected_events(events: DataFrame, table: Table) -> DataFrame:
    """Return the events that ``get_valid_events`` filters out, with their rejection ``reasons``."""
    return events.filter(~is_valid(table)).withColumn(
        "reasons", rejection_reasons(table)
    )
