"""Load raw events into catalog tables that satisfy the upstream database's constraints.

Items and purchases are deduplicated by primary key. All subsidiary and cost events are kept,
provided their parent purchase was loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, length, when
from pyspark.sql.types import StructField, StructType, VarcharType

from tillroll.functions.columns import any_of
from tillroll.operators.latest import latest_by_key
from tillroll.operators.skew import HotKeys, filter_by_keys
from tillroll.sources.catalog import publish_table
from tillroll.sources.lake import Sources, union_sources
from tillroll.sources.schemas import EVENT_TABLES, PRODUCT_ITEM, PURCHASE, Table

TABLES_WITH_PRIMARY_KEY = (PRODUCT_ITEM, PURCHASE)


def load_tables(
    sources: Sources, output_dir: str, to_catalog_name: Callable[[str], str] = str
) -> DataFrame:
    """Fully reload the four tables and return the input row count for each load outcome.

    ``to_catalog_name`` maps a source name to its catalog table name, for example by adding a database prefix.
    """
    loaded_tables: dict[Table, DataFrame] = {}
    for table in EVENT_TABLES:
        loaded_tables[table] = publish_table(
            _filter_loadable_rows(
                sources[table], table, loaded_tables.get(table.parent)
            ),
            to_catalog_name(table.name),
            f"{output_dir}/{table.name}",
            f"The {table.name} events that meet the declared constraints",
            build_constrained_schema(table),
        )
    return union_sources(
        sources,
        lambda events_df, table: _count_load_outcomes(
            events_df, table, loaded_tables[table]
        ),
    )


def build_constrained_schema(table: Table) -> StructType:
    """Return the table's schema with its not-null and length constraints applied."""

    def apply_constraints(field: StructField) -> StructField:
        max_length = table.max_lengths.get(field.name)
        data_type = VarcharType(max_length) if max_length else field.dataType
        return StructField(
            field.name, data_type, field.name not in table.not_null, field.metadata
        )

    return StructType([apply_constraints(field) for field in table.schema])


def _get_constraint_violation(table: Table) -> Column:
    """Return a column naming the constraint an event violates, or null if the event is valid."""
    has_null = any_of(col(name).isNull() for name in table.not_null)
    is_too_long = any_of(
        length(name) > max_length for name, max_length in table.max_lengths.items()
    )
    return when(has_null, "null_required").when(is_too_long, "too_long")


def _filter_loadable_rows(
    events_df: DataFrame, table: Table, parent_df: DataFrame | None
) -> DataFrame:
    valid_df = events_df.filter(_get_constraint_violation(table).isNull())
    candidates_df = (
        latest_by_key(valid_df, [table.key], table.precedence())
        if table in TABLES_WITH_PRIMARY_KEY
        else valid_df
    )
    if parent_df is None:
        return candidates_df
    parent_key = table.parent.key
    return filter_by_keys(
        candidates_df, parent_df.select(parent_key), HotKeys.find(valid_df, parent_key)
    )


def _count_load_outcomes(
    events_df: DataFrame, table: Table, loaded_df: DataFrame
) -> DataFrame:
    violation = _get_constraint_violation(table)
    valid_count = count_if(violation.isNull())
    candidate_count = (
        count_distinct(when(violation.isNull(), col(table.key)))
        if table in TABLES_WITH_PRIMARY_KEY
        else valid_count
    )
    counts_df = events_df.agg(
        count_if(violation == "null_required").alias("null_required"),
        count_if(violation == "too_long").alias("too_long"),
        (valid_count - candidate_count).alias("superseded"),
        candidate_count.alias("offered"),
    )
    return (
        counts_df.withColumn("loaded", loaded_df.agg(count("*")).scalar())
        .withColumn("orphan", col("offered") - col("loaded"))
        .unpivot(
            [],
            ["null_required", "too_long", "superseded", "orphan", "loaded"],
            "outcome",
            "row_count",
        )
        .filter(col("row_count") > 0)
    )
