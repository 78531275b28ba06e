"""Schema drift detection for files missing a declared column, which Parquet would silently read as null.

Spark infers a directory's schema from a single file. To check every file on the executors, each column is read with a
sentinel default: a value that never occurs in events and that the reader fills in only if the column is missing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, raise_error, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillroll.functions.columns import any_of, concat_true_condition_names
from tillroll.operators.stacking import union_by_name
from tillroll.sources.schemas import Table

PARTITION_COLUMNS = ("snapshot_date", "transaction_date")
SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "float": "-3.0e38F",
    "double": "-1.7e308D",
    "string": "'\\u0001absent'",
    "date": "DATE '1753-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1753-02-03 04:05:06'",
}


class MissingColumnsError(ValueError):
    """A data file is missing columns declared in the schema."""


def require_columns(spark: SparkSession, table: Table, path: str) -> None:
    """Raise if the schema inferred from a single file at or under ``path`` is missing any of the table's columns."""
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [
        name for name in table.columns if name not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{table.name} at {path} lacks {','.join(missing_columns)}"
        )


def require_columns_in_all_files(spark: SparkSession, table: Table, path: str) -> None:
    """Raise an error naming the file if any non-empty file under ``path`` is missing one of the table's columns.

    For valid files, the Parquet footer statistics rule out the sentinels. Only timestamp columns have to be scanned,
    because Spark does not use their statistics.
    """
    df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
    # Check timestamp and partition columns separately: ORing them with the rest would block predicate pushdown.
    non_pushdown_fields = [
        field
        for field in table.schema
        if field.dataType == TimestampNTZType() or field.name in PARTITION_COLUMNS
    ]
    field_groups = (
        *([field] for field in non_pushdown_fields),
        [field for field in table.schema if field not in non_pushdown_fields],
    )
    errors = union_by_name(
        df.filter(any_of(map(_is_missing, group))).select(
            _missing_columns_message(table)
        )
        for group in field_groups
    )
    if error_message := errors.agg(F.min("complaint")).first()[0]:
        raise MissingColumnsError(unquote(error_message))


def schema_with_sentinels(table: Table) -> StructType:
    """Return the table's schema with a sentinel default for each column."""

    def add_sentinel_default(field: StructField) -> StructField:
        return StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
        )

    return StructType([add_sentinel_default(field) for field in table.schema])


def fail_on_sentinels(df: DataFrame, table: Table) -> DataFrame:
    """Make a stream read with ``schema_with_sentinels`` fail at execution time if a file is missing a column."""
    has_missing_columns = any_of(map(_is_missing, table.schema))
    validated = df.filter(
        when(
            has_missing_columns, raise_error(_missing_columns_message(table))
        ).otherwise(True)
    )
    return validated.select(
        *(
            col(field.name).alias(field.name, metadata=field.metadata)
            for field in table.schema
        )
    )


def _missing_columns_message(table: Table) -> Column:
    missing_columns = concat_true_condition_names(
        {field.name: _is_missing(field) for field in table.schema}
    )
    return format_string(
        f"{table.name} at %s lacks %s", "_metadata.file_path", missing_columns
    ).alias("complaint")


def _get_sentinel(field: StructField) -> str:
    return SENTINELS[field.dataType.simpleString()]


def _is_missing(field: StructField) -> Column:
    return col(field.name) == expr(_get_sentinel(field))
