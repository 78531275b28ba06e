"""External Parquet tables in the session's catalog."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.editions import PublishedVersion

# Small Parquet pages let a lookup skip nearly all of a sorted file.
ROWS_PER_SORTED_PAGE = 256


class TableNameConflictError(ValueError):
    """The catalog already has a table with this name at a different location."""


def create_table_if_not_exists(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    comment: str,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int = 0,
    sort_by: Sequence[str] = (),
) -> None:
    """Create a Snappy Parquet table at ``location`` if the table does not exist. Existing files are not modified."""
    files.make_folder(spark, location)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    sort_clause = f"SORTED BY ({', '.join(sort_by)})" if sort_by else ""
    page_limit_option = (
        f", 'parquet.page.row.count.limit' '{ROWS_PER_SORTED_PAGE}'" if sort_by else ""
    )
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(bucket_by)}) {sort_clause} INTO {buckets} BUCKETS"
        if bucket_by
        else ""
    )
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})
        USING parquet OPTIONS (compression 'snappy'{page_limit_option})
        {partition_clause} {bucket_clause}
        LOCATION :location
        COMMENT :comment
        """,
        args={"location": files.qualify_path(spark, location), "comment": comment},
    )


def get_table_storage(spark: SparkSession, name: str) -> tuple[str, tuple[str, ...]]:
    """Return a table's location and partition columns from the catalog."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return files.qualify_path(spark, metadata["location"]), tuple(
        metadata.get("partition_columns", ())
    )


def publish_table(
    df: DataFrame,
    name: str,
    folder: str,
    comment: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Replace the contents of an unpartitioned table with ``df``, creating it if needed, and return the table.

    The data is written as a new version under ``folder``, then the table location is switched to it. Readers see
    either the old rows or the new ones, never a mix. A session with another catalog can register it from ``folder``.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    folder = files.qualify_path(spark, folder)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and not get_table_storage(spark, name)[0].startswith(f"{folder}/"):
        raise TableNameConflictError(
            f"{name} exists, and was not published in {folder}"
        )
    version = PublishedVersion.begin(spark, folder)
    unqualified_name = name.rpartition(".")[2]
    version.write(unqualified_name, df.select(*schema.names))
    version.publish()
    if table_exists:
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION :location",
            args={"location": version.path(unqualified_name)},
        )
    else:
        create_table_if_not_exists(
            spark, name, schema, version.path(unqualified_name), comment
        )
    return spark.table(name)
