"""DataFrame helpers shared by the operators: checkpointing and joining results back to source rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from tillroll.functions.columns import record
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.session import default_settings
from tillroll.workspace import Workspace

MAX_DOC_ID = 2**63 - 1

# Checkpointing truncates lineage, so upstream shuffle files are no longer needed even if an executor is lost.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Executors buffer several off-heap copies of each Arrow batch sent to Python, and retain that memory afterwards.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(256 << 10)}


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, clean up their shuffle files, and read the result back."""
    return _write_and_reload(rows, Workspace(rows.sparkSession, purpose))


def checkpoint_in_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint_to_parquet``, for the output of Python UDFs over large groups.

    Each group is transferred in small Arrow batches, but the UDF still receives it in full.
    """
    with default_settings(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
        return checkpoint_to_parquet(rows, purpose)


@contextmanager
def stored_for_now(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``checkpoint_to_parquet``, but delete the files when the context exits."""
    workspace = Workspace(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, workspace)
    finally:
        workspace.discard()


def row_number() -> Column:
    """Return a unique row ID column named ``row``. The IDs are stable only after checkpointing."""
    return monotonically_increasing_id().alias("row")


def identity(*extra_cols: str) -> Column:
    """Build a join key that identifies a row without its text: the ID (possibly null or duplicated) and a digest."""
    return record(
        doc_id=col("doc_id").cast("bigint"), digest=xxhash64("text", *extra_cols)
    ).alias("identity")


def id_rank_nulls_last(doc_id: Column) -> Column:
    """Return the ID as a sort key that orders nulls last."""
    return coalesce(doc_id.cast("bigint"), lit(MAX_DOC_ID))


def replicate_rows_by_identity(
    docs_df: DataFrame, copies_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Repeat one row of ``docs_df`` per ``identity(*extra_cols)`` by the sum of its ``copies`` in ``copies_df``."""
    totals_df = (
        copies_df.groupBy("identity")
        .agg(F.sum("copies").cast("int").alias("copies"))
        .filter("copies > 0")
    )
    # Deduplicate by identity first, so each task can drop duplicate rows before the shuffle.
    identity_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("document").cast("string"))
    )
    keyed_df = docs_df.select(identity(*extra_cols), struct("*").alias("document"))
    deduped_df = keyed_df.withColumn(
        "place", F.row_number().over(identity_window)
    ).filter("place = 1")
    replicated_df = deduped_df.join(totals_df, "identity").select(
        "document", explode(sequence(lit(1), "copies"))
    )
    return replicated_df.select("document.*")


def skew_safe_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df`` (one row per key), salting hot keys. Reads ``rows`` twice."""
    return salted_join(
        rows, lookup_df, on, how, hot=HotKeys.find(rows, *on), spread_by=[spread_by]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few config rows without requiring Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>"))
    )


def _write_and_reload(rows: DataFrame, workspace: Workspace) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(workspace.root, compression="zstd")
    return spark.read.schema(rows.schema).parquet(workspace.root)
