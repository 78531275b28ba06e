"""Task sizing by row count, so that larger inputs produce more tasks rather than larger ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.stacking import union_by_name
from tillroll.session import default_settings, get_shuffle_partitions
from tillroll.workspace import materialize

TASK_ROWS_SETTING = "spark.tillroll.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Approximate compressed size of a row of a few ids and dates. Spark coalesces shuffle partitions by compressed size.
SHUFFLED_BYTES_PER_ROW = 16


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort or group ``row_count`` rows at ``TASK_ROWS_SETTING`` rows per task."""
    return math.ceil(row_count / _get_rows_per_task(spark))


def get_task_settings(
    *inputs: DataFrame, row_count: int | None = None
) -> dict[str, str]:
    """Return Spark settings that give scans and shuffles of ``inputs`` enough tasks; empty if the session's suffice.

    Spark splits files by byte size, so highly compressed files can put tens of millions of rows in one task. The
    inputs are counted unless ``row_count`` is given, so they should be cheap to read.
    """
    spark = inputs[0].sparkSession
    if row_count is None:
        row_count = union_by_name(df.select() for df in inputs).count()
    task_count = estimate_task_count(spark, row_count)
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    if task_count <= min(parallelism, shuffle_partitions):
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(max(task_count, parallelism)),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(task_count, shuffle_partitions)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            SHUFFLED_BYTES_PER_ROW * _get_rows_per_task(spark)
        ),
    }


def compute_with_sized_tasks(
    result: DataFrame, *inputs: DataFrame, purpose: str, row_count: int | None = None
) -> DataFrame:
    """Compute ``result``, which sorts or groups ``inputs``, using the settings from ``get_task_settings``.

    The settings must be active while the job runs, so the result is materialized eagerly if any are needed.
    """
    settings = get_task_settings(*inputs, row_count=row_count)
    if not settings:
        return result
    with default_settings(result.sparkSession, settings):
        return materialize(result, purpose)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
