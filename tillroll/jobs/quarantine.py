"""Split raw events into valid rows and quarantined rows annotated with rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.validation import get_rejected_events, get_valid_events
from tillroll.session import run_concurrently
from tillroll.sources.lake import Lake, Sources
from tillroll.sources.schemas import Table


def quarantine_invalid_events(
    spark: SparkSession, sources: Sources, clean_dir: str, quarantine_dir: str
) -> Sources:
    """Write each source's valid and rejected events as new tables in separate lakes; return the quarantine tables."""

    def split_and_write(table: Table) -> DataFrame:
        rejected_df = get_rejected_events(sources[table], table)
        rejected_path = Lake(spark, quarantine_dir).path(table)
        get_valid_events(sources[table], table).write.parquet(
            Lake(spark, clean_dir).path(table), compression="snappy"
        )
        rejected_df.hint("rebalance").write.parquet(rejected_path, compression="snappy")
        return spark.read.schema(rejected_df.schema).parquet(rejected_path)

    return dict(zip(sources, run_concurrently(spark, split_and_write, sources)))
