"""Named queries that replay a lake directory's tables through each streaming job, with checkpoint restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.lake import Lake
from tillroll.streaming.alerts import LateSubsidiaryAlerts, ResendBursts, ReversalAlerts
from tillroll.streaming.current_state import CurrentRecords, ItemState, StreamingGmv
from tillroll.streaming.ingestion import EventLanding, QualityWindows
from tillroll.streaming.job import StreamJob
from tillroll.workspace import Workspace


def stream_event_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest and deduplicate valid purchase events, quarantine invalid ones, and count both per lake date.

    Exact duplicates are dropped however far apart they arrive; a resend with a new timestamp is a distinct event.
    """
    return _replay(EventLanding, spark, lake_dir)


def stream_quality_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the hourly volume and reject rate of each event stream.

    This surfaces a faulty producer within the hour instead of in the next morning's run.
    """
    return _replay(QualityWindows, spark, lake_dir)


def stream_item_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Maintain the current value of each item from the item event stream.

    An out-of-order event is counted, but never overwrites a newer value.
    """
    return _replay(ItemState, spark, lake_dir)


def stream_current_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Maintain the latest record for each purchase by streaming the history table.

    Current-state queries then scan one row per purchase instead of one per purchase and snapshot.
    """
    return _replay(CurrentRecords, spark, lake_dir)


def stream_gmv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute live daily GMV per subsidiary from the three event streams.

    A purchase is included once all its required events have arrived, and removed when it is refunded.
    """
    return _replay(StreamingGmv, spark, lake_dir)


def stream_late_subsidiary_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Alert on approved purchases whose subsidiary was still missing after three days.

    These purchases are excluded from GMV until the subsidiary arrives. Late-arriving events update the alert.
    """
    return _replay(LateSubsidiaryAlerts, spark, lake_dir)


def stream_reversal_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Alert on each purchase status transition from approved to cancelled or refunded.

    These transitions reduce GMV. A purchase that is approved again can be reversed again.
    """
    return _replay(ReversalAlerts, spark, lake_dir)


def stream_resend_bursts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Detect bursts of events for a single purchase, which indicate a stuck producer.

    A burst has six or more events, each within 30 minutes of the previous one.
    """
    return _replay(ResendBursts, spark, lake_dir)


def _replay(job_type: type[StreamJob], spark: SparkSession, lake_dir: str) -> DataFrame:
    job = job_type(spark, Workspace(spark, "stream").root)
    return job.replay(Lake(spark, lake_dir).sources(job.tables))
