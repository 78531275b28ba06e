"""Data quality checks exposed as named queries over a data lake directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import event_checks, history_checks, link_checks
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import (
    EVENT_TABLES,
    EXTRA_INFO,
    GMV_SOURCES,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
)


def source_quality_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count received, discarded, deduplicated and kept events per source.

    The last three add up to the first, so every event that a run reads is accounted for.
    """
    return event_checks.compute_source_metrics(
        Lake(spark, lake_dir).sources(GMV_SOURCES)
    )


def required_field_nulls(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count nulls in every required column.

    The timestamp of the latest null distinguishes a past incident from an ongoing one.
    """
    return event_checks.count_required_nulls(
        Lake(spark, lake_dir).sources(EVENT_TABLES)
    )


def source_key_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find keys with conflicting events at the same timestamp.

    The latest event is then ambiguous, so the tie-breaker determines the state rather than the source system.
    """
    return event_checks.find_conflicting_events(
        Lake(spark, lake_dir).sources(GMV_SOURCES)
    )


def domain_value_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find misspelled statuses and subsidiaries, which drop purchases from GMV or split its groups.

    Each value is reported with its event count and, where unambiguous, a suggested correction.
    """
    return event_checks.find_unknown_values(
        Lake(spark, lake_dir).sources([PURCHASE, EXTRA_INFO])
    )


def masked_invalid_updates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find purchases and items whose latest event was rejected.

    Reports silently fall back to their last valid state, if there is one.
    """
    return event_checks.find_masked_updates(
        Lake(spark, lake_dir).sources([PURCHASE, PRODUCT_ITEM])
    )


def misfiled_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find days with events whose partition date does not match their timestamp.

    The result shows how many adjacent date partitions must be read to get all events for a day.
    """
    return event_checks.count_misfiled_events(
        Lake(spark, lake_dir).sources(EVENT_TABLES)
    )


def correction_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count first events, resends, corrections and reversions per source and month.

    Resends are harmless, but a reversion restores an outdated state.
    """
    return event_checks.profile_corrections(Lake(spark, lake_dir).sources(GMV_SOURCES))


def orphan_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find ids that violate the declared foreign keys.

    The sources arrive independently, so recent orphans are normal; old ones mean that an event was lost.
    """
    return link_checks.orphans(Lake(spark, lake_dir).sources(EVENT_TABLES))


def purchase_item_mismatches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find purchases whose item partition or total does not match their item.

    A purchase with the wrong partition still counts toward GMV but is missing from the producer rankings.
    """
    sources = Lake(spark, lake_dir).sources([PURCHASE, PRODUCT_ITEM])
    return link_checks.find_item_mismatches(sources[PURCHASE], sources[PRODUCT_ITEM])


def snapshot_key_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check that purchases are unique within each snapshot and measure the duplicates added by reruns.

    Where the key is not unique, a plain sum over the snapshot is overstated by ``surplus_value``.
    """
    return history_checks.count_key_violations(Lake(spark, lake_dir).read(HISTORY))


def snapshot_fingerprints(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute a checksum of every stored snapshot.

    Save the result so that ``tillroll verify-history`` can later check that no past snapshot has been altered.
    """
    return history_checks.fingerprints(Lake(spark, lake_dir).read(HISTORY))


def stale_gmv_purchases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find purchases still counted in current GMV that no longer qualify according to their events.

    A refunded purchase is simply omitted from later snapshots, so its last history row remains in ``gmv_current``.
    """
    sources = Lake(spark, lake_dir).sources([HISTORY, PURCHASE, EXTRA_INFO])
    return history_checks.find_stale_purchases(
        sources[HISTORY], sources[PURCHASE], sources[EXTRA_INFO]
    )


def snapshot_replay_audit(
    spark: SparkSession, lake_dir: str, *, snapshot_date: date = date(2023, 1, 31)
) -> DataFrame:
    """Compare a stored snapshot with the same snapshot rebuilt from the events.

    An empty result means that the snapshot is reproducible.
    """
    lake = Lake(spark, lake_dir)
    return history_checks.diff_snapshot_against_replay(
        lake.read(HISTORY), lake.events(), snapshot_date
    )
