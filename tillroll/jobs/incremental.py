"""Tables that are updated incrementally from new events, without a full refresh."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import any_of, differs, or_zero, record
from tillroll.functions.money import to_amount, to_cents
from tillroll.operators.stacking import union_by_name
from tillroll.plans.states import counts_as_gmv
from tillroll.plans.validation import get_valid_events
from tillroll.session import run_concurrently
from tillroll.sources.keyed_tables import (
    FEW_BUCKETS,
    CounterTable,
    KeyedTable,
    KeySet,
    NewestEventTable,
    UpsertTable,
)
from tillroll.sources.lake import Events
from tillroll.sources.schemas import (
    EXTRA_INFO,
    GMV_SOURCES,
    PRODUCT_ITEM,
    PURCHASE,
    STORED_AT,
    Table,
)

GROUP_KEYS = ["order_date", "subsidiary"]
# Purchases with a null item ID are counted under item 0; names_item distinguishes them from actual purchases of item 0.
ITEM_COUNT_KEYS = ["prod_item_id", "names_item", *GROUP_KEYS]
ITEM_COUNTS_SCHEMA = "prod_item_id bigint, names_item boolean, order_date date, subsidiary string, purchases bigint"
# Additive metrics per group: total cents, purchase count, and count of purchases with a non-null value.
TOTALS_SCHEMA = (
    "order_date date, subsidiary string, cents bigint, purchases bigint, valued bigint"
)


class IncrementalGmv:
    """Incrementally maintained daily GMV per subsidiary, stored with its intermediate state.

    Each batch is upserted into the three ``states`` tables. ``holdings`` counts GMV purchases per item and group and
    is derived from the purchase and subsidiary states. ``totals`` is derived from ``holdings`` and the item states.
    A price change therefore touches one row per group, regardless of how many purchases share the item. Every join
    key is a bucket column, so only changed rows are shuffled and only the data pages around changed keys are read.

    Each table processes all changes since its own version. Replaying a batch is idempotent, and the next batch
    recovers from an interruption at any point.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.states = {
            table: NewestEventTable(spark, f"{location}/{table.name}", table)
            for table in GMV_SOURCES
        }
        self.holdings = CounterTable(
            spark,
            f"{location}/holdings",
            ITEM_COUNTS_SCHEMA,
            ITEM_COUNT_KEYS,
            bucket_by=["prod_item_id"],
        )
        self.totals = UpsertTable(
            spark, f"{location}/gmv", TOTALS_SCHEMA, GROUP_KEYS, buckets=FEW_BUCKETS
        )

    def report(self, version: int | None = None) -> DataFrame:
        """Return GMV and purchase count per order date and subsidiary as of ``version`` (default: latest)."""
        gmv = when(col("valued") > 0, to_amount("cents"))
        return self.totals.read(version).select(
            *GROUP_KEYS, gmv.alias("gmv"), col("purchases").alias("purchase_count")
        )

    def apply(self, events: Events) -> int:
        """Apply a batch of events and return the version of the totals that includes it."""
        version = 1 + max(state.version() for state in self.states.values())

        def upsert_state(table: Table) -> None:
            self.states[table].upsert(
                get_valid_events(events.sources[table], table), version=version
            )

        run_concurrently(self.spark, upsert_state, GMV_SOURCES)
        purchase_state = self.states[PURCHASE]
        item_state = self.states[PRODUCT_ITEM]
        extra_info_state = self.states[EXTRA_INFO]
        with _join_changed_rows(
            purchase_state,
            extra_info_state,
            "purchase_id",
            since=self.holdings.version(),
        ) as changes_df:
            self.holdings.add(self._holding_movements(changes_df), version=version)
        with _join_changed_rows(
            self.holdings, item_state, "prod_item_id", since=self.totals.version()
        ) as changes_df:
            self.totals.upsert(
                self._changed_totals(changes_df),
                delete_where=col("purchases") == 0,
                version=version,
            )
        return version

    def _changed_totals(self, changes_df: DataFrame) -> DataFrame:
        """Return updated totals for the groups that changed since the totals were last written."""
        deltas_df = self._total_movements(changes_df).withColumn("moved", lit(True))
        sum_exprs = [F.sum(name).alias(name) for name in self.totals.values]
        totals_df = (
            union_by_name([self.totals.read(), deltas_df])
            .groupBy(*GROUP_KEYS)
            .agg(*sum_exprs, bool_or("moved").alias("moved"))
        )
        return totals_df.filter("moved")

    def _holding_movements(self, changes_df: DataFrame) -> DataFrame:
        """Return net GMV purchase count deltas per item and group: -1 for each old state and +1 for each new state."""
        signed_states = [
            record(
                purchases=lit(sign), state=side, subsidiary=f"other.{side}.subsidiary"
            )
            for side, sign in (("then", -1), ("now", 1))
        ]
        deltas_df = (
            changes_df.select(inline(array(*signed_states)))
            .select("purchases", "subsidiary", "state.*")
            .filter(counts_as_gmv())
            .withColumns(
                {
                    "names_item": isnotnull("prod_item_id"),
                    "prod_item_id": or_zero("prod_item_id"),
                }
            )
        )
        return _aggregate_net_deltas(
            deltas_df, ITEM_COUNT_KEYS, purchases=col("purchases")
        )

    def _total_movements(self, changes_df: DataFrame) -> DataFrame:
        """Return net metric deltas per group (new minus old contribution) from item count and price changes."""

        def compute_contribution(side: str) -> dict[str, Column]:
            purchase_count = or_zero(f"{side}.purchases")
            cents = when(col("names_item"), to_cents(f"other.{side}.purchase_value"))
            return {
                "cents": purchase_count * or_zero(cents),
                "purchases": purchase_count,
                "valued": purchase_count * isnotnull(cents).cast("int"),
            }

        old_metrics = compute_contribution("then")
        new_metrics = compute_contribution("now")
        return _aggregate_net_deltas(
            changes_df,
            GROUP_KEYS,
            **{name: new_metrics[name] - old_metrics[name] for name in new_metrics},
        )


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of ``IncrementalGmv.report``, with an ``action`` per group: insert, delete, update or keep."""
    metrics = struct(or_zero("gmv").alias("gmv"), "purchase_count")
    joined_df = old_df.select(*GROUP_KEYS, metrics.alias("old")).join(
        new_df.select(*GROUP_KEYS, metrics.alias("new")), GROUP_KEYS, "full"
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(differs("old", "new"), "update")
        .otherwise("keep")
    )
    return joined_df.select(
        *GROUP_KEYS,
        col("old.gmv").alias("old_gmv"),
        col("new.gmv").alias("new_gmv"),
        col("old.purchase_count").alias("old_count"),
        col("new.purchase_count").alias("new_count"),
        action.alias("action"),
    )


def compare_subsidiary_states(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare a subsidiary state table with an earlier version and label each row with its ``merge_action``."""
    previous_df = old_df.select(
        "purchase_id", struct("subsidiary", STORED_AT).alias("before")
    )
    is_newer = col(STORED_AT) > col("before")[STORED_AT]
    return new_df.join(previous_df, "purchase_id", "left").select(
        "purchase_id",
        "purchase_partition",
        "subsidiary",
        STORED_AT,
        col("before.subsidiary").alias("previous_subsidiary"),
        when(col("before").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("unchanged")
        .alias("merge_action"),
    )


@contextmanager
def _join_changed_rows(
    own: KeyedTable, other: KeyedTable, key: str, since: int
) -> Iterator[DataFrame]:
    """Yield the old and new states of ``own`` left-joined to those of ``other``, for keys changed in either table.

    The changed keys are computed once and retained until the context exits.
    """
    changed_keys_df = union_by_name(
        table.keys_changed_after(since).select(key) for table in (own, other)
    )
    with KeySet.kept(changed_keys_df) if since else nullcontext() as changed_keys:
        other_df = other.then_and_now(since, changed_keys).select(
            key, struct("then", "now").alias("other")
        )
        yield own.then_and_now(since, changed_keys).join(other_df, key, "left")


def _aggregate_net_deltas(
    rows: DataFrame, keys: list[str], **deltas: Column
) -> DataFrame:
    net_deltas_df = rows.groupBy(*keys).agg(
        *[F.sum(delta).alias(name) for name, delta in deltas.items()]
    )
    return net_deltas_df.filter(any_of(col(name) != 0 for name in deltas))
