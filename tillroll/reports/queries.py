"""Named report queries over a data lake directory. Default dates correspond to the January 2023 close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.revenue import get_paid_sales
from tillroll.plans.states import get_current_state, rebuild_snapshot
from tillroll.reports import audit_trail, finance, gmv, producers, purchases, sql_layer
from tillroll.reports.event_trail import build_event_trail
from tillroll.reports.linked_purchases import find_linked_groups
from tillroll.session import get_shuffle_partitions
from tillroll.sources.catalog import publish_table
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import COSTS, HISTORY, PRODUCT_ITEM, PURCHASE
from tillroll.workspace import Workspace

MONTH_START = date(2023, 1, 1)
MONTH_END = date(2023, 1, 31)


def gmv_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return daily GMV per subsidiary from each purchase's latest history row.

    This is the main report. A purchase that is absent from later snapshots is still counted from its last row.
    """
    return gmv.current(Lake(spark, lake_dir).read(HISTORY))


def gmv_current_net(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return daily GMV per subsidiary from the latest snapshot, excluding reversed purchases.

    Unlike in ``gmv_current``, cancellations and refunds reduce GMV, and only one snapshot is needed.
    """
    return gmv.compute_current_net(Lake(spark, lake_dir).read(HISTORY))


def gmv_net_as_of(
    spark: SparkSession, lake_dir: str, *, reference_date: date = MONTH_END
) -> DataFrame:
    """Return daily GMV per subsidiary as of a date, excluding purchases reversed by then.

    Reproduces the result of ``gmv_current_net`` on that date, even if the job did not run that day.
    """
    return gmv.compute_current_net(Lake(spark, lake_dir).read(HISTORY), reference_date)


def gmv_as_of(
    spark: SparkSession,
    lake_dir: str,
    *,
    reference_date: date = MONTH_END,
    first_day: date = MONTH_START,
    last_day: date = MONTH_END,
) -> DataFrame:
    """Return a period's daily GMV per subsidiary as of a date.

    Later corrections do not affect the result, so the figures for a closed month are reproducible.
    """
    return gmv.compute_as_of(
        Lake(spark, lake_dir).read(HISTORY), reference_date, first_day, last_day
    )


def gmv_as_of_strict(
    spark: SparkSession,
    lake_dir: str,
    *,
    reference_date: date = MONTH_END,
    first_day: date = MONTH_START,
    last_day: date = MONTH_END,
) -> DataFrame:
    """Return a period's GMV as of a date, excluding purchases that had been moved out of the period.

    Use this when summing across periods: ``gmv_as_of`` can count a moved purchase in two of them.
    """
    return gmv.compute_as_of_strict(
        Lake(spark, lake_dir).read(HISTORY), reference_date, first_day, last_day
    )


def gmv_restatement(
    spark: SparkSession, lake_dir: str, *, close_date: date = MONTH_END
) -> DataFrame:
    """Compare daily GMV as reported at the close with its current value.

    Days whose published figures have changed are flagged as ``restated``.
    """
    return gmv.compute_restatement(Lake(spark, lake_dir).read(HISTORY), close_date)


def gmv_vintage_matrix(
    spark: SparkSession,
    lake_dir: str,
    *,
    first_date: date = date(2023, 1, 25),
    last_date: date = date(2023, 2, 10),
) -> DataFrame:
    """Return each order month's GMV as of every date in a range.

    Shows how long a month's GMV takes to stabilize.
    """
    return gmv.build_vintage_matrix(
        Lake(spark, lake_dir).read(HISTORY), first_date, last_date
    )


def gmv_period_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish current GMV by day, month, year and overall as a table for SQL queries.

    Summing the history directly counts a purchase once per snapshot; filtering this table by period avoids that.
    """
    workspace = Workspace(spark, "rollup")
    rollup = gmv.build_period_rollup(Lake(spark, lake_dir).read(HISTORY))
    return publish_table(
        rollup,
        workspace.table_name("gmv_by_period"),
        workspace.path("gmv_by_period"),
        gmv.ROLLUP_COMMENT,
    )


def gmv_running_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return daily GMV per subsidiary with month-to-date, trailing 7-day and prior-year totals.

    These comparisons separate daily performance from weekday and seasonal effects.
    """
    return gmv.compute_running_totals(Lake(spark, lake_dir).read(HISTORY))


def gmv_by_documented_subsidiary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return current daily GMV with subsidiary names normalized to their documented values.

    Whitespace or case differences would otherwise split a subsidiary's GMV across several rows.
    """
    return gmv.compute_by_normalized_subsidiary(Lake(spark, lake_dir).read(HISTORY))


def purchase_state_at(
    spark: SparkSession, lake_dir: str, *, reference_date: date = date(2023, 2, 5)
) -> DataFrame:
    """Return the recorded state of every purchase as of a date, even if the job did not run that day.

    Use these rows to investigate a figure in that date's reports.
    """
    return audit_trail.get_state_as_of(
        Lake(spark, lake_dir).read(HISTORY), reference_date
    )


def purchase_history(
    spark: SparkSession, lake_dir: str, *, purchase_id: int | None = None
) -> DataFrame:
    """Return the history of one or all purchases, collapsed into periods of unchanged state.

    For auditing, each version of a purchase appears once, with the snapshots in which it was valid.
    """
    return audit_trail.build_unchanged_periods(
        Lake(spark, lake_dir).read(HISTORY), purchase_id
    )


def purchase_event_trail(
    spark: SparkSession, lake_dir: str, *, purchase_id: int | None = None
) -> DataFrame:
    """Return each event for one or all purchases, with its processing outcome and the next snapshot to include it.

    Lets an auditor trace a figure back to its source events. The ``trail`` command also shows the history.
    """
    lake = Lake(spark, lake_dir)
    return build_event_trail(lake.events(), lake.read(HISTORY), purchase_id)


def sql_reporting_layer(
    spark: SparkSession,
    lake_dir: str,
    *,
    reference_date: date = MONTH_END,
    first_day: date = MONTH_START,
    last_day: date = MONTH_END,
    year: int = 2021,
) -> DataFrame:
    """Publish the SQL reporting tables and return the four main reports, queried from a new session.

    That session reads only the output directory. Summing these tables does not double-count resends or snapshots.
    """
    output_dir = Workspace(spark, "reporting").root
    sql_layer.publish(
        *Lake(spark, lake_dir).sources([PURCHASE, PRODUCT_ITEM, HISTORY]).values(),
        output_dir,
    )
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", get_shuffle_partitions(spark)
    )
    sql_layer.register_tables_and_views(reader_session, output_dir)
    sql_layer.set_variables(
        reader_session,
        dict(zip(sql_layer.VARIABLES, (reference_date, first_day, last_day, year))),
    )
    return reader_session.sql(sql_layer.ALL_REPORTS_SQL)


def snapshot_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the purchases that each run added, removed or changed.

    Use this to investigate GMV changes between consecutive runs.
    """
    return audit_trail.get_changes_between_runs(Lake(spark, lake_dir).read(HISTORY))


def gmv_change_bridge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Break down each subsidiary's GMV change between runs by cause.

    Added, removed, moved and repriced purchases explain the whole change, to the cent.
    """
    return audit_trail.build_change_bridge(Lake(spark, lake_dir).read(HISTORY))


def snapshot_audit_sample(
    spark: SparkSession,
    lake_dir: str,
    *,
    snapshot_date: date = MONTH_END,
    per_stratum: int = 20,
) -> DataFrame:
    """Draw a deterministic, weighted sample of a snapshot, stratified by order month and subsidiary.

    Small strata are covered as well as large ones, and the weights sum to the snapshot's purchase count.
    """
    return audit_trail.draw_audit_sample(
        Lake(spark, lake_dir).read(HISTORY), snapshot_date, per_stratum
    )


def top_producers(
    spark: SparkSession, lake_dir: str, *, year: int = 2021, count: int = 50
) -> DataFrame:
    """Return the top producers by paid revenue in a year.

    Unlike GMV, revenue is attributed by release date and includes purchases that were later refunded.
    """
    return producers.top_producers(_read_paid_sales(spark, lake_dir), year, count)


def top_products_per_producer(
    spark: SparkSession, lake_dir: str, *, count: int = 2
) -> DataFrame:
    """Return each producer's top products by paid revenue.

    Covers all years and shows which products each producer depends on most.
    """
    return producers.top_products(_read_paid_sales(spark, lake_dir), count)


def producer_monthly_ranking(
    spark: SparkSession, lake_dir: str, *, count: int = 50
) -> DataFrame:
    """Return each month's top producers with their rank in the previous month.

    The previous rank is not limited to the top ``count``, so new entrants are easy to identify.
    """
    return producers.rank_producers_by_month(_read_paid_sales(spark, lake_dir), count)


def producer_revenue_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return yearly metrics for revenue concentration among producers.

    Measures the marketplace's revenue at risk if its largest producers leave.
    """
    return producers.compute_revenue_concentration(_read_paid_sales(spark, lake_dir))


def revenue_resend_inflation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute how much joining raw events would overstate each producer's revenue.

    Resent purchase or item events cause join fan-out, which is easy to miss in ad hoc SQL.
    """
    return producers.compute_resend_inflation(
        *_read_purchases_and_items(spark, lake_dir)
    )


def producer_payment_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the payment rate, time to payment and reversal rate for each producer.

    Identifies producers with high checkout abandonment or refund rates.
    """
    return producers.summarize_payment_outcomes(Lake(spark, lake_dir).read(PURCHASE))


def purchase_current_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the latest valid event for each purchase.

    All columns come from that event; nulls are not forward-filled from earlier events.
    """
    return get_current_state(Lake(spark, lake_dir).read(PURCHASE), PURCHASE).select(
        *PURCHASE.columns
    )


def purchase_assembled_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return every purchase with its current item and subsidiary, where available.

    This is the input to the GMV filter, so it shows why a purchase is included or excluded.
    """
    return purchases.build_purchase_states(Lake(spark, lake_dir).events())


def snapshot_rebuild_past_date(
    spark: SparkSession, lake_dir: str, *, snapshot_date: date = date(2022, 12, 31)
) -> DataFrame:
    """Rebuild the snapshot for a past date from the events stored by the end of that day.

    Later events are ignored, so the result is reproducible.
    """
    return rebuild_snapshot(Lake(spark, lake_dir).events(), snapshot_date)


def purchase_timeline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the validity interval of each purchase state across all three sources.

    When one source changes, values from the others carry forward. Unlike a snapshot, this gives the state on any date.
    """
    return purchases.build_timeline(Lake(spark, lake_dir).events())


def pending_purchase_aging(
    spark: SparkSession, lake_dir: str, *, today: date = date(2023, 2, 15)
) -> DataFrame:
    """Return paid, approved purchases that are still missing a subsidiary or item, with their age.

    These sales are not yet reflected in GMV and need follow-up with the upstream sources.
    """
    return purchases.find_pending_purchases(Lake(spark, lake_dir).events(), today)


def status_transitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize purchase status transitions and the time spent in each status.

    Backward transitions, such as refunded to approved, usually mean that a stale state was resent.
    """
    return purchases.summarize_status_transitions(Lake(spark, lake_dir).read(PURCHASE))


def value_drift_since_approval(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return purchases whose item has been repriced since approval.

    GMV uses an item's latest value, so the amount counted for these purchases differs from the approved amount.
    """
    return purchases.find_value_drift(*_read_purchases_and_items(spark, lake_dir))


def double_charge_suspects(
    spark: SparkSession, lake_dir: str, *, max_gap_seconds: int = 3600
) -> DataFrame:
    """Return purchases where a buyer paid for the same product again within a short interval.

    They have distinct IDs, so deduplication does not catch them, but they may be one sale counted twice.
    """
    return purchases.find_suspected_double_charges(
        Lake(spark, lake_dir).events(), max_gap_seconds
    )


def linked_purchase_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return groups of purchases that were ever linked by shared or reassigned items.

    A correction to one item can affect the whole group, so it should be audited or reprocessed as a unit.
    """
    return find_linked_groups(Lake(spark, lake_dir).read(PURCHASE))


def gmv_known_each_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return cumulative GMV per subsidiary at the end of each day by replaying the events.

    No stored snapshot is required, so this also covers the days before the first run.
    """
    return finance.compute_gmv_as_of_each_day(Lake(spark, lake_dir).events())


def gmv_prior_period_adjustments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute how each month's late events, refunds and corrections changed the GMV of earlier months.

    If closed periods are not reopened, these amounts are booked as adjustments in the month they became known.
    """
    return finance.compute_prior_period_adjustments(Lake(spark, lake_dir).events())


def gmv_after_costs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return monthly GMV per subsidiary, net of VAT and installment costs.

    Purchases with missing cost data get a separate count, since they overstate the net value.
    """
    lake = Lake(spark, lake_dir)
    return finance.compute_gmv_after_costs(lake.events(), lake.read(COSTS))


def revenue_gmv_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Break down the difference between each month's paid value and its GMV by cause.

    The two measures use different dates and filters; this accounts for the difference to the cent.
    """
    return finance.reconcile_revenue(Lake(spark, lake_dir).events())


def buyer_cohort_gmv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return monthly GMV and retention per cohort, defined by the buyer's first purchase month.

    Separates growth driven by new buyers from growth driven by returning buyers.
    """
    return finance.compute_buyer_cohorts(Lake(spark, lake_dir).events())


def _read_purchases_and_items(spark: SparkSession, lake_dir: str) -> list[DataFrame]:
    return list(Lake(spark, lake_dir).sources([PURCHASE, PRODUCT_ITEM]).values())


def _read_paid_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    return get_paid_sales(*_read_purchases_and_items(spark, lake_dir))
