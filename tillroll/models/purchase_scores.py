"""Purchase-level predictions: reversal risk and most likely subsidiary."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, log, when

from tillroll.functions.columns import is_true
from tillroll.functions.dates import start_of_day
from tillroll.functions.money import to_cents
from tillroll.models.classifier import predict_unlabelled
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.plans.states import (
    get_current_state,
    get_earliest_events,
    is_approved,
    is_reversed,
)
from tillroll.plans.validation import get_valid_events
from tillroll.sources.schemas import (
    DOMESTIC,
    EXTRA_INFO,
    INTERNATIONAL,
    PURCHASE,
    STORED_AT,
    SUBSIDIARIES,
)

REVERSAL_HORIZON = timedelta(days=30)
TYPICAL_CENTS = 10_000


def get_approval_outcomes(purchase_events: DataFrame) -> DataFrame:
    """Return each purchase's first approval (``approved_at``) and whether it ``was_reversed`` within the horizon."""
    events = get_valid_events(purchase_events, PURCHASE)
    approvals = get_earliest_events(
        events.filter(is_approved()), PURCHASE, "purchase_total_value"
    )
    approvals = approvals.withColumnRenamed(STORED_AT, "approved_at")
    reversals = events.filter(is_reversed()).select("purchase_id", STORED_AT)
    reversals_with_approval = salted_join(
        reversals.distinct(),
        events.filter(is_approved())
        .groupBy("purchase_id")
        .agg(F.min(STORED_AT).alias("approved_at")),
        ["purchase_id"],
        "inner",
        hot=HotKeys.find(reversals, "purchase_id"),
        spread_by=[STORED_AT],
    )
    delay = col(STORED_AT) - col("approved_at")
    is_within_horizon = (delay > lit(timedelta(0))) & (delay <= lit(REVERSAL_HORIZON))
    outcomes = reversals_with_approval.groupBy("purchase_id").agg(
        bool_or(is_within_horizon).alias("was_reversed")
    )
    return approvals.join(outcomes, "purchase_id", "left").fillna(
        {"was_reversed": False}
    )


def predict_reversal_risk(purchase_events: DataFrame, score_from: date) -> DataFrame:
    """Predict the reversal ``risk`` of each approval on or after ``score_from``, using only the approval event.

    Training uses only approvals whose full horizon had elapsed by that date.
    """
    approved_at = col("approved_at")
    is_settled = approved_at < start_of_day(score_from - REVERSAL_HORIZON)
    is_scored = approved_at >= start_of_day(score_from)
    features = {
        "log_total": _log_total(),
        "paid_later": is_true(col("release_date") > col("order_date")).cast("double"),
    }
    examples = (
        get_approval_outcomes(purchase_events)
        .filter(is_settled | is_scored)
        .withColumns({**features, "label": when(is_settled, col("was_reversed"))})
        .select(
            "purchase_id",
            "producer_id",
            "buyer_id",
            "approved_at",
            "was_reversed",
            "label",
            *features,
        )
    )
    scored = predict_unlabelled(examples, list(features))
    return scored.select(
        "purchase_id", "approved_at", "was_reversed", col("probability").alias("risk")
    )


def predict_subsidiary(
    purchase_events: DataFrame, extra_events: DataFrame, train_before: date
) -> DataFrame:
    """Predict the subsidiary of every purchase that has no valid one or was ordered on or after ``train_before``."""
    valid_subsidiary = when(col("subsidiary").isin(*SUBSIDIARIES), col("subsidiary"))
    subsidiaries = get_current_state(extra_events, EXTRA_INFO, "subsidiary").select(
        "purchase_id", valid_subsidiary.alias("known_subsidiary")
    )
    # List prices are multiples of 10 cents; amounts converted from another currency rarely are.
    features = {
        "log_total": _log_total(),
        "looks_converted": is_true(to_cents("purchase_total_value") % 10 != 0).cast(
            "double"
        ),
    }
    label = when(
        col("order_date") < train_before, col("known_subsidiary") == INTERNATIONAL
    )
    examples = (
        get_current_state(purchase_events, PURCHASE, "purchase_total_value")
        .join(subsidiaries, "purchase_id", "left")
        .withColumns({**features, "label": label})
        .select(
            "purchase_id",
            "producer_id",
            "buyer_id",
            "known_subsidiary",
            "label",
            *features,
        )
    )
    return predict_unlabelled(examples, list(features)).select(
        "purchase_id",
        "known_subsidiary",
        col("probability").alias("international_probability"),
        when(col("probability") >= 0.5, INTERNATIONAL)
        .otherwise(DOMESTIC)
        .alias("predicted_subsidiary"),
    )


def _log_total() -> Column:
    """Return the log ratio of the purchase total to ``TYPICAL_CENTS``, or 0 if the total is null or non-positive."""
    cents = to_cents("purchase_total_value")
    return when(cents > 0, log(cents / TYPICAL_CENTS)).otherwise(0.0)
