"""Mix sources to target weights with Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, each document
is assigned an exponential random key divided by its quality, and documents are selected in key order until their
cumulative size reaches the budget. This is quality-weighted sampling without replacement.

Running sums over both documents and sources are computed in slices, so neither has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    struct,
    try_divide,
    when,
)

from tillroll.functions.columns import or_zero, record
from tillroll.llm.expressions import (
    deterministic_exponential,
    inline_struct,
    let,
    split_words,
)
from tillroll.llm.frames import (
    identity,
    skew_safe_lookup_join,
    row_number,
    checkpoint_to_parquet,
    replicate_rows_by_identity,
)
from tillroll.operators.ordered import SLICE_COLUMN, KeyOrder

MIN_QUALITY = 1e-3


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping by source name, which excludes unlisted sources, or a sequence that is assigned
    round-robin to the sources in name order, nulls last. The mix targets ``volume`` times the corpus word count. Each
    source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix. ``docs`` must have a ``source`` column.

    ``size``, ``source_size``, the source's ``target`` and ``taken`` are word counts. Documents are never split, so a
    source misses its target by at most half a document. A null source is treated as its own source, and texts without
    words are never sampled. ``quality`` defaults to lexical diversity; null, NaN and values below ``MIN_QUALITY`` are
    treated as ``MIN_QUALITY``.
    """

    def compute_metrics(words: Column) -> Column:
        weight = (
            _compute_lexical_diversity(words)
            if quality is None
            else nanvl(quality.cast("double"), lit(0.0))
        )
        return record(
            size=F.size(words).cast("bigint"),
            quality=greatest(weight, lit(MIN_QUALITY)),
        )

    metrics = inline_struct(let(split_words("text"), compute_metrics))
    doc_metrics = checkpoint_to_parquet(
        docs.select(row_number(), identity("source"), "doc_id", "source", metrics),
        "document-sizes",
    )
    targets = compute_source_targets(
        doc_metrics.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    null_safe_key = {"origin": struct("source")}
    with_targets = skew_safe_lookup_join(
        doc_metrics.withColumns(null_safe_key),
        targets.withColumns(null_safe_key).drop("source"),
        ["origin"],
        spread_by="row",
    )
    keyed = with_targets.withColumn(
        "key", deterministic_exponential(lit(config.seed), "identity") / col("quality")
    )
    with_running_size = KeyOrder(
        ["source"], ["key", "identity", "row"], sliced=True
    ).before(keyed, ahead=(F.sum, "size"))

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(try_divide(target, source_size))
    is_sampled = or_zero("ahead") + size / 2 < target - full_epochs * source_size
    copies = when(size > 0, full_epochs + is_sampled.cast("bigint")).otherwise(0)
    sampled_words = (copies * size).alias("taken")
    return with_running_size.select(
        "doc_id",
        size,
        source_size,
        target,
        sampled_words,
        copies.alias("copies"),
        "source",
        "identity",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    return replicate_rows_by_identity(docs, plan_mix(docs, config, quality), "source")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``: its weight times a common scale, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that exactly the sources before a given one are
    capped yields a lower bound on the scale. One of these bounds is tight, so the scale is their maximum.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    weighted = checkpoint_to_parquet(_with_weights(sources, config.weights), "sources")
    total_words, total_weight = weighted.agg(
        or_zero(F.sum("source_size")), or_zero(F.sum(weight))
    ).first()
    running_totals = KeyOrder([], ["capped_at", "source"], sliced=True).before(
        weighted.filter(weight > 0).withColumn("capped_at", cap / weight),
        caps=(F.sum, cap),
        weights=(F.sum, weight),
    )
    candidate_scale = try_divide(
        config.volume * total_words - or_zero("caps"), total_weight - or_zero("weights")
    )
    scale = running_totals.agg(or_zero(F.max(candidate_scale))).first()[0]
    return weighted.select(
        "source", "source_size", least(cap, scale * weight).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    by_name = KeyOrder([], ["unnamed", "source"], sliced=True)
    numbered = by_name.before(
        sources.withColumn("unnamed", col("source").isNull()), number=(F.sum, lit(1))
    )
    weight_cycle = lit([float(weight) for weight in weights])
    weighted = numbered.withColumn(
        "weight", weight_cycle[(or_zero("number") % len(weights)).cast("int")]
    )
    return weighted.drop("unnamed", "number", SLICE_COLUMN)


def _compute_lexical_diversity(words: Column) -> Column:
    """Return Herdan's C (log type-token ratio, nearly length-independent), raised to the 4th power to spread scores."""
    return try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words))) ** 4
