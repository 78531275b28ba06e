"""Detect PII with regular expressions, then discover more by bootstrapping from the contexts of those matches.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Any other identifier-like token is a
candidate. The words around a mention form its lexical patterns, such as ``reach me _``, and patterns and instances form
a bipartite graph. A pattern is scored from the instances it matches, and an instance from its best pattern. Alternating
the two steps discovers identifiers in unseen formats, whose contexts provide evidence for the next iteration.

Intermediate checkpoints contain only hashes of the identifiers, never the raw values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.functions.columns import is_true, record
from tillroll.llm.expressions import let, null_to_empty, array_sum
from tillroll.llm.frames import (
    identity,
    skew_safe_lookup_join,
    row_number,
    checkpoint_to_parquet,
)
from tillroll.operators.skew import HotKeys, salted_join

CONTEXT_LENGTH = 48
CONTEXT_WORDS = r"\p{L}+|[:=#]"


@dataclass(frozen=True)
class PiiDetector:
    """A regular expression, matched left to right, and a validator that each match must pass."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        scaled = digit.cast("int") * (1 + index_from_right % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    passes_luhn = (
        array_sum(transform(split(reverse(_extract_digits(value)), ""), luhn_term)) % 10
        == 0
    )
    return length(_extract_digits(value)).between(12, 19) & passes_luhn


# Lookbehinds and possessive quantifiers don't affect matches. They keep time linear and the stack shallow on long runs.
SEED_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
# A value shaped like a card number or IP address is a seed if it passes validation. It is never a candidate.
SEED_LOOKALIKE_PATTERN = r"^(?:[0-9](?:[\x20-]?[0-9]){11,18}|[0-9]++(?:\.[0-9]++){3})\z"
CANDIDATE_DETECTOR = PiiDetector(
    "identifier",
    r"(?<![\p{L}0-9._@/-])(?=[A-Za-z._/-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:[._@/-][A-Za-z0-9]++|(?<=[0-9])\x20[0-9]++(?![A-Za-z]))*+",
    lambda value: (length(value) >= 6)
    & value.rlike("[0-9@]")
    & ~value.rlike(SEED_LOOKALIKE_PATTERN),
)
DETECTORS = (*SEED_DETECTORS, CANDIDATE_DETECTOR)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence between patterns and instances.

    A pattern's confidence is the mean over its distinct instances, smoothed with ``doubt`` zero-confidence
    pseudo-counts so that reaching ``min_confidence`` takes several instances. A qualifying pattern passes ``damping``
    times its confidence to its instances. This repeats until no instance is added, up to ``iterations`` times to limit
    semantic drift.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    damping: float = 0.9
    iterations: int = 3


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end`` and ``confidence``).

    Spans are sorted by start, then kind. Offsets are zero-based code points with an exclusive end. Seeds of different
    kinds may overlap, but a discovered ``identifier`` never overlaps another span. Null or empty text has no spans,
    and duplicate rows add no evidence.
    """
    text = null_to_empty("text")
    matches = when(
        text.rlike("[0-9@]"),
        concat(*(_find_matches(text, detector) for detector in DETECTORS)),
    )
    scanned = checkpoint_to_parquet(
        docs.select(row_number(), identity(), "doc_id", matches.alias("matches")),
        "matches",
    )
    mentions = checkpoint_to_parquet(_extract_mentions(scanned), "mentions")

    trusted = skew_safe_lookup_join(
        mentions, trusted_instances(mentions, config), ["instance"], spread_by="row"
    )
    spans_by_row = trusted.groupBy("row").agg(
        sort_array(collect_list(struct("start", "kind", "end", "confidence"))).alias(
            "spans"
        )
    )
    kind_names = lit([detector.name for detector in DETECTORS])
    spans = transform(
        coalesce("spans", array()),
        lambda span: span.withField("kind", kind_names[span["kind"]]),
    )
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", spans.alias("spans"), "identity"
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Replace each PII span in ``docs`` with its kind in angle brackets. Text without PII is unchanged."""
    doc_spans = (
        find_personal_data(docs, config)
        .filter(size("spans") > 0)
        .dropDuplicates(["identity"])
    )
    with_spans = docs.select(identity(), struct("*").alias("document")).join(
        doc_spans, "identity", "left"
    )
    text = col("document.text")

    def redact_span(acc: Column, span: Column) -> Column:
        before = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        redacted_prefix = concat(acc["text"], before, lit("<"), span["kind"], lit(">"))
        return record(text=redacted_prefix, end=greatest(acc["end"], span["end"]))

    redacted = aggregate(
        "spans",
        record(text=lit(""), end=lit(0)),
        redact_span,
        lambda acc: concat(acc["text"], text.substr(acc["end"] + 1, length(text))),
    )
    document = col("document").withField("text", coalesce(redacted, text))
    return with_spans.select(document.alias("document")).select("document.*")


def trusted_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``confidence`` of each ``instance`` that is a seed or is matched by a trusted pattern."""
    edges = checkpoint_to_parquet(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct(),
        "pattern-graph",
    )
    hot_instances = HotKeys.find(edges, "instance")
    hot_patterns = HotKeys.find(edges, "pattern")
    seeds = (
        mentions.filter("is_seed")
        .select("instance", lit(1.0).alias("confidence"))
        .distinct()
    )
    trusted = seeds = checkpoint_to_parquet(seeds, "seeds")
    trusted_count = seeds.count()
    for _ in range(config.iterations):
        scored_edges = salted_join(
            edges,
            trusted,
            ["instance"],
            "left",
            hot=hot_instances,
            spread_by=["pattern"],
        )
        smoothed_mean = F.round(F.sum("confidence") / (count("*") + config.doubt), 6)
        patterns = scored_edges.groupBy("pattern").agg(
            smoothed_mean.alias("confidence")
        )
        patterns = patterns.filter(col("confidence") >= config.min_confidence)
        matched = salted_join(
            edges,
            patterns,
            ["pattern"],
            "inner",
            hot=hot_patterns,
            spread_by=["instance"],
        )
        scores = matched.select(
            "instance", F.round(col("confidence") * config.damping, 6)
        ).union(seeds)
        max_scores = (
            scores.toDF(*seeds.columns)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted = checkpoint_to_parquet(max_scores, "trusted-instances")
        trusted_count, previous_count = trusted.count(), trusted_count
        if trusted_count == previous_count:
            break
    return trusted


def _find_matches(text: Column, detector: PiiDetector) -> Column:
    """Return all of a detector's matches, valid or not, each with the length of the preceding gap."""

    def build_match(
        value: Column, before: Column, after: Column, index: Column
    ) -> Column:
        return record(
            kind=lit(DETECTORS.index(detector)),
            number=index,
            gap=length(before),
            length=length(value),
            mention=when(
                detector.accepts(value),
                record(
                    instance=xxhash64(value),
                    patterns=_build_context_patterns(before, after),
                ),
            ),
        )

    def extract_matches(gaps: Column) -> Column:
        values = regexp_extract_all(
            when(size(gaps) > 1, text).otherwise(""), lit(detector.pattern), 0
        )
        return transform(
            values,
            lambda value, index: build_match(
                value, gaps[index], gaps[index + 1], index
            ),
        )

    return let(split(text, detector.pattern), extract_matches)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Hash a mention's context patterns: the previous word, the previous two, the next word, and one on each side."""

    def extract_words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(CONTEXT_WORDS), 0)

    def hash_patterns(left_words: Column) -> Column:
        last, second_last = (
            try_element_at(left_words, lit(-offset)) for offset in (1, 2)
        )
        following = get(extract_words(left(after, lit(CONTEXT_LENGTH))), 0)
        slot = lit(" _ ")
        templates = (
            [last, slot],
            [second_last, lit(" "), last, slot],
            [slot, following],
            [last, slot, following],
        )
        return transform(
            array_compact(array(*(concat(*parts) for parts in templates))),
            lambda x: xxhash64(x),
        )

    return let(extract_words(right(before, lit(CONTEXT_LENGTH))), hash_patterns)


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return valid matches with their offsets, excluding candidates that overlap a seed."""
    start = col("start")
    end = col("end")
    is_seed = col("is_seed")
    running_window = (
        Window.partitionBy("row", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding, following = (
        Window.partitionBy("row")
        .orderBy(order, "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (start, start.desc())
    )
    last_end = F.max(when(is_seed, end)).over(preceding)
    next_start = F.min(when(is_seed, start)).over(following)
    overlaps_seed = (last_end > start) | (next_start < end)
    return (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(running_window).cast("int")
        )
        .filter(col("mention").isNotNull())
        .withColumns(
            {"start": end - col("length"), "is_seed": col("kind") < len(SEED_DETECTORS)}
        )
        .withColumn("is_wanted", is_seed | ~is_true(overlaps_seed))
        .filter("is_wanted")
        .select("row", "kind", start, end, is_seed, "mention.*")
    )
