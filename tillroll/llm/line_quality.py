"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.functions.columns import any_of, or_zero, record
from tillroll.llm.expressions import (
    NON_WHITESPACE,
    map_sliding_windows,
    inline_struct,
    let,
    null_to_empty,
    array_sum,
    split_words,
)

SYMBOLS = r"[#*$%&|<>]"
NOISE_CHARS = r"[#*$%&|<>!=_~^{}\\]"
SENTENCE_ENDS = "[.!?…。！？؟।]"
MENU_SEPARATORS = r"\s[|>»›·•/](?=\s|$)"

# Common web page boilerplate phrases, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Lengths are in code points.

    A line fails as ``navigation`` if separators split it into three or more items whose average length is at most
    ``max_menu_item_length``. It fails on ``punctuation`` if it has no sentence terminator, if the text after the last
    terminator exceeds both half the line and ``max_loose_end`` characters, or if noise characters exceed
    ``max_clutter_percent`` of it. It fails as ``boilerplate`` if it contains one of the ``boilerplate_phrases`` and is
    no longer than ``max_boilerplate_length``. Blank lines always pass.
    """

    max_menu_item_length: int = 30
    max_loose_end: int = 60
    max_clutter_percent: int = 10
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_boilerplate_length: int = 160
    max_lost_percent: int = 30
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def fault_of(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it passes."""
        length = F.length(line).cast("bigint")
        noise_allowance = 3
        is_menu = let(
            regexp_count(line, lit(MENU_SEPARATORS)).cast("bigint") + 1,
            lambda num_items: (num_items >= 3)
            & (length <= num_items * self.max_menu_item_length),
        )
        is_unterminated = let(
            F.length(element_at(split(line, SENTENCE_ENDS), -1)),
            lambda tail_length: (tail_length == length)
            | (tail_length > greatest(length / 2, lit(self.max_loose_end))),
        )
        noise_limit = greatest(
            length * self.max_clutter_percent / 100, lit(noise_allowance)
        )
        has_boilerplate = let(
            F.lower(line),
            lambda lower: any_of(map(lower.contains, self.boilerplate_phrases)),
        )
        return (
            when(~line.rlike(NON_WHITESPACE), None)
            .when(is_menu, "navigation")
            .when(
                (length <= self.max_boilerplate_length) & has_boilerplate, "boilerplate"
            )
            .when(
                is_unterminated | (regexp_count(line, lit(NOISE_CHARS)) > noise_limit),
                "punctuation",
            )
        )


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, pass/fail flags and ``cleaned_text``.

    ``base_failed`` flags texts that, before cleaning, have too few words or too many words in repeated n-grams. Null or
    empty texts have too few. Other texts are ``kept`` unless failed lines exceed ``max_lost_percent`` of their length.
    """
    return docs.select(
        "doc_id", inline_struct(_build_quality_assessment(null_to_empty("text"), rules))
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and failed lines removed."""
    assessed = docs.select(
        struct("*").alias("document"),
        inline_struct(_build_quality_assessment(null_to_empty("text"), rules)),
    )
    cleaned = col("document").withField("text", col("cleaned_text"))
    return (
        assessed.filter("kept").select(cleaned.alias("document")).select("document.*")
    )


def _build_quality_assessment(text: Column, rules: QualityRules) -> Column:
    def build_result(metrics: Column, lines: Column) -> Column:
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        removed_chars = array_sum(
            transform(failed_lines, lambda line: F.length(line["text"]))
        )
        non_blank_lines = F.filter(
            lines["text"], lambda line: line.rlike(NON_WHITESPACE)
        )
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        return record(
            n_words=n_words,
            word_chars=metrics["word_chars"],
            n_symbols=regexp_count(text, lit(SYMBOLS)).cast("bigint"),
            n_dup_lines=let(
                non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
            ).cast("bigint"),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed
            & (
                100 * removed_chars
                <= rules.max_lost_percent * F.length(text).cast("bigint")
            ),
            n_failed_lines=size(failed_lines).cast("bigint"),
            lost_share=or_zero(try_divide(removed_chars, F.length(text))),
            faults=array_join(sort_array(array_distinct(failed_lines["fault"])), ","),
            cleaned_text=array_join(
                F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
            ),
        )

    def compute_metrics(words: Column) -> Column:
        return record(
            n_words=size(words).cast("bigint"),
            word_chars=F.length(array_join(words, "")).cast("bigint"),
            n_repeat_words=_count_words_in_repeated_ngrams(words, rules.repeat_window),
        )

    checked_lines = transform(
        split(text, "\n"), lambda line: record(text=line, fault=rules.fault_of(line))
    )
    return let(
        let(split_words(text), compute_metrics),
        lambda metrics: let(checked_lines, lambda lines: build_result(metrics, lines)),
    )


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Candidates are found cheaply by sorting integers that pack an n-gram's hash into the high bits and its start
    position into the low bits. N-gram strings are built only for those candidates.
    """

    def build_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return record(window=array_join(F.slice(words, start + 1, n), " "), start=start)

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(n))
            )
        )

    packed_keys = map_sliding_windows(
        words,
        n,
        lambda ngram, start: shiftleft(F.hash(*ngram).cast("bigint"), 32) + start,
    )
    candidates = transform(
        _find_duplicates_by_key(
            packed_keys, lambda packed_key: shiftright(packed_key, 32)
        ),
        build_ngram,
    )
    return let(
        sort_array(
            _find_duplicates_by_key(candidates, lambda candidate: candidate["window"])[
                "start"
            ]
        ),
        count_covered_words,
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
