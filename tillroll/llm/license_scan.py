"""Detect licenses with an exact set-containment join between text blocks and license templates.

A block is a paragraph: it ends at a blank line or at a line that ends a sentence, so wrapped notices stay together.
Its tokens are word bigrams. A block matches a template if it contains a given percentage of the template's tokens.

Tokens are sorted by the number of blocks in the corpus that contain them, rarest first. A block is compared with a
template only if it has enough template tokens overall (length filter), their prefixes share a token (prefix filter),
and enough tokens follow that token in both (positional filter). None of these filters causes false negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    transform,
    when,
)

from tillroll.functions.columns import all_of, record
from tillroll.llm.expressions import (
    ascii_lower,
    map_sliding_windows,
    inline_struct,
    let,
    null_to_empty,
    split_words,
)
from tillroll.llm.frames import create_literal_df, row_number, checkpoint_to_parquet
from tillroll.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
BLOCK_END = r"[.!?\n][\x20\t\r]*+\n"


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's distinct license ``labels`` as a sorted, comma-separated string.

    ``n_base`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are the start positions of the first
    and last occurrence, and ``base_labels`` holds their labels. The other labels come from the ``n_blocks`` blocks that
    contain at least ``min_percent`` of a template. ``score`` is the highest containment: 1 for a phrase match and 0 for
    no match. Null or empty texts have no labels. The templates are configuration, so their index is broadcast and
    their token frequencies are collected to the driver.
    """
    token_sets = [
        (label, _tokenize_template(text))
        for label, texts in templates.items()
        for text in texts
    ]
    if not 0 < min_percent <= 100 or not all(tokens for _, tokens in token_sets):
        raise ValueError(
            "the share must be from 1 to 100 percent, and every template needs two words"
        )
    vocabulary = sorted({token for _, tokens in token_sets for token in tokens})

    def extract_known_tokens(words: Column) -> Column:
        tokens = map_sliding_windows(
            words, 2, lambda bigram, _: concat_ws(" ", *bigram)
        )
        return array_distinct(F.filter(tokens, lambda token: token.isin(*vocabulary)))

    def scan_blocks(blocks: Column) -> Column:
        tokens = F.filter(
            transform(blocks, extract_known_tokens),
            lambda block_tokens: F.size(block_tokens) > 0,
        )
        return record(
            base=let(
                flatten(blocks), lambda words: _find_phrase_matches(words, phrases)
            ),
            blocks=tokens,
        )

    blocks = transform(
        split(ascii_lower(null_to_empty("text")), BLOCK_END),
        lambda block: split_words(block, NON_WORD),
    )
    scanned = checkpoint_to_parquet(
        docs.select(row_number(), "doc_id", inline_struct(let(blocks, scan_blocks))),
        "license-tokens",
    )

    matches = match_license_templates(
        scanned.select("row", posexplode("blocks").alias("block", "tokens")),
        token_sets,
        min_percent,
    )
    matches_by_row = matches.groupBy("row").agg(
        collect_set("label").alias("labels"),
        F.max("containment").alias("containment"),
        F.size(collect_set("block")).alias("n_blocks"),
    )
    base_labels = col("base.labels")
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        *(f"base.{name}" for name in ("n_words", "n_base", "first_word", "last_word")),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(concat(base_labels, coalesce("labels", base_labels))).alias(
            "labels"
        ),
        greatest("containment", (col("base.n_base") > 0).cast("double")).alias("score"),
        coalesce("n_blocks", lit(0)).cast("bigint").alias("n_blocks"),
    )


def match_license_templates(
    blocks: DataFrame, templates: Sequence[tuple[str, set[str]]], min_percent: int
) -> DataFrame:
    """Return one row per block and matching template, with the template's ``label`` and ``containment``.

    Each block's ``tokens`` must be distinct, and every token must appear in at least one template.
    """
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = {token for _, tokens in templates for token in tokens}
    rarest_first = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )

    prefix_index = []
    for label, tokens in templates:
        ordered = [token for token in rarest_first if token in tokens]
        min_overlap = -(-len(tokens) * min_percent // 100)
        for position in range(len(tokens) - min_overlap + 1):
            entry = {
                "token": ordered[position],
                "label": label,
                "needed": min_overlap,
                "template": ordered,
            }
            prefix_index.append({**entry, "template_left": len(tokens) - position})
    fields = "token: string, label: string, needed: int, template: array<string>, template_left: int"
    min_tokens = min((entry["needed"] for entry in prefix_index), default=1)

    size = F.size("tokens")
    min_overlap = col("needed")
    sorted_tokens = array_intersect(lit(rarest_first).cast("array<string>"), "tokens")
    eligible_blocks = blocks.filter(size >= min_tokens).withColumn(
        "tokens", sorted_tokens
    )
    prefixes = eligible_blocks.select(
        "*",
        posexplode(F.slice("tokens", 1, size - min_tokens + 1)).alias("at", "token"),
    )
    candidates = prefixes.join(
        broadcast(create_literal_df(blocks.sparkSession, prefix_index, fields)), "token"
    ).filter(
        (size >= min_overlap)
        & (least(size - col("at"), col("template_left")) >= min_overlap)
    )
    shared_tokens = array_intersect("template", "tokens")
    unique_matches = candidates.filter(
        (F.size(shared_tokens) >= min_overlap) & (get(shared_tokens, 0) == col("token"))
    )
    return unique_matches.select(
        *blocks.columns,
        "label",
        (F.size(shared_tokens) / F.size("template")).alias("containment"),
    )


def _split_normalized_words(text: str) -> list[str]:
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [word for word in re.split(NON_WORD, lowercased) if word]


def _tokenize_template(text: str) -> set[str]:
    return set(map(" ".join, pairwise(_split_normalized_words(text))))


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = [
        (_split_normalized_words(phrase), label) for phrase, label in phrases.items()
    ]

    def find_matches_at(start: Column) -> Column:
        def match_phrase(phrase: list[str], label: str) -> Column:
            is_match = all_of(
                get(words, start + offset) == word for offset, word in enumerate(phrase)
            )
            return when(is_match, record(start=start, label=lit(label)))

        return array(*(match_phrase(*entry) for entry in tokenized_phrases)).cast(
            "array<struct<start: bigint, label: string>>"
        )

    def summarize_matches(matches: Column) -> Column:
        return record(
            n_words=F.size(words).cast("bigint"),
            n_base=F.size(matches).cast("bigint"),
            first_word=array_min(matches["start"]),
            last_word=array_max(matches["start"]),
            labels=array_distinct(matches["label"]),
        )

    first_words = [phrase[0] for phrase, _ in tokenized_phrases]
    starts = array_compact(
        transform(words, lambda word, start: when(word.isin(*first_words), start))
    )
    return let(
        array_compact(flatten(transform(starts, find_matches_at))), summarize_matches
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
