"""Test line-level rules and document filtering, and check quality metrics against a reference implementation."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text, read_documents, words
from tillroll.llm.line_quality import QualityRules, assess_quality, drop_low_quality
from tillroll.llm.queries import document_quality, read_table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic lines, including web boilerplate and spam, mapped to the rule they violate (None if they pass).
LINE_CASES = {
    "An ordinary sentence, with a clause.": None,
    "It ends well. But a few words follow": None,
    "Wow!": None,
    " \t": None,
    "A long argument about whether sites that use cookies are any worse. " * 3: None,
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "no sentence ends here": "punctuation",
    "Short. " + "and then it goes on " * 5: "punctuation",
    "BUY*** NOW$$$ or### never.": "punctuation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "Please enable JavaScript.": "boilerplate",
}


def reference_quality_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, documents_dir):
    actual = collect_sorted_rows(
        document_quality(spark, documents_dir), "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_documents(documents_dir)
    ]
    assert [row[:-1] for row in actual] == sort_rows(expected)
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_metrics_handle_overlapping_repeats_and_long_texts(spark):
    texts = ["a a a a a", "a a a a a a", "a b c d e x a b c d e", "a b\n\n\na b\n \n "]
    texts += [generate_text(1, 50_000) * 2, "z " * 100_000]
    quality_df = assess_quality(create_corpus_df(spark, enumerate(texts)))
    assert collect_sorted_rows(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_labels_each_line_with_violated_rule(spark):
    lines_df = spark.createDataFrame([(line,) for line in LINE_CASES], "line string")
    assert (
        dict(
            lines_df.withColumn("fault", QualityRules().fault_of(col("line"))).collect()
        )
        == LINE_CASES
    )


@pytest.mark.parametrize(("junk_length", "stays"), [(30, True), (31, False)])
def test_keeps_document_when_at_most_30_percent_is_removed(spark, junk_length, stays):
    body = "a b c d e f g h i j k".ljust(98 - junk_length, "k") + "."
    docs = create_corpus_df(spark, [(1, "m" * junk_length + "\n" + body), (2, None)])
    cleaned_df = drop_low_quality(docs)
    assert cleaned_df.columns == docs.columns
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "kept")
        == [(1, body, "clash")] * stays
    )


def test_filter_agrees_with_quality_labels(spark, sample_lake):
    labeled_df = document_quality(spark, sample_lake).join(
        read_table(spark, sample_lake, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_plan_has_no_shuffle_python_udf_or_recomputation(spark, documents_dir):
    plan = get_physical_plan(drop_low_quality(read_table(spark, documents_dir)))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("navigation") == 1
    )
