"""Check source targets against an iterative redistribution reference, and test quality-weighted sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, read_documents, words
from tillroll.llm.mixing import MixConfig, mix_sources, plan_mix
from tillroll.llm.queries import MIX_CONFIG, read_table, source_mix


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_valid_mix(plan_df, documents):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in documents:
        sizes[source] += len(words(text))
    rows = plan_df.collect()
    expected_sizes = [(doc_id, len(words(text))) for doc_id, text, _ in documents]
    assert sort_rows([(row.doc_id, row.size) for row in rows]) == sort_rows(
        expected_sizes
    )
    for row in rows:
        rows_by_source[row.source].append(row)
    for source, target in reference_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {row.copies for row in source_rows if row.size} or {0}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_mix_meets_targets_and_is_deterministic(spark, documents_dir):
    plan_df = source_mix(spark, documents_dir)
    assert_valid_mix(plan_df, read_documents(documents_dir, "source"))
    assert collect_sorted_rows(
        plan_mix(read_table(spark, documents_dir).repartition(5), MIX_CONFIG).drop(
            "identity"
        )
    ) == collect_sorted_rows(plan_df)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_skew_and_unusual_source_names(spark):
    sources = (
        ["hot"] * 400
        + [None, "", "Z", "a", "é", "\uffff", "😀"] * 5
        + [f"s{i % 90}" for i in range(300)]
    )
    documents = [(i, "w " * (i % 13), source) for i, source in enumerate(sources)] + [
        (-1, None, "wordless")
    ]
    assert_valid_mix(
        plan_mix(create_corpus_df(spark, documents, ", source string"), MIX_CONFIG),
        documents,
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source", "id % 2 * 2 + 1 AS score"
    )
    sampled_df = mix_sources(docs, MixConfig({"a": 1}, volume=0.05), col("score"))
    counts_by_score = dict(sampled_df.groupBy("score").count().collect())
    assert sum(counts_by_score.values()) == 1000 and counts_by_score[
        3
    ] / counts_by_score[1] == pytest.approx(3, rel=0.2)


def test_repeats_rows_per_epoch_and_excludes_unconfigured_sources(spark):
    documents = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "a b", "y"),
        (None, "c d", None),
        (2, None, "x"),
    ]
    docs = create_corpus_df(spark, documents, ", source string")
    mixed_df = mix_sources(docs, MixConfig({"x": 1, None: 1}, volume=9, max_epochs=3))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "source")) == {
        documents[0]: 6,
        documents[3]: 3,
    }
