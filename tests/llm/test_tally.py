"""Tests that aggregates over corpus windows are exact and use little executor memory. All texts are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text
from tillroll.llm import jaccard_join
from tillroll.llm.shingle_sets import ShingleSets
from tillroll.llm.tally import WindowEntries, CorpusAggregator


class MinIdAggregator(CorpusAggregator):
    """Compute the minimum id of the rows containing each word."""

    key_type = np.uint64
    combine = np.minimum

    def entries(self, chunk, words):
        return WindowEntries(
            words.hashes,
            words.hashes,
            np.repeat(chunk["id"].to_numpy(), words.counts),
            words.bounds,
        )

    def conclude(self, chunk, words, entries, totals):
        return pa.table({"smallest": totals})


def test_small_counts_are_serialized_as_one_byte_each():
    aggregator = ShingleSets(5, 80)
    chunk = pa.table({"chunk": [0, 0], "text": [generate_text(1, 1004)] * 2})
    partial_totals = aggregator.ask(chunk, 1)
    assert len(partial_totals["totals"][0].as_py()) == 1000
    assert len(aggregator.answer(partial_totals)["totals"][0].as_py()) == 1000


def test_mixed_integer_widths_merge_losslessly_in_one_bucket():
    boundary_values = [
        sign * 2**bits + offset
        for bits in (7, 15, 31)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    aggregator = MinIdAggregator()
    ids = [0, *boundary_values, 2**63 - 1, -(2**63)]
    chunks = [
        pa.table({"chunk": [index], "id": [row_id], "text": [f"word{index} common"]})
        for index, row_id in enumerate(ids)
    ]
    merged_totals = aggregator.answer(
        pa.concat_tables([aggregator.ask(chunk, 1) for chunk in chunks])
    )
    actual = [
        aggregator.revisit(chunk, merged_totals.slice(index, 1), 1)[
            "smallest"
        ].to_pylist()
        for index, chunk in enumerate(chunks)
    ]
    assert actual == [[row_id, min(ids)] for row_id in ids]


@pytest.mark.parametrize("allocator", ["default_memory_pool", "system_memory_pool"])
def test_worker_releases_unused_memory_at_each_step(monkeypatch, allocator):
    aggregator = MinIdAggregator()
    chunk = pa.table({"chunk": [0], "id": [1], "text": ["word"]})
    pool = Mock()
    monkeypatch.setattr(pa, allocator, lambda: pool)
    aggregator.revisit(chunk, aggregator.answer(aggregator.ask(chunk, 1)), 1)
    assert pool.release_unused.call_count == 3


def test_workers_receive_small_arrow_batches_and_session_conf_is_unchanged(
    spark, monkeypatch
):
    def make_size_limited_shingle_sets(shingle_words, min_percent):
        class SizeLimitedShingleSets(ShingleSets):
            def words(self, chunk):
                if max(batch.nbytes for batch in chunk.to_batches()) > 400_000:
                    raise MemoryError("a chunk came in one large batch")
                return super().words(chunk)

        return SizeLimitedShingleSets(shingle_words, min_percent)

    monkeypatch.setattr(jaccard_join, "ShingleSets", make_size_limited_shingle_sets)
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, generate_text(doc_id // 2, 30) + " " * 40_000)
            for doc_id in range(200)
        ],
    )
    original_conf = spark.conf.getAll
    groups = collect_sorted_rows(
        jaccard_join.JaccardJoin().groups(docs_df, count_links=False),
        "doc_id",
        "component_id",
    )
    assert sorted(groups) == [(doc_id, doc_id - doc_id % 2) for doc_id in range(200)]
    assert spark.conf.getAll == original_conf
