"""Tests that shard sizes follow their weights and that resharding moves as few records as possible."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, make_edge_case_documents, read_documents
from tillroll.llm.queries import shard_assignment
from tillroll.llm.sharding import (
    assign_shards,
    make_equal_weight_shards,
    get_shard_for_key,
    write_shards,
)


def count_shard_moves(spark, old_weights, new_weights):
    counts_df = (
        spark.range(90_000)
        .groupBy(
            get_shard_for_key(col("id"), old_weights),
            get_shard_for_key(col("id"), new_weights),
        )
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def test_shard_assignment_covers_all_rows_with_contiguous_slots(spark, documents_dir):
    report = shard_assignment(spark, documents_dir).collect()
    slots_by_shard = defaultdict(list)
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_documents(documents_dir)
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert sort_rows([row[:4] for row in report]) == sort_rows(expected)
    for row in report:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(8)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(row.grown_shard in (row.shard, 8) for row in report)
    assert len({(row.doc_id, row.shard) for row in report}) == len(
        {row.doc_id for row in report}
    )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    counts = count_shard_moves(
        spark, make_equal_weight_shards(8), make_equal_weight_shards(9)
    )
    moved = {(old, new): count for (old, new), count in counts.items() if old != new}
    assert moved == pytest.approx({(old, 8): 1250 for old in range(8)}, rel=0.1)


def test_keys_are_distributed_by_weight_before_and_after_shard_removal(spark):
    expected = {(0, 0): 15_000, (1, 1): 30_000, (7, 0): 15_000, (7, 1): 30_000}
    assert count_shard_moves(spark, {0: 1, 1: 2, 7: 3}, {0: 1, 1: 2}) == pytest.approx(
        expected, rel=0.03
    )


def test_written_shards_match_assignment(spark, tmp_path):
    docs_df = create_corpus_df(spark, make_edge_case_documents()).withColumn(
        "shard", lit("clash")
    )
    output_dir = str(tmp_path / "shards")
    write_shards(docs_df, make_equal_weight_shards(3), output_dir)
    assigned_df = assign_shards(
        docs_df.withColumn("slot", lit("clash")), make_equal_weight_shards(3)
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), *docs_df.columns
    ) == collect_sorted_rows(assigned_df.drop("slot"))
