"""Check that sequence packing preserves every document's token IDs and adds little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    read_documents,
)
from tillroll.llm.packing import assemble_sequences, pack_segments
from tillroll.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_combinations,
    plan_packing,
)
from tillroll.llm.queries import TOKENIZER_FILE, packed_pieces
from tillroll.llm.tokenizing import TokenizerConfig, tokenize_into_segments


def get_tokenizer_path(name=TOKENIZER_FILE):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_segments(documents, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), max_length):
            yield doc_id, start, token_ids[start : start + max_length], len(token_ids)


def test_packs_every_token_once_with_little_padding(spark, documents_dir):
    rows = packed_pieces(spark, documents_dir).collect()
    sequence_lengths = defaultdict(int)
    segments = reference_token_segments(
        read_documents(documents_dir), get_tokenizer_path(), 2048
    )
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids), total)
        for doc_id, start, token_ids, total in segments
    ]
    assert sort_rows([row[:5] for row in rows]) == sort_rows(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packing(spark, name, word_by_word):
    tokenizer_edge_cases = [
        (1, "It's <|endoftext|>x, 'll \u0301e\u00a0\u3000 ΑΣ"),
        (2, "\u00a0"),
        (3, generate_text(1, 700)),
    ]
    documents = [
        document
        for document in make_edge_case_documents()
        if len(document[1] or "") < 1000
    ] + tokenizer_edge_cases
    segments_df = tokenize_into_segments(
        create_corpus_df(spark, documents),
        TokenizerConfig(get_tokenizer_path(name), 1, word_by_word),
        300,
    )
    unpacked = []
    for row in assemble_sequences(
        pack_segments(segments_df, 300), 300, pad_id=7
    ).collect():
        *segments, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert list(padding) == [7] * (300 - sum(row.lengths))
        unpacked += [
            (doc_id, segment.tobytes())
            for doc_id, segment in zip(row.doc_ids, segments)
        ]
    expected = [
        (doc_id, token_ids.tobytes())
        for doc_id, _, token_ids, _ in reference_token_segments(
            documents, get_tokenizer_path(name), 300
        )
    ]
    assert sort_rows(unpacked) == sort_rows(expected)


def test_packing_skewed_lengths_is_independent_of_row_order(spark):
    segments_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 8, 4) AS length", "'clash' AS size"
    )
    packed_rows = collect_sorted_rows(pack_segments(segments_df, 16))
    assert len({sequence_id for *_, sequence_id, _ in packed_rows}) == 1000
    assert (
        collect_sorted_rows(pack_segments(segments_df.repartition(5), 16))
        == packed_rows
    )


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_segment_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_segments(spark.createDataFrame([(length,), (3,)], "length int"), 16)


@pytest.mark.parametrize("seed", range(12))
def test_repeat_counts_are_optimal_and_plan_uses_each_segment_once(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.integers(0, 10 ** (1 + seed), 65) * (
        rng.random(65) < (0.1, 0.5, 1)[seed % 3]
    )
    histogram[0] = 0
    combinations = enumerate_full_combinations(64)
    repeat_counts = fit_repeat_counts(combinations, histogram)
    residual = histogram - np.bincount(
        combinations.ravel(), np.repeat(repeat_counts, 3)
    )
    neg_gradient = (np.arange(65) * residual)[combinations].sum(
        axis=1
    ) / histogram.max()
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeat_counts > 0]).max() < 1e-6
    )

    packed_counts = np.zeros(65, np.int64)
    for lengths, num_sequences in plan_packing(histogram).items():
        assert sum(lengths) <= 64 and num_sequences > 0
        np.add.at(packed_counts, list(lengths), num_sequences)
    assert list(packed_counts) == list(histogram)


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert (
        plan_packing(histogram).total()
        == 600
        < pack_best_fit_decreasing(histogram).total()
    )
