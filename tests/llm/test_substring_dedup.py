"""Tests substring deduplication by length doubling against a reference that indexes every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    rank,
    read_documents,
    words,
)
from tillroll.llm.queries import passages_removed
from tillroll.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)


def reference_substring_dedup(documents, window_size):
    def sliding_windows(tokens):
        return enumerate(
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        )

    first_rank_by_window = {}
    for doc_id, text in sorted(documents, key=lambda document: rank(document[0])):
        tokens = words(text)
        duplicate_starts = [
            start
            for start, window in sliding_windows(tokens)
            if first_rank_by_window.setdefault(window, rank(doc_id)) < rank(doc_id)
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(tokens), len(removed_positions), " ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )


def test_passages_removed_matches_reference(spark, documents_dir):
    reference_rows = reference_substring_dedup(read_documents(documents_dir), 13)
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in reference_rows
    ]
    assert collect_sorted_rows(passages_removed(spark, documents_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("window", "first_length"), [(13, 1), (8, 4), (3, 5)])
def test_dedup_matches_reference_on_two_word_vocabulary(spark, window, first_length):
    rng = random.Random(window)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    documents += documents[40:42] * 30
    docs_df = create_corpus_df(spark, documents)
    result_df = remove_repeated_passages(
        docs_df, window=window, first_length=first_length, chunk_bytes=500
    )
    actual = [
        (*counts, " ".join(words(text)))
        for *counts, text in collect_sorted_rows(result_df)
    ]
    assert actual == sort_rows(reference_substring_dedup(documents, window))


def test_preserves_whitespace_in_remaining_text(spark):
    documents = [
        (1, " a b c\n"),
        (2, "First line\nthen a  b\tc\n\nlast line"),
        (3, "x y z x y z"),
        (4, None),
    ]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, documents), window=3, first_length=1
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "text")) == {
        **dict(documents),
        2: "First line\nthen\n\nlast line",
    }


def test_length_doubles_until_no_repeated_passages_remain(spark):
    passage = generate_text(1, 20)
    docs_df = create_corpus_df(
        spark,
        [
            (1, f"{generate_text(2, 30)} {passage}"),
            (2, f"{passage} {generate_text(3, 30)}"),
        ],
    )
    passages_by_length = {
        length: collect_sorted_rows(passages_df, "identity.doc_id", "start", "text")
        for length, passages_df in find_repeated_passages(docs_df)
    }
    occurrences = [(1, 30, passage), (2, 0, passage)]
    assert passages_by_length == {4: occurrences, 8: occurrences, 16: []}
