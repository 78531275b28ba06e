"""Check that Grace hash deduplication matches a dictionary-based reference, regardless of hash table size."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    rank,
    read_documents,
    words,
)
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tillroll.llm.queries import exact_copy_groups
from tillroll.workspace import get_shared_folder


def reference_exact_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups["".join(words(text))].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda member: (-len(member[1] or ""), rank(member[0])))
        for i, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), i == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


def test_duplicate_groups_match_reference(spark, documents_dir):
    assert collect_sorted_rows(exact_copy_groups(spark, documents_dir)) == sort_rows(
        reference_exact_dedup(read_documents(documents_dir))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_hash_tables_stay_bounded_with_many_duplicates(spark, monkeypatch):
    original_through_table = exact_dedup._through_table

    def through_table_with_size_check(records):
        assert len(records) <= 60
        return original_through_table(records)

    monkeypatch.setattr(exact_dedup, "_through_table", through_table_with_size_check)
    duplicates = [(i, "the same" + " " * (i % 5) + "text") for i in range(900)]
    documents = [
        *duplicates,
        *((2000 + i, generate_text(i % 150, 6)) for i in range(300)),
        *make_edge_case_documents(),
    ]
    groups_df = find_exact_duplicates(
        create_corpus_df(spark, documents), table_bytes=6000
    )
    assert collect_sorted_rows(groups_df.drop("identity")) == sort_rows(
        reference_exact_dedup(documents)
    )
    assert not list(Path(get_shared_folder(spark)).glob("tillroll/spill-*"))


def test_hash_collisions_do_not_merge_distinct_values():
    assert list(
        find_first_occurrences(
            [b"a", b"b", b"a", b"", b"b", b""], hash_of=lambda content: 11
        )
    ) == [0, 1, 0, 3, 1, 3]


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (3, "ab  "),
            (4, "c"),
            (4, "c"),
            (4, "d"),
            (None, "e"),
            (5, None),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "e"),
        (2, "a  b"),
        (4, "c"),
        (4, "d"),
        (5, None),
    ]
    assert drop_exact_duplicates(docs, ignored=None).count() == 7
