"""Check that the heavy-light Jaccard join matches an all-pairs comparison, regardless of the heavy threshold."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    rank,
    read_documents,
    words,
)
from tillroll.llm.jaccard_join import JaccardJoin, choose_heavy_threshold
from tillroll.llm.queries import near_copy_groups

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_jaccard_join(documents, shingle_words, min_percent):
    def get_shingles(text):
        tokens = words(ascii_lower(text))
        return {
            tuple(tokens[start : start + shingle_words])
            for start in range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in documents]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = [
        {
            j
            for j, overlap in Counter(
                j for shingle in shingles for j in inverted_index[shingle]
            ).items()
            if j != i
            and 100 * overlap
            >= min_percent * (len(shingles) + len(shingle_sets[j]) - overlap)
        }
        for i, shingles in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(documents):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        yield doc_id, len(shingle_sets[i]), min(
            (documents[node][0] for node in visited), key=rank
        ), len(neighbors[i])


def make_near_duplicate_documents():
    """Generate near-duplicates of varied lengths, above and below each threshold, plus a chain of small edits."""
    texts = [
        apply_random_edits(generate_text(size, size, vocabulary=30), seed, seed % 4)
        for size in (4, 5, 7, 10, 14, 19, 20, 22, 30, 45, 90)
        for seed in range(24)
    ]
    texts.append(generate_text(0, 60))
    for seed in range(40):
        texts.append(apply_random_edits(texts[-1], seed, 1))
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


def test_report_matches_reference_join(spark, documents_dir):
    expected = sort_rows(reference_jaccard_join(read_documents(documents_dir), 4, 85))
    assert (
        collect_sorted_rows(near_copy_groups(spark, documents_dir), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(2, 80, heavy_from=0),
        JaccardJoin(2, 80, heavy_from=1000),
        JaccardJoin(2, 70, heavy_from=19, block_shingles=6000, chunk_bytes=2000),
        JaccardJoin(1, 51),
        JaccardJoin(3, 100),
    ],
    ids=[
        "all heavy",
        "all light",
        "both in small tiles",
        "lowest threshold",
        "equal sets only",
    ],
)
def test_counts_each_similar_pair_exactly_once(spark, join):
    expected = sort_rows(
        reference_jaccard_join(
            make_near_duplicate_documents(), join.shingle_words, join.min_percent
        )
    )
    assert (
        collect_sorted_rows(
            join.groups(create_corpus_df(spark, make_near_duplicate_documents())),
            *COLUMNS,
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_handles_skew_from_duplicates_and_shared_passage(spark):
    shared_passage = generate_text(1, 25)
    text = generate_text(2, 80)
    texts = (
        [text] * 100
        + [apply_random_edits(text, seed, 1) for seed in range(100)]
        + [generate_text(seed, 9) for seed in range(100)]
    )
    documents = [
        (doc_id, f"{shared_passage} {body}") for doc_id, body in enumerate(texts)
    ]
    documents += [documents[150]] * 100
    groups_df = JaccardJoin(block_shingles=20_000, chunk_bytes=20_000).groups(
        create_corpus_df(spark, documents)
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == sort_rows(
        reference_jaccard_join(documents, 5, 80)
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(2, 80),
        JaccardJoin(2, 80, heavy_from=19, block_shingles=1500),
        JaccardJoin(1, 90, 0, 2500),
    ],
    ids=["one pass", "a set a block", "few links"],
)
def test_groups_are_the_same_without_counting_links(spark, join):
    expected = sort_rows(
        row[:3]
        for row in reference_jaccard_join(
            make_near_duplicate_documents(), join.shingle_words, join.min_percent
        )
    )
    groups_df = join.groups(
        create_corpus_df(spark, make_near_duplicate_documents()), count_links=False
    )
    assert "n_links" not in groups_df.columns
    assert collect_sorted_rows(groups_df, *COLUMNS[:3]) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_drops_documents_with_single_link_to_large_cluster(spark):
    cluster_texts = [
        apply_random_edits(generate_text(2, 100), seed, 1) for seed in range(120)
    ]
    borderline_texts = [
        f"{text} {generate_text(1000 + seed, 22 + seed % 6)}"
        for seed, text in enumerate(cluster_texts[:30])
    ]
    documents = list(enumerate(cluster_texts + borderline_texts))
    component_ids = sorted(
        {
            (component_id,)
            for _, _, component_id, _ in reference_jaccard_join(documents, 5, 80)
        }
    )
    assert 1 < len(component_ids) < len(borderline_texts)
    assert (
        collect_sorted_rows(
            JaccardJoin(block_shingles=5000).drop_near_copies(
                create_corpus_df(spark, documents)
            ),
            "doc_id",
        )
        == component_ids
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    text = generate_text(3, 100)
    near_duplicates = [(7, text), (3, text + " end"), (3, text + " end"), (None, text)]
    docs = create_corpus_df(spark, [*near_duplicates, (8, ""), (9, None), (4, "other")])
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, text + " end"),
        (4, "other"),
        (8, ""),
        (9, None),
    ]


def test_long_posting_lists_increase_heavy_threshold(spark):
    def get_threshold(posting_list_length):
        rows = [
            (size, [0] * (size // 5 + 2), (size // 5 + 2) * posting_list_length)
            for size in (4, 40, 4000)
        ]
        return choose_heavy_threshold(
            spark.createDataFrame(rows, "size long, prefix array<long>, postings long"),
            10**9,
        )

    assert (get_threshold(2), get_threshold(10_000)) == (5, 41)


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError, match="over 50"):
        JaccardJoin(min_percent=50)
