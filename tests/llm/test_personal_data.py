"""Check PII seed spans against reference regexes, and test bootstrapping new identifiers from their contexts.

All addresses, numbers and codes in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, read_documents
from tillroll.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tillroll.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_DETECTORS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(docs, *settings):
    rows = find_personal_data(docs, *settings).collect()
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in rows
    }


def test_report_seed_spans_match_reference_regexes(spark, documents_dir):
    expected = []
    for doc_id, text in read_documents(documents_dir):
        seed_spans = reference_seed_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in seed_spans)
        counts = [
            sum(span[0] == kind for span in seed_spans)
            for kind in REFERENCE_PII_DETECTORS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = [
        (
            *row,
            ",".join(
                span for span in spans.split(",") if not span.startswith("identifier")
            ),
        )
        for *row, spans, _ in personal_data_spans(spark, documents_dir).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_seed_spans_in_concatenated_fragments(spark):
    fragments = [*"..@@-+ _(😀é\n", "a", "b.c", "1", "07", "256"]
    fragments += ["1.2.3.4", "4111111111111111", "+1 555 010 0199", "x@y.z"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    spans_by_id = collect_spans_by_id(
        create_corpus_df(spark, enumerate(texts)), BootstrapConfig(min_confidence=0.01)
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span[0] != "identifier"
        ] == reference_seed_spans(text)
        for _, start, end in (
            span for span in spans_by_id[doc_id] if span[0] == "identifier"
        ):
            assert (
                sum(
                    other[1] < end and start < other[2] for other in spans_by_id[doc_id]
                )
                == 1
            )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " 1",
        "a@b" + ".c" * 100_000,
        "1.2.3.4, " * 20_000,
    ]
    spans_by_id = collect_spans_by_id(create_corpus_df(spark, enumerate(texts)))
    assert [len(spans_by_id[doc_id]) for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


@pytest.mark.parametrize("iterations", [0, 1, 2])
@pytest.mark.usefixtures("as_if_huge")
def test_confidence_propagates_one_hop_per_iteration(spark, iterations):
    seed_texts = [f"please contact user{i}@example.org today" for i in range(60)]
    one_hop_texts = [f"please contact AB-{1000 + i} today" for i in range(16)]
    linking_texts = [f"member code AB-{1000 + i} expired" for i in range(16)]
    two_hop_texts = ["member code 9X9X9X9X expired"]
    product_texts = [f"order the model QT-{5000 + i} now" for i in range(30)] + [
        "order the model 10.0.0.1 now"
    ]
    texts = [
        *seed_texts,
        *one_hop_texts,
        *linking_texts,
        *two_hop_texts,
        *product_texts,
    ]
    spans_by_id = collect_spans_by_id(
        create_corpus_df(spark, enumerate(texts)),
        BootstrapConfig(min_confidence=0.55, iterations=iterations),
    )
    flagged_texts = [
        text
        for doc_id, text in enumerate(texts)
        if any(span[0] == "identifier" for span in spans_by_id[doc_id])
    ]
    assert (
        flagged_texts
        == [
            [],
            one_hop_texts + linking_texts,
            one_hop_texts + linking_texts + two_hop_texts,
        ][iterations]
    )


def test_ignores_invalid_cards_and_ips_regardless_of_context(spark):
    values = [
        "4111111111111112",
        "1.2.3.999",
        "AB-1234",
        *(f"user{i}@example.org" for i in range(20)),
    ]
    spans_by_id = collect_spans_by_id(
        create_corpus_df(spark, enumerate(f"contact {value}" for value in values))
    )
    assert [spans_by_id[doc_id] for doc_id in range(3)] == [
        [],
        [],
        [("identifier", 8, 15)],
    ]


def test_redaction_replaces_only_pii_spans(spark):
    documents = [
        (1, "😀 a@b.org, then 10.0.0.1."),
        (1, "+4111 1111 1117 rings"),
        (2, "nothing"),
        (None, None),
    ]
    docs = create_corpus_df(spark, documents + documents[:1])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(1, "😀 <email>, then <ip>.")] * 2 + [
        (1, "<phone><card> rings"),
        *documents[2:],
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)
