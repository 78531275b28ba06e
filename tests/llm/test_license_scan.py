"""Check that the filtered join matches a brute-force comparison of every text block with every license template."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    read_documents,
)
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tillroll.llm.queries import document_licenses


def reference_split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_license_scan(documents, min_percent=80):
    templates = [
        (label, set(pairwise(reference_split_words(text))))
        for label, texts in LICENSE_TEMPLATES.items()
        for text in texts
    ]
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    for doc_id, text in documents:
        tokens = reference_split_words(text)
        phrase_matches = [
            (i, label)
            for phrase, label in phrases
            for i in range(len(tokens))
            if tokens[i : i + len(phrase)] == phrase
        ]
        blocks = [
            set(pairwise(reference_split_words(block)))
            for block in re.split(r"[.!?\n][ \t\r]*\n", text or "")
        ]
        template_matches = [
            (block_index, label, len(block & bigrams) / len(bigrams))
            for block_index, block in enumerate(blocks)
            for label, bigrams in templates
            if 100 * len(block & bigrams) >= min_percent * len(bigrams)
        ]
        starts = [start for start, _ in phrase_matches]
        phrase_labels = {label for _, label in phrase_matches}
        yield (
            *(
                doc_id,
                len(tokens),
                len(phrase_matches),
                min(starts, default=None),
                max(starts, default=None),
            ),
            ",".join(sorted(phrase_labels)),
            ",".join(
                sorted(phrase_labels | {label for _, label, _ in template_matches})
            ),
            max(
                [
                    float(bool(phrase_matches)),
                    *(containment for _, _, containment in template_matches),
                ]
            ),
            len({block_index for block_index, _, _ in template_matches}),
        )


def test_report_matches_reference_scan(spark, documents_dir):
    assert collect_sorted_rows(document_licenses(spark, documents_dir)) == sort_rows(
        reference_license_scan(read_documents(documents_dir))
    )


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_candidate_filters_do_not_miss_edited_notices(spark, percent):
    notices = [
        apply_random_edits(text, seed, seed % 5)
        for texts in LICENSE_TEMPLATES.values()
        for text in texts
        for seed in range(2, 17)
    ]
    texts = [
        f"{generate_text(i, 9)}\n{notice} {generate_text(i, i % 20)}\n\n{notices[-i]}"
        for i, notice in enumerate(notices)
    ]
    licenses_df = scan_licenses(
        create_corpus_df(spark, enumerate(texts)), min_percent=percent
    )
    assert collect_sorted_rows(licenses_df) == sort_rows(
        reference_license_scan(enumerate(texts), percent)
    )


def test_scan_matches_hand_computed_results(spark):
    texts = [
        "See the MIT-License,\nor CC BY-SA; cc by.",
        "# Redistribution and use in source and binary forms, with or\n# without changes, are permitted provided that\n"
        "# the following conditions are met:",
        "The mit licensed apache, \N{LATIN CAPITAL LETTER E WITH ACUTE}cc by them.",
    ]
    assert collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, enumerate(texts)))
    ) == [
        (0, 10, 3, 2, 8, "cc-by,mit", "cc-by,cc-by-sa,mit", 1.0, 1),
        (1, 21, 0, None, None, "", "bsd", 0.9, 1),
        (2, 7, 0, None, None, "", "", 0.0, 0),
    ]
