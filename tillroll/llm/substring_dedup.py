"""Deduplicate passages that appear in an earlier document, doubling the window length at each level.

A word window can only repeat if all the shorter windows inside it do. Short windows are therefore counted first, using
compact keys, and the corpus is pruned to the passages in which every window repeats. Only those passages are rescanned
with windows twice as long, until no candidates remain or the target length is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillroll.functions.columns import record
from tillroll.llm.arrays import EncodedWords, sizes_to_offsets, mark_run_starts
from tillroll.llm.expressions import (
    NON_WHITESPACE,
    WHITESPACE,
    inline_struct,
    let,
    null_to_empty,
)
from tillroll.llm.frames import MAX_DOC_ID, identity, checkpoint_in_small_batches
from tillroll.llm.tally import (
    CHUNK_BYTES,
    IDENTITY_COLUMN,
    IDENTITY_TYPE,
    WindowEntries,
    CorpusAggregator,
    aggregate_corpus,
    make_count_entries,
)

PASSAGES_SCHEMA = f"{IDENTITY_COLUMN}, start long, end long, text string"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    first_length: int = 4,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ID.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``, in which words keep their leading
    whitespace. Text with nothing to remove, including null, is unchanged. Repeats within a document or between rows
    with the same ID are kept. Windows are matched against the original input, and are considered equal if their two
    64-bit hashes map to the same key and bucket.
    """
    levels = dict(
        find_repeated_passages(
            docs, first_length=first_length, below=window, chunk_bytes=chunk_bytes
        )
    )
    candidates = levels[max(levels)] if levels else _documents_to_passages(docs)
    duplicates = aggregate_corpus(
        _PreviouslySeenSpanAggregator(window), candidates, chunk_bytes
    )
    spans = checkpoint_in_small_batches(duplicates.drop("text"), "repeated-spans")
    doc_spans = spans.groupBy("identity").agg(
        sort_array(collect_set(struct("start", "end"))).alias("cuts")
    )
    with_spans = docs.select(identity(), "doc_id", "text").join(
        doc_spans, "identity", "left"
    )
    return with_spans.select(
        "doc_id", inline_struct(_remove_word_ranges(col("text"), col("cuts")))
    )


def find_repeated_passages(
    docs: DataFrame,
    *,
    first_length: int = 4,
    below: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and the passages of repeated windows that are long enough to extend.

    Each passage has its document's ``identity``, ``start`` and ``end`` word offsets, and ``text``. There are no false
    negatives, but in rare cases a passage includes an extra word. Iteration stops when no passages remain or, if
    ``below`` is set, before the window length reaches it.
    """
    if first_length < 1 or (below is not None and below < 1):
        raise ValueError("a window has at least one word")
    passages = _documents_to_passages(docs)
    length = first_length
    while (below is None or length < below) and not passages.isEmpty():
        repeated = aggregate_corpus(
            _RepeatedSpanAggregator(length, below or 2 * length), passages, chunk_bytes
        )
        passages = checkpoint_in_small_batches(repeated, "passages")
        yield length, passages
        length *= 2


@dataclass(frozen=True)
class _RepeatedSpanAggregator(CorpusAggregator):
    """Find spans of at least ``shortest`` words whose windows all occur at least twice."""

    length: int
    shortest: int
    schema = PASSAGES_SCHEMA

    def entries(self, chunk: pa.Table, words: EncodedWords) -> WindowEntries:
        counts = words.window_counts(self.length)
        return make_count_entries(
            words.window_hashes(self.length, counts), sizes_to_offsets(counts)
        )

    def conclude(
        self,
        chunk: pa.Table,
        words: EncodedWords,
        entries: WindowEntries,
        totals: np.ndarray,
    ) -> pa.Table:
        return _merge_windows_into_passages(
            chunk, words, entries.bounds, totals > 1, self.length, self.shortest
        )


@dataclass(frozen=True)
class _PreviouslySeenSpanAggregator(CorpusAggregator):
    """Find spans whose windows all occur in a document with a smaller ID."""

    length: int
    schema = PASSAGES_SCHEMA
    key_type = np.uint64
    combine = np.minimum

    def entries(self, chunk: pa.Table, words: EncodedWords) -> WindowEntries:
        counts = words.window_counts(self.length)
        doc_ids = (
            pc.struct_field(chunk["identity"], "doc_id")
            .fill_null(MAX_DOC_ID)
            .to_numpy()
        )
        hashes, bucket_hashes = (
            words.window_hashes(self.length, counts, hash_index)
            for hash_index in range(2)
        )
        return WindowEntries(
            hashes, bucket_hashes, np.repeat(doc_ids, counts), sizes_to_offsets(counts)
        )

    def conclude(
        self,
        chunk: pa.Table,
        words: EncodedWords,
        entries: WindowEntries,
        totals: np.ndarray,
    ) -> pa.Table:
        return _merge_windows_into_passages(
            chunk,
            words,
            entries.bounds,
            totals < entries.values,
            self.length,
            self.length,
        )


def _documents_to_passages(docs: DataFrame) -> DataFrame:
    return docs.select(
        identity(),
        lit(0).cast("bigint").alias("start"),
        null_to_empty("text").alias("text"),
    )


def _merge_windows_into_passages(
    chunk: pa.Table,
    words: EncodedWords,
    row_offsets: np.ndarray,
    mask: np.ndarray,
    window_length: int,
    min_words: int,
) -> pa.Table:
    """Merge consecutive windows selected by ``mask`` into passages, dropping those shorter than ``min_words``."""
    windows = np.flatnonzero(mask)
    rows = np.searchsorted(row_offsets, windows, side="right") - 1
    run_starts = np.flatnonzero(
        mark_run_starts(windows - np.arange(len(windows))) | mark_run_starts(rows)
    )
    sizes = np.diff(run_starts, append=len(windows)) + window_length - 1
    run_starts = run_starts[sizes >= min_words]
    sizes = sizes[sizes >= min_words]
    rows = rows[run_starts]
    word_offsets = windows[run_starts] - row_offsets[rows]
    starts = chunk["start"].to_numpy()[rows] + word_offsets
    texts = words.joined(words.bounds[rows] + word_offsets, sizes)
    identities = chunk["identity"].take(rows).cast(IDENTITY_TYPE)
    return pa.table(
        {"identity": identities, "start": starts, "end": starts + sizes, "text": texts}
    )


def _remove_word_ranges(text: Column, spans: Column) -> Column:
    """Remove the sorted word ranges in ``spans`` from ``text``. Ranges may be adjacent or overlap."""

    def get_remaining(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = concat(spans["start"], array(size(words)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(words, start + 1, greatest(end - start, lit(0))),
        )
        return coalesce(flatten(gaps), words)

    def build_result(words: Column, remaining: Column) -> Column:
        return record(
            n_words=size(words).cast("bigint"),
            n_removed=(size(words) - size(remaining)).cast("bigint"),
            text=when(spans.isNull(), text).otherwise(array_join(remaining, "")),
        )

    spaced_words = regexp_extract_all(
        null_to_empty(text), lit(rf"\G{WHITESPACE}*+{NON_WHITESPACE}++"), 0
    )
    return let(
        spaced_words,
        lambda words: let(
            get_remaining(words), lambda remaining: build_result(words, remaining)
        ),
    )
