"""Build each document's word shingle set, sorted by ascending corpus frequency as prefix filtering requires."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import EncodedWords, sizes_to_offsets, mark_run_starts
from tillroll.llm.tally import (
    IDENTITY_COLUMN,
    IDENTITY_TYPE,
    WindowEntries,
    CorpusAggregator,
    make_count_entries,
)

# Prefixes are sized so that those of two similar sets share at least this many shingles.
PREFIX_OVERLAP = 2


@dataclass(frozen=True)
class ShingleSets(CorpusAggregator):
    """Compute each row's set of distinct ``shingle_words``-word shingles after ASCII lowercasing.

    A shorter text yields one shingle, and a text with no words yields an empty set and a null ``fingerprint``. Shingles
    are 64-bit hashes. Those unique to one document cannot match, so they only count toward ``size``. ``shingles``
    lists the rest, rarest first, and is null if there are too few to reach ``min_percent`` similarity with another set.
    ``prefix`` holds the leading entries of ``shingles``, and ``postings`` is the sum of their frequencies.
    """

    shingle_words: int
    min_percent: int
    schema = (
        f"{IDENTITY_COLUMN}, repeats long, size long, fingerprint binary, "
        "shingles binary, prefix array<long>, postings long"
    )

    def words(self, chunk: pa.Table) -> EncodedWords:
        return EncodedWords(pc.ascii_lower(chunk["text"]))

    def entries(self, chunk: pa.Table, words: EncodedWords) -> WindowEntries:
        counts = np.maximum(words.window_counts(self.shingle_words), words.counts > 0)
        hashes = words.window_hashes(self.shingle_words, counts)
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = mark_run_starts(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return make_count_entries(hashes[is_first], sizes_to_offsets(is_first)[offsets])

    def conclude(
        self,
        chunk: pa.Table,
        words: EncodedWords,
        entries: WindowEntries,
        totals: np.ndarray,
    ) -> pa.Table:
        hashes = entries.hashes.view(np.int64)
        offsets = entries.bounds
        sizes = np.diff(offsets)
        shared_counts = np.diff(sizes_to_offsets(totals > 1)[offsets])
        min_overlap = np.maximum((sizes * self.min_percent + 99) // 100, PREFIX_OVERLAP)
        shingles, prefixes, postings = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(shared_counts >= min_overlap):
            row_slice = slice(offsets[row], offsets[row + 1])
            rarest_first = (
                offsets[row]
                + np.lexsort((hashes[row_slice], totals[row_slice]))[
                    -shared_counts[row] :
                ]
            )
            prefix = rarest_first[
                : shared_counts[row] - min_overlap[row] + PREFIX_OVERLAP
            ]
            shingles[row], prefixes[row] = (
                hashes[rarest_first].tobytes(),
                hashes[prefix],
            )
            postings[row] = totals[prefix].sum()
        shingle_sets = (hashes[start:end] for start, end in pairwise(offsets))
        fingerprints = [
            xxhash.xxh3_128_digest(members) if len(members) else None
            for members in shingle_sets
        ]
        return pa.table(
            {
                "identity": chunk["identity"].cast(IDENTITY_TYPE),
                "repeats": chunk["repeats"],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": pa.array(shingles, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "postings": pa.array(postings, pa.int64()),
            }
        )
