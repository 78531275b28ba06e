"""Compute a corpus-wide aggregate for each word window over all equal windows.

With one row per window, this would be an aggregation and a join back, each shuffling many times the corpus size.
Instead, texts are grouped into chunks of bounded size. Each chunk pre-aggregates its windows and emits each distinct
key once, in one packed row per key bucket. Each bucket returns only the totals, in request order, so no positions are
shuffled, and even a hot key shared by a third of all documents costs only one entry per chunk.

Both passes over the chunks are part of the same query, so Spark shuffles the texts only once.

Most totals are small, so they are serialized in the narrowest type that fits. Spark reuses Python workers across jobs,
so each step first releases memory left over from earlier work, such as tokenization.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tillroll.functions.columns import or_zero
from tillroll.llm.arrays import (
    EncodedWords,
    mark_run_starts,
    from_binary,
    from_narrow_binary,
    release_free_memory,
    to_binary,
    to_narrow_binary,
)
from tillroll.session import get_shuffle_partitions

CHUNK_BYTES = 4 << 20
ROW_BYTES = 64
CHUNKS_PER_BUCKET = 2

# Spark DDL and Arrow type for the ``frames.identity`` column.
IDENTITY_COLUMN = "identity struct<doc_id: long, digest: long>"
IDENTITY_TYPE = pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})


@dataclass(frozen=True)
class WindowEntries:
    """The windows of a chunk. Two are treated as equal if their ``routes`` map to the same bucket and keys match."""

    hashes: np.ndarray
    routes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class CorpusAggregator(ABC):
    """Base class defining which values to aggregate over a corpus and how to build output rows from the totals.

    Keys are hashes truncated to ``key_type``. With 32 bits, about one window in a few thousand collides with an
    unrelated window, so counts are upper bounds, which is acceptable for filtering.
    """

    schema: str
    key_type: type = np.uint32
    combine: np.ufunc = np.add

    def words(self, chunk: pa.Table) -> EncodedWords:
        return EncodedWords(chunk["text"])

    @abstractmethod
    def entries(self, chunk: pa.Table, words: EncodedWords) -> WindowEntries:
        """Return the window entries for the chunk's rows. The entries must not depend on row order."""

    @abstractmethod
    def conclude(
        self,
        chunk: pa.Table,
        words: EncodedWords,
        entries: WindowEntries,
        totals: np.ndarray,
    ) -> pa.Table:
        """Build output rows matching ``schema`` from the corpus-wide total for each entry."""

    def ask(self, chunk: pa.Table, buckets: int) -> pa.Table:
        """Pre-aggregate a chunk into one request row per bucket, holding its distinct keys and partial totals."""
        release_free_memory()
        entries = self.entries(chunk, self.words(chunk))
        order, group_starts = self._arrange(entries, buckets)
        distinct_indices = order[group_starts]
        bucket_ids = (entries.routes[distinct_indices] % np.uint64(buckets)).astype(
            np.int64
        )
        bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids))
        bounds = np.append(bucket_starts, len(distinct_indices))
        totals, widths = to_narrow_binary(
            self.combine.reduceat(entries.values[order], group_starts), bounds
        )
        return pa.table(
            {
                "bucket": bucket_ids[bucket_starts],
                "asker": np.full(len(bucket_starts), chunk["chunk"][0].as_py()),
                "keys": to_binary(
                    entries.hashes[distinct_indices].astype(self.key_type), bounds
                ),
                "totals": totals,
                "width": widths,
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Merge a bucket's partial totals by key and return one row of corpus-wide totals per request."""
        release_free_memory()
        keys, bounds = from_binary(requests["keys"], self.key_type)
        partial_totals = from_narrow_binary(requests["totals"], requests["width"])
        order = np.argsort(keys)
        group_starts = np.flatnonzero(mark_run_starts(keys[order]))
        group_totals = self.combine.reduceat(partial_totals[order], group_starts)
        totals, widths = to_narrow_binary(
            _scatter_group_totals(group_totals, order, group_starts), bounds
        )
        return pa.table(
            {
                "bucket": requests["bucket"],
                "asker": requests["asker"],
                "totals": totals,
                "width": widths,
            }
        )

    def revisit(self, chunk: pa.Table, responses: pa.Table, buckets: int) -> pa.Table:
        """Recompute the chunk's entries, match them to the totals in ``responses`` and build the output rows."""
        release_free_memory()
        words = self.words(chunk)
        entries = self.entries(chunk, words)
        responses = responses.sort_by("bucket")
        totals = from_narrow_binary(responses["totals"], responses["width"])
        return self.conclude(
            chunk,
            words,
            entries,
            _scatter_group_totals(totals, *self._arrange(entries, buckets)),
        )

    def _arrange(
        self, entries: WindowEntries, buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort entries by bucket and key, and each group's start offset in that order."""
        keys = entries.hashes.astype(self.key_type)
        bucket_ids = (entries.routes % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        key_order = np.argsort(keys)
        order = key_order[np.argsort(bucket_ids[key_order], kind="stable")]
        return order, np.flatnonzero(
            mark_run_starts(keys[order]) | mark_run_starts(bucket_ids[order])
        )


def aggregate_corpus(
    aggregator: CorpusAggregator, df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Run ``aggregator`` over ``df``, which must have a ``text`` column.

    Each task holds about ``chunk_bytes`` of data, or a single text if that is larger. Each row in a chunk represents
    ``repeats`` identical input rows. Duplicates hash to the same chunk, so they are collapsed if they would fill one.
    Prefer materializing the result with ``frames.checkpoint_in_small_batches``.
    """
    row_hash = xxhash64(*df.columns)
    row_bytes = or_zero(octet_length("text")) + ROW_BYTES
    sizes_df = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_dup_bytes = sizes_df.agg(
        or_zero(F.sum("all")), or_zero(F.max(col("all") - col("one")))
    ).first()
    if max_dup_bytes > chunk_bytes:
        df = df.groupBy(*df.columns).agg(count("*").alias("repeats"))
    else:
        df = df.withColumn("repeats", lit(1).cast("bigint"))
    num_chunks = max(
        total_bytes // chunk_bytes + 1, get_shuffle_partitions(df.sparkSession)
    )
    buckets = num_chunks // CHUNKS_PER_BUCKET + 1
    chunked_df = df.withColumn("chunk", pmod(row_hash, lit(num_chunks))).repartition(
        "chunk"
    )
    requests_df = chunked_df.groupBy("chunk").applyInArrow(
        lambda chunk: aggregator.ask(chunk, buckets),
        "bucket long, asker long, keys binary, totals binary, width byte",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        lambda requests: aggregator.answer(requests),
        "bucket long, asker long, totals binary, width byte",
    )
    grouped = (
        chunked_df.toDF(*chunked_df.columns)
        .groupBy("chunk")
        .cogroup(responses_df.groupBy("asker"))
    )
    return grouped.applyInArrow(
        lambda chunk, responses: aggregator.revisit(chunk, responses, buckets),
        aggregator.schema,
    )


def make_count_entries(hashes: np.ndarray, bounds: np.ndarray) -> WindowEntries:
    """Build entries with a count of 1, bucketed by the upper 32 hash bits, which a 32-bit key does not use."""
    return WindowEntries(
        hashes, hashes >> np.uint64(32), np.ones(len(hashes), np.int64), bounds
    )


def _scatter_group_totals(
    totals: np.ndarray, order: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return the group total for each entry, in the original entry order."""
    entry_totals = np.empty(len(order), np.int64)
    entry_totals[order] = np.repeat(totals, np.diff(group_starts, append=len(order)))
    return entry_totals
