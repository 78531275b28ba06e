"""Tokenize documents and split the token IDs into segments that fit the context window."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    EncodedWords,
    sizes_to_offsets,
    mark_run_starts,
    from_binary,
    ranges,
    to_binary,
)
from tillroll.llm.expressions import null_to_empty

TOKEN_ID_DTYPE = "<u4"
SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 4096
WORD_CACHE_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file, needed only on the driver, and the end-of-document token ID.

    Set ``word_by_word`` if the tokenizer discards whitespace and encodes each word independently. Workers then cache
    token IDs per word, which is several times faster and produces the same output.
    """

    file: str
    end_id: int
    word_by_word: bool = False


def tokenize_into_segments(
    docs: DataFrame, config: TokenizerConfig, window: int
) -> DataFrame:
    """Tokenize each row and split it into segments of ``window`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). Null or blank text
    yields one segment containing only the end-of-document token.
    """
    # Workers reuse broadcast values across tasks, which preserves the loaded tokenizer and the word cache.
    tokenizer_json = Path(config.file).read_text(encoding="utf-8")
    empty_array = pa.array([], pa.binary())
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(
            definition=tokenizer_json,
            tokenizer=None,
            words=empty_array,
            ids=empty_array,
        )
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = broadcast_state.value
        if cache.tokenizer is None:
            cache.tokenizer = Tokenizer.from_str(cache.definition)
            cache.tokenizer.no_truncation()
            cache.tokenizer.no_padding()
        encode = (
            partial(_encode_words, memory=cache)
            if config.word_by_word
            else _encode_texts
        )
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(slice_ids)), len(batch)]
            ):
                ids, offsets = encode(batch["text"][start:end], cache.tokenizer)
                ids_with_eos = np.insert(ids, offsets[1:], config.end_id)
                yield _build_segment_batch(
                    batch["doc_id"][start:end],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    window,
                )

    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts`` as a ragged array of flat token IDs and per-text offsets."""
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in _decode_utf8(texts)
    ]
    return np.concatenate(ids), sizes_to_offsets([len(token_ids) for token_ids in ids])


def _encode_words(
    texts: pa.Array, tokenizer: Tokenizer, memory: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_texts`` using the word cache in ``memory``. Misses are encoded and added to the cache."""
    words = EncodedWords(texts)
    cached_codes = pc.index_in(memory.words, words.vocabulary)
    hits = cached_codes.drop_null().to_numpy()
    cached_ids = memory.ids.filter(cached_codes.is_valid())
    misses = np.delete(np.arange(len(words.vocabulary)), hits)
    new_words = words.vocabulary.take(misses)
    batch_starts = range(0, len(misses), WORDS_PER_CALL)
    new_ids = [
        _encode_word_batch(new_words[start : start + WORDS_PER_CALL], tokenizer)
        for start in batch_starts
    ]
    # Frequent words tend to appear early, so a full cache stops growing instead of evicting entries.
    if memory.words.nbytes + memory.ids.nbytes < WORD_CACHE_BYTES:
        memory.words, memory.ids = pa.concat_arrays(
            [memory.words, new_words]
        ), pa.concat_arrays([memory.ids, *new_ids])
    positions = np.argsort(np.concatenate([hits, misses]))
    ids, word_offsets = from_binary(
        pa.concat_arrays([cached_ids, *new_ids]).take(positions[words.codes]),
        TOKEN_ID_DTYPE,
    )
    return ids, word_offsets[words.bounds]


def _encode_word_batch(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    encoding = tokenizer.encode(
        _decode_utf8(words), is_pretokenized=True, add_special_tokens=False
    )
    return to_binary(
        np.array(encoding.ids, TOKEN_ID_DTYPE),
        np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    """Decode as UTF-8. Spark strings can contain invalid bytes, which become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def _build_segment_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    segment_counts = -(-doc_tokens // window)
    rows = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = ranges(np.zeros_like(segment_counts), segment_counts) * window
    lengths = np.minimum(doc_tokens[rows] - starts, window)
    columns = {
        "doc_id": doc_ids.take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
    }
    return pa.record_batch(
        {**columns, "ids": to_binary(ids, sizes_to_offsets(lengths))}
    )
