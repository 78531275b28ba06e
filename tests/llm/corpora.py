"""Synthetic test corpora. All junk text, names, addresses and numbers are fictitious."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "identity",
        "document",
        "row",
        "copies",
        "kept",
        "size",
        "chunk",
        "bucket",
        "content",
        "length",
        "place",
    ),
    *(
        "key",
        "digest",
        "record",
        "spans",
        "start",
        "quality",
        "cleaned_text",
        "_slice",
        "_lane",
        "_digest",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random nonsense words without digits."""
    rng = random.Random(seed)
    random_words = (
        "".join("aeiounrstl"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return " ".join(
        f"w{word}." if i % 9 == 8 or i == num_words - 1 else f"w{word}"
        for i, word in enumerate(random_words)
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(edits):
        position = rng.randrange(max(len(tokens), 1))
        tokens[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, very long texts, unusual characters, ties and duplicate rows and IDs."""
    duplicate_text = generate_text(901, 40)
    return [
        (-5, None),
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, "ONE"),
        (1006, generate_text(902, 60_000)),
        (1007, "x" * 200_000),
        (
            1008,
            "İstanbul ΟΔΟΣ straße \N{KELVIN SIGN} 😀 e\u0301 a\u00a0b c\u0085d \x00 \x1c \u2028 "
            + generate_text(903, 20),
        ),
        (1009, duplicate_text),
        (1009, duplicate_text),
        (1009, generate_text(904, 30)),
        (2**62, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(905, 25)),
        (None, None),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition corpus DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_documents(folder: Path, rows: Iterable[Document]) -> str:
    """Write a ``documents`` table and return its directory. The nullable ``source`` is derived from text length."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            [["a", "b", None][len(text or "") % 3] for _, text in rows], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
        **{
            name: pa.array(["clash"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    return str(folder)


def read_documents(folder: str | Path, *extra_columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(folder, "documents.parquet"), columns=["doc_id", "text", *extra_columns]
    )
    return list(zip(*table.to_pydict().values()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
