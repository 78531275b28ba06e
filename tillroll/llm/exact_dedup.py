"""Exact deduplication using Grace hash partitioning.

Records are hashed into buckets and spilled to shared storage. A bucket that fits in memory is deduplicated with an
open-addressing hash table that compares full contents, so hash collisions cannot merge different texts. An oversized
bucket is salted into sub-buckets that fit (the ``lane`` column). Each sub-bucket is deduplicated locally, and the
remaining records are repartitioned with a new hash seed until every bucket fits. Repartitioning separates distinct
texts, while salting reduces the skew from a heavily duplicated text, which no content hash could split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    xxhash64,
)

from tillroll.functions.columns import or_zero
from tillroll.llm.expressions import WHITESPACE, null_to_empty
from tillroll.llm.frames import (
    identity,
    skew_safe_lookup_join,
    row_number,
    id_rank_nulls_last,
    checkpoint_to_parquet,
    stored_for_now,
    replicate_rows_by_identity,
)
from tillroll.session import get_shuffle_partitions

HASH_TABLE_BYTES = 16 << 20
MIN_HASH_TABLE_BYTES = 256 << 10
BUCKETS_PER_TABLE = 4
RECORD_BYTES = 256

# Among duplicates, the first record in this sort order is kept as the canonical record.
DEDUP_SORT_KEYS = [
    ("length", "descending"),
    ("rank", "ascending"),
    ("digest", "ascending"),
    ("row", "ascending"),
]
RECORD_COLUMNS = ("row", "doc_id", "rank", "digest", "length", "bytes")
DEDUP_RESULT_COLUMNS = ("keep_row", "keep_id", "group_size", "text_sha256")
PASS_OUTPUT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in (*RECORD_COLUMNS, *DEDUP_RESULT_COLUMNS[:3])),
        "text_sha256 string",
        "content binary",
    ]
)


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    ignored: str | None = WHITESPACE,
    table_bytes: int = HASH_TABLE_BYTES,
) -> DataFrame:
    """Group rows whose texts are identical after removing characters in the regex class ``ignored``.

    Every row gets its group's ``group_size``, the ``text_sha256`` of the normalised text and ``keep_id``, the ID of
    the row marked ``kept``: the longest original text, with ties broken by smallest ID. Null and blank texts form one
    group. At most one occurrence of a repeated row is kept. Each hash table holds up to about ``table_bytes``, or two
    texts if they exceed that. The limit is lowered to about twice the average bytes per task to avoid stragglers.
    """
    text = null_to_empty("text")
    records = docs_df.select(
        row_number(),
        col("doc_id").cast("bigint"),
        id_rank_nulls_last(col("doc_id")).alias("rank"),
        identity()["digest"].alias("digest"),
        length(text).cast("bigint").alias("length"),
        (octet_length(text).cast("bigint") + RECORD_BYTES).alias("bytes"),
        lit(1).cast("bigint").alias("group_size"),
        (regexp_replace(text, f"{ignored}+", "") if ignored else text)
        .cast("binary")
        .alias("content"),
    )
    total_bytes = _sum_record_bytes(records)
    table_bytes = min(
        table_bytes,
        max(
            2 * total_bytes // get_shuffle_partitions(docs_df.sparkSession),
            MIN_HASH_TABLE_BYTES,
        ),
    )
    return _deduplicate(records, total_bytes, table_bytes, depth=0).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("row") == col("keep_row")).alias("kept"),
        "text_sha256",
        struct("doc_id", "digest").alias("identity"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    ignored: str | None = WHITESPACE,
    table_bytes: int = HASH_TABLE_BYTES,
) -> DataFrame:
    """Return the input rows that ``find_exact_duplicates`` marks as kept, unchanged."""
    report_df = find_exact_duplicates(docs_df, ignored=ignored, table_bytes=table_bytes)
    return replicate_rows_by_identity(
        docs_df, report_df.select("identity", col("kept").cast("int").alias("copies"))
    )


def find_first_occurrences(
    contents: Sequence[bytes],
    hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    slots: list[int | None] = [None] * (2 * len(contents))
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_of(content) % len(slots)
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _sum_record_bytes(records: DataFrame) -> int:
    return records.agg(or_zero(F.sum("bytes"))).first()[0]


def _deduplicate(
    records: DataFrame, size: int, table_bytes: int, depth: int
) -> DataFrame:
    """Compute ``DEDUP_RESULT_COLUMNS`` for every record, recursing on the survivors of oversized buckets."""
    pass_df = _run_dedup_pass(records, size, table_bytes, depth)
    is_final = col("text_sha256").isNotNull()
    final_df = pass_df.filter(is_final).select(*RECORD_COLUMNS, *DEDUP_RESULT_COLUMNS)
    pending_df = pass_df.filter(~is_final)
    survivors_df = pending_df.filter(col("row") == col("keep_row")).select(
        *RECORD_COLUMNS, "group_size", "content"
    )
    if not (remaining_bytes := _sum_record_bytes(survivors_df)):
        return final_df
    survivor_results_df = _deduplicate(
        survivors_df, remaining_bytes, table_bytes, depth + 1
    )
    survivor_results_df = survivor_results_df.select(
        col("row").alias("survivor"), *DEDUP_RESULT_COLUMNS
    )
    # Each survivor represents at most one sub-bucket of records, so this join has no hot keys.
    resolved_df = pending_df.select(
        *RECORD_COLUMNS, col("keep_row").alias("survivor")
    ).join(survivor_results_df, "survivor")
    return final_df.unionByName(resolved_df.drop("survivor"))


def _run_dedup_pass(
    records: DataFrame, size: int, table_bytes: int, depth: int
) -> DataFrame:
    num_buckets = BUCKETS_PER_TABLE * size // table_bytes + 1
    bucketed_df = records.withColumn(
        "bucket", pmod(xxhash64(lit(depth), "content"), lit(num_buckets))
    )
    with stored_for_now(
        bucketed_df.sortWithinPartitions("bucket"), "spill"
    ) as spilled_df:
        num_salts = least(ceil(F.sum("bytes") / table_bytes), ceil(count("*") / 2))
        oversized_df = checkpoint_to_parquet(
            spilled_df.groupBy("bucket")
            .agg(num_salts.alias("lanes"))
            .filter("lanes > 1"),
            "oversized-buckets",
        )
        joined_df = skew_safe_lookup_join(
            spilled_df, oversized_df, ["bucket"], "left", spread_by="row"
        )
        salted_groups = joined_df.withColumn(
            "lane", pmod(xxhash64("row", lit(depth)), "lanes")
        ).groupBy("bucket", "lane")
        return checkpoint_to_parquet(
            salted_groups.applyInArrow(_through_table, PASS_OUTPUT_SCHEMA), "copies"
        )


def _through_table(records: pa.Table) -> pa.Table:
    """Map each record to the canonical record of its duplicate group.

    Results for an unsalted bucket are final. In a sub-bucket, canonical records keep their content for the next pass.
    """
    is_whole_bucket = not records["lane"][0].is_valid
    records = records.sort_by(DEDUP_SORT_KEYS)
    contents = records["content"].to_pylist()
    canonical_indices = find_first_occurrences(contents)
    group_sizes = np.zeros(len(canonical_indices), np.int64)
    np.add.at(group_sizes, canonical_indices, records["group_size"].to_numpy())
    digests = {
        i: hashlib.sha256(contents[i]).hexdigest()
        for i in np.flatnonzero(group_sizes)
        if is_whole_bucket
    }
    return pa.table(
        {
            **{name: records[name] for name in RECORD_COLUMNS},
            "keep_row": records["row"].take(canonical_indices),
            "keep_id": records["doc_id"].take(canonical_indices),
            "group_size": group_sizes[canonical_indices],
            "text_sha256": pa.array(map(digests.get, canonical_indices), pa.string()),
            "content": pc.if_else(
                (group_sizes > 0) & (not is_whole_bucket), records["content"], None
            ),
        }
    )
