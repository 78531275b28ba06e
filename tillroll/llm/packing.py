"""Pack document segments into training sequences with little padding.

Spark aggregates the segments into a histogram of at most ``NUM_SIZE_BUCKETS`` sizes, from which ``packing_plan`` plans
the sequences. Each segment is then assigned to a sequence by its rank within its size bucket. Ranks are computed in
slices, so a skewed bucket is distributed across all tasks.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.columns import or_zero
from tillroll.llm.frames import create_literal_df, checkpoint_to_parquet
from tillroll.llm.packing_plan import PackingPlan, plan_packing
from tillroll.operators.ordered import KeyOrder

NUM_SIZE_BUCKETS = 256


def pack_segments(segments: DataFrame, seq_len: int) -> DataFrame:
    """Assign each segment a ``sequence_id``, consecutive from 0, and a contiguous ``offset`` within that sequence.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``seq_len``. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. For planning, lengths are rounded up to a multiple
    of ``seq_len / NUM_SIZE_BUCKETS``, which adds half a bucket of padding per segment on average. Duplicate rows are
    packed as separate segments. The result does not depend on input row order.
    """
    capacity = min(NUM_SIZE_BUCKETS, seq_len)
    length = col("length").cast("bigint")
    segment = struct("*")
    size = when(
        length.between(1, seq_len), ceil(length * capacity / seq_len)
    ).otherwise(0)
    bucketed = checkpoint_to_parquet(
        segments.select(segment.alias("piece"), size.alias("size")), "pieces"
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for bucket, count in bucketed.groupBy("size").count().collect():
        histogram[bucket] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {seq_len}")

    hashed = bucketed.withColumn("draw", xxhash64(col("piece").cast("string")))
    ranked = KeyOrder(["size"], ["draw"], sliced=True).before(
        hashed, rank=(F.sum, lit(1))
    )
    fields = "size: long, first_rank: long, pieces: long, first_sequence: long, sequences: long"
    # Safe to broadcast: the number of combinations per size is bounded regardless of the segment count.
    slots = broadcast(
        create_literal_df(
            segments.sparkSession, _assign_slots(plan_packing(histogram)), fields
        )
    )
    slot_index = or_zero("rank") - col("first_rank")
    assigned = ranked.join(slots, "size").filter(
        (slot_index >= 0) & (slot_index < col("pieces"))
    )
    assigned = assigned.withColumn(
        "sequence_id", col("first_sequence") + slot_index % col("sequences")
    )

    longest_first = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = or_zero(
        F.sum("piece.length").over(
            longest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    packed = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", offset)
    )
    return assigned.select(packed.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``seq_len``, and its segments' ``doc_ids`` and ``lengths``."""
    segments = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        segments["ids"], lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    return packed.groupBy("sequence_id").agg(
        rpad(ids, 4 * seq_len, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        segments["doc_id"].alias("doc_ids"),
        segments["length"].alias("lengths"),
    )


def _assign_slots(plan: PackingPlan) -> list[dict[str, int]]:
    """Map rank ranges within each size bucket to ranges of sequence IDs."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for sizes, num_sequences in sorted(plan.items()):
        for size, per_sequence in Counter(sizes).items():
            rank_range = {
                "first_rank": next_rank[size],
                "pieces": per_sequence * num_sequences,
            }
            slots.append(
                {
                    "size": size,
                    **rank_range,
                    "first_sequence": next_sequence,
                    "sequences": num_sequences,
                }
            )
            next_rank[size] += per_sequence * num_sequences
        next_sequence += num_sequences
    return slots
