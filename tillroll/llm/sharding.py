"""Shard a corpus by weighted rendezvous hashing.

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the highest-scoring
shard. Scores are independent across shards, so adding or removing a shard only moves records into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, struct, xxhash64, zip_with

from tillroll.functions.columns import or_zero, record
from tillroll.llm.expressions import deterministic_exponential
from tillroll.operators.ordered import KeyOrder

# Maps shard ID to weight.
ShardWeights = Mapping[int, float]


def make_equal_weight_shards(num_shards: int) -> ShardWeights:
    return dict.fromkeys(range(num_shards), 1.0)


def get_shard_for_key(key: Column, shards: ShardWeights) -> Column:
    """Return the highest-scoring shard. The key is hashed as a string, so widening its type keeps the same shard."""
    if not shards or min(shards.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    shard_ids = lit(list(shards))
    weights = lit([float(weight) for weight in shards.values()])

    def score_shard(shard: Column, weight: Column) -> Column:
        return record(
            bid=weight / deterministic_exponential(key.cast("string"), shard),
            shard=shard,
        )

    return array_max(zip_with(shard_ids, weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based row number within the shard in key order.

    Existing columns with those names are replaced. Rows with the same key, including null, share a shard and are
    ordered by a hash of all columns. Null keys sort first. Slots are computed in slices so no task holds a whole shard.
    """
    row_struct = struct("*")
    assigned = df.select(
        row_struct.alias("record"),
        get_shard_for_key(col(key), shards).alias("shard"),
        col(key).alias("key"),
        xxhash64(row_struct.cast("string")).alias("digest"),
    )
    numbered = KeyOrder(["shard"], ["key", "digest"], sliced=True).before(
        assigned, slot=(F.sum, lit(1))
    )
    output_record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", or_zero("slot"))
    )
    return numbered.select(output_record.alias("record")).select("record.*")


def write_shards(
    df: DataFrame, shards: ShardWeights, path: str, key: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet to a new ``path``, partitioned by shard. Large shards are split across tasks."""
    assigned = df.withColumn("shard", get_shard_for_key(col(key), shards))
    assigned.hint("rebalance", "shard").sortWithinPartitions(
        "shard", key
    ).write.partitionBy("shard").parquet(path)
