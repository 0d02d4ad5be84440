"""Sharding by weighted rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one (Thaler and
Ravishankar, 1998; weighting from Schindelhauer and Schomaker, 2005). A score depends only on the
key and that shard, so adding or removing a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from carbonloom.llm.expressions import double_array_literal, let
from carbonloom.llm.rows import unwrap, wrap

# Approximate number of blocks across all shards. Bounds the size of the broadcast offsets table.
_NUM_BLOCKS = 2**15


def shard_expr(key: str, weights: Sequence[float]) -> str:
    """Build a SQL expression that maps ``key`` to a shard, in proportion to the shard weights.

    A weight of 0 disables a shard without renumbering the others.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    uniform = f"(shiftrightunsigned(xxhash64(key_hash, bidder), 12) + 0.5D) / {2**52}D"
    score_fn = (
        f"(weight, bidder) -> struct(weight / -ln({uniform}) AS lot, bidder AS winner)"
    )
    best_shard = (
        f"array_max(transform({double_array_literal(weights)}, {score_fn})).winner"
    )
    return let("key_hash", f"xxhash64({key})", best_shard)


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    record_id: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless, pseudorandom position within its shard.

    Records with the same ``key``, including null, share a shard. Slots are ordered by the hash of
    ``record_id`` and numbered per block, so no single task processes a whole shard or hot key.
    Rows with duplicate ids get adjacent slots. Text content does not affect the result, and empty
    input yields empty output. Other columns pass through unless an output column has the same name.
    """
    num_blocks = math.ceil(_NUM_BLOCKS / max(len(weights), 1))
    sharded = wrap(
        records, shard=shard_expr(key, weights), turn=f"xxhash64('slot', {record_id})"
    )
    sharded = sharded.selectExpr("*", f"pmod(turn, {num_blocks}) AS block")
    offsets = (
        sharded.groupBy("shard", "block")
        .count()
        .selectExpr(
            "shard",
            "block",
            "sum(count) OVER (PARTITION BY shard ORDER BY block) - count AS slots_before",
        )
    )
    numbered = sharded.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, block ORDER BY turn) - 1 AS place"
    ).join(broadcast(offsets), ["shard", "block"])
    return unwrap(numbered, shard="shard", slot="slots_before + place")


def find_reassigned_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that a weight change moves, with ``old_shard`` and ``new_shard``."""
    sharded = wrap(
        records, old=shard_expr(key, old_weights), new=shard_expr(key, new_weights)
    )
    return unwrap(sharded.filter("old <> new"), old_shard="old", new_shard="new")


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard.

    A large shard is split across several tasks and files, and each file is sorted by slot.
    """
    by_shard = df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")
    by_shard.write.partitionBy("shard").parquet(path)
