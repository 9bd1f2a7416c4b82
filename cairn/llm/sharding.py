"""Shards by jump consistent hashing: a key's shard follows from the key and the number of shards alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each shard's rows are numbered in this many independent parts.
PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. With one shard more, a key stays or moves to the new shard.

    Every key jumps ahead through the shard numbers at which it would move as
    shards are added; its shard is the last such number below the shard count.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := ahead < shards).any():
        shard[moving] = ahead[moving]
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = (shard + 1) * (2.0**31 / ((state >> np.uint64(33)).astype(np.float64) + 1))
        ahead = np.where(moving, np.minimum(jump, 2.0**62).astype(np.int64), ahead)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; null is a key of its own."""

    @F.arrow_udf("int")
    def jump(hashed: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashed.to_numpy(zero_copy_only=False), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Slots are numbered inside ``PARTS`` hashed parts of each shard, which start
    where the parts before them end, so no task sorts a whole shard. Columns
    named shard or slot are replaced. Rows with equal keys share a shard.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key), shards)).withColumn(
        "_part", F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n")).select(
        "shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    others = [c for c in rows.columns if c not in (key, "shard", "slot")]
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key, *(F.xxhash64(c) for c in others)))
    # The table of starts has at most shards * PARTS rows.
    return placed.join(F.broadcast(starts), ["shard", "_part"]).withColumn("slot", F.col("_start") + place - 1).drop("_part", "_start")
