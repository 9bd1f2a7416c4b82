"""Packing documents into training sequences of several permitted lengths.

Pieces go, longest first, into the open sequence that they fill best. If none
has room, the length that costs least for each token it can still receive is
opened; at the end every sequence shrinks to the shortest length that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
# Pieces packed together; a group's pieces never meet those of another.
GROUP_ROWS = 50_000


def sequence_cost(length: int, overhead: float = 64, attention: float = 32768) -> float:
    """Cost of one training sequence in tokens: a fixed part, its length, and attention's square."""
    return overhead + length + length * length / attention


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bin, offset, length of the bin)`` for every piece; no piece may exceed the longest length."""
    lengths = sorted(lengths)
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    waiting, used = 0, []  # bit r of waiting is set if a bin has exactly r tokens of room
    place, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    rest = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = waiting >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                waiting ^= 1 << left
        else:
            left = min((x for x in lengths if x >= size), key=lambda x: (sequence_cost(x) / max(min(x, rest), 1), x))
            chosen = len(used)
            used.append(0)
        place[i], offset[i] = chosen, used[chosen]
        used[chosen] += size
        rest -= size
        room[left - size].append(chosen)
        waiting |= 1 << (left - size)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return place, offset, final[place] if used else final


def pack_documents(docs: DataFrame, key: str, tokens: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row for each piece: ``key, piece, start, length, bin_id, bin_offset, bin_length``.

    A document longer than the longest permitted length is cut into pieces of
    that length and a rest; nothing is dropped. A document without tokens, or
    with a null count, is one empty piece. Rows with equal keys are packed as
    separate documents. Other columns are ignored.
    """
    longest = max(lengths)
    count = F.coalesce(F.col(tokens).cast("long"), F.lit(0))
    lean = docs.select(F.col(key).alias("key"), count.alias("n"))
    pieces = lean.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n") / longest) - 1, F.lit(0)).cast("int"))))
    cut = pieces.select("key", "piece", (F.col("piece").cast("long") * longest).alias("start"), "n").withColumn(
        "length", F.least(F.col("n") - F.col("start"), F.lit(longest)))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    dealt = cut.drop("n").withColumn("group", F.pmod(F.xxhash64("key", "piece", "length"), F.lit(groups)))
    kind = docs.schema[key].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("piece", "ascending")])
        place, offset, final = pack(table["length"].to_numpy(), lengths)
        number = place + table["group"].to_numpy() * (1 << 32)
        return table.drop_columns("group").append_column("bin_id", pa.array(number, pa.int64())).append_column(
            "bin_offset", pa.array(offset, pa.int64())).append_column("bin_length", pa.array(final, pa.int64()))

    return dealt.groupBy("group").applyInArrow(
        fill, f"key {kind}, piece int, start long, length long, bin_id long, bin_offset long, bin_length long").withColumnRenamed("key", key)
