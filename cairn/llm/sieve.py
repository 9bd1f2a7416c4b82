"""A bitmap of fixed size over ids, which keeps wide rows out of a shuffle when few of them can match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**20 words of 64 bits: at most about 30 MB to broadcast, whatever the number of ids.
WORDS = 1 << 20


def sift(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``maybe``: false only where ``key`` is in no row of ``ids``.

    A null key is never in ``ids``. The fuller the bitmap, the more rows pass
    as true, so a join must still decide about those.
    """
    def word(column: str):
        return F.pmod(F.xxhash64(column), F.lit(WORDS)).cast("int")

    def bit(column: str):
        return F.pmod(F.shiftrightunsigned(F.xxhash64(column), 32), F.lit(64)).cast("int")

    words = ids.where(F.col(key).isNotNull()).groupBy(word(key).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(key))).alias("_bits"))
    marked = rows.withColumn("_word", word(key)).join(F.broadcast(words), "_word", "left")
    hit = F.call_function("shiftrightunsigned", F.col("_bits"), bit(key)).bitwiseAND(F.lit(1)) == 1
    return marked.withColumn("maybe", F.coalesce(hit, F.lit(False)) & F.col(key).isNotNull()).drop("_word", "_bits")
