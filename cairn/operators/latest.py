"""Joining each row to the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, at: str, right_at: str, tie: str, value: str, out: str) -> DataFrame:
    """``left`` with ``out``: ``value`` of the row of ``right`` with the same ``key`` and the latest ``right_at`` at or before ``at``.

    Ties go to the greatest ``tie``; without such a row ``out`` is null.
    Rows meet inside one key and day, so that a busy key is spread over many
    tasks. What a day starts from comes from a table with one row per key and day.
    """
    def day(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / 86_400)

    found = F.struct(F.col(right_at).alias("at"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    events = right.where(F.col(right_at).isNotNull()).select(
        F.col(key).alias("_key"), day(right_at).alias("_day"), F.col(right_at).alias("_at"), found.alias("_found"),
        F.lit(None).cast(left.select(F.struct("*")).schema[0].dataType).alias("_row"))
    asked = left.select(F.col(key).alias("_key"), day(at).alias("_day"), F.col(at).alias("_at"),
                        F.lit(None).cast(events.schema["_found"].dataType).alias("_found"), F.struct("*").alias("_row"))
    both = events.unionByName(asked)

    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("_key", "_day").agg(F.max("_found").alias("_last")).select(
        "_key", "_day", F.max("_last").over(earlier).alias("_before"))
    # The default frame ends with the last row of the same time, so a reading of that very moment counts.
    today = Window.partitionBy("_key", "_day").orderBy("_at")
    placed = both.withColumn("_found", F.max("_found").over(today)).where("_row IS NOT NULL")
    start = days.select(F.col("_key").alias("_k"), F.col("_day").alias("_d"), "_before")
    same_day = F.col("_key").eqNullSafe(F.col("_k")) & F.col("_day").eqNullSafe(F.col("_d"))
    return placed.join(start, same_day, "left").select("_row.*", F.coalesce("_found", "_before")["value"].alias(out))
