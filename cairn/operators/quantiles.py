"""Exact quantiles from sorted value counts.

Rows are first counted by (group, value), which combines before the shuffle, so
a value that most rows share arrives as a few partial counts. The counts are
sorted into ranges and running totals tell which value holds a rank. Only the
ranges that hold a wanted rank are looked at row by row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import cut_lineage


def _rank_values(values: DataFrame, ranks_of: Callable[[Column], list[Column]]) -> DataFrame:
    """Per group ``g`` of ``(g, v)``: its row count ``total`` and the values ``v0, v1, ...`` at
    the ranks, from 0, that ``ranks_of`` gives for that count."""
    counts = values.groupBy("g", "v").agg(F.count("*").alias("n")).repartitionByRange("g", "v")
    # Stored, since a range's number must stay the same in the passes below.
    counts = cut_lineage(counts.withColumn("part", F.spark_partition_id()), "value_counts")

    by_group = Window.partitionBy("g")
    ranges = counts.groupBy("g", "part").agg(F.sum("n").alias("rows")).select(
        F.col("g").alias("_g"), F.col("part").alias("_part"), "rows",
        (F.sum("rows").over(by_group.orderBy("part")) - F.col("rows")).alias("before"),
        F.sum("rows").over(by_group).alias("total"))
    wanted_ranks = ranks_of(F.col("total"))

    def holds(rank: Column, start: Column, rows: Column) -> Column:
        return (rank >= start) & (rank < start + rows)

    wanted = ranges.withColumn("ranks", F.array(*wanted_ranks)).where(
        F.exists("ranks", lambda r: holds(r, F.col("before"), F.col("rows"))))
    inside = Window.partitionBy("g", "part").orderBy("v")
    placed = counts.join(wanted, F.col("g").eqNullSafe(F.col("_g")) & (F.col("part") == F.col("_part"))).withColumn(
        "start", F.col("before") + F.sum("n").over(inside) - F.col("n"))
    return placed.groupBy("g").agg(F.first("total").alias("total"), *[
        F.max(F.when(holds(F.col("ranks")[i], F.col("start"), F.col("n")), F.col("v"))).alias(f"v{i}")
        for i in range(len(wanted_ranks))])


def _between(low: float, high: float, position: float) -> float:
    if low == high:
        return low
    return (math.ceil(position) - position) * low + (position - math.floor(position)) * high


def _present(df: DataFrame, group: str, value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(F.col(group).alias("g"), v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def dividing_values(df: DataFrame, group: str, value: str, parts: int) -> dict:
    """``{group: [value for k = 1 .. parts - 1]}``: the smallest value with at least k / ``parts`` of the non-null, non-NaN values at or below it."""
    def ranks(total: Column) -> list[Column]:
        return [F.floor((total * k + parts - 1) / parts) - 1 for k in range(1, parts)]

    return {r["g"]: [r[f"v{i}"] for i in range(parts - 1)] for r in _rank_values(_present(df, group, value), ranks).collect()}


def exact_quantiles_long(df: DataFrame, group: str, value: str, probs: list[float]) -> dict:
    """``{group: [quantile per p]}`` over non-null, non-NaN values, interpolated at (n-1)p."""
    def ranks(total: Column) -> list[Column]:
        return [side((total - 1) * F.lit(float(p))) for p in probs for side in (F.floor, F.ceil)]

    return {r["g"]: [_between(r[f"v{2 * i}"], r[f"v{2 * i + 1}"], (r["total"] - 1) * p) for i, p in enumerate(probs)]
            for r in _rank_values(_present(df, group, value), ranks).collect()}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict:
    """``{column: [quantile per p]}`` for wide columns (None for an empty column)."""
    arr = F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in columns])
    long = df.select(F.explode(arr).alias("_s")).select("_s._c", "_s._v")
    got = exact_quantiles_long(long, "_c", "_v", probs)
    return {c: got.get(c, [None] * len(probs)) for c in columns}
