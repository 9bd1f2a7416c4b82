"""Seeded, layout-independent splitting, folding and sampling.

Ranking rows by class with a plain window puts each class in one task. The
bucketed rank here ranks by a seeded hash in two levels instead: rows are
bucketed by the hash's top bits, a small ``(class, bucket)`` count table
gives each bucket its starting offset, and ``row_number`` runs inside each
``(class, bucket)``. The result equals the plain class rank, while the sort
is spread over ``classes x buckets`` window partitions.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.seeded import seeded_hash
from cairn.session import cut_lineage

# Rows per (class, bucket) window partition the bucket count aims for.
TARGET_ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 16


def _bucket_bits(n_rows: int) -> int:
    need = max(1, math.ceil(n_rows / TARGET_ROWS_PER_BUCKET))
    return min(MAX_BUCKET_BITS, max(6, math.ceil(math.log2(need)) + 6))


def class_counts(df: DataFrame, label: str) -> dict:
    """``{class: rows}`` for the classes of a model."""
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def seeded_rank(df: DataFrame, seed, key: list[str], partition: list[str] | None = None, n_rows: int | None = None,
                rank_col: str = "rank", group_values: DataFrame | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based rank of each row within ``partition`` in the
    seeded order ``(md5('<seed>:<key>'), key)``. Exact copies tie and receive
    consecutive ranks in an arbitrary order, which leaves the output unchanged.

    ``group_values`` has one row for each group; its other columns are added to
    the group's rows. They travel with the bucket offsets, so that a large
    group is never joined by its name alone."""
    partition = partition or []
    if n_rows is None:
        n_rows = df.count()
    bits = _bucket_bits(n_rows)
    h = seeded_hash(seed, *key)
    d = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 52 - bits))
    counts = d.groupBy(*partition, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if group_values is not None:
        offsets = offsets.join(group_values, partition)
    # The ranking below deals rows by the same columns as this join.
    inner = Window.partitionBy(*partition, "_b").orderBy("_h", *key)
    return (
        d.join(offsets, [*partition, "_b"], "inner")
        .withColumn(rank_col, F.col("_off") + F.row_number().over(inner))
        .drop("_h", "_b", "_off")
    )


def stratified_quotas(df: DataFrame, label: str, fraction) -> DataFrame:
    """``(label, quota)``: test rows per class. With ``t = ceil(f n)``, class c gets
    ``floor(t n_c / n)`` and the rest go one each to the largest remainders, ties to the lower label.

    Any number of classes will do. Products are exact, as decimals.
    """
    f = fraction if isinstance(fraction, Fraction) else Fraction(str(fraction))
    counts = cut_lineage(df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("_c")), "class_counts")
    n = counts.agg(F.sum("_c")).first()[0] or 0
    t = math.ceil(f * n)
    exact = counts.withColumn("_n", F.lit(max(n, 1)).cast("decimal(19,0)")).withColumn(
        "_tc", F.col("_c").cast("decimal(19,0)") * F.lit(t).cast("decimal(18,0)"))
    shares = exact.select(label, F.expr("_tc div _n").alias("quota"), F.expr("_tc % _n").alias("_rest"))
    left = t - (shares.agg(F.sum("quota")).first()[0] or 0)
    raised = shares.orderBy(F.desc("_rest"), label).limit(left).select(label, F.lit(1).alias("_more"))
    return shares.join(raised, label, "left").select(label, (F.col("quota") + F.coalesce("_more", F.lit(0))).alias("quota"))


def stratified_split(df: DataFrame, label: str, key: list[str], fraction, seed,
                     test_name: str = "test", train_name: str = "train") -> DataFrame:
    """Add ``split``: exactly ``ceil(f n)`` test rows with per-class quotas.

    Rows with a null label are outside the split and must be filtered first.
    """
    quotas = stratified_quotas(df, label, fraction).withColumnRenamed("quota", "_quota")
    ranked = seeded_rank(df, seed, key, [label], rank_col="_rank", group_values=quotas)
    split = F.when(F.col("_rank") <= F.col("_quota"), F.lit(test_name)).otherwise(F.lit(train_name))
    return ranked.withColumn("split", split).drop("_rank", "_quota")


def stratified_folds(df: DataFrame, label: str, key: list[str], k: int, seed) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: within each class, fold sizes differ by at
    most one and the larger folds are the lower-numbered ones."""
    ranked = seeded_rank(df, seed, key, [label], rank_col="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def sample_n(df: DataFrame, n: int, seed, key: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, seeded, without replacement.

    Planned as a top-n by hash: each task keeps its n smallest, then one merge.
    """
    return df.withColumn("_h", seeded_hash(seed, *key)).orderBy("_h", *key).limit(n).drop("_h")


def preview(df: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """The first n rows by key."""
    return df.orderBy(*key).limit(n)
