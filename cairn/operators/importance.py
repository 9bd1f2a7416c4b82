"""Split statistics of stored tree models and top-k feature rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_importance(nodes: DataFrame) -> DataFrame:
    """Per model and used feature: split count (weight), mean gain and mean cover."""
    return (
        nodes.filter(F.col("feature").isNotNull())
        .groupBy("model_name", "feature")
        .agg(F.count(F.lit(1)).alias("weight"), F.avg("gain").alias("gain"), F.avg("cover").alias("cover"))
    )


def impurity_importance(nodes: DataFrame) -> DataFrame:
    """Total-gain share of each feature per tree, averaged over trees and
    normalised so a model's importances sum to 1."""
    splits = nodes.filter(F.col("feature").isNotNull())
    per_tree = splits.groupBy("model_name", "tree", "feature").agg(F.sum("gain").alias("g"))
    tree_total = F.sum("g").over(Window.partitionBy("model_name", "tree"))
    shares = per_tree.withColumn("share", F.try_divide(F.col("g"), tree_total)).filter(
        F.col("share").isNotNull())
    summed = shares.groupBy("model_name", "feature").agg(F.sum("share").alias("s"))
    total = F.sum("s").over(Window.partitionBy("model_name"))
    return summed.select("model_name", "feature", F.try_divide(F.col("s"), total).alias("importance"))


def top_k(scores: DataFrame, group: list[str], k: int) -> DataFrame:
    """Rank ``feature`` by ``score`` descending (ties by name) within ``group``; keep rank <= k."""
    w = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k_features(nodes: DataFrame, k: int = 5) -> DataFrame:
    """The k best features per model for each of weight, gain, cover and impurity."""
    si = split_importance(nodes)
    long = si.select("model_name", "feature", F.expr(
        "stack(3, 'weight', cast(weight as double), 'gain', gain, 'cover', cover) as (method, score)"))
    imp = impurity_importance(nodes).select("model_name", "feature", F.lit("impurity").alias("method"),
                                            F.col("importance").alias("score"))
    ranked = top_k(long.unionByName(imp), ["model_name", "method"], k)
    return ranked.select("model_name", "method", F.col("rank").cast("int"), "feature", "score")
