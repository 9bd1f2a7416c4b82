"""The smallest change of one attribute that turns a model's decision."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.trees import TreeModel, sigmoid


def turning_points(df: DataFrame, model: TreeModel, key: str, limits: dict[str, float | None], threshold: float) -> DataFrame:
    """``(key, feature, value, needed, probability)`` for rows whose probability is below ``threshold``.

    ``needed`` is the smallest whole number above the present value, at most
    the feature's limit, with which the probability reaches the threshold while
    all other columns stay. As the model's output changes only just above its split
    thresholds, only the whole numbers next to them are tried. Missing values
    are not changed, and a feature that cannot turn the decision has no row.
    """
    columns = sorted({*limits, *model.used_features})
    number = {f: i for i, f in enumerate(limits)}
    below = model.with_margin(df, [key, *columns]).where(sigmoid(F.col("margin")) < threshold).drop("margin")
    tries = []
    for feature, limit in limits.items():
        value = F.col(feature).cast("double")
        steps = [float(math.floor(t) + 1) for t in (model.thresholds(feature) if feature in model.used_features else [])]
        near = F.array_union(F.array(*(F.lit(s) for s in steps)).cast("array<double>"), F.array(F.floor(value).cast("double") + 1))
        able = F.filter(near, lambda x: (x > value) & (F.lit(True) if limit is None else x <= limit))
        known = value.isNotNull() & ~F.isnan(value)
        tries.append(F.when(known, F.transform(able, lambda x: F.struct(F.lit(number[feature]).alias("f"), value.alias("value"), x.alias("needed")))))
    spread = below.select(key, *columns, F.explode(F.flatten(F.filter(F.array(*tries), lambda t: t.isNotNull()))).alias("_t")).select(
        key, *columns, F.col("_t.f").alias("_f"), F.col("_t.value").alias("_value"), F.col("_t.needed").alias("_needed"))
    changed = {f: F.when(F.col("_f") == i, F.col("_needed")).otherwise(F.col(f)) for f, i in number.items() if f in model.used_features}
    tried = model.with_margin(spread, [key, "_f", "_value", "_needed"], changed).withColumn("p", sigmoid(F.col("margin")))
    names = F.array(*map(F.lit, limits))
    return tried.where(F.col("p") >= threshold).groupBy(key, "_f", "_value").agg(F.min(F.struct("_needed", "p")).alias("best")).select(
        key, F.get(names, F.col("_f")).alias("feature"), F.col("_value").alias("value"), F.col("best._needed").alias("needed"),
        F.col("best.p").alias("probability"))
