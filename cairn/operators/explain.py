"""Tables behind the explanation charts, built from a long attribution table
``(key, feature, value, shap, base_value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.quantiles import exact_quantiles_long


def rows_at_positions(df: DataFrame, key: str, positions: list[int]) -> list:
    """Key values at 0-based positions of the key order (fewer if the table is smaller).
    Planned as one top-n, so only ``max(positions) + 1`` keys reach the driver."""
    keys = [r[0] for r in df.select(key).orderBy(key).limit(max(positions) + 1).collect()]
    return [keys[p] for p in positions if p < len(keys)]


def waterfall(shap: DataFrame, key: str, max_display: int = 10) -> DataFrame:
    """Per row: features by |shap| descending (ties by name); beyond
    ``max_display`` the tail merges into one 'other' line; running total from the base."""
    order = Window.partitionBy(key).orderBy(F.abs("shap").desc(), F.col("feature").asc())
    ranked = shap.withColumn("_pos", F.row_number().over(order)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    keep = max_display - 1
    merged = ranked.withColumn("_tail", (F.col("_n") > max_display) & (F.col("_pos") > keep))
    lines = merged.groupBy(key, F.when(F.col("_tail"), keep + 1).otherwise(F.col("_pos")).alias("position")).agg(
        F.when(F.max("_tail"), F.lit("other")).otherwise(F.first("feature")).alias("feature"),
        F.when(F.max("_tail"), F.lit(None)).otherwise(F.first("value")).cast("double").alias("value"),
        F.sum("shap").alias("shap"),
        F.first("base_value").alias("base_value"),
    )
    running = Window.partitionBy(key).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return lines.select(key, F.col("position").cast("int"), "feature", "value", "shap",
                        (F.col("base_value") + F.sum("shap").over(running)).alias("cumulative"))


def shap_summary(shap: DataFrame) -> DataFrame:
    """Per feature: mean |shap|, min, max and interpolated quartiles, ranked by mean |shap|.

    Quartiles come from sorted value counts, so no feature's values are ever
    held by one task.
    """
    q = exact_quantiles_long(shap, "feature", "shap", [0.25, 0.5, 0.75])
    s = shap.groupBy("feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"),
        F.min("shap").alias("min_shap"), F.max("shap").alias("max_shap"))

    def pick(i):
        expr = None
        for f, vals in q.items():
            c = F.col("feature") == F.lit(f)
            expr = F.when(c, F.lit(vals[i])) if expr is None else expr.when(c, F.lit(vals[i]))
        return (expr if expr is not None else F.lit(None)).cast("double")

    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc()))
    return s.select("feature", "mean_abs_shap", "min_shap", "max_shap",
                    pick(0).alias("q1"), pick(1).alias("median"), pick(2).alias("q3"),
                    rank.cast("int").alias("rank"))


def signed_features(shap: DataFrame, key: str) -> DataFrame:
    """Per row: sorted names with positive and with negative attribution (zero in neither)."""
    return shap.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("shap") > 0, F.col("feature")))).alias("positive"),
        F.array_sort(F.collect_list(F.when(F.col("shap") < 0, F.col("feature")))).alias("negative"),
    )


def common_signed_features(signed: DataFrame, key: str) -> DataFrame:
    """Per sign: features in that list for every row, sorted; with the number of rows."""
    long = signed.select(key, F.explode(F.array(
        F.struct(F.lit("positive").alias("sign"), F.col("positive").alias("names")),
        F.struct(F.lit("negative").alias("sign"), F.col("negative").alias("names")))).alias("s")).select(
        key, "s.sign", F.explode_outer("s.names").alias("feature"))
    n = signed.agg(F.count(F.lit(1)).alias("n_rows"))
    per = long.where(F.col("feature").isNotNull()).groupBy("sign", "feature").agg(
        F.count_distinct(key).alias("k"))
    signs = n.select("n_rows", F.explode(F.array(F.lit("positive"), F.lit("negative"))).alias("sign"))
    joined = signs.join(per, "sign", "left")
    return joined.groupBy("sign", "n_rows").agg(
        F.array_sort(F.collect_list(F.when(F.col("k") == F.col("n_rows"), F.col("feature")))).alias("features")
    ).select("sign", "features", "n_rows")
