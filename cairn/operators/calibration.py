"""Isotonic calibration maps (monotone least-squares fits) with MLlib.

Rows are first combined per distinct score, so the isotonic fit receives one
weighted point per score; MLlib's pool-adjacent-violators then runs per
partition and merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(df: DataFrame, score: str, label: str):
    """Fit the non-decreasing step map from ``score`` to ``label``; returns the
    model and the per-score table it was fitted on."""
    points = df.groupBy(score).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.avg(F.col(label).cast("double")).alias("_y"))
    iso = IsotonicRegression(featuresCol=score, labelCol="_y", weightCol="_w", predictionCol="calibrated",
                             isotonic=True)
    weighted = points.withColumn("_w", F.col("n_rows").cast("double"))
    model = iso.fit(weighted)
    return model, weighted


def isotonic_map(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: ``n_rows`` and the calibrated value."""
    model, points = fit_isotonic(df, score, label)
    return model.transform(points).select(score, "n_rows", "calibrated")


def cross_calibrated(df: DataFrame, score: str, label: str, fold: str, folds: int) -> DataFrame:
    """``df`` with ``calibrated``: for each fold, the isotonic map of all other folds.

    Between two fitted scores the map is a straight line, and beyond them it keeps the end's value.
    """
    parts = []
    for k in range(folds):
        model, _ = fit_isotonic(df.where(F.col(fold) != k), score, label)
        parts.append(model.transform(df.where(F.col(fold) == k)))
    return reduce(DataFrame.unionByName, parts)


def reliability(df: DataFrame, raw: str, calibrated: str, label: str, bins: int = 10) -> DataFrame:
    """Rows, mean scores and observed rate for each of ``bins`` equal ranges of the calibrated score that has rows."""
    c = F.col(calibrated)
    # A score within rounding of a range's lower end belongs to it.
    place = F.least(F.floor(c * bins + F.lit(1e-9 * bins)), F.lit(bins - 1)).cast("int")
    return df.groupBy(place.alias("bin")).agg(
        F.count("*").alias("n_rows"), F.avg(raw).alias("mean_raw"), F.avg(c).alias("mean_calibrated"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))
