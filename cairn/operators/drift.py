"""How far new values of a feature have moved from the training values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.quantiles import dividing_values

BINS = 10
# An empty bin counts as this share, since its logarithm would be infinite.
LEAST_SHARE = 0.0001


def _bin(value: Column, edges: list[float]) -> Column:
    """Number of edges below the value; a value equal to an edge is in the bin below it."""
    return sum((F.when(value > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))


def _long(df: DataFrame, keep: list[str], features: list[str], edges: dict[str, list[float]] | None = None) -> DataFrame:
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                      _bin(F.col(f).cast("double"), (edges or {}).get(f, [])).alias("bin")) for f in features]
    return df.select(*keep, F.inline(F.array(*parts)))


def population_stability(readings: DataFrame, training: DataFrame, period: str, features: list[str]) -> DataFrame:
    """For each period and feature: readings, missing readings, both means and the population stability index.

    The index compares the shares of readings and training values between the
    deciles of the training values. Null and NaN values count as missing.
    """
    edges = {f: sorted(set(v)) for f, v in dividing_values(_long(training, [], features), "feature", "value", BINS).items()}
    known = F.col("value").isNotNull() & ~F.isnan("value")
    counts = F.array(*(F.count_if(known & (F.col("bin") == b)) for b in range(BINS))).alias("counts")
    mean = F.avg(F.when(known, F.col("value")))

    # One row for each feature.
    trained = {r["feature"]: r for r in _long(training, [], features, edges).groupBy("feature").agg(mean.alias("mean"), counts).collect()}
    reference = [(f, trained[f]["mean"], [max(c / sum(trained[f]["counts"]), LEAST_SHARE) for c in trained[f]["counts"][:len(edges[f]) + 1]])
                 for f in edges]
    reference = readings.sparkSession.createDataFrame(reference, "feature string, mean_training double, shares array<double>")

    seen = _long(readings, [period], features, edges).groupBy(period, "feature").agg(
        F.count_if(known).alias("n_readings"), F.count_if(~known).alias("n_missing"), mean.alias("mean_reading"), counts)

    def term(count: Column, r: Column) -> Column:
        s = F.greatest(count / F.col("n_readings"), F.lit(LEAST_SHARE))
        return (s - r) * F.log(s / r)

    index = F.aggregate(F.zip_with(F.slice("counts", 1, F.size("shares")), "shares", term), F.lit(0.0), lambda a, b: a + b)
    return seen.join(F.broadcast(reference), "feature", "left").select(
        period, "feature", "n_readings", "n_missing", "mean_reading", "mean_training",
        F.when(F.col("n_readings") > 0, index).alias("psi"))
