"""Turning points and cross-fitted calibration against plain versions of the same rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.functions.trees import sigmoid
from cairn.operators.calibration import cross_calibrated, reliability
from cairn.plans import health, hiring


def test_turning_points_equal_trying_every_whole_number(spark, sf0001):
    got = {(r[0], r[1]): tuple(r)[2:] for r in hiring.hiring_turning_points(spark, sf0001).collect()}
    model, once = hiring.hiring_model(spark, sf0001), hiring.applicants(spark, sf0001).dropDuplicates(["applicant_id"]).persist()
    turned_down = model.with_margin(once, ["applicant_id"]).where(sigmoid(F.col("margin")) < 0.4).select("applicant_id")
    rows, want = once.join(turned_down, "applicant_id").persist(), {}
    for feature, limit in hiring.IMPROVABLE.items():
        tried = rows.withColumn("old", F.col(feature).cast("double")).where("old IS NOT NULL AND NOT isnan(old)").withColumn(
            "new", F.explode(F.sequence(F.lit(0), F.lit(limit or 130)))).where("new > old")
        turned = model.with_margin(tried, ["applicant_id", "old", "new"], {feature: F.col("new").cast("double")}).withColumn(
            "p", sigmoid(F.col("margin"))).where("p >= 0.4")
        best = turned.groupBy("applicant_id", "old").agg(F.min(F.struct("new", "p")).alias("b")).collect()
        want |= {(r["applicant_id"], feature): (r["old"], r["b"]["new"], pytest.approx(r["b"]["p"])) for r in best}
    assert got == want and len(got) > 20


def isotonic(x, y):
    """Least-squares rising fit by pooling neighbours, at the distinct values of x."""
    pools = []  # (sum, rows, distinct values)
    points = np.unique(x)
    for p in points:
        pools.append([y[x == p].sum(), (x == p).sum(), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return points, np.repeat([s / n for s, n, _ in pools], [k for *_, k in pools])


def test_calibration_is_measured_on_other_rows(spark):
    rng = np.random.default_rng(8)
    p = rng.random(600).round(2)
    y, fold = (rng.random(600) < p**2).astype(int), np.arange(600) % 3
    df = spark.createDataFrame([(float(a), int(b), int(c)) for a, b, c in zip(p, y, fold)], "p double, y int, fold int")
    out = cross_calibrated(df, "p", "y", "fold", 3).persist()
    got = sorted((r["fold"], r["p"], r["y"], round(r["calibrated"], 9)) for r in out.collect())
    want = [(int(f), float(a), int(b), round(float(np.interp(a, *isotonic(p[fold != f], y[fold != f]))), 9)) for a, b, f in zip(p, y, fold)]
    assert got == sorted(want)
    bins = {r["bin"]: r for r in reliability(out, "p", "calibrated", "y").collect()}
    assert sum(r["n_rows"] for r in bins.values()) == 600
    held = [w for w in want if min(int(w[3] * 10 + 1e-8), 9) == 0]
    assert bins[0]["n_rows"] == len(held) and bins[0]["observed_rate"] == pytest.approx(np.mean([w[2] for w in held]))


def test_calibrated_curve_counts_every_respondent(spark, sf0001):
    rows = health.calibrated_curve(spark, sf0001).collect()
    assert sum(r["n_rows"] for r in rows) == health.survey(spark, sf0001).count()
    assert all(r["bin"] / 10 - 1e-9 <= r["mean_calibrated"] <= (r["bin"] + 1) / 10 + 1e-9 for r in rows)
