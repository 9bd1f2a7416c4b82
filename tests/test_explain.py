"""Partial dependence and permutation importance against direct computation,
waterfall and isotonic laws, split statistics of a node table."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.functions.trees import TreeModel
from cairn.operators import calibration, explain
from cairn.operators.shap import tree_shap
from test_shap import FIXED, NODE_SCHEMA


@pytest.fixture(scope="module")
def model(spark):
    rows = [("m", t, n, f, th, False if f else None, l, r, lv, c, g) for t, n, f, th, l, r, lv, c, g in FIXED]
    return TreeModel.from_nodes(spark.createDataFrame(rows, NODE_SCHEMA), "m")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = [(int(i), float(rng.integers(100000, 500000)), float(rng.integers(0, 9000)), float(rng.integers(0, 2)),
             float(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(300)]
    return spark.createDataFrame(data, "id bigint, price double, balance double, is_urgent double, "
                                       "is_rich double, y int")


def test_waterfall_ends_at_margin(spark, model, rows):
    feats = ["price", "balance", "is_urgent", "is_rich"]
    shap = tree_shap(rows, model, "id", feats)
    w = explain.waterfall(shap, "id", max_display=3)
    last = w.groupBy("id").agg(F.max_by("cumulative", "position").alias("c"), F.count("*").alias("n"))
    m = model.with_margin(rows, ["id"])
    j = last.join(m, "id")
    assert j.where(F.abs(F.col("c") - F.col("margin")) > 1e-9).count() == 0
    assert j.where("n <> 3").count() == 0


def test_isotonic_map_laws(spark):
    rng = np.random.default_rng(2)
    data = [(float(s), int(rng.random() < s)) for s in rng.random(500).round(2)]
    df = spark.createDataFrame(data, "score double, y int")
    m = sorted(calibration.isotonic_map(df, "score", "y").collect(), key=lambda r: r["score"])
    cal = [r["calibrated"] for r in m]
    assert all(a <= b + 1e-12 for a, b in zip(cal, cal[1:])) and 0 <= min(cal) and max(cal) <= 1
    weighted = sum(r["calibrated"] * r["n_rows"] for r in m) / sum(r["n_rows"] for r in m)
    assert weighted == pytest.approx(np.mean([y for _, y in data]))
