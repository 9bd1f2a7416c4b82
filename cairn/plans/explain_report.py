"""The whole explanation job: split the survey, train boosted trees, report
test metrics, then split, permutation and Shapley importances and dependence."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.trees import TreeModel
from cairn.operators import dependence, explain, importance, metrics, permutation
from cairn.operators import training as tr
from cairn.operators.model_export import node_table
from cairn.operators.features import fit_quantiles
from cairn.operators.shap import tree_shap
from cairn.plans.health import KEY, LABEL
from cairn.plans.training import SEED, diabetes_split, fit_diabetes_model
from cairn.session import job_dir

log = logging.getLogger(__name__)
MODEL_NAME = "diabetes_trained"


def diabetes_explain_report(spark: SparkSession, tables_dir: str, rounds: int = 100, depth: int = 6,
                            rate: float = 0.3, repeats: int = 30) -> DataFrame:
    """Long report ``(section, item, value)``: test metrics, split importance
    (gain), permutation importance (mean accuracy drop on test rows), mean
    |SHAP| and partial-dependence range per feature. Every explanation runs on
    the trained model restated as a node table over the raw survey columns."""
    out = job_dir(spark, "diabetes_explain")
    train, test, cols = diabetes_split(spark, tables_dir)
    model = fit_diabetes_model(train, cols, rounds, depth, rate)
    gbt = model.stages[-1]
    # The robust scaling stage: slot f__c = (c - median) / scale; restate thresholds on c.
    q = fit_quantiles(train, cols, [0.25, 0.5, 0.75])
    raw = {f"f__{c}": (c, float(med or 0.0), float((q3 - q1) or 1.0) if q1 is not None else 1.0)
           for c, (q1, med, q3) in q.items()}
    nodes = node_table(spark, gbt, os.path.join(out, "model"), MODEL_NAME, [f"f__{c}" for c in cols], raw)
    nodes = nodes.cache()
    tm = TreeModel.from_nodes(nodes, MODEL_NAME)

    scored = tr.score(model, test, [KEY, LABEL], threshold=0.5, inclusive=False)
    acc = metrics.accuracy(scored, LABEL, "prediction").first()
    f1 = metrics.binary_f1(scored, LABEL, "prediction").first()
    log.info("test accuracy %.4f, f1 %.4f", acc["accuracy"], f1["f1"])
    rows = [("metrics", "accuracy", acc["accuracy"]), ("metrics", "f1", f1["f1"]),
            ("metrics", "n_test", float(acc["n_rows"]))]

    for r in importance.split_importance(nodes).collect():
        rows.append(("split_gain", r["feature"], r["gain"]))
    test_raw = test.select(KEY, LABEL, *cols)
    for r in permutation.permutation_importance(test_raw, tm, KEY, LABEL, cols, repeats, SEED).collect():
        rows.append(("permutation", r["feature"], r["importance_mean"]))
    shap = tree_shap(test_raw, tm, KEY, cols)
    summary = explain.shap_summary(shap).collect()
    for r in summary:
        rows.append(("mean_abs_shap", r["feature"], r["mean_abs_shap"]))
    top = [r["feature"] for r in summary if r["rank"] <= 5]
    pd_rows = dependence.partial_dependence(test_raw, tm, top, 100)
    for r in pd_rows.groupBy("feature").agg((F.max("mean_probability") - F.min("mean_probability"))
                                            .alias("range")).collect():
        rows.append(("dependence_range", r["feature"], r["range"]))
    report = spark.createDataFrame(rows, "section string, item string, value double")
    report.write.mode("overwrite").parquet(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "report"))
