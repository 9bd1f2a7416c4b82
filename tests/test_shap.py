"""TreeSHAP against hand-computed values and brute-force Shapley enumeration."""

import itertools
import math
import random

import numpy as np
import pytest

from cairn.functions.trees import TreeModel
from cairn.operators.shap import base_value, leaf_paths, shap_interactions, shap_matrix, tree_shap
from cairn.plans import explain

NODE_SCHEMA = ("model_name string, tree int, node int, feature string, threshold double, missing_left boolean, "
               "left_child int, right_child int, leaf_value double, cover double, gain double")
# A three-tree model; tree 2 splits on price twice along one path.
FIXED = [
    (0, 0, "price", 300000.0, 1, 2, None, 1000.0, 90.0), (0, 1, None, None, None, None, -2.0, 600.0, None),
    (0, 2, "balance", 4000.0, 3, 4, None, 400.0, 40.0), (0, 3, None, None, None, None, -0.5, 180.0, None),
    (0, 4, None, None, None, None, 1.5, 220.0, None),
    (1, 0, "is_urgent", 0.5, 1, 2, None, 1000.0, 25.0), (1, 1, "price", 400000.0, 3, 4, None, 800.0, 20.0),
    (1, 2, None, None, None, None, 1.0, 200.0, None), (1, 3, None, None, None, None, -0.5, 640.0, None),
    (1, 4, None, None, None, None, 0.75, 160.0, None),
    (2, 0, "price", 200000.0, 1, 2, None, 1000.0, 8.0), (2, 1, None, None, None, None, -0.25, 400.0, None),
    (2, 2, "price", 450000.0, 3, 4, None, 600.0, 2.0), (2, 3, None, None, None, None, 0.125, 500.0, None),
    (2, 4, None, None, None, None, 0.5, 100.0, None),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [("m", t, n, f, th, False if f else None, l, r, lv, c, g) for t, n, f, th, l, r, lv, c, g in FIXED]
    return TreeModel.from_nodes(spark.createDataFrame(rows, NODE_SCHEMA), "m")


def brute_force(model, x: dict, features):
    """Shapley values by enumerating every subset of the features."""
    def tree_value(nodes, node_id, S):
        n = nodes[node_id]
        if n.is_leaf:
            return n.leaf_value
        if n.feature in S:
            v = x[n.feature]
            left = n.missing_left if (v is None or math.isnan(v)) else v <= n.threshold
            return tree_value(nodes, n.left if left else n.right, S)
        cl, cr = nodes[n.left].cover, nodes[n.right].cover
        return (cl * tree_value(nodes, n.left, S) + cr * tree_value(nodes, n.right, S)) / (cl + cr)

    def v(S):
        return sum(tree_value(nodes, 0, S) for nodes in model.trees.values())

    d = len(features)
    phi = {}
    for f in features:
        others = [g for g in features if g != f]
        tot = 0.0
        for k in range(d):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                tot += w * (v(set(S) | {f}) - v(set(S)))
        phi[f] = tot
    return v(set()), phi


def test_known_values(model):
    paths = leaf_paths(model)
    assert base_value(paths) == pytest.approx(-0.9475)
    feats = ["price", "balance", "is_urgent", "is_rich"]
    X = {"price": np.array([420000.0]), "balance": np.array([5000.0]), "is_urgent": np.array([0.0]),
         "is_rich": np.array([1.0])}
    phi = shap_matrix(X, paths, feats)[0]
    assert phi == pytest.approx([2.8425, 0.63, -0.15, 0.0])
    assert base_value(paths) + phi.sum() == pytest.approx(2.375)


def test_walked_margin_equals_expression(spark, model, monkeypatch):
    import cairn.functions.trees as trees
    from pyspark.sql import functions as F
    rows = [(i, p, b, u, 0.0) for i, (p, b, u) in enumerate(
        [(None, 1000.0, 1.0), (150000.0, 5000.0, 0.0), (300000.0, 4000.0, 1.0), (420000.0, 9000.0, 0.0),
         (float("nan"), 3999.0, 1.0), (460000.0, None, None)])]
    df = spark.createDataFrame(rows, "id bigint, price double, balance double, is_urgent double, is_rich double")
    expr = {r["id"]: r["margin"] for r in model.with_margin(df, ["id"]).collect()}
    monkeypatch.setattr(trees, "MAX_EXPRESSION_NODES", 0)
    walked = {r["id"]: r["margin"] for r in model.with_margin(df, ["id"]).collect()}
    assert walked == pytest.approx(expr)


def test_interactions_equal_their_definition(spark, sf0001):
    """Every subset of the other features, on a few respondents and the model's first trees."""
    full, df = explain.diabetes_model(spark, sf0001), explain.survey(spark, sf0001).limit(6).persist()
    model = TreeModel("few", {t: full.trees[t] for t in sorted(full.trees)[:3]})
    rows, features = [r.asDict() for r in df.collect()], model.used_features

    def value(row, known, nodes, at=0):
        n = nodes[at]
        if n.is_leaf:
            return n.leaf_value
        if n.feature in known:
            return value(row, known, nodes, n.left if row[n.feature] <= n.threshold else n.right)
        left, right = (nodes[c].cover for c in (n.left, n.right))
        return (left * value(row, known, nodes, n.left) + right * value(row, known, nodes, n.right)) / (left + right)

    want = {}
    for f, g in itertools.combinations(features, 2):
        others, effects = [x for x in features if x not in (f, g)], [0.0] * len(rows)
        for i, row in enumerate(rows):
            for size in range(len(others) + 1):
                weight = math.factorial(size) * math.factorial(len(others) - size) / math.factorial(len(others) + 1)
                for s in itertools.combinations(others, size):
                    for nodes in model.trees.values():
                        if {f, g} <= {n.feature for n in nodes.values()}:
                            v = [value(row, {*s, *more}, nodes) for more in ((f, g), (f,), (g,), ())]
                            effects[i] += weight * (v[0] - v[1] - v[2] + v[3])
        want[f, g] = (pytest.approx(np.mean(effects), abs=1e-8), pytest.approx(np.mean(np.abs(effects)), abs=1e-8))
    got = {(r[0], r[1]): (r[2], r[3]) for r in shap_interactions(df.unionByName(df), model).collect()}
    assert got == want and any(size > 0 for _, size in got.values())
