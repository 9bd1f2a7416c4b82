"""Exact path-dependent TreeSHAP for node-table tree models.

For one leaf, the path-dependent value function is a product game: with U
the features split on along the leaf's path,

    v_leaf(S) = leaf_value * prod_{f in U} (a_f(x) if f in S else r_f),

where ``a_f`` is 1 when x follows every split on f along the path and ``r_f``
the product of the path's cover shares at those splits. Its Shapley value is

    phi_f = leaf_value * (a_f - r_f) * sum_s s!(d-s-1)!/d! * e_s,

with ``e_s`` the t^s coefficient of prod_{g != f} (r_g + a_g t). Features
repeated along a path merge into one player, and features never split on get
exactly 0. A row's bits ``a`` take at most 2^d patterns per leaf, so each
batch evaluates the formula once per distinct pattern and gathers.

The work is a narrow ``mapInPandas``: the model (a bounded node table) is
shipped with the function, rows never shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.trees import TreeModel
from cairn.sources.tables import spread


@dataclass
class LeafPath:
    value: float
    features: list[str]                       # unique features along the path (players)
    steps: list[tuple[int, float, bool, bool]]  # (player index, threshold, missing_left, goes_left)
    ratios: list[float]                       # r per player


def leaf_paths(model: TreeModel) -> list[LeafPath]:
    """Every root-to-leaf path of every tree, with repeated features merged."""
    out = []
    for t in sorted(model.trees):
        nodes = model.trees[t]

        def walk(node_id, trail):
            if node_id is None or node_id not in nodes:
                return  # a missing child contributes nothing
            n = nodes[node_id]
            if n.is_leaf:
                feats, steps, ratio = [], [], {}
                for node, left in trail:
                    if node.feature not in feats:
                        feats.append(node.feature)
                        ratio[node.feature] = 1.0
                    covers = {c: nodes[c].cover for c in (node.left, node.right) if c in nodes}
                    total = sum(covers.values())
                    child = covers.get(node.left if left else node.right, 0.0)
                    ratio[node.feature] *= (child / total) if total > 0 else 0.0
                    thr = float("nan") if node.threshold is None else node.threshold
                    steps.append((feats.index(node.feature), thr, node.missing_left, left))
                out.append(LeafPath(float(n.leaf_value or 0.0), feats, steps, [ratio[f] for f in feats]))
                return
            walk(n.left, trail + [(n, True)])
            walk(n.right, trail + [(n, False)])

        walk(0, [])
    return out


def base_value(paths: list[LeafPath]) -> float:
    """v(empty set): each leaf weighted by its path's cover shares."""
    return float(sum(p.value * math.prod(p.ratios) for p in paths))


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def _leaf_phi(bits: np.ndarray, r: np.ndarray, value: float, w: np.ndarray) -> np.ndarray:
    """Shapley values (patterns x d) of one leaf's product game for each bit pattern."""
    m, d = bits.shape
    phi = np.zeros((m, d))
    for f in range(d):
        coef = np.zeros((m, d))
        coef[:, 0] = 1.0
        for g in range(d):
            if g == f:
                continue
            shifted = np.zeros_like(coef)
            shifted[:, 1:] = coef[:, :-1] * bits[:, g:g + 1]
            coef = coef * r[g] + shifted
        phi[:, f] = value * (bits[:, f] - r[f]) * (coef @ w)
    return phi


def _patterns(X: dict[str, np.ndarray], p: LeafPath) -> tuple[np.ndarray, np.ndarray]:
    """The different patterns of players whose splits a row follows, and each row's pattern."""
    n, d = len(X[p.features[0]]), len(p.features)
    a = np.ones((n, d), dtype=bool)
    for player, thr, missing_left, left in p.steps:
        v = X[p.features[player]]
        miss = np.isnan(v)
        with np.errstate(invalid="ignore"):
            goes_left = np.where(miss, missing_left, v <= thr)
        a[:, player] &= goes_left if left else ~goes_left
    codes = a.astype(np.int64) @ (1 << np.arange(d, dtype=np.int64))
    uniq, inverse = np.unique(codes, return_inverse=True)
    return ((uniq[:, None] >> np.arange(d)) & 1).astype(float), inverse


def shap_matrix(X: dict[str, np.ndarray], paths: list[LeafPath], features: list[str]) -> np.ndarray:
    """Attributions (rows x features) for a batch; features missing from X are NaN inputs."""
    n = len(next(iter(X.values()))) if X else 0
    col = {f: i for i, f in enumerate(features)}
    out = np.zeros((n, len(features)))
    for p in paths:
        d = len(p.features)
        if d == 0:
            continue
        bits, inverse = _patterns(X, p)
        phi = _leaf_phi(bits, np.array(p.ratios), p.value, _shapley_weights(d))
        gathered = phi[inverse]
        for j, f in enumerate(p.features):
            if f in col:
                out[:, col[f]] += gathered[:, j]
    return out


SHAP_SCHEMA = "{key} bigint, feature string, value double, shap double, base_value double"


def tree_shap(df: DataFrame, model: TreeModel, key: str, features: list[str]) -> DataFrame:
    """Long table ``(key, feature, value, shap, base_value)``: one row per input
    row and listed feature, in log-odds of the model's margin."""
    paths = leaf_paths(model)
    base = base_value(paths)
    used = set(model.used_features)
    missing = sorted(used - set(features))
    if missing:
        raise ValueError(f"model splits on columns not given: {missing}")

    def run(batches):
        for b in batches:
            X = {f: b[f].to_numpy(dtype=float, na_value=np.nan) for f in features}
            phi = shap_matrix(X, paths, features)
            n, k = phi.shape
            yield pd.DataFrame({
                key: np.repeat(b[key].to_numpy(), k),
                "feature": np.tile(np.array(features, dtype=object), n),
                "value": np.column_stack([X[f] for f in features]).reshape(-1) if n else np.zeros(0),
                "shap": phi.reshape(-1),
                "base_value": np.full(n * k, base),
            })

    cols = [F.col(key)] + [F.col(f).cast("double").alias(f) for f in features]
    out = spread(df.select(*cols)).mapInPandas(run, SHAP_SCHEMA.format(key=key))
    # NaN inputs stay NaN in value, as stored; a null input is reported as null.
    return out.withColumn("value", F.when(F.isnan("value"), None).otherwise(F.col("value")))


def _leaf_interactions(bits: np.ndarray, r: np.ndarray, value: float) -> dict[tuple[int, int], np.ndarray]:
    """Joint effect of each pair of players in one leaf's product game, for each bit pattern.

    With the factors of f and g taken out, the rest is the Shapley sum over the
    other players, as if f and g were one: ``value (a_f - r_f) (a_g - r_g) sum_s s!(d-s-2)!/(d-1)! e_s``.
    """
    d, out = bits.shape[1], {}
    weights = _shapley_weights(d - 1)
    for f in range(d):
        for g in range(f + 1, d):
            coef = np.zeros((len(bits), d - 1))
            coef[:, 0] = 1.0
            for other in set(range(d)) - {f, g}:
                shifted = np.zeros_like(coef)
                shifted[:, 1:] = coef[:, :-1] * bits[:, other:other + 1]
                coef = coef * r[other] + shifted
            out[f, g] = value * (bits[:, f] - r[f]) * (bits[:, g] - r[g]) * (coef @ weights)
    return out


def interaction_matrix(X: dict[str, np.ndarray], paths: list[LeafPath], pairs: list[tuple[str, str]]) -> np.ndarray:
    """Joint effects (rows x pairs) for a batch; each pair is sorted by name."""
    at = {p: i for i, p in enumerate(pairs)}
    out = np.zeros((len(next(iter(X.values()))), len(pairs)))
    for p in paths:
        if len(p.features) < 2:
            continue
        bits, inverse = _patterns(X, p)
        for (f, g), effect in _leaf_interactions(bits, np.array(p.ratios), p.value).items():
            out[:, at[tuple(sorted((p.features[f], p.features[g])))]] += effect[inverse]
    return out


def shap_interactions(df: DataFrame, model: TreeModel) -> DataFrame:
    """``(feature_a, feature_b, mean_interaction, mean_abs_interaction)`` over all rows for each pair of the model's features.

    A row's interaction is the whole joint effect of the pair on the margin, in
    log-odds: what both features do together beyond the sum of their single
    effects. Rows with equal values are measured once and counted; a batch
    returns one sum for each pair, so that hardly anything is shuffled.
    """
    paths, features = leaf_paths(model), model.used_features
    pairs = [(f, g) for i, f in enumerate(features) for g in features[i + 1:]]

    def sums(batches):
        for b in batches:
            if len(b):
                X = {f: b[f].to_numpy(dtype=float, na_value=np.nan) for f in features}
                effect, n = interaction_matrix(X, paths, pairs), b["n_rows"].to_numpy(dtype=float)
                yield pd.DataFrame({"pair": np.arange(len(pairs)), "n": n.sum(), "total": n @ effect, "size": n @ np.abs(effect)})

    answers = df.select(*(F.col(f).cast("double").alias(f) for f in features)).groupBy(*features).agg(F.count("*").alias("n_rows"))
    parts = answers.mapInPandas(sums, "pair int, n double, total double, size double").groupBy("pair").agg(
        F.round(F.sum("total") / F.sum("n"), 9).alias("mean_interaction"), F.round(F.sum("size") / F.sum("n"), 9).alias("mean_abs_interaction"))
    names = F.array(*(F.struct(F.lit(f).alias("feature_a"), F.lit(g).alias("feature_b")) for f, g in pairs))
    return parts.select(F.get(names, F.col("pair")).alias("_p"), "mean_interaction", "mean_abs_interaction").select(
        "_p.*", "mean_interaction", "mean_abs_interaction")
