"""Tree ensembles stored as node tables, compiled into Spark expressions.

A node table has one row per node: ``tree``, ``node``, ``feature``,
``threshold``, ``missing_left``, ``left_child``, ``right_child``,
``leaf_value`` and ``cover``. Node 0 is the root. A row goes left when its
value is ``<= threshold``; a null or NaN value goes left when
``missing_left``. The margin is the sum of the trees' leaf values.

The node table of one model is small (it is the model), so it is collected
once and turned into nested ``CASE WHEN`` expressions: scoring then runs in
whole-stage generated code, with no Python in the row path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A model larger than this is not a "small node table" and is refused.
MAX_MODEL_NODES = 200_000
# Models up to this many nodes compile to one expression; larger ones (deep,
# many-round boosting) are walked level by level with numpy in Arrow batches,
# which keeps plans small where a giant expression would not fit the JIT.
MAX_EXPRESSION_NODES = 2_000


@dataclass
class Node:
    node: int
    feature: str | None
    threshold: float | None
    missing_left: bool
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeModel:
    """A sum-of-trees model: ``trees[t][node_id] -> Node``."""

    name: str
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @classmethod
    def from_nodes(cls, nodes: DataFrame, model_name: str) -> "TreeModel":
        rows = (
            nodes.filter(F.col("model_name") == model_name)
            .select("tree", "node", "feature", "threshold", "missing_left", "left_child",
                    "right_child", "leaf_value", "cover", "gain")
            .dropDuplicates(["tree", "node"])
            .limit(MAX_MODEL_NODES + 1)
            .collect()
        )
        if len(rows) > MAX_MODEL_NODES:
            raise ValueError(f"model {model_name} has more than {MAX_MODEL_NODES} nodes")
        if not rows:
            raise ValueError(f"no nodes for model {model_name}")
        model = cls(model_name)
        for r in rows:
            model.trees.setdefault(int(r["tree"]), {})[int(r["node"])] = Node(
                node=int(r["node"]),
                feature=r["feature"],
                threshold=None if r["threshold"] is None else float(r["threshold"]),
                missing_left=bool(r["missing_left"]),
                left=None if r["left_child"] is None else int(r["left_child"]),
                right=None if r["right_child"] is None else int(r["right_child"]),
                leaf_value=None if r["leaf_value"] is None else float(r["leaf_value"]),
                cover=float(r["cover"] or 0.0),
                gain=None if r["gain"] is None else float(r["gain"]),
            )
        return model

    @property
    def used_features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if not n.is_leaf})

    def thresholds(self, feature: str) -> list[float]:
        return sorted({n.threshold for t in self.trees.values() for n in t.values()
                       if n.feature == feature and n.threshold is not None})

    # ---- compilation to Column expressions ---------------------------------
    #
    # Scoring is two projections: ``inputs`` computes each used feature once as
    # a clean double (NaN read as null, overrides applied), and ``margin``
    # walks the trees over those columns. Keeping the per-node test to
    # ``coalesce(x <= t, missing_left)`` keeps the generated code small.

    @staticmethod
    def input_name(feature: str) -> str:
        return f"__x_{feature}"

    def inputs(self, values: dict[str, Column] | None = None) -> list[Column]:
        """One clean double column per used feature; ``values`` overrides inputs."""
        out = []
        for f in self.used_features:
            v = (values or {}).get(f)
            v = F.col(f).cast("double") if v is None else v.cast("double")
            out.append(F.when(F.isnan(v), None).otherwise(v).alias(self.input_name(f)))
        return out

    def _goes_left(self, n: Node) -> Column:
        x = F.col(self.input_name(n.feature))
        if n.threshold is None:
            # Without a threshold only a missing value can go left.
            return x.isNull() & F.lit(n.missing_left)
        return F.coalesce(x <= F.lit(n.threshold), F.lit(n.missing_left))

    def tree_column(self, tree: int) -> Column:
        nodes = self.trees[tree]

        def build(node_id: int | None, depth: int) -> Column:
            # A child that is missing from the table contributes nothing.
            if node_id is None or node_id not in nodes:
                return F.lit(0.0)
            n = nodes[node_id]
            if n.is_leaf:
                return F.lit(float(n.leaf_value or 0.0))
            if depth > 512:
                raise ValueError(f"tree {tree} of {self.name} is deeper than 512 or has a cycle")
            return F.when(self._goes_left(n), build(n.left, depth + 1)).otherwise(build(n.right, depth + 1))

        return build(0, 0)

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees.values())

    def _arrays(self):
        """Per tree: feature index, threshold, missing-left, children and leaf
        value by position; the last position is a sink for missing children."""
        feats = {f: i for i, f in enumerate(self.used_features)}
        out = []
        for t in sorted(self.trees):
            nodes = self.trees[t]
            ids = sorted(nodes)
            pos = {nid: i for i, nid in enumerate(ids)}
            sink = len(ids)
            m = sink + 1
            fi = np.full(m, -1, dtype=np.int64)
            thr = np.full(m, np.nan)
            ml = np.zeros(m, dtype=bool)
            left = np.full(m, sink, dtype=np.int64)
            right = np.full(m, sink, dtype=np.int64)
            leaf = np.zeros(m)
            for nid, n in nodes.items():
                i = pos[nid]
                if n.is_leaf:
                    leaf[i] = float(n.leaf_value or 0.0)
                    continue
                fi[i] = feats[n.feature]
                thr[i] = np.nan if n.threshold is None else n.threshold
                ml[i] = n.missing_left
                left[i] = pos.get(n.left, sink)
                right[i] = pos.get(n.right, sink)
            out.append((pos.get(0, sink), fi, thr, ml, left, right, leaf, m))
        return out

    def margin_numpy(self, X: np.ndarray, arrays=None) -> np.ndarray:
        """Margins of a batch (rows x used features, NaN for missing)."""
        total = np.zeros(len(X))
        for root, fi, thr, ml, left, right, leaf, m in (arrays or self._arrays()):
            pos = np.full(len(X), root, dtype=np.int64)
            active = fi[pos] >= 0
            for _ in range(m):
                if not active.any():
                    break
                idx = np.nonzero(active)[0]
                p = pos[idx]
                x = X[idx, fi[p]]
                with np.errstate(invalid="ignore"):
                    go_left = np.where(np.isnan(x), ml[p], x <= thr[p])
                pos[idx] = np.where(go_left, left[p], right[p])
                active[idx] = fi[pos[idx]] >= 0
            total += leaf[pos]
        return total

    def _margin_udf(self) -> Column:
        arrays = self._arrays()
        walk = self.margin_numpy

        @F.pandas_udf(T.DoubleType())
        def margin(*cols: pd.Series) -> pd.Series:
            X = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            return pd.Series(walk(X, arrays))

        return margin(*[F.col(self.input_name(f)) for f in self.used_features])

    def margin(self) -> Column:
        """Sum of the trees' leaf values over the columns of ``inputs``."""
        if self.n_nodes > MAX_EXPRESSION_NODES:
            return self._margin_udf()
        total = None
        for t in sorted(self.trees):
            c = self.tree_column(t)
            total = c if total is None else total + c
        return total

    def with_margin(self, df: DataFrame, keep: list[str], values: dict[str, Column] | None = None,
                    name: str = "margin") -> DataFrame:
        """``keep`` columns plus the model's margin, inputs optionally overridden."""
        return df.select(*keep, *self.inputs(values)).select(*keep, self.margin().alias(name))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def load_model(nodes: DataFrame, model_name: str) -> TreeModel:
    return TreeModel.from_nodes(nodes, model_name)


def tree_margin_sql(table: str, key: str, model_name: str, features: list[str]) -> str:
    """Reference SQL (DuckDB) that walks a node-table model row by row with a
    recursive query: one row per distinct ``key`` with its ``margin``. Rows equal
    in ``key`` must be copies. Used to check the compiled expressions."""
    cols = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in features)
    return f"""
WITH RECURSIVE
m AS (SELECT tree, node, feature, threshold, missing_left, left_child, right_child, leaf_value
      FROM forest_nodes WHERE model_name = '{model_name}'),
b AS (SELECT DISTINCT ON ({key}) {key} AS id, {cols} FROM {table}),
x AS (UNPIVOT b ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE v),
w(id, tree, node) AS (
  SELECT b.id, t.tree, 0 FROM b CROSS JOIN (SELECT DISTINCT tree FROM m) t
  UNION ALL
  SELECT w.id, w.tree,
         CASE WHEN x.v IS NULL OR (NOT isfinite(x.v) AND NOT isinf(x.v)) THEN (CASE WHEN m.missing_left THEN m.left_child ELSE m.right_child END)
              WHEN x.v <= m.threshold THEN m.left_child ELSE m.right_child END
  FROM w JOIN m ON m.tree = w.tree AND m.node = w.node AND m.feature IS NOT NULL
  LEFT JOIN x ON x.id = w.id AND x.feature = m.feature)
SELECT w.id, sum(m.leaf_value) AS margin
FROM w JOIN m ON m.tree = w.tree AND m.node = w.node AND m.feature IS NULL
GROUP BY w.id"""
