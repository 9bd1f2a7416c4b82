"""Jobs over stored tree models (node tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import importance
from cairn.sources.tables import read_table


def split_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split count, mean gain and mean cover per model and feature."""
    return importance.split_importance(read_table(spark, tables_dir, "forest_nodes"))


def impurity_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised total-gain importance per model and feature."""
    return importance.impurity_importance(read_table(spark, tables_dir, "forest_nodes"))


def top_k_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best features per model and importance method."""
    return importance.top_k_features(read_table(spark, tables_dir, "forest_nodes"), k=5)


# ---- reference SQL (DuckDB) -------------------------------------------------------

SPLIT_IMPORTANCE_SQL = """
SELECT model_name, feature, count(*) AS weight, avg(gain) AS gain, avg(cover) AS cover
FROM forest_nodes WHERE feature IS NOT NULL GROUP BY model_name, feature"""

IMPURITY_IMPORTANCE_SQL = """
WITH t AS (SELECT model_name, tree, feature, sum(gain) AS g FROM forest_nodes
           WHERE feature IS NOT NULL GROUP BY ALL),
s AS (SELECT model_name, feature, g / nullif(sum(g) OVER (PARTITION BY model_name, tree), 0) AS share FROM t),
f AS (SELECT model_name, feature, sum(share) AS s FROM s WHERE share IS NOT NULL GROUP BY ALL)
SELECT model_name, feature, s / sum(s) OVER (PARTITION BY model_name) AS importance FROM f"""

TOP_K_FEATURES_SQL = f"""
WITH si AS ({SPLIT_IMPORTANCE_SQL}),
ii AS ({IMPURITY_IMPORTANCE_SQL}),
l AS (SELECT model_name, 'weight' AS method, feature, CAST(weight AS DOUBLE) AS score FROM si
      UNION ALL SELECT model_name, 'gain', feature, gain FROM si
      UNION ALL SELECT model_name, 'cover', feature, cover FROM si
      UNION ALL SELECT model_name, 'impurity', feature, importance FROM ii),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name, method ORDER BY score DESC, feature ASC) AS rank FROM l)
SELECT model_name, method, CAST(rank AS INTEGER) AS rank, feature, score FROM r WHERE rank <= 5"""
