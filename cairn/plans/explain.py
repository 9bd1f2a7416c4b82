"""Explanation jobs for the stored diabetes tree model over the health survey."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import calibration, dependence, explain, permutation
from cairn.operators.shap import shap_interactions as joint_effects
from cairn.operators.shap import tree_shap as shap_long
from cairn.plans.health import KEY, LABEL, diabetes_model, fixed_model_score, survey, survey_features

# Test-row positions the waterfall report explains, in respondent-id order.
EXPLAINED_POSITIONS = [0, 1, 9, 150]
PERMUTATION_REPEATS = 30
PERMUTATION_SEED = 42
GRID_POINTS = 100


def tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact path-dependent Shapley attributions (log-odds) for every respondent and feature."""
    df = survey(spark, tables_dir)
    return shap_long(df, diabetes_model(spark, tables_dir), KEY, survey_features(df))


def _chosen_shap(spark, tables_dir) -> DataFrame:
    df = survey(spark, tables_dir)
    ids = explain.rows_at_positions(df, KEY, EXPLAINED_POSITIONS)
    chosen = df.where(F.col(KEY).isin(ids))
    return shap_long(chosen, diabetes_model(spark, tables_dir), KEY, survey_features(df))


def shap_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waterfall lines of the explained respondents: top nine features, the rest as 'other'."""
    return explain.waterfall(_chosen_shap(spark, tables_dir), KEY, max_display=10)


def _materialised_shap(spark, tables_dir) -> DataFrame:
    """Attributions kept (memory, then local disk) for the summary's several
    passes, so TreeSHAP runs once; lost blocks are recomputed from lineage."""
    return tree_shap(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution, with the spread of each."""
    return explain.shap_summary(_materialised_shap(spark, tables_dir))


def shap_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value, attribution and probability per respondent for the five strongest features."""
    shap = _materialised_shap(spark, tables_dir)
    top = explain.shap_summary(shap).where(F.col("rank") <= 5).select("feature")
    probs = fixed_model_score(spark, tables_dir).select(KEY, "probability")
    return (shap.join(F.broadcast(top), "feature", "left_semi")
            .join(probs, KEY, "inner")
            .select(KEY, "feature", "value", "shap", "probability"))


def shap_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean joint effect of every pair of features on the prediction, beyond the sum of their single effects."""
    return joint_effects(survey(spark, tables_dir), diabetes_model(spark, tables_dir))


def signed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features pushing each explained respondent's prediction up and down."""
    return explain.signed_features(_chosen_shap(spark, tables_dir), KEY)


def common_signed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features pushing the prediction the same way for every explained respondent."""
    return explain.common_signed_features(signed_features(spark, tables_dir), KEY)


def partial_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability with each feature forced to each of 100 grid values."""
    df = survey(spark, tables_dir)
    return dependence.partial_dependence(df, diabetes_model(spark, tables_dir), survey_features(df),
                                         GRID_POINTS)


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy lost when each survey column is permuted, over 30 seeded repeats."""
    df = survey(spark, tables_dir)
    return permutation.permutation_importance(df, diabetes_model(spark, tables_dir), KEY, LABEL,
                                              survey_features(df), PERMUTATION_REPEATS, PERMUTATION_SEED)


def isotonic_map_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monotone calibration map from the stored model's probabilities to the labels."""
    return calibration.isotonic_map(fixed_model_score(spark, tables_dir), "probability", LABEL)
