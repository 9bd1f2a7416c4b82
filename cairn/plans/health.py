"""Jobs over the health survey and the stored diabetes tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.trees import load_model, tree_margin_sql
from cairn.operators import features, metrics, sampling
from cairn.operators.calibration import cross_calibrated, reliability
from cairn.operators.scoring import score_trees
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

KEY, LABEL, MODEL = "respondent_id", "diabetes", "diabetes_gbt"


def survey(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "health_survey")


def survey_features(df: DataFrame) -> list[str]:
    """Every survey column except the respondent key and the label, in stored order."""
    return [c for c in df.columns if c not in (KEY, LABEL)]


def diabetes_model(spark, tables_dir):
    return load_model(read_table(spark, tables_dir, "forest_nodes"), MODEL)


def fixed_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and class of the stored diabetes model for every respondent."""
    return score_trees(survey(spark, tables_dir), diabetes_model(spark, tables_dir), [KEY, LABEL])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of respondents the stored model classifies correctly."""
    return metrics.accuracy(fixed_model_score(spark, tables_dir), LABEL, "prediction")


def binary_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 F1 of the stored model with its confusion counts."""
    return metrics.binary_f1(fixed_model_score(spark, tables_dir), LABEL, "prediction")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stored model."""
    return metrics.classification_report(fixed_model_score(spark, tables_dir), LABEL, "prediction")


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed diabetes rate against the stored model's probability in ten bins."""
    return metrics.calibration_curve(fixed_model_score(spark, tables_dir), "probability", LABEL, 10)


def _robust(spark, tables_dir, approx: bool) -> DataFrame:
    df = survey(spark, tables_dir)
    cols = survey_features(df)
    q = features.fit_quantiles(df, cols, [0.25, 0.5, 0.75], approx=approx)
    return features.long_format(df, [KEY], features.robust_values(q))


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey feature scaled by its exact median and interquartile range."""
    return _robust(spark, tables_dir, approx=False)


def robust_scale_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust scaling with approximate quantiles of bounded memory."""
    return _robust(spark, tables_dir, approx=True)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five respondents by id."""
    return sampling.preview(survey(spark, tables_dir), [KEY], 5)


def sample_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of exactly 1,000 respondents (fewer if the table is smaller)."""
    return sampling.sample_n(survey(spark, tables_dir).select(KEY, LABEL), 1000, 42, [KEY])


def calibrated_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed diabetes rate against the calibrated probability, on rows that the calibration was not fitted on."""
    scored = fixed_model_score(spark, tables_dir).select(
        LABEL, F.round("probability", 9).alias("p"), F.pmod(F.col(KEY), F.lit(3)).alias("fold"))
    # Written once, as every fold is both fitted on and scored.
    folded = cut_lineage(scored, "folded_scores")
    return reliability(cross_calibrated(folded, "p", LABEL, "fold", 3), "p", "calibrated", LABEL)


# ---- reference SQL (DuckDB) -------------------------------------------------------

# The seventeen survey feature columns, in stored order.
SURVEY_FEATURES = ["high_bp", "high_chol", "chol_check", "bmi", "smoker", "stroke", "heart_disease_or_attack",
                   "phys_activity", "fruits", "veggies", "hvy_alcohol_consump", "gen_hlth", "ment_hlth",
                   "phys_hlth", "diff_walk", "sex", "age"]

FIXED_MODEL_SCORE_SQL = f"""
WITH s AS ({tree_margin_sql("health_survey", KEY, MODEL, SURVEY_FEATURES)})
SELECT h.respondent_id, h.diabetes, s.margin, 1.0 / (1.0 + exp(-s.margin)) AS probability,
       CAST(CASE WHEN s.margin > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM health_survey h JOIN s ON s.id = h.respondent_id"""

ACCURACY_SQL = f"""
WITH p AS ({FIXED_MODEL_SCORE_SQL})
SELECT count(*) AS n_rows, count(*) FILTER (WHERE prediction = diabetes) AS n_correct,
       (count(*) FILTER (WHERE prediction = diabetes))::DOUBLE / count(*) AS accuracy FROM p"""

BINARY_F1_SQL = f"""
WITH p AS ({FIXED_MODEL_SCORE_SQL}),
c AS (SELECT count(*) FILTER (WHERE diabetes = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE diabetes <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE diabetes = 1 AND prediction <> 1) AS fn,
             count(*) FILTER (WHERE diabetes <> 1 AND prediction <> 1) AS tn FROM p)
SELECT tp, fp, fn, tn, coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM c"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({FIXED_MODEL_SCORE_SQL}),
cls AS (SELECT diabetes AS c FROM p UNION SELECT prediction FROM p),
k AS (SELECT cls.c,
             (SELECT count(*) FROM p WHERE p.diabetes = cls.c) AS support,
             (SELECT count(*) FROM p WHERE p.prediction = cls.c) AS predicted,
             (SELECT count(*) FROM p WHERE p.prediction = cls.c AND p.diabetes = cls.c) AS correct FROM cls),
r AS (SELECT CAST(c AS VARCHAR) AS "row", coalesce(correct::DOUBLE / nullif(predicted, 0), 0.0) AS "precision",
             coalesce(correct::DOUBLE / nullif(support, 0), 0.0) AS recall, support FROM k),
pc AS (SELECT "row", "precision", recall,
              coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0.0) AS f1, support FROM r),
a AS (SELECT (count(*) FILTER (WHERE prediction = diabetes))::DOUBLE / count(*) AS acc, count(*) AS n FROM p)
SELECT "row", "precision", recall, f1, CAST(support AS BIGINT) AS support FROM pc
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM a
UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support) FROM pc
UNION ALL SELECT 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM pc"""

ROBUST_SCALE_SQL = f"""
WITH x AS (UNPIVOT (SELECT respondent_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in SURVEY_FEATURES)}
                    FROM health_survey) ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE v),
q AS (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
      FROM x GROUP BY feature)
SELECT x.respondent_id, x.feature,
       (x.v - q.med) / CASE WHEN q.q3 - q.q1 = 0 THEN 1 ELSE q.q3 - q.q1 END AS value
FROM x JOIN q USING (feature)"""

PREVIEW_SQL = "SELECT * FROM health_survey ORDER BY respondent_id LIMIT 5"

CALIBRATION_CURVE_SQL = f"""
WITH p AS ({FIXED_MODEL_SCORE_SQL}),
c AS (SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows,
             avg(probability) AS mean_probability, avg(CAST(diabetes AS DOUBLE)) AS observed_rate FROM p GROUP BY 1),
b AS (SELECT CAST(i AS INTEGER) AS bin, i / 10.0 AS lower, (i + 1) / 10.0 AS upper FROM range(10) t(i))
SELECT b.bin, b.lower, b.upper, coalesce(c.n_rows, 0) AS n_rows, c.mean_probability, c.observed_rate
FROM b LEFT JOIN c USING (bin)"""
