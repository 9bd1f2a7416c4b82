"""Jobs over the hiring records and their source manifest."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.trees import load_model, sigmoid, tree_margin_sql
from cairn.operators import features, metrics, sampling
from cairn.operators.fairness import group_audit
from cairn.operators.scoring import threshold_decision
from cairn.operators.turning import turning_points
from cairn.session import job_dir
from cairn.sources import manifest as mf
from cairn.sources.tables import read_table

KEY, LABEL = "applicant_id", "hiring_decision"
NUMERIC = ["age", "experience_years", "previous_companies", "distance_from_company",
           "interview_score", "skill_score", "personality_score"]
CATEGORICAL = ["gender", "education_level", "recruitment_strategy"]
TEST_FRACTION = Fraction(1, 5)
SPLIT_SEED = 42
FOLDS = 3
EARLY_CUTOFF = dt.date(2024, 11, 1)
RERUN_DATE = dt.date(2024, 12, 5)
MERGE_DATE = dt.date(2025, 4, 5)
DECISION_THRESHOLD = 0.4
# Attributes that an applicant can improve, and how far.
IMPROVABLE = {"education_level": 4, "experience_years": None, "previous_companies": None,
              "interview_score": 100, "skill_score": 100, "personality_score": 100}


def applicants(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "applicants")


def labelled(spark, tables_dir) -> DataFrame:
    return applicants(spark, tables_dir).where(F.col(LABEL).isNotNull())


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven numeric hiring columns standardised by mean and population deviation."""
    df = applicants(spark, tables_dir)
    stats = features.fit_standard(df, NUMERIC)
    return features.long_format(df, [KEY], features.standard_values(stats))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hiring categories learned from rows received before November 2024, applied to all rows."""
    df = applicants(spark, tables_dir)
    cats = features.fit_categories(df.where(F.col("received_on") < F.lit(EARLY_CUTOFF)), CATEGORICAL)
    return features.long_format(df, [KEY], features.one_hot_values(cats), value_name="indicator")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights n / (k n_c) that balance the hiring labels."""
    return features.balanced_weights(applicants(spark, tables_dir), LABEL)


def column_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hiring row as its model feature vector (scaled numerics, then one-hot slots)."""
    df = applicants(spark, tables_dir)
    ct = features.fit_column_transform(df, NUMERIC, CATEGORICAL)
    return df.select(KEY, LABEL, ct.features_array().alias("features"))


def split_rows(df: DataFrame, fraction=TEST_FRACTION, seed=SPLIT_SEED) -> DataFrame:
    """Stratified train/test split of labelled hiring rows (exact per-class test counts)."""
    return sampling.stratified_split(df, LABEL, [KEY], fraction, seed)


def hiring_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 stratified split of the labelled hiring rows."""
    return split_rows(labelled(spark, tables_dir)).select(KEY, LABEL, "split")


def hiring_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label within the train and test split."""
    s = hiring_stratified_split(spark, tables_dir)
    counts = s.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split")))


def fold_rows(train: DataFrame, seed=SPLIT_SEED) -> DataFrame:
    return sampling.stratified_folds(train, LABEL, [KEY], FOLDS, f"{seed}:folds")


def hiring_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three stratified cross-validation folds over the hiring training rows."""
    train = split_rows(labelled(spark, tables_dir)).where(F.col("split") == "train")
    return fold_rows(train).select(KEY, LABEL, "fold")


# ---- dated sources ------------------------------------------------------------

def _manifest(spark, tables_dir):
    return read_table(spark, tables_dir, "source_manifest")


def run_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources each monthly run date reads, from the manifest's validity dates."""
    return mf.run_sources(_manifest(spark, tables_dir), mf.DEFAULT_RUN_DATES)


def backfill_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows every monthly run from October 2024 to April 2025 sees when replayed."""
    snap = mf.backfill_snapshots(applicants(spark, tables_dir), _manifest(spark, tables_dir),
                                 mf.DEFAULT_RUN_DATES)
    return snap.select("run_date", "source", KEY, LABEL)


def merge_available_sources(spark: SparkSession, tables_dir: str, run_date: dt.date = MERGE_DATE) -> DataFrame:
    """Hiring rows of the sources valid on one run date, aligned by name, repeats kept."""
    return mf.merge_available_sources(applicants(spark, tables_dir), _manifest(spark, tables_dir), run_date)


def dated_zone_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every run's snapshot into a run-date-partitioned table, rerun one date,
    and count the stored rows per date and source."""
    path = job_dir(spark, "merged_by_run_date")
    rows, man = applicants(spark, tables_dir), _manifest(spark, tables_dir)
    mf.write_dated(mf.backfill_snapshots(rows, man, mf.DEFAULT_RUN_DATES), path)
    mf.write_dated(mf.backfill_snapshots(rows, man, [RERUN_DATE]), path)
    stored = mf.read_dated(spark, path)
    return stored.groupBy("run_date", "source").agg(F.count(F.lit(1)).alias("n_rows"))


# ---- the stored hiring model ---------------------------------------------------

def hiring_model(spark, tables_dir):
    return load_model(read_table(spark, tables_dir, "forest_nodes"), "hiring_gbt")


def _decisions(spark, tables_dir) -> DataFrame:
    df = applicants(spark, tables_dir)
    scored = hiring_model(spark, tables_dir).with_margin(df, [KEY, "source"]).select(
        KEY, "source", sigmoid(F.col("margin")).alias("probability"))
    decision, label = threshold_decision(F.col("probability"), DECISION_THRESHOLD)
    return scored.select(KEY, "probability", decision.alias("decision"), label.alias("label"), "source")


def hiring_threshold_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hired-or-not decision at probability 0.4 from the stored hiring model, with its label."""
    return _decisions(spark, tables_dir).drop("source")


def hiring_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every applicant the stored model turns down, the smallest improvement of each attribute that would turn the decision."""
    once = applicants(spark, tables_dir).dropDuplicates([KEY])
    return turning_points(once, hiring_model(spark, tables_dir), KEY, IMPROVABLE, DECISION_THRESHOLD)


def hiring_bias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and errors of the stored model by gender, education and recruitment channel, and how often that attribute alone decides."""
    once = applicants(spark, tables_dir).dropDuplicates([KEY])
    return group_audit(once, hiring_model(spark, tables_dir), KEY, LABEL, CATEGORICAL, DECISION_THRESHOLD)


def mean_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hired probability of the stored model per source and overall."""
    return metrics.mean_probability_by(_decisions(spark, tables_dir), "source", "probability")


# ---- reference SQL (DuckDB) -------------------------------------------------------


_NUM_LONG = " UNION ALL ".join(
    f"SELECT applicant_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM applicants" for c in NUMERIC)

STANDARD_SCALE_SQL = f"""
WITH x AS ({_NUM_LONG}),
s AS (SELECT feature, avg(v) AS m, stddev_pop(v) AS sd FROM x GROUP BY feature)
SELECT x.applicant_id, x.feature, (x.v - s.m) / CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 1 ELSE s.sd END AS value
FROM x JOIN s USING (feature)"""

_CAT_UNION = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS col, {c} AS val FROM applicants WHERE {c} IS NOT NULL AND received_on < DATE '2024-11-01'"
    for c in CATEGORICAL)
_CAT_VALUE = "CASE k.col " + " ".join(f"WHEN '{c}' THEN a.{c}" for c in CATEGORICAL) + " END"

ONE_HOT_SQL = f"""
WITH k AS ({_CAT_UNION})
SELECT a.applicant_id, k.col || '_' || CAST(k.val AS VARCHAR) AS feature,
       CAST(CASE WHEN {_CAT_VALUE} = k.val THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM applicants a CROSS JOIN k"""

BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT hiring_decision, count(*) AS n_rows FROM applicants WHERE hiring_decision IS NOT NULL GROUP BY ALL)
SELECT hiring_decision, n_rows, (SELECT sum(n_rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n_rows) AS weight
FROM c"""

_RUN_DATES = "(SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-10-05', DATE '2025-04-05', INTERVAL 1 MONTH) t(d))"

RUN_SOURCES_SQL = f"""
SELECT r.run_date, m.source, m.uri FROM source_manifest m CROSS JOIN {_RUN_DATES} r
WHERE m.valid_from <= r.run_date AND (m.valid_to IS NULL OR m.valid_to >= r.run_date)"""

BACKFILL_SNAPSHOTS_SQL = f"""
WITH rs AS ({RUN_SOURCES_SQL})
SELECT rs.run_date, a.source, a.applicant_id, a.hiring_decision
FROM applicants a JOIN rs ON rs.source = a.source WHERE a.received_on <= rs.run_date"""

MERGE_AVAILABLE_SOURCES_SQL = f"""
WITH rs AS ({RUN_SOURCES_SQL})
SELECT a.* FROM applicants a
WHERE a.received_on <= DATE '2025-04-05'
  AND a.source IN (SELECT source FROM rs WHERE run_date = DATE '2025-04-05')"""

DATED_ZONE_RERUN_SQL = f"""
WITH b AS ({BACKFILL_SNAPSHOTS_SQL})
SELECT run_date, source, count(*) AS n_rows FROM b GROUP BY ALL"""

HIRING_CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT hiring_decision, count(*) AS n_c FROM applicants WHERE hiring_decision IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS t FROM c),
q AS (SELECT c.hiring_decision, c.n_c, (t.t * c.n_c) // t.n AS base, (t.t * c.n_c) % t.n AS rem, t.t FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, hiring_decision ASC) AS rk,
             t - sum(base) OVER () AS extra FROM q),
k AS (SELECT hiring_decision, n_c, base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS n_test FROM r),
l AS (SELECT 'test' AS split, hiring_decision, n_test AS n_rows FROM k
      UNION ALL SELECT 'train', hiring_decision, n_c - n_test FROM k)
SELECT split, hiring_decision, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows::DOUBLE / sum(n_rows) OVER (PARTITION BY split) AS share FROM l"""

# Raw applicant columns the stored hiring model may split on.
_HIRING_MODEL_COLUMNS = NUMERIC + CATEGORICAL

HIRING_THRESHOLD_DECISION_SQL = f"""
WITH s AS ({tree_margin_sql("applicants", KEY, "hiring_gbt", _HIRING_MODEL_COLUMNS)}),
p AS (SELECT a.applicant_id, a.source, 1.0 / (1.0 + exp(-s.margin)) AS probability
      FROM applicants a JOIN s ON s.id = a.applicant_id)
SELECT applicant_id, probability, CAST(CASE WHEN probability >= 0.4 THEN 1 ELSE 0 END AS INTEGER) AS decision,
       CASE WHEN probability >= 0.4 THEN 'Contratado' ELSE 'No contratado' END AS label FROM p"""

MEAN_PROBABILITY_SQL = f"""
WITH s AS ({tree_margin_sql("applicants", KEY, "hiring_gbt", _HIRING_MODEL_COLUMNS)}),
p AS (SELECT a.source, 1.0 / (1.0 + exp(-s.margin)) AS probability FROM applicants a JOIN s ON s.id = a.applicant_id)
SELECT source, count(*) AS n_rows, avg(probability) AS mean_probability FROM p GROUP BY source
UNION ALL SELECT NULL, count(*), avg(probability) FROM p"""

_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC)
_SCALED = ", ".join(f"(a.{c} - s.m_{c}) / CASE WHEN s.s_{c} = 0 OR s.s_{c} IS NULL THEN 1 ELSE s.s_{c} END"
                    for c in NUMERIC)
_ALL_CATS = " UNION ALL ".join(
    f"SELECT {i} AS o, '{c}' AS col, {c} AS val FROM applicants WHERE {c} IS NOT NULL GROUP BY {c}"
    for i, c in enumerate(CATEGORICAL))
_ROW_CAT = "CASE k.col " + " ".join(f"WHEN '{c}' THEN a.{c}" for c in CATEGORICAL) + " END"

COLUMN_TRANSFORM_SQL = f"""
WITH a AS (SELECT *, row_number() OVER () AS rid FROM applicants),
k AS ({_ALL_CATS}),
oh AS (SELECT a.rid, list(CASE WHEN {_ROW_CAT} = k.val THEN 1.0 ELSE 0.0 END ORDER BY k.o, k.val) AS hot
       FROM a CROSS JOIN k GROUP BY a.rid),
s AS (SELECT {_STATS} FROM applicants)
SELECT a.applicant_id, a.hiring_decision,
       list_concat([{_SCALED}], oh.hot)::DOUBLE[] AS features
FROM a JOIN oh USING (rid) CROSS JOIN s"""

_AUDITED_SQL = f"""
a AS (SELECT DISTINCT * FROM applicants),
v AS (SELECT 'gender' AS attribute, gender AS x FROM a UNION SELECT 'education_level', education_level FROM a
      UNION SELECT 'recruitment_strategy', recruitment_strategy FROM a),
-- Every applicant as they are (no attribute) and with each other value of each attribute.
tries AS MATERIALIZED (
  SELECT a.applicant_id || ':' || coalesce(t.attribute || t.x, '') AS try, a.applicant_id, t.attribute,
         a.* EXCLUDE (applicant_id, gender, education_level, recruitment_strategy),
         CASE WHEN t.attribute = 'gender' THEN t.x ELSE gender END AS gender,
         CASE WHEN t.attribute = 'education_level' THEN t.x ELSE education_level END AS education_level,
         CASE WHEN t.attribute = 'recruitment_strategy' THEN t.x ELSE recruitment_strategy END AS recruitment_strategy
  FROM a CROSS JOIN (SELECT * FROM v WHERE x IS NOT NULL UNION ALL SELECT NULL, NULL) t)"""

HIRING_BIAS_AUDIT_SQL = f"""
WITH {_AUDITED_SQL},
s AS ({tree_margin_sql("tries", "try", "hiring_gbt", _HIRING_MODEL_COLUMNS)}),
d AS (SELECT t.applicant_id, t.attribute, CAST(1.0 / (1.0 + exp(-s.margin)) >= 0.4 AS INTEGER) AS decision
      FROM tries t JOIN s ON s.id = t.try),
own AS (SELECT a.*, d.decision FROM a JOIN d USING (applicant_id) WHERE d.attribute IS NULL),
changed AS (SELECT own.applicant_id, d.attribute, max(CAST(d.decision <> own.decision AS INTEGER)) AS changed
            FROM own JOIN d ON d.applicant_id = own.applicant_id AND d.attribute IS NOT NULL GROUP BY ALL),
p AS (SELECT c.attribute, c.changed, own.decision, own.hiring_decision,
             coalesce(CAST(CASE c.attribute WHEN 'gender' THEN gender WHEN 'education_level' THEN education_level
                                            ELSE recruitment_strategy END AS VARCHAR), 'missing') AS value
      FROM own JOIN changed c USING (applicant_id)),
g AS (SELECT attribute, value, count(*) AS n_applicants, avg(decision) AS selected_share,
             avg(decision) FILTER (hiring_decision = 1) AS hit_rate, avg(decision) FILTER (hiring_decision = 0) AS false_rate,
             avg(changed) AS changed_share FROM p GROUP BY ALL)
SELECT attribute, value, n_applicants, selected_share,
       selected_share / nullif(max(selected_share) OVER (PARTITION BY attribute), 0) AS impact_ratio,
       hit_rate, false_rate, changed_share FROM g"""
