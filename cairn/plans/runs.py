"""Jobs over the experiment run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import runlog
from cairn.sources.tables import read_table


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "trial_runs")


def metric_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model x run-date table of mean accuracy and fit time of monthly retraining."""
    return runlog.metric_by_run(_runs(spark, tables_dir))


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-F1 run of each tuning experiment with its parameters."""
    return runlog.best_run(_runs(spark, tables_dir))


def champion_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promoted model of each monthly retraining run, if all candidates finished."""
    return runlog.champion_by_run_date(_runs(spark, tables_dir))


def candidate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each monthly candidate's accuracy changed since the previous run date."""
    return runlog.candidate_drift(_runs(spark, tables_dir))


def run_params_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log flattened to one row per run and parameter or metric."""
    return runlog.run_params_long(_runs(spark, tables_dir))


def run_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment start, run month and model file name of every run."""
    return runlog.run_keys(_runs(spark, tables_dir))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_DISTINCT_RUNS = "(SELECT DISTINCT ON (run_id) * FROM trial_runs)"

METRIC_BY_RUN_SQL = f"""
WITH r AS (SELECT *, CASE WHEN (NOT isfinite(metrics['accuracy']) AND NOT isinf(metrics['accuracy'])) THEN NULL ELSE metrics['accuracy'] END AS acc,
                  CASE WHEN (NOT isfinite(metrics['fit_seconds']) AND NOT isinf(metrics['fit_seconds'])) THEN NULL ELSE metrics['fit_seconds'] END AS fit
           FROM {_DISTINCT_RUNS} WHERE run_date IS NOT NULL AND status = 'FINISHED')
SELECT model_name, run_date, count(*) AS n_runs, avg(acc) AS mean_accuracy, avg(fit) AS mean_fit_seconds
FROM r GROUP BY model_name, run_date"""

BEST_RUN_SQL = f"""
WITH r AS (SELECT *, CASE WHEN (NOT isfinite(metrics['f1']) AND NOT isinf(metrics['f1'])) THEN NULL ELSE metrics['f1'] END AS m
           FROM {_DISTINCT_RUNS} WHERE run_date IS NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY experiment_name
                                   ORDER BY m DESC NULLS LAST, start_time ASC, run_id ASC) AS rn FROM r)
SELECT experiment_name, run_id, run_name, m AS f1,
       TRY_CAST(params['n_estimators'] AS INTEGER) AS n_estimators,
       TRY_CAST(params['max_depth'] AS INTEGER) AS max_depth,
       TRY_CAST(params['learning_rate'] AS DOUBLE) AS learning_rate, artifact_uri
FROM k WHERE rn = 1"""

CHAMPION_BY_RUN_DATE_SQL = f"""
WITH r AS (SELECT *, CASE WHEN (NOT isfinite(metrics['accuracy']) AND NOT isinf(metrics['accuracy'])) THEN NULL ELSE metrics['accuracy'] END AS acc
           FROM {_DISTINCT_RUNS} WHERE run_date IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment_name, run_date, model_name
                                                  ORDER BY start_time DESC, run_id DESC) AS rn FROM r) WHERE rn = 1),
g AS (SELECT experiment_name, run_date, count(*) AS n_candidates,
             bool_and(status = 'FINISHED' AND acc IS NOT NULL) AS all_ok FROM l GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment_name, run_date
                                                  ORDER BY acc DESC, model_name ASC) AS rk
                     FROM l WHERE status = 'FINISHED' AND acc IS NOT NULL) WHERE rk = 1)
SELECT g.experiment_name, g.run_date, g.n_candidates,
       CASE WHEN g.all_ok THEN b.model_name END AS champion,
       CASE WHEN g.all_ok THEN b.acc END AS accuracy,
       CASE WHEN g.all_ok THEN b.run_id END AS run_id
FROM g LEFT JOIN b USING (experiment_name, run_date)"""

RUN_PARAMS_LONG_SQL = f"""
WITH r AS {_DISTINCT_RUNS}
SELECT run_id, experiment_name, 'param' AS kind, e.key AS name, e.value AS value_text,
       TRY_CAST(e.value AS DOUBLE) AS value_num
FROM (SELECT run_id, experiment_name, unnest(map_entries(params)) AS e FROM r)
UNION ALL
SELECT run_id, experiment_name, 'metric', e.key, NULL, e.value
FROM (SELECT run_id, experiment_name, unnest(map_entries(metrics)) AS e FROM r)"""

RUN_KEYS_SQL = f"""
SELECT run_id,
       CASE WHEN regexp_full_match(experiment_name, '[0-9]{{8}}_[0-9]{{6}}')
            THEN try_strptime(experiment_name || '+0000', '%Y%m%d_%H%M%S%z') END AS experiment_start,
       strftime(run_date, '%Y-%m') AS run_month,
       CASE WHEN run_date IS NOT NULL THEN run_name || '.joblib' ELSE 'best_model.pkl' END AS model_file
FROM {_DISTINCT_RUNS}"""

CANDIDATE_DRIFT_SQL = f"""
WITH l AS (SELECT experiment_name, run_date, model_name,
                  CASE WHEN status = 'FINISHED' AND isfinite(metrics['accuracy']) THEN metrics['accuracy'] END AS accuracy
           FROM {_DISTINCT_RUNS} WHERE run_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY experiment_name, run_date, model_name ORDER BY start_time DESC, run_id DESC) = 1),
p AS (SELECT l.*, (SELECT max(o.run_date) FROM l o WHERE o.experiment_name = l.experiment_name AND o.run_date < l.run_date)
                  AS previous_run_date FROM l)
SELECT p.experiment_name, p.run_date, p.model_name, p.accuracy, p.previous_run_date, o.accuracy AS previous_accuracy,
       p.accuracy - o.accuracy AS change
FROM p LEFT JOIN l o ON o.experiment_name = p.experiment_name AND o.run_date = p.previous_run_date AND o.model_name = p.model_name"""
