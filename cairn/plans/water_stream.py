"""Streaming jobs over the table of water scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.functions.trees import load_model
from cairn.session import job_dir
from cairn.sources.tables import read_table, table_path
from cairn.streaming import water_scoring

MODEL = "potability_gbt"


def _scored_stream(spark: SparkSession, tables_dir: str) -> str:
    """Run the stream over all requests; returns the folder of its tables."""
    out = job_dir(spark, "water_stream")
    model = load_model(read_table(spark, tables_dir, "forest_nodes"), MODEL)
    # As a pattern, the table may be one file or a folder of files.
    requests = table_path(tables_dir, "{water_requests}")
    water_scoring.start_scoring_stream(spark, requests, model, out).awaitTermination()
    return out


def water_stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the requests, validate, score accepted ones once per request id,
    quarantine rejected ones and flag non-potable readings; the final output table."""
    return water_scoring.read_stream_table(spark, _scored_stream(spark, tables_dir), "output").drop("batch_id")


def station_alert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-potable readings for each station and hour of sending, late requests included."""
    return water_scoring.station_hours(spark, _scored_stream(spark, tables_dir)).select(
        "station_id", "hour", "n_requests", "n_alerts", "alert_rate")
