"""The streaming scorer equals batch scoring wherever batches end, and survives restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.functions.trees import load_model
from cairn.plans import water_stream
from cairn.sources.tables import read_table
from cairn.streaming import water_scoring

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return load_model(read_table(spark, sf001, "forest_nodes"), water_stream.MODEL)


def run(spark, source, model, out):
    water_scoring.start_scoring_stream(spark, source, model, out, max_files=1, file_glob="*.parquet").awaitTermination()


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stream_equals_batch_wherever_batches_end(spark, data_root, model, tmp_path, table):
    if not os.path.isdir(os.path.join(data_root, table)):
        pytest.skip("no such tables")
    requests = read_table(spark, os.path.join(data_root, table), "water_requests").select(*water_scoring.REQUEST_SCHEMA.fieldNames())
    want = water_scoring.outcome(water_scoring.first_arrivals(water_scoring.scored_requests(requests, model))).persist()
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    third = F.ntile(3).over(Window.orderBy("received_at"))
    parts = requests.withColumn("part", third).persist()
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        if part != 2:
            run(spark, source, model, out)
    run(spark, source, model, out)  # nothing new, so nothing is repeated
    columns = ["request_id", "station_id", "received_at", "potability", "alert"]
    assert rows(water_scoring.read_stream_table(spark, out, "output").select(columns)) == rows(want.select(columns))
    assert rows(water_scoring.station_hours(spark, out).select("station_id", "hour", "n_requests", "n_alerts")) == rows(
        water_scoring.by_hour(want).drop("newest"))
    rejected = water_scoring.scored_requests(requests, model).where("NOT accepted").select("request_id", "received_at").distinct()
    assert rows(water_scoring.read_stream_table(spark, out, "quarantine").select("request_id", "received_at")) == rows(rejected)


def test_requests_may_be_one_file_or_a_folder_of_files(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    for name in ("water_requests", "forest_nodes"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tables / f"{name}.parquet"))
    want = rows(water_stream.station_alert_rates(spark, sf0001))
    assert want and rows(water_stream.station_alert_rates(spark, str(tables))) == want


def test_scores_do_not_depend_on_how_the_table_is_stored(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    for name in ("water_requests", "forest_nodes"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tables / f"{name}.parquet"))
    want = rows(water_stream.water_stream_score(spark, sf0001))
    assert want and rows(water_stream.water_stream_score(spark, str(tables))) == want
