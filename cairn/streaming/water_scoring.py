"""Streaming validation and scoring of water sensor requests.

The request table is read as a stream with a declared schema. Rejected
requests go to a quarantine table with their errors; accepted ones are scored
by the stored potability model, each ``request_id`` once, at its first
accepted arrival.

Which requests are new is kept in the stream's own keyed state: every id has
the time of the first and of the latest batch that brought it, and it is new as
long as both are the same. A batch writes one folder named after its number in
each table, so a batch that is repeated after a failure replaces what it wrote,
and no batch reads earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.trees import TreeModel, sigmoid
from cairn.sources.requests import WATER_FIELDS, validate_records

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
TABLES = {
    "output": "request_id bigint, station_id bigint, received_at timestamp, probability double, potability int, alert boolean",
    "quarantine": "request_id bigint, station_id bigint, received_at timestamp, errors array<string>",
    "hours": "station_id bigint, hour timestamp, n_requests bigint, n_alerts bigint, newest timestamp",
}
# An hour counts as complete when requests this late have been received.
LATEST_HOURS = 72


def scored_requests(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Every request with ``accepted``, ``errors`` and, where accepted, the model's ``margin``. Works on streams and tables."""
    keep = ["request_id", "station_id", "sent_at", "received_at"]
    valid = validate_records(requests, "body", WATER_FIELDS, keep)
    return model.with_margin(valid, [*keep, "accepted", "errors"]).withColumn("margin", F.when(F.col("accepted"), F.col("margin")))


def first_arrivals(scored: DataFrame) -> DataFrame:
    """One row for each accepted request and for each arrival of a rejected one, with the earliest arrival's values.

    On a stream, ``first_batch`` equals ``last_batch`` only in the batch that brings a request for the first time.
    """
    arrival = F.struct("received_at", "station_id", "sent_at", "margin", "errors")
    return scored.withColumn("batch", F.current_timestamp()).groupBy(
        "request_id", F.when(~F.col("accepted"), F.col("received_at")).alias("rejected_at")).agg(
        F.min_by(arrival, "received_at").alias("first"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"),
    ).select("request_id", "rejected_at", "first.*", "first_batch", "last_batch")


def outcome(arrivals: DataFrame) -> DataFrame:
    """Accepted requests with probability, potability (margin above 0) and whether to raise an alert."""
    return arrivals.where("rejected_at IS NULL").select(
        "request_id", "station_id", "received_at", sigmoid(F.col("margin")).alias("probability"),
        (F.col("margin") > 0).cast("int").alias("potability"), (F.col("margin") <= 0).alias("alert"), "sent_at")


def by_hour(scored: DataFrame) -> DataFrame:
    """Requests and alerts for each station and UTC hour of sending, and the newest arrival among them."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return scored.groupBy("station_id", hour.alias("hour")).agg(
        F.count("*").alias("n_requests"), F.count_if("alert").alias("n_alerts"), F.max("received_at").alias("newest"))


def start_scoring_stream(spark: SparkSession, source_dir: str, model: TreeModel, out_dir: str, available_now: bool = True,
                         max_files: int | None = None, file_glob: str | None = None):
    """Start the stream over the Parquet files of ``source_dir`` (optionally only
    those matching ``file_glob``) and return its ``StreamingQuery``.

    ``out_dir`` gets the tables ``output``, ``quarantine`` and ``hours`` and the
    checkpoint. The state grows with the number of distinct requests; for very
    many, give the session the RocksDB state store.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def write(rows: DataFrame, table: str, batch_id: int) -> None:
        columns = [f.name for f in T.StructType.fromDDL(TABLES[table])]
        rows.select(columns).write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_batch = last_batch").persist()
        scored = outcome(new)
        write(scored, "output", batch_id)
        write(new.where("rejected_at IS NOT NULL"), "quarantine", batch_id)
        write(by_hour(scored), "hours", batch_id)
        new.unpersist()

    stream = first_arrivals(scored_requests(reader.parquet(source_dir), model)).writeStream.outputMode("update").foreachBatch(sink)
    stream = stream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="10 seconds")).start()


def read_stream_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the stream's tables, with the number of the batch that wrote each row."""
    return spark.read.schema(f"{TABLES[table]}, batch_id bigint").parquet(os.path.join(out_dir, table))


def station_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests, alerts and alert rate for each station and hour of sending.

    Each batch adds what it brought for an hour, so a late request corrects an
    hour already reported. ``complete`` tells that requests received 72 hours
    after the hour are in, and ``n_corrections`` how many came later still.
    """
    parts = read_stream_table(spark, out_dir, "hours")
    # One row for each batch; its number of rows does not depend on the requests.
    marks = parts.groupBy("batch_id").agg(F.max("newest").alias("newest")).collect()
    newest, before = None, []
    for mark in sorted(marks, key=lambda m: m["batch_id"]):
        before.append((mark["batch_id"], newest))
        newest = max(filter(None, [newest, mark["newest"]]), default=None)
    known = spark.createDataFrame(before, "batch_id bigint, before timestamp")
    end = F.col("hour") + F.expr(f"INTERVAL {LATEST_HOURS + 1} HOURS")
    return parts.join(F.broadcast(known), "batch_id").groupBy("station_id", "hour").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_alerts").alias("n_alerts"),
        F.coalesce(F.sum(F.when(F.col("before") >= end, F.col("n_requests"))), F.lit(0)).alias("n_corrections"),
    ).withColumn("alert_rate", F.col("n_alerts") / F.col("n_requests")).withColumn(
        "complete", F.coalesce(F.lit(newest).cast("timestamp") >= end, F.lit(False)))
