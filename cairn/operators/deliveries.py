"""Delivery statistics of a request feed: copies, re-deliveries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_stats(requests: DataFrame, group: str = "station_id", late_seconds: int = 3600) -> DataFrame:
    """Per group: rows, distinct requests, re-deliveries (a request received at
    more than one time), exact repeats (same request and arrival), and delay
    from sending to receipt.

    Distinct counts are computed from a first aggregate on ``(group, request,
    arrival)``, which combines copies map-side, so a hot group is never
    gathered row by row in one task.
    """
    delay = F.col("received_at").cast("double") - F.col("sent_at").cast("double")
    arrivals = requests.groupBy(group, "request_id", "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(delay).alias("_delay"))
    per_request = arrivals.groupBy(group, "request_id").agg(
        F.count(F.lit(1)).alias("_arrivals"), F.sum("_copies").alias("_rows"),
        F.sum(F.when(F.col("_delay") > late_seconds, F.col("_copies")).otherwise(0)).alias("_late"),
        F.sum(F.col("_delay") * F.col("_copies")).alias("_delay_sum"), F.max("_delay").alias("_delay_max"))
    return per_request.groupBy(group).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("_arrivals") - 1).alias("n_redeliveries"),
        (F.sum("_rows") - F.sum("_arrivals")).alias("n_repeats"),
        (F.sum("_late") / F.sum("_rows")).alias("late_share"),
        (F.sum("_delay_sum") / F.sum("_rows")).alias("mean_delay_seconds"),
        F.max("_delay_max").alias("max_delay_seconds"),
    )
