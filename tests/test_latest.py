"""The latest earlier row of a key, across days and with ties."""

import datetime as dt

from cairn.operators.latest import latest_before


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_latest_before(spark):
    left = spark.createDataFrame([(1, 10, at(1, 5)), (2, 10, at(9)), (3, 10, at(1, 1)), (4, 20, at(9)), (5, None, at(9)), (6, 10, None), (2, 10, at(9))],
                                 "id long, station long, taken timestamp")
    right = spark.createDataFrame([(10, at(1, 5), 7, "same moment, lower"), (10, at(1, 5), 8, "same moment"), (10, at(1, 6), 1, "later that day"),
                                   (10, at(4), 2, "days before"), (10, at(10), 3, "too late"), (30, at(1), 4, "other"), (10, None, 9, "no time")],
                                  "station long, sent timestamp, n long, said string")
    got = sorted((r["id"], r["found"]) for r in latest_before(left, right, "station", "taken", "sent", "n", "said", "found").collect())
    assert got == [(1, "same moment"), (2, "days before"), (2, "days before"), (3, None), (4, None), (5, None), (6, None)]
