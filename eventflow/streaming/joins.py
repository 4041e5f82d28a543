"""Joins of two live streams.

Both sides of a join are kept in state only as long as the watermark leaves a partner
possible, so state doesn't grow with the length of the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(rows: DataFrame, ts_ms: str, delay: str, name: str) -> DataFrame:
    """``rows`` with the timestamp ``name`` of its milliseconds ``ts_ms``, as watermark column."""
    return rows.withColumn(name, F.timestamp_millis(F.col(ts_ms))).withWatermark(name, delay)


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, before_ms: int,
                         after_ms: int, delay: str) -> DataFrame:
    """Pairs of equal ``key`` whose right time lies from ``before_ms`` before the left one to ``after_ms`` after it.

    Both bounds are included.  Columns other than ``key`` need different names; rows
    may come ``delay`` late on either side.
    """
    left = with_event_time(left.withColumnRenamed(key, "left_key"), left_ts, delay, "left_time")
    right = with_event_time(right, right_ts, delay, "right_time")
    milliseconds = lambda n: F.expr(f"INTERVAL {n / 1000:.3f} SECONDS")
    pairs = left.join(right, (F.col("left_key") == F.col(key))
                      & (F.col("right_time") >= F.col("left_time") - milliseconds(before_ms))
                      & (F.col("right_time") <= F.col("left_time") + milliseconds(after_ms)))
    return pairs.drop("left_key", "left_time", "right_time")


def window_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size: str,
                       delay: str) -> DataFrame:
    """Pairs of equal ``key`` whose times fall into the same tumbling window, with its ``window_start``."""
    left = with_event_time(left.withColumnRenamed(key, "left_key"), left_ts, delay, "left_time")
    right = with_event_time(right, right_ts, delay, "right_time")
    left = left.withColumn("left_window", F.window("left_time", size))
    right = right.withColumn("right_window", F.window("right_time", size))
    pairs = left.join(right, (F.col("left_key") == F.col(key)) & (F.col("left_window") == F.col("right_window")))
    return (pairs.withColumn("window_start", F.unix_millis("left_window.start"))
            .drop("left_key", "left_time", "right_time", "left_window", "right_window"))


#: A row with this time (in the year 2255) says that a stream has ended; it moves the watermark past everything else.
END_OF_STREAM_MS = 9_000_000_000_000
