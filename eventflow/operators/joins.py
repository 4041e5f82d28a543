"""Joins: time-window joins, interval joins and as-of lookups of a changing setting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.scan import KeyedScan
from eventflow.operators.windows import window_start

DEFAULT_BROADCAST_ROWS = 200_000


def window_join(left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str,
                size_ms: int) -> DataFrame:
    """Inner join of rows with equal ``key`` whose times fall in the same tumbling window.

    The window start is part of the equi-join key, so a hot key only pairs
    rows of the same window and AQE can split skewed partitions.
    """
    lw = left.withColumn("window_start", window_start(ts_left, size_ms))
    rw = right.withColumn("window_start", window_start(ts_right, size_ms))
    return lw.join(rw, [key, "window_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str,
                  lower_ms: int, upper_ms: int, lower_inclusive: bool = True,
                  upper_inclusive: bool = True) -> DataFrame:
    """Inner join on ``key`` with ``ts_left + lower <= ts_right <= ts_left + upper``.

    Both sides get a time bucket as wide as the interval.  A left row lists
    the (at most two) buckets its interval touches, so the equi-join key is
    ``(key, bucket)`` and a hot key is paired only within nearby time.
    """
    width = max(1, upper_ms - lower_ms)
    lo = F.col(ts_left) + F.lit(lower_ms)
    hi = F.col(ts_left) + F.lit(upper_ms)
    first_b = F.floor(lo / F.lit(width)).cast("long")
    last_b = F.floor(hi / F.lit(width)).cast("long")
    lb = left.withColumn("_bucket", F.explode(F.sequence(first_b, last_b)))
    rb = right.withColumn("_bucket", F.floor(F.col(ts_right) / F.lit(width)).cast("long"))
    lower_ok = (F.col(ts_right) >= lo) if lower_inclusive else (F.col(ts_right) > lo)
    upper_ok = (F.col(ts_right) <= hi) if upper_inclusive else (F.col(ts_right) < hi)
    joined = lb.join(rb, [key, "_bucket"], "inner").where(lower_ok & upper_ok)
    return joined.drop("_bucket")


def asof_setting(data: DataFrame, settings: DataFrame, ts: str, setting_ts: str, setting_seq: str,
                 value: str, out: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the setting in force at each data row's ``ts``.

    The setting in force is the one with the largest ``setting_ts <= ts``,
    the larger ``setting_seq`` winning among equal times; null before the
    first one.

    When the settings table is small (its row count is checked against
    ``max_broadcast_rows``) it is broadcast: validity ranges are cut into
    equal time buckets so the join is an equi-join on the bucket plus a range
    check, never a nested loop over every setting.  Otherwise both inputs are
    merged in time order and a chunked running maximum carries the latest
    setting forward.
    """
    settings = settings.select(F.col(setting_ts).alias("_s_ts"), F.col(setting_seq).alias("_s_seq"),
                               F.col(value).alias("_s_val"))
    n = settings.count()
    if n == 0:
        return data.withColumn(out, F.lit(None).cast(settings.schema["_s_val"].dataType))
    if n <= max_broadcast_rows:
        return _asof_broadcast(data, settings, ts, out, n)
    return _asof_scan(data, settings, ts, out, rows_per_chunk)


def _asof_broadcast(data: DataFrame, settings: DataFrame, ts: str, out: str, n: int) -> DataFrame:
    lo, hi = settings.agg(F.min("_s_ts"), F.max("_s_ts")).first()
    width = max(1, math.ceil((hi - lo + 1) / n))
    last_bucket = (hi - lo) // width
    ordered = Window.orderBy("_s_ts", "_s_seq")
    ranges = (settings.withColumn("_to", F.lead("_s_ts").over(ordered))
              .where(F.col("_to").isNull() | (F.col("_to") > F.col("_s_ts"))))
    end_bucket = F.when(F.col("_to").isNull(), F.lit(last_bucket)).otherwise(
        F.floor((F.col("_to") - 1 - lo) / width).cast("long"))
    ranges = ranges.withColumn("_b", F.explode(F.sequence(
        F.floor((F.col("_s_ts") - lo) / width).cast("long"), end_bucket)))
    bucket = F.least(F.greatest(F.floor((F.col(ts) - lo) / width).cast("long"), F.lit(0)), F.lit(last_bucket))
    tagged = data.withColumn("_b", bucket)
    cond = ((tagged["_b"] == ranges["_b"]) & (tagged[ts] >= ranges["_s_ts"])
            & (ranges["_to"].isNull() | (tagged[ts] < ranges["_to"])))
    joined = tagged.join(F.broadcast(ranges), cond, "left")
    return joined.drop(ranges["_b"]).drop(tagged["_b"]).drop("_s_ts", "_s_seq", "_to").withColumnRenamed(
        "_s_val", out)


def _asof_scan(data: DataFrame, settings: DataFrame, ts: str, out: str,
               rows_per_chunk: int | None) -> DataFrame:
    cols, value_type = data.columns, settings.schema["_s_val"].dataType.simpleString()
    d = data.select(*[F.col(c) for c in cols], F.lit(1).alias("_kind"),
                    F.lit(None).cast(f"struct<_s_ts:bigint,_s_seq:bigint,_s_val:{value_type}>").alias("_s"),
                    F.col(ts).alias("_t"), F.lit(0).cast("long").alias("_tie"))
    s = settings.select(*[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in cols],
                        F.lit(0).alias("_kind"),
                        F.struct("_s_ts", "_s_seq", "_s_val").alias("_s"),
                        F.col("_s_ts").alias("_t"), F.col("_s_seq").alias("_tie"))
    scan = KeyedScan(d.unionByName(s), [], ["_t", "_kind", "_tie"], rows_per_chunk=rows_per_chunk)
    scan = scan.running({"_in_force": ("max", F.col("_s"))})
    res = scan.result().where(F.col("_kind") == 1)
    return res.withColumn(out, F.col("_in_force._s_val")).select(*cols, out)
