"""Watermarks of a stream merged from a JSON and a CSV topic.

Rows hold topic, kpart, koffset, broker_ts and ts and are taken in order of arrival.
A column ``is_new``, if there is one, is false for rows remembered from earlier
micro-batches: they move watermarks, but get none themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import KeyedScan
from eventflow.sources.topics import CLICK_CSV, CLICK_JSON, MESSAGE_ID

ARRIVAL = ["broker_ts", "topic", "kpart", "koffset"]


def slower_watermark(rows: DataFrame, delay_ms: int, rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``wm``, the smaller of both inputs' watermarks; null until both have one.

    Each input's watermark is the largest ts of its own earlier messages minus the delay.
    """
    scan = KeyedScan(rows, [], ARRIVAL, rows_per_chunk=rows_per_chunk, dedupe_on=MESSAGE_ID)
    scan = scan.running({"_mj": ("max", F.when(F.col("topic") == CLICK_JSON, F.col("ts"))),
                         "_mc": ("max", F.when(F.col("topic") == CLICK_CSV, F.col("ts")))}, include_current=False)
    both = F.col("_mj").isNotNull() & F.col("_mc").isNotNull()
    slower = F.when(both, F.least("_mj", "_mc") - F.lit(delay_ms + 1))
    return scan.result().withColumn("wm", slower).drop("_mj", "_mc")


def active_watermark(rows: DataFrame, delay_ms: int, idle_ms: int, rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``wm``, the smallest watermark among the active inputs.

    An input counts as idle at a message when its latest message arrived
    (``broker_ts``) more than ``idle_ms`` earlier; it then no longer delays
    windows.  An input without any message yet is waited for as long, counted
    from the first message of all.  ``wm`` never falls when an input returns.
    """
    scan = KeyedScan(rows, [], ARRIVAL, rows_per_chunk=rows_per_chunk, dedupe_on=MESSAGE_ID)
    is_json, is_csv = F.col("topic") == CLICK_JSON, F.col("topic") == CLICK_CSV
    scan = scan.running({"_mj": ("max", F.when(is_json, F.col("ts"))), "_mc": ("max", F.when(is_csv, F.col("ts"))),
                         "_lj": ("max", F.when(is_json, F.col("broker_ts"))),
                         "_lc": ("max", F.when(is_csv, F.col("broker_ts"))),
                         "_first": ("min", F.col("broker_ts"))}, include_current=False)
    now = F.unix_micros("broker_ts")

    def active(last: Column, mine: Column) -> Column:
        since = F.coalesce(last, F.col("_first"), F.col("broker_ts"))
        return mine | (now - F.unix_micros(since) <= idle_ms * 1000)

    aj, ac = active(F.col("_lj"), is_json), active(F.col("_lc"), is_csv)
    wj, wc = F.col("_mj") - F.lit(delay_ms + 1), F.col("_mc") - F.lit(delay_ms + 1)
    smallest = (F.when(aj & ac, F.when(wj.isNotNull() & wc.isNotNull(), F.least(wj, wc)))
                .when(aj, wj).otherwise(wc))
    if "is_new" in rows.columns:
        smallest = F.when(F.col("is_new"), smallest)
    scan = scan.with_columns({"_now": smallest}).running({"wm": ("max", F.col("_now"))})
    return scan.result().drop("_mj", "_mc", "_lj", "_lc", "_first", "_now")
