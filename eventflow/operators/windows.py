"""Event-time windows on epoch-millisecond columns.

Windows are ``[start, end)`` and aligned to epoch 0, as bigint milliseconds.
Window bounds are plain integer arithmetic, so they stay inside whole-stage
code generation and need no timestamp conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.pmod(ts, F.lit(size_ms).cast("long"))


def tumbling(df: DataFrame, ts: str, size_ms: int,
             start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window holding each row."""
    return df.withColumn(start, window_start(ts, size_ms)).withColumn(end, F.col(start) + F.lit(size_ms))


def sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int,
            start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window) for windows of ``size_ms`` starting every ``slide_ms``."""
    per_row = -(-size_ms // slide_ms)
    last = window_start(ts, slide_ms)
    starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda i: last - i.cast("long") * slide_ms),
        lambda s: s + F.lit(size_ms) > F.col(ts))
    return (df.withColumn(start, F.explode(starts))
            .withColumn(end, F.col(start) + F.lit(size_ms)))


def window_counts(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key and window (``window_start``/``window_end`` already added)."""
    return df.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias(name))


def number_sessions(scan, ts: str, gap: int, name: str = "_session"):
    """Number the sessions of each key of a ``KeyedScan`` ordered by ``ts``: a gap over ``gap`` starts a new one.

    Rows exactly ``gap`` apart stay together.
    """
    scan = scan.previous({"_prev_ts": F.col(ts)})
    scan = scan.with_columns({"_new": (F.col("_prev_ts").isNull()
                                       | (F.col(ts) - F.col("_prev_ts") > gap)).cast("int")})
    return scan.running({name: ("sum", F.col("_new"))})


def gap_sessions(scan, ts: str, gap_ms: int, start: str, end: str, count: str):
    """One row per session (see ``number_sessions``) with its first ts, last ts + gap, and row count."""
    scan = number_sessions(scan, ts, gap_ms)
    return (scan.result()
            .groupBy(*scan.keys, "_session")
            .agg(F.min(ts).alias(start), (F.max(ts) + F.lit(gap_ms)).alias(end),
                 F.count(F.lit(1)).alias(count))
            .drop("_session"))
