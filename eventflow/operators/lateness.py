"""Watermarks, late rows and allowed lateness on ordered input.

The watermark at a row is the largest event time of all *earlier* rows (in
arrival order) minus a delay minus 1 ms.  A window closes when the watermark
reaches ``end - 1``; with allowed lateness it still accepts rows until the
watermark reaches ``end - 1 + lateness``.  The running maximum is a chunked
global scan, so it never funnels the stream through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import KeyedScan

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_watermark(df: DataFrame, order: Sequence[str], ts: str, delay_ms: int,
                   name: str = "wm", dedupe_on=None, rows_per_chunk: int | None = None,
                   watermark_source: Column | None = None) -> DataFrame:
    """Add ``name``: max event time of earlier rows - ``delay_ms`` - 1 (null at the first row).

    ``watermark_source`` (default ``ts``) is the value that moves the
    watermark; rows where it is null do not move it.
    """
    source = F.col(ts) if watermark_source is None else watermark_source
    scan = KeyedScan(df, [], order, rows_per_chunk=rows_per_chunk, dedupe_on=dedupe_on)
    scan = scan.running({"_max_before": ("max", source)}, include_current=False)
    out = scan.result()
    return out.withColumn(name, F.col("_max_before") - F.lit(delay_ms + 1)).drop("_max_before")


def lateness_class(wm: Column, window_end: Column, lateness_ms: int) -> Column:
    """``on_time``, ``late`` (accepted by allowed lateness) or ``dropped``."""
    return (F.when(wm.isNull() | (wm < window_end - 1), F.lit(ON_TIME))
            .when(wm < window_end - 1 + F.lit(lateness_ms), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def corrected_counts(classified: DataFrame, keys: Sequence[str], cls: str = "lateness") -> DataFrame:
    """Counts emitted per key and window under allowed lateness.

    With ``o`` on-time and ``k`` late rows the window emits ``o`` when it
    closes (if ``o > 0``) and one corrected count per late row:
    ``o, o+1, ..., o+k`` (or ``1..k`` when ``o = 0``).
    """
    g = (classified.where(F.col(cls) != DROPPED)
         .groupBy(*keys, "window_start", "window_end")
         .agg(F.count_if(F.col(cls) == ON_TIME).alias("_o"), F.count_if(F.col(cls) == LATE).alias("_k")))
    first = F.when(F.col("_o") > 0, F.col("_o")).otherwise(F.lit(1))
    return (g.withColumn("cnt", F.explode(F.sequence(first, F.col("_o") + F.col("_k"))))
            .drop("_o", "_k"))
