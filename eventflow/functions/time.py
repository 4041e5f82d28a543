"""Event-time and processing-time columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC timestamp (for ``withWatermark`` and ``window``)."""
    return F.timestamp_millis(F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms)


def time_columns(df: DataFrame, ts_ms: str, event: str = "et", processing: str | None = "pt") -> DataFrame:
    """Add an event-time column from ``ts_ms`` and, optionally, the processing time.

    Processing time is ``current_timestamp()``: one value per query (per
    micro-batch on a stream), so it is reproducible within a batch.
    """
    out = df.withColumn(event, event_time(ts_ms))
    return out.withColumn(processing, F.current_timestamp()) if processing else out
