"""Late-data jobs over the click stream: allowed lateness, side outputs, closed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.lateness import DROPPED, LATE, corrected_counts, lateness_class, with_watermark
from eventflow.operators.ranking import top_n
from eventflow.operators.windows import tumbling
from eventflow.session import new_output_dir
from eventflow.sinks.stored import store
from eventflow.sources.tables import read_table


def classify_clicks(spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                    lateness_ms: int = 5_000, rows_per_chunk: int | None = None) -> DataFrame:
    """Every click (once per seq) with its window, watermark and lateness class."""
    rows = read_table(spark, base, "page_events")
    marked = with_watermark(rows, ["seq"], "ts", delay_ms, dedupe_on="seq", rows_per_chunk=rows_per_chunk)
    marked = tumbling(marked, "ts", size_ms)
    return marked.withColumn("lateness", lateness_class(F.col("wm"), F.col("window_end"), lateness_ms))


def late_window_counts(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Per-URL 10 s counts with 2 s delay and 5 s allowed lateness, one corrected count per late click."""
    classified = classify_clicks(spark, base, rows_per_chunk=rows_per_chunk).where(F.col("url").isNotNull())
    return corrected_counts(classified, ["url"]).select("url", "window_start", "window_end", "cnt")


_CLASSIFIED_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url, ts, arrival_ts FROM page_events),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts - ts % 10000 AS ws FROM r),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                     WHEN wm < ws + 9999 + 5000 THEN 'late' ELSE 'dropped' END AS cls FROM m)
"""

LATE_WINDOW_COUNTS_SQL = _CLASSIFIED_SQL + """,
g AS (SELECT url, ws, count(*) FILTER (WHERE cls = 'on_time') AS o, count(*) FILTER (WHERE cls = 'late') AS k
      FROM c WHERE url IS NOT NULL AND cls <> 'dropped' GROUP BY ALL)
SELECT url, ws AS window_start, ws + 10000 AS window_end,
       unnest(range(CASE WHEN o > 0 THEN o ELSE 1 END, o + k + 1)) AS cnt FROM g
"""


def late_rows_side_output(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Clicks too late even for the allowed lateness, kept whole."""
    rows = read_table(spark, base, "page_events")
    marked = with_watermark(rows, ["seq"], "ts", 2_000, dedupe_on="seq", rows_per_chunk=rows_per_chunk)
    marked = tumbling(marked, "ts", 10_000)
    dropped = marked.where(lateness_class(F.col("wm"), F.col("window_end"), 5_000) == DROPPED)
    return dropped.select("seq", "user_name", "url", "ts", "arrival_ts")


LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSIFIED_SQL + """
SELECT seq, user_name, url, ts, arrival_ts FROM c WHERE cls = 'dropped'
"""


def late_click_share_hourly(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Per hour, how many clicks come late or too late for their 10 s window, and their share."""
    hours = tumbling(classify_clicks(spark, base, rows_per_chunk=rows_per_chunk), "ts", 3_600_000, "hour_start", "_end")
    counts = hours.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("lateness") == LATE).alias("late"),
        F.count_if(F.col("lateness") == DROPPED).alias("too_late"))
    return counts.withColumn("late_share", (F.col("late") + F.col("too_late")) / F.col("clicks"))


LATE_CLICK_SHARE_HOURLY_SQL = _CLASSIFIED_SQL + """
SELECT ts - ts % 3600000 AS hour_start, count(*) AS clicks, count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'dropped') AS too_late, count(*) FILTER (WHERE cls <> 'on_time') / count(*) AS late_share
FROM c GROUP BY ALL
"""


def closed_window_top_urls(df: DataFrame, n: int = 2) -> DataFrame:
    """Top ``n`` URLs per window among rows that arrived before their window closed."""
    kept = df.where((F.col("wm").isNull() | (F.col("window_end") - 1 > F.col("wm"))) & F.col("url").isNotNull())
    counts = kept.groupBy("window_start", "window_end", "url").agg(F.count(F.lit(1)).alias("cnt"))
    top = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "url", "cnt")


def top_urls_tumbling(spark: SparkSession, base: str, rows_per_chunk: int | None = None,
                      table: str | None = None) -> DataFrame:
    """Top two URLs per 10 s window with 2 s of allowed disorder, stored in the folder ``table``, each window once.

    Late clicks are dropped.
    """
    rows = read_table(spark, base, "page_events").select("seq", "url", "ts")
    marked = tumbling(with_watermark(rows, ["seq"], "ts", 2_000, dedupe_on="seq",
                                     rows_per_chunk=rows_per_chunk), "ts", 10_000)
    return store(closed_window_top_urls(marked), table or new_output_dir(spark, "top_urls"), ["window_start", "rank"])


TOP_URLS_TUMBLING_SQL = """
WITH r AS (SELECT DISTINCT seq, url, ts FROM page_events),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts - ts % 10000 AS ws FROM r),
c AS (SELECT ws, url, count(*) AS cnt FROM m WHERE url IS NOT NULL AND (wm IS NULL OR ws + 9999 > wm) GROUP BY ALL)
SELECT ws AS window_start, ws + 10000 AS window_end, rank::INT AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rank FROM c) WHERE rank <= 2
"""
