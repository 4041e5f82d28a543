"""What brings visitors to the site and where they go: campaigns, parameters, paths, new visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.table_functions import register_url_parameters
from eventflow.operators.scan import KeyedScan
from eventflow.plans.clicks import HOUR_MS, over_sessions
from eventflow.sources.tables import distinct_records, read_table


def url_parameter_values(spark: SparkSession, base: str) -> DataFrame:
    """How often each query parameter and value occurs in clicked URLs, in how many clicks and by how many users."""
    register_url_parameters(spark)
    clicks = distinct_records(read_table(spark, base, "page_events").where("contains(url, '?')"), "user_name", "url")
    found = spark.sql("SELECT seq, user_name, name, value FROM {clicks}, LATERAL url_parameters(url)", clicks=clicks)
    # Pieces are added up per click and then per user, so that distinct counts are plain sums.
    per_click = found.groupBy("name", "value", "user_name", "seq").agg(F.count(F.lit(1)).alias("uses"))
    per_user = per_click.groupBy("name", "value", "user_name").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("clicks"))
    return per_user.groupBy("name", "value").agg(
        F.sum("uses").alias("uses"), F.sum("clicks").alias("clicks"), F.count("user_name").alias("users"))


URL_PARAMETER_VALUES_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url FROM page_events WHERE contains(url, '?')),
p AS (SELECT seq, user_name, unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS piece FROM r),
s AS (SELECT *, strpos(piece, '=') AS cut FROM p WHERE piece <> '')
SELECT CASE WHEN cut > 0 THEN left(piece, cut - 1) ELSE piece END AS name,
       CASE WHEN cut > 0 THEN substr(piece, cut + 1) END AS value,
       count(*) AS uses, count(DISTINCT seq) AS clicks, count(DISTINCT user_name) AS users
FROM s GROUP BY ALL
"""


def campaign_report(spark: SparkSession, base: str, gap_ms: int = 3_000, rows_per_chunk: int | None = None) -> DataFrame:
    """Visits, clicks, bounces and checkouts by the campaign that a visit's first URL names."""
    visits = over_sessions(spark, base, gap_ms, rows_per_chunk, lambda scan: scan.result().where(
        F.col("url").isNotNull()).groupBy("user_name", "_session").agg(
        F.min_by("url", F.struct("ts", "seq")).alias("landing"), F.count(F.lit(1)).alias("clicks"),
        F.max(F.substring_index("url", "?", 1) == "/checkout").alias("checkout")))
    pieces = F.when(F.contains("landing", F.lit("?")), F.split(F.expr("substr(landing, instr(landing, '?') + 1)"), "&"))
    named = F.get(F.filter(pieces, lambda piece: piece.startswith("utm_campaign=")), F.lit(0))
    return visits.groupBy(F.substr(named, F.lit(len("utm_campaign=") + 1)).alias("campaign")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("clicks").alias("clicks"), F.count_if(F.col("clicks") == 1).alias("bounces"),
        F.count_if("checkout").alias("checkouts"), (F.count_if("checkout") / F.count(F.lit(1))).alias("checkout_share"))


_VISITS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM page_events WHERE user_name IS NOT NULL),
p AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) > 3000, true)::INT AS fresh FROM r),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_name ORDER BY ts, seq) AS visit FROM p)
"""

CAMPAIGN_REPORT_SQL = _VISITS_SQL + """,
s AS (SELECT first(url ORDER BY ts, seq) AS landing, count(*) AS clicks,
             bool_or(split_part(url, '?', 1) = '/checkout') AS checkout
      FROM v WHERE url IS NOT NULL GROUP BY user_name, visit),
c AS (SELECT *, list_filter(string_split(substr(landing, strpos(landing, '?') + 1), '&'),
                            lambda x: starts_with(x, 'utm_campaign='))[1] AS piece FROM s)
SELECT CASE WHEN contains(landing, '?') THEN substr(piece, 14) END AS campaign, count(*) AS visits,
       sum(clicks)::BIGINT AS clicks, count(*) FILTER (WHERE clicks = 1) AS bounces,
       count(*) FILTER (WHERE checkout) AS checkouts, count(*) FILTER (WHERE checkout) / count(*) AS checkout_share
FROM c GROUP BY ALL
"""


def url_conversion_paths(spark: SparkSession, base: str, gap_ms: int = 3_000, rows_per_chunk: int | None = None) -> DataFrame:
    """For every landing URL, how many sessions go on to each other URL, and after how many steps."""
    def reached(scan: KeyedScan) -> DataFrame:
        # Of the clicks so far, the landing is the earliest in the latest session.
        shown = scan.where(F.col("url").isNotNull()).row_number("_number")
        shown = shown.running({"_landing": ("max", F.struct("_session", (-F.col("_number")).alias("back"), "url"))}).result()
        shown = shown.select("user_name", "_session", "url", F.col("_landing.url").alias("landing_url"),
                             (F.col("_number") + F.col("_landing.back")).alias("step"))
        return shown.groupBy("user_name", "_session", "landing_url", "url").agg(F.min("step").alias("steps"))

    paths = over_sessions(spark, base, gap_ms, rows_per_chunk, reached).groupBy("landing_url", "url").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("steps").alias("min_steps"), F.avg("steps").alias("mean_steps"),
        F.max("steps").alias("max_steps"))
    # Every session reaches its landing URL after no step. The filters use all columns so that both sides of the
    # join need the same ones, and the paths are counted once.
    totals = paths.where("min_steps = 0 AND mean_steps = 0 AND max_steps = 0 AND url IS NOT NULL").select(
        "landing_url", F.col("sessions").alias("all_sessions"))
    return paths.where("min_steps > 0").join(totals, "landing_url").select(
        "landing_url", "url", "sessions", (F.col("sessions") / F.col("all_sessions")).alias("share"), "min_steps",
        "mean_steps", "max_steps")


URL_CONVERSION_PATHS_SQL = _VISITS_SQL + """,
n AS (SELECT *, row_number() OVER w - 1 AS step, first(url) OVER w AS landing_url FROM v WHERE url IS NOT NULL
      WINDOW w AS (PARTITION BY user_name, visit ORDER BY ts, seq)),
f AS (SELECT user_name, visit, landing_url, url, min(step) AS steps FROM n GROUP BY ALL),
t AS (SELECT landing_url, count(*) AS n FROM f WHERE steps = 0 GROUP BY ALL)
SELECT landing_url, url, count(*) AS sessions, count(*) / any_value(t.n) AS share, min(steps) AS min_steps,
       avg(steps) AS mean_steps, max(steps) AS max_steps
FROM f JOIN t USING (landing_url) WHERE steps > 0 GROUP BY ALL
"""


def hourly_new_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, how many visitors there are, and how many of them come for the first time."""
    clicks = read_table(spark, base, "page_events").where(F.col("user_name").isNotNull())
    present = clicks.select("user_name", (F.floor(F.col("ts") / HOUR_MS) * HOUR_MS).alias("hour_start")).distinct()
    first = present.groupBy("user_name").agg(F.min("hour_start").alias("first_hour"))
    is_new = F.col("hour_start") == F.col("first_hour")
    return present.join(first, "user_name").groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(is_new).alias("new_visitors"),
        F.count_if(~is_new).alias("returning_visitors"))


HOURLY_NEW_VISITORS_SQL = """
WITH h AS (SELECT DISTINCT user_name, ts - ts % 3600000 AS hour_start FROM page_events WHERE user_name IS NOT NULL),
f AS (SELECT *, min(hour_start) OVER (PARTITION BY user_name) = hour_start AS is_new FROM h)
SELECT hour_start, count(*) AS visitors, count(*) FILTER (WHERE is_new) AS new_visitors,
       count(*) FILTER (WHERE NOT is_new) AS returning_visitors FROM f GROUP BY ALL
"""
