"""Click-stream jobs over ``page_events``: windows, sessions, routing, rankings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.changes import changelog
from eventflow.operators.ranking import first_rows, top_n
from eventflow.operators.scan import KeyedScan, per_key
from eventflow.operators.windows import gap_sessions, number_sessions, sliding, tumbling, window_counts
from eventflow.session import new_output_dir
from eventflow.sources.tables import distinct_records, read_table

HOUR_MS = 3_600_000
NAMED_USERS = ("guest", "crawler-7")


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_events")


# ---------------------------------------------------------------- windows

def top_urls_sliding(spark: SparkSession, base: str, size_ms: int = 10_000,
                     slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """The ``n`` most-clicked URLs of every sliding window, ties by URL."""
    rows = distinct_records(clicks(spark, base).where(F.col("url").isNotNull()), "url", "ts")
    counts = window_counts(sliding(rows, "ts", size_ms, slide_ms), ["url"])
    top = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "url", "cnt")


TOP_URLS_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT seq, url, ts FROM page_events WHERE url IS NOT NULL),
w AS (SELECT url, ts - ts % 5000 - k * 5000 AS ws FROM r, (VALUES (0), (1)) t(k)),
c AS (SELECT ws AS window_start, ws + 10000 AS window_end, url, count(*) AS cnt FROM w GROUP BY ALL)
SELECT window_start, window_end, rank::INT AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM c)
WHERE rank <= 2
"""


def hourly_url_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hourly page views, distinct visitors and views per visitor per URL."""
    rows = distinct_records(clicks(spark, base).where(F.col("url").isNotNull()), "url", "user_name", "ts")
    agg = (tumbling(rows, "ts", HOUR_MS)
           .groupBy("url", "window_start", "window_end")
           .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_name").alias("uv")))
    return agg.withColumn("ratio", F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")))


HOURLY_URL_TRAFFIC_SQL = """
WITH r AS (SELECT DISTINCT seq, url, user_name, ts FROM page_events WHERE url IS NOT NULL)
SELECT url, ts - ts % 3600000 AS window_start, ts - ts % 3600000 + 3600000 AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv,
       CASE WHEN count(DISTINCT user_name) > 0 THEN count(*) / count(DISTINCT user_name) END AS ratio
FROM r GROUP BY ALL
"""


def url_unique_users_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per URL per hour from mergeable HLL sketches.

    Copies of a record do not change a distinct count, so no de-duplication
    shuffle is needed.  Sketches are exact for small counts; ``lg_k`` 14 gives
    a relative standard error below 1%.
    """
    rows = clicks(spark, base).where(F.col("url").isNotNull() & F.col("user_name").isNotNull())
    return (tumbling(rows, "ts", HOUR_MS)
            .groupBy("url", "window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("uv_est")))


def user_tumbling_counts(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Clicks per user per tumbling window."""
    rows = distinct_records(clicks(spark, base).where(F.col("user_name").isNotNull()), "user_name", "ts")
    return window_counts(tumbling(rows, "ts", size_ms), ["user_name"])


USER_TUMBLING_COUNTS_SQL = """
SELECT user_name, ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT seq, user_name, ts FROM page_events WHERE user_name IS NOT NULL) GROUP BY ALL
"""


def global_tumbling_counts(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """All clicks per tumbling window."""
    rows = distinct_records(clicks(spark, base), "ts")
    return window_counts(tumbling(rows, "ts", size_ms), [])


GLOBAL_TUMBLING_COUNTS_SQL = """
SELECT ts - ts % 5000 AS window_start, ts - ts % 5000 + 5000 AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT seq, ts FROM page_events) GROUP BY ALL
"""


def url_sliding_counts(spark: SparkSession, base: str, size_ms: int = 10_000,
                       slide_ms: int = 5_000) -> DataFrame:
    """Clicks per URL per sliding window."""
    rows = distinct_records(clicks(spark, base).where(F.col("url").isNotNull()), "url", "ts")
    return window_counts(sliding(rows, "ts", size_ms, slide_ms), ["url"]).select(
        "url", "window_start", "window_end", "cnt")


URL_SLIDING_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, url, ts FROM page_events WHERE url IS NOT NULL)
SELECT url, ts - ts % 5000 - k * 5000 AS window_start, ts - ts % 5000 - k * 5000 + 10000 AS window_end,
       count(*) AS cnt
FROM r, (VALUES (0), (1)) t(k) GROUP BY ALL
"""


def global_sliding_counts(spark: SparkSession, base: str, size_ms: int = 10_000,
                          slide_ms: int = 5_000) -> DataFrame:
    """All clicks per sliding window."""
    rows = distinct_records(clicks(spark, base), "ts")
    return window_counts(sliding(rows, "ts", size_ms, slide_ms), [])


GLOBAL_SLIDING_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM page_events)
SELECT ts - ts % 5000 - k * 5000 AS window_start, ts - ts % 5000 - k * 5000 + 10000 AS window_end,
       count(*) AS cnt
FROM r, (VALUES (0), (1)) t(k) GROUP BY ALL
"""


def arrival_time_url_counts(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Clicks per URL per tumbling window of arrival (processing) time."""
    rows = distinct_records(clicks(spark, base).where(F.col("url").isNotNull()), "url", "arrival_ts")
    w = F.window("arrival_ts", size)
    return (rows.groupBy("url", w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


ARRIVAL_TIME_URL_COUNTS_SQL = """
SELECT url, to_timestamp(floor(epoch_us(arrival_ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(arrival_ts) / 10000000) * 10 + 10) AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT seq, url, arrival_ts FROM page_events WHERE url IS NOT NULL) GROUP BY ALL
"""


def arrival_time_sliding_counts(spark: SparkSession, base: str, size: str = "10 seconds",
                                slide: str = "5 seconds") -> DataFrame:
    """All clicks per sliding window of arrival (processing) time."""
    w = F.window("arrival_ts", size, slide)
    return (distinct_records(clicks(spark, base), "arrival_ts").groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


ARRIVAL_TIME_SLIDING_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, epoch_us(arrival_ts) // 5000000 - k AS slide FROM page_events, (VALUES (0), (1)) t(k))
SELECT to_timestamp(slide * 5) AS window_start, to_timestamp(slide * 5 + 10) AS window_end, count(*) AS cnt
FROM r GROUP BY slide
"""


def window_unique_users(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Exact distinct users per tumbling window; copies do not change the count."""
    return (tumbling(clicks(spark, base).select("user_name", "ts"), "ts", size_ms)
            .groupBy("window_start", "window_end")
            .agg(F.countDistinct("user_name").alias("uv")))


WINDOW_UNIQUE_USERS_SQL = """
SELECT ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(DISTINCT user_name) AS uv
FROM page_events GROUP BY ALL
"""


def window_pv_uv(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Page views, distinct users and views per user per tumbling window."""
    rows = distinct_records(clicks(spark, base), "user_name", "ts")
    agg = (tumbling(rows, "ts", size_ms).groupBy("window_start", "window_end")
           .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_name").alias("uv")))
    return agg.withColumn("ratio", F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")))


WINDOW_PV_UV_SQL = """
SELECT ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv,
       CASE WHEN count(DISTINCT user_name) > 0 THEN count(*) / count(DISTINCT user_name) END AS ratio
FROM (SELECT DISTINCT seq, user_name, ts FROM page_events) GROUP BY ALL
"""


# ---------------------------------------------------------------- sessions

def user_session_counts(spark: SparkSession, base: str, gap_ms: int = 3_000,
                        rows_per_chunk: int | None = None) -> DataFrame:
    """Clicks per user session; a gap of more than ``gap_ms`` starts a new session."""
    rows = clicks(spark, base).where(F.col("user_name").isNotNull()).select("seq", "user_name", "ts")
    scan = KeyedScan(rows, ["user_name"], ["ts", "seq"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    return gap_sessions(scan, "ts", gap_ms, "session_start", "session_end", "cnt")


USER_SESSION_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, ts FROM page_events WHERE user_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) > 3000 THEN 1 ELSE 0 END AS s
      FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) + 3000 AS session_end, count(*) AS cnt
FROM n GROUP BY user_name, sid
"""


def global_activity_bursts(spark: SparkSession, base: str, gap_ms: int = 3_000,
                           rows_per_chunk: int | None = None) -> DataFrame:
    """Sessions over all clicks together: bursts of site activity."""
    rows = clicks(spark, base).select("seq", "ts")
    scan = KeyedScan(rows, [], ["ts", "seq"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    return gap_sessions(scan, "ts", gap_ms, "burst_start", "burst_end", "cnt")


GLOBAL_ACTIVITY_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM page_events),
g AS (SELECT *, CASE WHEN lag(ts) OVER (ORDER BY ts, seq) IS NULL
                       OR ts - lag(ts) OVER (ORDER BY ts, seq) > 3000 THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, sum(s) OVER (ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT min(ts) AS burst_start, max(ts) + 3000 AS burst_end, count(*) AS cnt FROM n GROUP BY sid
"""


def arrival_time_bursts(spark: SparkSession, base: str, gap_us: int = 3_000_000,
                        rows_per_chunk: int | None = None) -> DataFrame:
    """Sessions over all clicks by arrival (processing) time: bursts of deliveries."""
    rows = clicks(spark, base).select("seq", F.unix_micros("arrival_ts").alias("arrival"))
    scan = KeyedScan(rows, [], ["arrival", "seq"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    bursts = gap_sessions(scan, "arrival", gap_us, "burst_start", "burst_end", "cnt")
    return bursts.select(F.timestamp_micros("burst_start").alias("burst_start"),
                         F.timestamp_micros("burst_end").alias("burst_end"), "cnt")


ARRIVAL_TIME_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT seq, arrival_ts AS a FROM page_events),
g AS (SELECT *, coalesce(epoch_us(a) - epoch_us(lag(a) OVER (ORDER BY a, seq)) > 3000000, true)::INT AS s FROM r),
n AS (SELECT *, sum(s) OVER (ORDER BY a, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT min(a) AS burst_start, max(a) + INTERVAL 3 SECOND AS burst_end, count(*) AS cnt FROM n GROUP BY sid
"""


def over_sessions(spark: SparkSession, base: str, gap_ms: int, rows_per_chunk: int | None,
                  job: Callable[[KeyedScan], DataFrame]) -> DataFrame:
    """What ``job`` makes of the clicks with a user in time order, with the number of their session in ``_session``.

    Busy users are scanned apart from all others, so ``job`` must not combine rows of different users.
    """
    rows = clicks(spark, base).where(F.col("user_name").isNotNull()).select("seq", "user_name", "url", "ts")
    return per_key(rows, ["user_name"], ["ts", "seq"], lambda scan: job(number_sessions(scan, "ts", gap_ms)),
                   rows_per_chunk, dedupe_on="seq")


def session_top_urls(spark: SparkSession, base: str, gap_ms: int = 3_000, n: int = 2,
                     rows_per_chunk: int | None = None) -> DataFrame:
    """The ``n`` most-visited URLs of every user session, ties by URL.

    The URLs of a session are ranked in slices first, so that a session with
    very many of them isn't sorted in one task.  Clicks without a URL only
    stretch their session: they rank last and are left out at the end.
    """
    session = ["user_name", "_session"]

    def top_urls(scan: KeyedScan) -> DataFrame:
        ranked = (scan.result().groupBy(*session, "url")
                  .agg(F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first"), F.max("ts").alias("last"))
                  .withColumn("_slice", F.pmod(F.xxhash64("url"), F.lit(64))))
        for group in ([*session, "_slice"], session):
            whole = Window.partitionBy(*group)
            ranked = ranked.withColumns({
                "first": F.min("first").over(whole), "last": F.max("last").over(whole),
                "rank": F.row_number().over(whole.orderBy(F.col("url").isNull(), F.desc("cnt"), "url")),
            }).where(F.col("rank") <= n)
        return ranked

    return over_sessions(spark, base, gap_ms, rows_per_chunk, top_urls).where(F.col("url").isNotNull()).select(
        "user_name", F.col("first").alias("session_start"), (F.col("last") + gap_ms).alias("session_end"),
        "rank", "url", "cnt")


_USER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM page_events WHERE user_name IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) > 3000, true)::INT AS s FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
"""

SESSION_TOP_URLS_SQL = _USER_SESSIONS_SQL + """,
b AS (SELECT user_name, sid, min(ts) AS session_start, max(ts) + 3000 AS session_end FROM n GROUP BY ALL),
c AS (SELECT user_name, sid, url, count(*) AS cnt FROM n WHERE url IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_name, sid ORDER BY cnt DESC, url)::INT AS rank FROM c)
SELECT user_name, session_start, session_end, rank, url, cnt FROM k JOIN b USING (user_name, sid) WHERE rank <= 2
"""


def url_transitions(spark: SparkSession, base: str, gap_ms: int = 3_000, rows_per_chunk: int | None = None) -> DataFrame:
    """Steps from one URL to the next within user sessions, with their share of all steps that leave the URL."""
    def moves(scan: KeyedScan) -> DataFrame:
        shown = scan.where(F.col("url").isNotNull())
        shown = shown.previous({"from_url": F.col("url"), "_from_session": F.col("_session")}).result()
        return shown.where(F.col("_from_session") == F.col("_session")).select("from_url", F.col("url").alias("to_url"))

    steps = (over_sessions(spark, base, gap_ms, rows_per_chunk, moves).groupBy("from_url", "to_url")
             .agg(F.count(F.lit(1)).alias("steps")))
    leaving = steps.groupBy("from_url").agg(F.sum("steps").alias("_all"))
    return steps.join(leaving, "from_url").select(
        "from_url", "to_url", "steps", (F.col("steps") / F.col("_all")).alias("share"))


URL_TRANSITIONS_SQL = _USER_SESSIONS_SQL + """,
m AS (SELECT url AS from_url, lead(url) OVER (PARTITION BY user_name, sid ORDER BY ts, seq) AS to_url
      FROM n WHERE url IS NOT NULL),
c AS (SELECT from_url, to_url, count(*) AS steps FROM m WHERE to_url IS NOT NULL GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_url) AS share FROM c
"""


# ---------------------------------------------------------------- routing and projection

def _route(user: F.Column) -> F.Column:
    return (F.when(user.eqNullSafe("guest"), F.lit("guest"))
            .when(user.eqNullSafe("crawler-7"), F.lit("crawler"))
            .otherwise(F.lit("main")))


def click_named_user_filter(spark: SparkSession, base: str, users=NAMED_USERS) -> DataFrame:
    """Clicks of the named users only (exact match; nulls never match)."""
    rows = clicks(spark, base).where(F.col("user_name").isin(*users))
    return distinct_records(rows, "user_name", "url", "ts")


CLICK_NAMED_USER_FILTER_SQL = """
SELECT DISTINCT seq, user_name, url, ts FROM page_events WHERE user_name IN ('guest', 'crawler-7')
"""


def route_clicks(df: DataFrame) -> DataFrame:
    """Tag each click with its output: ``guest``, ``crawler`` or ``main``.

    A null or differently spelled user goes to ``main``: the comparison is
    null-safe, so no row is lost the way ``NOT IN`` would lose it.
    """
    return df.withColumn("route", _route(F.col("user_name")))


def write_routes(df: DataFrame, out_dir: str) -> None:
    """Write each route as its own output folder (``route=<name>``) in one pass."""
    df.write.mode("errorifexists").partitionBy("route").parquet(out_dir)


def click_split_by_user(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Route every click to the guest, crawler or main output and read the outputs back."""
    from eventflow.session import new_output_dir

    routed = route_clicks(distinct_records(clicks(spark, base), "user_name", "url", "ts"))
    out_dir = out_dir or new_output_dir(spark, "click_routes")
    write_routes(routed, out_dir)
    return spark.read.parquet(out_dir).select("seq", "route")


CLICK_SPLIT_BY_USER_SQL = """
SELECT DISTINCT seq, CASE WHEN user_name = 'guest' THEN 'guest' WHEN user_name = 'crawler-7' THEN 'crawler'
                          ELSE 'main' END AS route
FROM page_events
"""


def click_partition_by_rule(spark: SparkSession, base: str, users=NAMED_USERS) -> DataFrame:
    """Place clicks of the named users in partition 0 of a stored table and all others in partition 1.

    Each partition is a folder that many tasks write to.
    """
    rule = F.when(F.col("user_name").isin(*users), F.lit(0)).otherwise(F.lit(1))
    path = new_output_dir(spark, "clicks_by_rule")
    distinct_records(clicks(spark, base), "user_name").withColumn("part", rule).write.partitionBy("part").parquet(path)
    return spark.read.schema("seq long, part int").parquet(path)


CLICK_PARTITION_BY_RULE_SQL = """
SELECT DISTINCT seq, CASE WHEN user_name IN ('guest', 'crawler-7') THEN 0 ELSE 1 END AS part FROM page_events
"""


def unpivot_fields(df: DataFrame) -> DataFrame:
    """Three text rows per click: ``user:<name>``, ``url:<url>``, ``ts:<ts>``; null as ``null``."""
    def text(prefix: str, c: str) -> F.Column:
        return F.concat(F.lit(prefix), F.coalesce(F.col(c).cast("string"), F.lit("null")))

    rows = F.array(
        F.struct(F.lit(0).alias("pos"), text("user:", "user_name").alias("text")),
        F.struct(F.lit(1).alias("pos"), text("url:", "url").alias("text")),
        F.struct(F.lit(2).alias("pos"), text("ts:", "ts").alias("text")))
    return df.select("seq", F.inline(rows))


def click_unpivot_fields(spark: SparkSession, base: str) -> DataFrame:
    return unpivot_fields(distinct_records(clicks(spark, base), "user_name", "url", "ts"))


CLICK_UNPIVOT_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM page_events)
SELECT seq, 0 AS pos, 'user:' || coalesce(user_name, 'null') AS text FROM r
UNION ALL SELECT seq, 1, 'url:' || coalesce(url, 'null') FROM r
UNION ALL SELECT seq, 2, 'ts:' || coalesce(CAST(ts AS VARCHAR), 'null') FROM r
"""


# ---------------------------------------------------------------- sorting and totals

def clicks_sorted_by_time(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Every click with its 1-based position in (ts, seq) order.

    Positions come from a chunked scan (local row number plus the counts of
    earlier time ranges), not from one global window in a single task.
    """
    scan = KeyedScan(clicks(spark, base).select("seq", "ts"), [], ["ts", "seq"],
                     rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    return scan.row_number("pos").result().select("pos", "seq", "ts")


CLICKS_SORTED_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY ts, seq) AS pos, seq, ts FROM (SELECT DISTINCT seq, ts FROM page_events)
"""


def first_clicks(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` clicks in (ts, seq) order."""
    rows = distinct_records(clicks(spark, base), "user_name", "url", "ts")
    top = first_rows(rows, [F.col("ts"), F.col("seq")], n)
    return top.select(F.col("pos").cast("int"), "seq", "user_name", "url", "ts")


FIRST_CLICKS_SQL = """
SELECT row_number() OVER (ORDER BY ts, seq)::INT AS pos, seq, user_name, url, ts
FROM (SELECT DISTINCT seq, user_name, url, ts FROM page_events) ORDER BY ts, seq LIMIT 10
"""


def user_click_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final clicks per user; null users form one row."""
    return distinct_records(clicks(spark, base), "user_name").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"))


USER_CLICK_TOTALS_SQL = """
SELECT user_name, count(*) AS cnt FROM (SELECT DISTINCT seq, user_name FROM page_events) GROUP BY ALL
"""


# ---------------------------------------------------------------- running counts

def user_running_click_counts(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """For every click, its user's clicks so far in delivery (seq) order."""
    rows = clicks(spark, base).where(F.col("user_name").isNotNull()).select("seq", "user_name")
    scan = KeyedScan(rows, ["user_name"], ["seq"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    return scan.row_number("cnt").result().select("seq", "user_name", "cnt")


USER_RUNNING_CLICK_COUNTS_SQL = """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS cnt
FROM (SELECT DISTINCT seq, user_name FROM page_events WHERE user_name IS NOT NULL)
"""


def user_count_changelog(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """The running click count per user as insert, retract and update rows."""
    running = user_running_click_counts(spark, base, rows_per_chunk)
    return changelog(running).select("seq", "op", "user_name", "cnt")


USER_COUNT_CHANGELOG_SQL = """
WITH r AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS c
           FROM (SELECT DISTINCT seq, user_name FROM page_events WHERE user_name IS NOT NULL))
SELECT seq, '+I' AS op, user_name, c AS cnt FROM r WHERE c = 1
UNION ALL SELECT seq, '-U', user_name, c - 1 FROM r WHERE c > 1
UNION ALL SELECT seq, '+U', user_name, c FROM r WHERE c > 1
"""
