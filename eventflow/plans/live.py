"""Jobs that read the tables as live streams.

Each one reads all files that its table has, stops, and returns what its sink holds by
then.  A later run with the same ``run_dir`` goes on with the files that were added.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans.topics import clicks_of_both_topics
from eventflow.session import new_output_dir
from eventflow.sources.streams import folder_stream, table_stream
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.folds import (fold_batches, last_state, late_window_stream, merged_input_counts, timer_stream,
                                       visit_stream, watermarks)
from eventflow.streaming.jobs import MESSAGE_ID, drop_redelivered
from eventflow.streaming.joins import END_OF_STREAM_MS
from eventflow.streaming.topics import (count_clicks_per_user, publish_clicks_per_url, quarantine, url_clicks,
                                        user_clicks)
from eventflow.streaming.timers import rocksdb_state


def sensor_event_timers(spark: SparkSession, base: str, wait_ms: int = 10_000, delay: str = "3 hours",
                        run_dir: str | None = None) -> DataFrame:
    """One firing per sensor and distinct deadline ``ts + wait_ms``, with the number of readings that set it.

    The stream's output, ``out`` below ``run_dir``, also holds every reading unchanged.
    Timers that the watermark hasn't passed when the table ends are added from the state.
    """
    run = run_dir or new_output_dir(spark, "timers")
    readings = drop_redelivered(table_stream(spark, base, "sensor_readings"), ["seq"], "clock_ts")
    with rocksdb_state(spark):
        query = timer_stream(readings, "id", F.col("ts") + wait_ms, "ts", delay, run, f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    timers = ["id", "fire_ts", "n"]
    fired = spark.read.parquet(f"{run}/out").where(F.col("fire_ts").isNotNull())
    return fired.select(timers).unionByName(last_state(run, "pending", spark).select(timers))


def late_window_counts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Clicks per URL and 10 s window: the count at its close, then a corrected one for each late click.

    Clicks too late even for that lie whole in the folder ``dropped`` below ``run_dir``.
    Windows that are open when the table ends give their count so far.
    """
    run = run_dir or new_output_dir(spark, "late_windows")
    clicks = drop_redelivered(table_stream(spark, base, "page_events"), ["seq"], "arrival_ts")
    late_window_stream(clicks, "url", run, f"{run}/checkpoint", available_now=True).awaitTermination()
    columns = ["url", "window_start", "window_end", "cnt"]
    unfinished = last_state(run, "windows", spark).where((F.col("cnt") == 0) & (F.col("on_time") > 0))
    return (spark.read.parquet(f"{run}/counts").select(*columns)
            .unionByName(unfinished.drop("cnt").withColumnRenamed("on_time", "cnt").select(*columns)))


def merged_topic_counts(spark: SparkSession, base: str, idle_ms: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Clicks per URL and 10 s window over both click topics, given once the slower topic has passed the window.

    With ``idle_ms`` a topic that was silent for so long is no longer waited for.
    Windows that are open when the table ends give their count so far.
    """
    run = run_dir or new_output_dir(spark, "merged_topics")
    messages = drop_redelivered(table_stream(spark, base, "topic_messages"), MESSAGE_ID, "broker_ts")
    merged_input_counts(clicks_of_both_topics(messages), run, f"{run}/checkpoint", idle_ms=idle_ms,
                        available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/counts").drop("batch").unionByName(last_state(run, "windows", spark))


def union_min_watermark_counts(spark: SparkSession, base: str) -> DataFrame:
    """Window counts over both click topics; results wait for the slower one."""
    return merged_topic_counts(spark, base)


def union_idle_input_counts(spark: SparkSession, base: str) -> DataFrame:
    """Window counts over both click topics; one that is silent for 2 seconds isn't waited for."""
    return merged_topic_counts(spark, base, idle_ms=2_000)


def end_marks(spark: SparkSession, schema: T.StructType, folder: str, ended: bool, **values) -> DataFrame:
    """A stream of at most one row, which says that the input has ended and moves the watermark past all of it."""
    row = {"ts": END_OF_STREAM_MS, "seq": -1} | values
    marks = spark.createDataFrame([tuple(row.get(name) for name in schema.names)] if ended else [], schema)
    marks.write.mode("append").parquet(folder)
    return folder_stream(spark, folder, schema)


def visit_log(spark: SparkSession, base: str, gap_ms: int = 3_000, delay: str = "3 hours", run_dir: str | None = None,
              ended: bool = True) -> DataFrame:
    """One record per visit of a user: its time, clicks and pages, and where it began and ended.

    The end of the table ends all visits.  With ``ended=False`` those that a click could
    still extend stay in the state for a later run with the same ``run_dir``.
    """
    run = run_dir or new_output_dir(spark, "visit_log")
    marks = end_marks(spark, SCHEMAS["page_events"], f"{run}/end", ended, user_name="")
    clicks = table_stream(spark, base, "page_events").unionByName(marks).select("seq", "user_name", "url", "ts")
    visit_stream(clicks.where(F.col("user_name").isNotNull()), gap_ms, delay, END_OF_STREAM_MS, run, f"{run}/checkpoint",
                 available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/visits").drop("batch")


VISIT_LOG_SQL = """
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM page_events WHERE user_name IS NOT NULL),
p AS (SELECT *, coalesce(ts - lag(ts) OVER o > 3000, true)::INT AS fresh FROM r WINDOW o AS (PARTITION BY user_name ORDER BY ts, seq)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_name ORDER BY ts, seq) AS visit FROM p)
SELECT user_name, min(ts) AS visit_start, max(ts) AS visit_end, max(ts) - min(ts) AS duration_ms, count(*) AS clicks,
       count(DISTINCT url) AS pages, first(url ORDER BY ts, seq) FILTER (WHERE url IS NOT NULL) AS landing_url,
       last(url ORDER BY ts, seq) FILTER (WHERE url IS NOT NULL) AS exit_url
FROM v GROUP BY user_name, visit
"""


#: First times of the orders whose deadlines are to come.
OPEN_ORDERS = "order_id string, ordered long, detail long, paid long"


def missed_deadlines(detail_ms: int, payment_ms: int, delay: str):
    """A ``fold_batches`` step: alerts for the deadlines that the watermark passes, and the orders that wait for one.

    Each micro-batch holds the first times so far of the orders that it changes, and their latest time.
    """
    waits = {"no_detail": (detail_ms, "detail"), "unpaid": (payment_ms, "paid")}

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        times = ["ordered", "detail", "paid"]
        passed, watermark, reached = watermarks(batch, "latest", delay, before)
        orders = before("orders", OPEN_ORDERS).unionByName(batch.select("order_id", *times)).groupBy("order_id").agg(
            *(F.min(c).alias(c) for c in times)).where("ordered IS NOT NULL")
        alerts = []
        for kind, (wait, met) in waits.items():
            due, on_time = F.col("ordered") + wait, F.coalesce(F.col(met) <= F.col("ordered") + wait, F.lit(False))
            alerts.append(orders.where((due >= passed) & (due < watermark) & ~on_time).select(
                "order_id", F.lit(kind).alias("kind"), F.col("ordered").alias("ordered_ts"), due.alias("due_ts")))
        waiting = F.col("ordered") + max(detail_ms, payment_ms) >= watermark
        return {"alerts": alerts[0].unionByName(alerts[1]), "orders": orders.where(waiting), "watermark": reached}

    return step


def order_deadline_alerts(spark: SparkSession, base: str, detail_ms: int = 10_000, payment_ms: int = 60_000,
                          delay: str = "3 hours", run_dir: str | None = None, ended: bool = True) -> DataFrame:
    """An alert for every order without a detail line or without a payment at its deadline.

    A deadline is judged once the watermark has passed it, so rows may come ``delay``
    late.  The first times of all orders stay in the state, which keeps a repeated
    submission from raising an alert again.  The end of the tables ends all waits; with
    ``ended=False`` they go on in a later run with the same ``run_dir``.
    """
    run = run_dir or new_output_dir(spark, "order_alerts")
    paid = F.lower("event_type") == "pay"
    parts = {"end": end_marks(spark, SCHEMAS["order_events"], f"{run}/end", ended, order_id=""),
             "ordered": table_stream(spark, base, "order_events"), "detail": table_stream(spark, base, "order_details"),
             "paid": table_stream(spark, base, "app_payments").where(paid)}
    events = [part.select("order_id", "ts", F.lit(kind).alias("kind")) for kind, part in parts.items()]
    rows = functools.reduce(DataFrame.unionByName, events).where(F.col("order_id").isNotNull())
    first = [F.min(F.when(F.col("kind") == kind, F.col("ts"))).alias(kind) for kind in parts if kind != "end"]
    orders = rows.groupBy("order_id").agg(*first, F.max("ts").alias("latest"))
    with rocksdb_state(spark):
        query = fold_batches(orders, missed_deadlines(detail_ms, payment_ms, delay), run, f"{run}/checkpoint",
                             available_now=True, output_mode="update")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/alerts").drop("batch")


ORDER_DEADLINE_ALERTS_SQL = """
WITH o AS (SELECT order_id, min(ts) AS ordered_ts FROM order_events GROUP BY ALL),
d AS (SELECT order_id, min(ts) AS ts FROM order_details GROUP BY ALL),
p AS (SELECT order_id, min(ts) AS ts FROM app_payments WHERE lower(event_type) = 'pay' GROUP BY ALL)
SELECT order_id, 'no_detail' AS kind, ordered_ts, ordered_ts + 10000 AS due_ts FROM o LEFT JOIN d USING (order_id)
WHERE coalesce(d.ts > ordered_ts + 10000, true)
UNION ALL
SELECT order_id, 'unpaid', ordered_ts, ordered_ts + 60000 FROM o LEFT JOIN p USING (order_id)
WHERE coalesce(p.ts > ordered_ts + 60000, true)
"""


def user_click_running_counts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """For each click message of the JSON topic, its user's clicks so far; bad messages go to ``rejected``."""
    run, messages = run_dir or new_output_dir(spark, "user_counts"), table_stream(spark, base, "topic_messages")
    count_clicks_per_user(messages, f"{run}/out", f"{run}/checkpoint", available_now=True).awaitTermination()
    quarantine(user_clicks(messages), f"{run}/rejected", f"{run}/checkpoint-rejected", available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/out").select("kpart", "koffset", "user_name", "cnt")


def url_running_counts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """The topic of running counts per URL, one message for each valid click; bad messages go to ``rejected``."""
    run, messages = run_dir or new_output_dir(spark, "url_counts"), table_stream(spark, base, "topic_messages")
    publish_clicks_per_url(messages, f"{run}/topic", f"{run}/checkpoint", available_now=True).awaitTermination()
    quarantine(url_clicks(messages), f"{run}/rejected", f"{run}/checkpoint-rejected", available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/topic").select("kpart", "koffset", "url", "cnt", "msg_key", "value")
