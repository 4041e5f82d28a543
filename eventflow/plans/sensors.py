"""Sensor jobs over ``sensor_readings``: running state, alerts, count windows, extremes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import asof_setting
from eventflow.operators.scan import KeyedScan
from eventflow.operators.windows import tumbling
from eventflow.session import new_output_dir
from eventflow.sources.file_tables import EXACT_FILES, csv_table
from eventflow.sources.tables import SCHEMAS, distinct_records, read_table, table_path

HOUR_MS = 3_600_000


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def reading_scan(spark: SparkSession, base: str, rows_per_chunk: int | None = None,
                 keys=("id",)) -> KeyedScan:
    """Readings with a value, once per seq, in seq order per sensor (or overall with ``keys=()``)."""
    rows = readings(spark, base).where(F.col("vc").isNotNull())
    return KeyedScan(rows, list(keys), ["seq"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")


_READINGS_SQL = "WITH r AS (SELECT DISTINCT seq, id, vc, ts, clock_ts FROM sensor_readings WHERE vc IS NOT NULL)\n"


# ---------------------------------------------------------------- running state

def sensor_running_sum(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Sum of each sensor's readings so far."""
    scan = reading_scan(spark, base, rows_per_chunk).running({"sum_vc": ("sum", F.col("vc").cast("long"))})
    return scan.result().select("seq", "id", "sum_vc")


SENSOR_RUNNING_SUM_SQL = _READINGS_SQL + """
SELECT seq, id, sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS sum_vc FROM r
"""


def sensor_running_avg(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Mean of each sensor's readings so far, as a double."""
    scan = reading_scan(spark, base, rows_per_chunk).running(
        {"_s": ("sum", F.col("vc").cast("long")), "_n": ("count", F.col("vc"))})
    return scan.result().select("seq", "id", (F.col("_s") / F.col("_n")).alias("avg_vc"))


SENSOR_RUNNING_AVG_SQL = _READINGS_SQL + """
SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS avg_vc FROM r
"""


def sensor_running_min(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Lowest reading so far; other fields stay those of the sensor's first reading."""
    scan = reading_scan(spark, base, rows_per_chunk).running({
        "min_vc": ("min", F.col("vc")),
        "_first": ("min", F.struct("seq", "ts"))})
    return scan.result().select("seq", "id", "min_vc", F.col("_first.ts").alias("first_ts"))


SENSOR_RUNNING_MIN_SQL = _READINGS_SQL + """
SELECT seq, id, min(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS min_vc,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first_ts FROM r
"""


def sensor_running_min_by(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """The whole reading holding the lowest value so far; the earliest wins ties."""
    scan = reading_scan(spark, base, rows_per_chunk).running({
        "_m": ("min", F.struct(F.col("vc"), F.col("seq"), F.col("ts")))})
    return scan.result().select("seq", "id", F.col("_m.seq").alias("min_seq"), F.col("_m.vc").alias("min_vc"),
                                F.col("_m.ts").alias("min_ts"))


SENSOR_RUNNING_MIN_BY_SQL = _READINGS_SQL + """,
m AS (SELECT seq, id, min(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mv FROM r),
f AS (SELECT m.seq, m.id, m.mv, min(r2.seq) AS ms FROM m JOIN r r2 ON r2.id = m.id AND r2.seq <= m.seq
      AND r2.vc = m.mv GROUP BY ALL)
SELECT f.seq, f.id, f.ms AS min_seq, f.mv AS min_vc, r.ts AS min_ts FROM f JOIN r ON r.seq = f.ms
"""


def sensor_running_distinct_values(spark: SparkSession, base: str,
                                   rows_per_chunk: int | None = None) -> DataFrame:
    """The sorted distinct values each sensor has reported so far."""
    scan = reading_scan(spark, base, rows_per_chunk).distinct_so_far("vcs", F.col("vc"))
    return scan.result().select("seq", "id", "vcs")


SENSOR_RUNNING_DISTINCT_VALUES_SQL = _READINGS_SQL + """
SELECT seq, id, list_sort(list_distinct(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS UNBOUNDED PRECEDING))) AS vcs FROM r
"""


def sensor_recent_history(spark: SparkSession, base: str, n: int = 10,
                          rows_per_chunk: int | None = None) -> DataFrame:
    """Each sensor's last ``n`` readings up to this one, oldest first."""
    scan = reading_scan(spark, base, rows_per_chunk).recent("history", F.col("vc"), n)
    return scan.result().select("seq", "id", "history")


SENSOR_RECENT_HISTORY_SQL = _READINGS_SQL + """
SELECT seq, id, list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
FROM r
"""


def sensor_running_top_three(spark: SparkSession, base: str, k: int = 3,
                             rows_per_chunk: int | None = None) -> DataFrame:
    """The ``k`` highest readings of each sensor so far, duplicates kept."""
    scan = reading_scan(spark, base, rows_per_chunk).running_top("top3", F.col("vc"), k)
    return scan.result().select("seq", "id", "top3")


SENSOR_RUNNING_TOP_THREE_SQL = _READINGS_SQL + """
SELECT seq, id, list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS UNBOUNDED PRECEDING)), 1, 3) AS top3 FROM r
"""


def sensor_running_top_three_distinct(spark: SparkSession, base: str, k: int = 3,
                                      rows_per_chunk: int | None = None) -> DataFrame:
    """The ``k`` highest distinct readings of each sensor so far."""
    scan = reading_scan(spark, base, rows_per_chunk).running_top("top3", F.col("vc"), k, distinct=True)
    return scan.result().select("seq", "id", "top3")


SENSOR_RUNNING_TOP_THREE_DISTINCT_SQL = _READINGS_SQL + """
SELECT seq, id, list_slice(list_reverse_sort(list_distinct(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS UNBOUNDED PRECEDING))), 1, 3) AS top3 FROM r
"""


# ---------------------------------------------------------------- alerts and timers

def jump_alerts(scan: KeyedScan, threshold: int = 10) -> DataFrame:
    """First reading per sensor, then every reading more than ``threshold`` from the previous one."""
    scan = scan.previous({"prev_vc": F.col("vc")})
    kind = (F.when(F.col("prev_vc").isNull(), F.lit("first"))
            .when(F.abs(F.col("vc") - F.col("prev_vc")) > threshold, F.lit("alert")))
    return scan.result().withColumn("kind", kind).where(F.col("kind").isNotNull())


def sensor_jump_alerts(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    return jump_alerts(reading_scan(spark, base, rows_per_chunk)).select("seq", "id", "vc", "prev_vc", "kind")


SENSOR_JUMP_ALERTS_SQL = _READINGS_SQL + """,
p AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, id, vc, prev_vc, CASE WHEN prev_vc IS NULL THEN 'first' ELSE 'alert' END AS kind
FROM p WHERE prev_vc IS NULL OR abs(vc - prev_vc) > 10
"""


def sensor_jump_alerts_ttl(spark: SparkSession, base: str, ttl_ms: int = 10_000, threshold: int = 10,
                           rows_per_chunk: int | None = None) -> DataFrame:
    """Jump alerts where a sensor silent for ``ttl_ms`` of processing time starts afresh.

    The processing-time clock is a column (``clock_ts``), so results are
    reproducible; every reading renews the time to live.
    """
    scan = reading_scan(spark, base, rows_per_chunk).previous(
        {"_prev_vc": F.col("vc"), "_prev_clock": F.col("clock_ts")})
    df = scan.result()
    expired = (F.col("_prev_clock").isNull()
               | (F.unix_micros("clock_ts") - F.unix_micros("_prev_clock") >= ttl_ms * 1000))
    kind = (F.when(expired, F.lit("first"))
            .when(F.abs(F.col("vc") - F.col("_prev_vc")) > threshold, F.lit("alert")))
    prev_vc = F.when(~expired, F.col("_prev_vc"))
    return (df.withColumn("kind", kind).withColumn("prev_vc", prev_vc).where(F.col("kind").isNotNull())
            .select("seq", "id", "vc", "prev_vc", "kind"))


SENSOR_JUMP_ALERTS_TTL_SQL = _READINGS_SQL + """,
p AS (SELECT *, lag(vc) OVER w AS pv, lag(clock_ts) OVER w AS pc FROM r WINDOW w AS (PARTITION BY id ORDER BY seq)),
k AS (SELECT *, pc IS NULL OR epoch_us(clock_ts) - epoch_us(pc) >= 10000000 AS fresh FROM p)
SELECT seq, id, vc, CASE WHEN fresh THEN NULL ELSE pv END AS prev_vc,
       CASE WHEN fresh THEN 'first' ELSE 'alert' END AS kind
FROM k WHERE fresh OR abs(vc - pv) > 10
"""


def sensor_alert_counts_hourly(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Jump alerts (first readings excluded) per sensor per hour of the alert's event time."""
    alerts = jump_alerts(reading_scan(spark, base, rows_per_chunk)).where(F.col("kind") == "alert")
    return (tumbling(alerts, "ts", HOUR_MS).groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("alerts")))


SENSOR_ALERT_COUNTS_HOURLY_SQL = _READINGS_SQL + """,
p AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
SELECT id, ts - ts % 3600000 AS window_start, count(*) AS alerts FROM p WHERE abs(vc - prev_vc) > 10 GROUP BY ALL
"""


def sensor_alert_streaks(spark: SparkSession, base: str, threshold: int = 10,
                         rows_per_chunk: int | None = None) -> DataFrame:
    """Runs of consecutive jump alerts per sensor, with their length and time span.

    The readings that are no alert are counted along the way: alerts with the
    same count have none between them.
    """
    scan = reading_scan(spark, base, rows_per_chunk).previous({"_prev_vc": F.col("vc")})
    jump = F.coalesce(F.abs(F.col("vc") - F.col("_prev_vc")) > threshold, F.lit(False))
    scan = scan.with_columns({"_alert": jump}).running({"_calm": ("sum", (~F.col("_alert")).cast("int"))})
    streaks = scan.result().where("_alert").groupBy("id", "_calm").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("alerts"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    return streaks.drop("_calm").withColumn("span_ms", F.col("end_ts") - F.col("start_ts"))


SENSOR_ALERT_STREAKS_SQL = _READINGS_SQL + """,
p AS (SELECT *, coalesce(abs(vc - lag(vc) OVER (PARTITION BY id ORDER BY seq)) > 10, false) AS alert FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq)
                - row_number() OVER (PARTITION BY id, alert ORDER BY seq) AS streak FROM p)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS alerts, min(ts) AS start_ts, max(ts) AS end_ts,
       max(ts) - min(ts) AS span_ms
FROM g WHERE alert GROUP BY id, streak
"""


def sensor_event_timers(spark: SparkSession, base: str, delay_ms: int = 10_000) -> DataFrame:
    """One firing per sensor and distinct deadline ``ts + delay``, with the readings that set it."""
    rows = distinct_records(readings(spark, base), "id", "ts")
    return (rows.groupBy("id", (F.col("ts") + F.lit(delay_ms)).alias("fire_ts"))
            .agg(F.count(F.lit(1)).alias("n")))


SENSOR_EVENT_TIMERS_SQL = """
SELECT id, ts + 10000 AS fire_ts, count(*) AS n FROM (SELECT DISTINCT seq, id, ts FROM sensor_readings) GROUP BY ALL
"""


# ---------------------------------------------------------------- count windows

def count_blocks(scan: KeyedScan, size: int) -> DataFrame:
    """Sums per block of ``size`` consecutive readings; an incomplete last block gives nothing."""
    numbered = scan.row_number("_r").result().withColumn("block", F.expr(f"(_r - 1) div {size}"))
    return (numbered.groupBy(*scan.keys, "block")
            .agg(F.sum(F.col("vc").cast("long")).alias("sum_vc"), F.count(F.lit(1)).alias("_n"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("_n") == size).drop("_n"))


def count_sliding(scan: KeyedScan, size: int, slide: int) -> DataFrame:
    """At every ``slide``-th reading, the sum of the last ``size`` readings (fewer at the start).

    Each reading is sent to the (at most ``ceil(size/slide)``) window ends it
    feeds, then grouped: no ordered frame over the whole key.
    """
    numbered = scan.row_number("_r").result()
    first_end = F.col("_r") + F.pmod(-F.col("_r"), F.lit(slide))
    ends = F.sequence(first_end, F.col("_r") + F.lit(size - 1), F.lit(slide).cast("long"))
    fed = numbered.where(first_end <= F.col("_r") + F.lit(size - 1)).withColumn("row_no", F.explode(ends))
    return (fed.groupBy(*scan.keys, "row_no")
            .agg(F.sum(F.col("vc").cast("long")).alias("sum_vc"), F.count(F.lit(1)).cast("int").alias("n"),
                 F.max("_r").alias("_last"), F.max_by("seq", "_r").alias("last_seq"))
            .where(F.col("_last") == F.col("row_no")).drop("_last"))


def sensor_count_window_sums(spark: SparkSession, base: str, size: int = 10,
                             rows_per_chunk: int | None = None) -> DataFrame:
    return count_blocks(reading_scan(spark, base, rows_per_chunk), size).select(
        "id", "block", "sum_vc", "first_seq", "last_seq")


SENSOR_COUNT_WINDOW_SUMS_SQL = _READINGS_SQL + """,
n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 AS block FROM r)
SELECT id, block, sum(vc)::BIGINT AS sum_vc, min(seq) AS first_seq, max(seq) AS last_seq
FROM n GROUP BY id, block HAVING count(*) = 10
"""


def sensor_count_sliding_sums(spark: SparkSession, base: str, size: int = 5, slide: int = 3,
                              rows_per_chunk: int | None = None) -> DataFrame:
    return count_sliding(reading_scan(spark, base, rows_per_chunk), size, slide).select(
        "id", "row_no", "sum_vc", "n")


SENSOR_COUNT_SLIDING_SUMS_SQL = _READINGS_SQL + """,
n AS (SELECT id, row_number() OVER w AS row_no, sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s,
             count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c
      FROM r WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, row_no, s::BIGINT AS sum_vc, c::INT AS n FROM n WHERE row_no % 3 = 0
"""


def global_count_window_sums(spark: SparkSession, base: str, size: int = 5,
                             rows_per_chunk: int | None = None) -> DataFrame:
    return count_blocks(reading_scan(spark, base, rows_per_chunk, keys=()), size).select(
        "block", "sum_vc", "first_seq", "last_seq")


GLOBAL_COUNT_WINDOW_SUMS_SQL = _READINGS_SQL + """,
n AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 5 AS block FROM r)
SELECT block, sum(vc)::BIGINT AS sum_vc, min(seq) AS first_seq, max(seq) AS last_seq
FROM n GROUP BY block HAVING count(*) = 5
"""


def global_count_sliding_sums(spark: SparkSession, base: str, size: int = 5, slide: int = 3,
                              rows_per_chunk: int | None = None) -> DataFrame:
    return count_sliding(reading_scan(spark, base, rows_per_chunk, keys=()), size, slide).select(
        "row_no", "sum_vc", "n", "last_seq")


GLOBAL_COUNT_SLIDING_SUMS_SQL = _READINGS_SQL + """,
n AS (SELECT seq, row_number() OVER w AS row_no, sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s,
             count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c FROM r WINDOW w AS (ORDER BY seq))
SELECT row_no, s::BIGINT AS sum_vc, c::INT AS n, seq AS last_seq FROM n WHERE row_no % 3 = 0
"""


# ---------------------------------------------------------------- windows and sets

def sensor_window_extremes(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Lowest and highest reading per sensor and window, with the readings holding them."""
    rows = readings(spark, base).where(F.col("vc").isNotNull())
    return (tumbling(rows, "ts", size_ms).groupBy("id", "window_start", "window_end")
            .agg(F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
                 F.min_by("seq", F.struct("vc", "seq")).alias("min_seq"),
                 F.min_by("seq", F.struct((-F.col("vc")).alias("nvc"), "seq")).alias("max_seq")))


SENSOR_WINDOW_EXTREMES_SQL = _READINGS_SQL + """
SELECT id, ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, min(vc) AS min_vc,
       max(vc) AS max_vc, arg_min(seq, (vc, seq)) AS min_seq, arg_min(seq, (-vc, seq)) AS max_seq
FROM r GROUP BY ALL
"""


def distinct_sensor_ids(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).select("id").distinct()


DISTINCT_SENSOR_IDS_SQL = "SELECT DISTINCT id FROM sensor_readings"


# ---------------------------------------------------------------- configuration and mixed streams

def branch_of(flag: F.Column) -> F.Column:
    """Processing branch for a configuration flag: ``1``, ``2`` or ``default`` (exact match)."""
    return (F.when(flag.eqNullSafe("1"), F.lit("1")).when(flag.eqNullSafe("2"), F.lit("2"))
            .otherwise(F.lit("default")))


def config_branch_tagging(spark: SparkSession, base: str, max_broadcast_rows: int | None = None,
                          rows_per_chunk: int | None = None) -> DataFrame:
    """Tag every reading with the branch of the configuration flag in force at its time."""
    from eventflow.operators.joins import DEFAULT_BROADCAST_ROWS

    rows = distinct_records(readings(spark, base), "id", "vc", "ts")
    flags = read_table(spark, base, "config_flags")
    tagged = asof_setting(rows, flags, "ts", "ts", "seq", "flag", "_flag",
                          max_broadcast_rows=DEFAULT_BROADCAST_ROWS if max_broadcast_rows is None
                          else max_broadcast_rows, rows_per_chunk=rows_per_chunk)
    return tagged.select("seq", "id", "vc", "ts", branch_of(F.col("_flag")).alias("branch"))


CONFIG_BRANCH_TAGGING_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc, ts FROM sensor_readings),
j AS (SELECT r.*, (SELECT c.flag FROM config_flags c WHERE c.ts <= r.ts ORDER BY c.ts DESC, c.seq DESC LIMIT 1)
             AS flag FROM r)
SELECT seq, id, vc, ts, CASE WHEN flag = '1' THEN '1' WHEN flag = '2' THEN '2' ELSE 'default' END AS branch FROM j
"""


def connect_mixed_streams(spark: SparkSession, base: str) -> DataFrame:
    """Map readings (value as text) and clicks (user in upper case) to one text stream."""
    sensors = (distinct_records(readings(spark, base).where(F.col("vc").isNotNull()), "vc")
               .select(F.lit("sensor").alias("source"), "seq", F.col("vc").cast("string").alias("text")))
    users = (distinct_records(read_table(spark, base, "page_events").where(F.col("user_name").isNotNull()),
                              "user_name")
             .select(F.lit("click").alias("source"), "seq", F.upper("user_name").alias("text")))
    return sensors.unionByName(users)


# ---------------------------------------------------------------- declared file tables

def sensor_filter_insert(spark: SparkSession, base: str, location: str | None = None,
                         min_vc: int = 200) -> DataFrame:
    """Insert readings with ``vc >= min_vc`` into a declared CSV table and read it back, every value as it was."""
    location = location or new_output_dir(spark, "sensor_filter_insert")
    source, schema = f"sensor_source_{uuid.uuid4().hex[:8]}", "id STRING, vc INT, ts BIGINT"
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["sensor_readings"].fields)
    spark.sql(f"CREATE TEMPORARY VIEW {source} ({ddl}) USING parquet "
              f"OPTIONS (path '{table_path(base, 'sensor_readings')}')")
    with csv_table(spark, schema, location) as target:
        spark.sql(f"INSERT INTO {target} SELECT id, vc, ts FROM "
                  f"(SELECT DISTINCT seq, id, vc, ts FROM {source}) WHERE vc >= {int(min_vc)}")
    spark.catalog.dropTempView(source)
    return spark.read.schema(schema).options(**EXACT_FILES).csv(location)


SENSOR_FILTER_INSERT_SQL = """
SELECT id, vc, ts FROM (SELECT DISTINCT seq, id, vc, ts FROM sensor_readings) WHERE vc >= 200
"""


def file_metadata_columns(spark: SparkSession, base: str) -> DataFrame:
    """Readings read with a declared schema plus each row's source file name and size."""
    return (readings(spark, base)
            .select("*", F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_size").alias("file_size")))
