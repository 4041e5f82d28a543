"""Micro-batches folded into small state tables: watermarks judged row by row, and late rows kept.

Spark drops a late row before user code sees it and moves its watermark once per
micro-batch.  These jobs judge lateness themselves, in delivery order, with the same
operators as the batch jobs: the row that moved the watermark furthest is remembered
and put in front of the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.joins import asof_setting
from eventflow.operators.lateness import DROPPED, LATE, ON_TIME, lateness_class, with_watermark
from eventflow.operators.merged_watermarks import active_watermark, slower_watermark
from eventflow.operators.scan import KeyedScan
from eventflow.operators.windows import number_sessions, tumbling

Step = Callable[[DataFrame, Callable[[str, str], DataFrame]], dict[str, DataFrame]]


def fold_batches(rows: DataFrame, step: Step, folder: str, checkpoint: str, available_now: bool = False,
                 interval: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Write the tables that ``step`` makes of each micro-batch below ``folder``.

    ``step(batch, before)`` returns tables by name; ``before(name, schema)`` is what the
    previous micro-batch wrote under that name, which makes it state.  Every batch has
    its own folder, so a batch that is repeated after a stop replaces its own rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def before(name: str, schema: str) -> DataFrame:
            if batch_id == 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{folder}/{name}/batch={batch_id - 1}")

        batch.persist()
        for name, table in step(batch, before).items():
            table.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        batch.unpersist()

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now or interval:
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)


def last_state(folder: str, name: str, spark) -> DataFrame:
    """The table that the last micro-batch wrote under ``name``."""
    tables = spark.read.parquet(f"{folder}/{name}")
    return tables.where(F.col("batch") == tables.agg(F.max("batch")).first()[0]).drop("batch")


def watermarks(batch: DataFrame, ts_ms: str, delay: str, before) -> tuple[int, int, DataFrame]:
    """The watermarks before and after a micro-batch in milliseconds, ``delay`` behind the latest ``ts_ms``.

    The table holds the new one; ``step`` returns it as ``watermark``.
    """
    passed = before("watermark", "ts long").agg(F.coalesce(F.max("ts"), F.lit(-2 ** 62))).first()[0]
    latest = F.timestamp_millis(F.max(ts_ms)) - F.expr(f"INTERVAL {delay}")
    reached = batch.agg(F.greatest(F.unix_millis(latest), F.lit(passed))).first()[0]
    return passed, reached, batch.sparkSession.createDataFrame([(reached,)], "ts long")


WINDOWS = "{key} string, window_start long, window_end long, on_time long, late long, cnt long"


def late_window_stream(rows: DataFrame, key: str, folder: str, checkpoint: str, size_ms: int = 10_000,
                       delay_ms: int = 2_000, lateness_ms: int = 5_000, **trigger) -> StreamingQuery:
    """Window counts per ``key`` that late rows correct, and the rows that come too late for that.

    ``rows`` holds seq (rising with delivery), ts and ``key``; rows with a null key only move the watermark.  Below
    ``folder``, ``counts`` gets a window's count when it closes and one higher count for
    each late row, ``dropped`` gets rows past the allowed lateness whole, and
    ``windows`` holds the windows that are still open.
    """
    schema, windows_schema = ddl(rows), WINDOWS.format(key=f"`{key}`")

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        remembered = before("highest", schema).withColumn("is_new", F.lit(False))
        both = remembered.unionByName(batch.withColumn("is_new", F.lit(True)))
        highest = both.agg(F.max_by(F.struct(*rows.columns), "ts").alias("row")).where("row IS NOT NULL").select("row.*")
        top = highest.agg(F.max("ts")).first()[0]
        watermark = F.lit(top).cast("long") - delay_ms - 1

        judged = tumbling(with_watermark(both, ["seq"], "ts", delay_ms), "ts", size_ms)
        judged = judged.withColumn("lateness", lateness_class(F.col("wm"), F.col("window_end"), lateness_ms)).where("is_new")
        new = (judged.where((F.col("lateness") != DROPPED) & F.col(key).isNotNull()).groupBy(key, "window_start", "window_end")
               .agg(F.count_if(F.col("lateness") == ON_TIME).alias("on_time"),
                    F.count_if(F.col("lateness") == LATE).alias("late"), F.lit(0).cast("long").alias("cnt")))
        windows = (before("windows", windows_schema).unionByName(new).groupBy(key, "window_start", "window_end")
                   .agg(*(F.sum(c).alias(c) for c in ("on_time", "late", "cnt"))))
        due = (F.col("late") > 0) | (F.col("window_end") - 1 <= watermark)
        first = F.when((F.col("cnt") == 0) & (F.col("on_time") > 0), F.col("on_time")).otherwise(F.col("cnt") + 1)
        last = F.greatest("cnt", "on_time") + F.col("late")
        emitted = windows.where(due & (first <= last)).select(
            key, "window_start", "window_end", F.explode(F.sequence(first, last)).alias("cnt"))
        still_open = windows.where(F.col("window_end") - 1 + lateness_ms > watermark)
        return {"counts": emitted, "dropped": judged.where(F.col("lateness") == DROPPED).select(*rows.columns),
                "windows": still_open.select(key, "window_start", "window_end", "on_time", F.lit(0).cast("long").alias("late"),
                                             F.when(due, last).otherwise(F.col("cnt")).alias("cnt")),
                "highest": highest}

    return fold_batches(rows, step, folder, checkpoint, **trigger)


def merged_input_counts(rows: DataFrame, folder: str, checkpoint: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                        idle_ms: int | None = None, **trigger) -> StreamingQuery:
    """Window counts per URL over two inputs; a window's count is given once, when the slower input has passed it.

    ``rows`` holds topic (``pv_json`` or ``pv_csv``), kpart, koffset, broker_ts, url and ts.
    With ``idle_ms`` an input that was silent for so long is no longer waited for.  Below ``folder``,
    ``counts`` gets the finished windows and ``windows`` holds the open ones.
    """
    schema = ddl(rows)
    windows_schema = "url string, window_start long, window_end long, cnt long"

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        remembered = before("remembered", schema)
        both = remembered.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
        reached = before("reached", "wm long").agg(F.max("wm")).first()[0]
        marked = slower_watermark(both, delay_ms) if idle_ms is None else active_watermark(both, delay_ms, idle_ms)
        marked = marked.where("is_new").withColumn("wm", F.greatest("wm", F.lit(reached).cast("long")))
        top = marked.agg(F.max("wm")).first()[0]
        top = reached if top is None else top

        new = tumbling(marked, "ts", size_ms).where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end") - 1))
        new = new.groupBy("url", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
        windows = (before("windows", windows_schema).unionByName(new).groupBy("url", "window_start", "window_end")
                   .agg(F.sum("cnt").alias("cnt")))
        closed = F.coalesce(F.col("window_end") - 1 <= F.lit(top).cast("long"), F.lit(False))
        # What later watermarks depend on: of each input the highest time and the last arrival, and the first arrival.
        row, kept = F.struct(*rows.columns), remembered.unionByName(batch)
        ends = kept.groupBy("topic").agg(F.array(F.max_by(row, "ts"), F.max_by(row, "broker_ts")).alias("ends"))
        first = kept.agg(F.array(F.min_by(row, "broker_ts")).alias("ends")).where("ends[0] IS NOT NULL")
        remember = ends.select("ends").unionByName(first).select(F.explode("ends").alias("row")).select("row.*").distinct()
        return {"counts": windows.where(closed), "windows": windows.where(~closed), "remembered": remember,
                "reached": batch.sparkSession.createDataFrame([(top,)], "wm long")}

    return fold_batches(rows, step, folder, checkpoint, **trigger)


def count_window_stream(rows: DataFrame, key: str, value: str, folder: str, checkpoint: str, size: int, slide: int,
                        **trigger) -> StreamingQuery:
    """At every ``slide``-th row of a key, the sum of ``value`` over its last ``size`` rows (fewer at the start).

    With ``slide`` equal to ``size`` these are blocks, and an unfinished one gives
    nothing.  ``rows`` holds seq, ``key`` and ``value``; rows are numbered by seq and may
    be cut into micro-batches anywhere.  Below ``folder``, ``sums`` gets the results;
    ``rows`` holds each key's last rows and ``numbers`` how many it has had.
    """
    names = [key, "seq", value]
    rows_schema = ddl(rows.select(names)) + ", row_no long"

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        numbers = before("numbers", f"{ddl(rows.select(key))}, row_no long")
        numbered = KeyedScan(batch.select(names), [key], ["seq"]).row_number("number").result()
        numbered = numbered.join(numbers, key, "left").select(
            *names, (F.col("number") + F.coalesce("row_no", F.lit(0))).alias("row_no"))
        known = before("rows", rows_schema).withColumn("is_new", F.lit(False)).unionByName(numbered.withColumn("is_new", F.lit(True)))

        first_end = F.col("row_no") + F.pmod(-F.col("row_no"), F.lit(slide))
        last_end = F.col("row_no") + size - 1
        fed = known.where(first_end <= last_end).withColumn("end", F.explode(F.sequence(first_end, last_end, F.lit(slide).cast("long"))))
        sums = fed.groupBy(key, "end").agg(
            F.sum(F.col(value).cast("long")).alias("total"), F.count(F.lit(1)).cast("int").alias("n"),
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.max(F.struct("row_no", "is_new")).alias("last"))
        sums = sums.where((F.col("last.row_no") == F.col("end")) & F.col("last.is_new")).drop("last").withColumnRenamed("end", "row_no")

        counted = numbers.unionByName(numbered.select(key, "row_no")).groupBy(key).agg(F.max("row_no").alias("row_no"))
        kept = known.drop("is_new").join(counted.withColumnRenamed("row_no", "latest"), key).where(
            F.col("row_no") > F.col("latest") - (size - 1)).drop("latest")
        return {"sums": sums, "rows": kept, "numbers": counted}

    return fold_batches(rows, step, folder, checkpoint, **trigger)


def timer_stream(records: DataFrame, key: str, deadline: Column, ts_ms: str, delay: str, folder: str, checkpoint: str,
                 **trigger) -> StreamingQuery:
    """Pass all ``records`` on, and fire each distinct ``deadline`` of a ``key`` once the watermark has passed it.

    ``deadline`` is in milliseconds, and records may come ``delay`` late.  Below ``folder``,
    ``out`` gets the records, without fire_ts, and a row (``key``, fire_ts, n) for every
    deadline, where ``n`` counts the records that set it; ``pending`` holds those to come.
    """
    timers_schema = f"{ddl(records.select(key))}, fire_ts long, n long"

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        passed, watermark, reached = watermarks(batch, ts_ms, delay, before)
        new = batch.select(key, deadline.cast("long").alias("fire_ts"), F.lit(1).cast("long").alias("n")).where(F.col("fire_ts") > passed)
        timers = before("pending", timers_schema).unionByName(new).groupBy(key, "fire_ts").agg(F.sum("n").alias("n"))
        fired = timers.where(F.col("fire_ts") <= watermark)
        return {"out": batch.unionByName(fired, allowMissingColumns=True),
                "pending": timers.where(F.col("fire_ts") > watermark), "watermark": reached}

    return fold_batches(records, step, folder, checkpoint, **trigger)


def visits_of(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """One row per visit; a user's clicks at most ``gap_ms`` apart are one, and copies count once."""
    scan = number_sessions(KeyedScan(clicks, ["user_name"], ["ts", "seq"], dedupe_on="seq"), "ts", gap_ms)
    with_url = F.when(F.col("url").isNotNull(), F.struct("ts", "seq"))
    per_url = scan.result().groupBy("user_name", "_session", "url").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"), F.min(with_url).alias("first"),
        F.max(with_url).alias("last"))
    visits = per_url.groupBy("user_name", "_session").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("n").alias("clicks"),
        F.count("url").alias("pages"), F.min_by("url", "first").alias("landing_url"),
        F.max_by("url", "last").alias("exit_url"))
    return visits.select("user_name", "visit_start", "visit_end", (F.col("visit_end") - F.col("visit_start")).alias("duration_ms"),
                         "clicks", "pages", "landing_url", "exit_url")


def visit_stream(clicks: DataFrame, gap_ms: int, delay: str, end_ms: int, folder: str, checkpoint: str,
                 **trigger) -> StreamingQuery:
    """Each user's visits, once no click can change them any more; a late click may join two visits.

    ``clicks`` holds seq, user_name, url and ts; copies are dropped, and clicks may come
    ``delay`` late.  A row at ``end_ms`` only moves the watermark.  Below ``folder``,
    ``visits`` gets the visits that ended and ``clicks`` holds those of the others.
    """
    schema = ddl(clicks)

    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        passed, watermark, reached = watermarks(batch, "ts", delay, before)
        new = batch.where((F.col("ts") < end_ms) & (F.col("ts") + gap_ms >= passed))
        known, is_open = before("clicks", schema).unionByName(new), lambda end: F.col(end) + gap_ms >= watermark
        # Only visits of users with a late enough click can go on; what such a visit began with stays too.
        active = known.join(known.where(is_open("ts")).select("user_name").distinct(), "user_name", "left_semi")
        since = visits_of(active, gap_ms).where(is_open("visit_end")).groupBy("user_name").agg(F.min("visit_start").alias("since"))
        return {"visits": visits_of(known, gap_ms).where(~is_open("visit_end")),
                "clicks": active.join(since, "user_name").where("ts >= since").select(clicks.columns).distinct(),
                "watermark": reached}

    return fold_batches(clicks, step, folder, checkpoint, **trigger)


def setting_stream(rows: DataFrame, read_settings: Callable[[], DataFrame], ts: str, setting_ts: str, setting_seq: str,
                   value: str, out: str, folder: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Add ``out``, the setting in force at each row's time, and write the rows to ``tagged`` below ``folder``.

    ``read_settings`` is called for every micro-batch, so a setting that was added
    since the last one takes effect at its time.
    """
    def step(batch: DataFrame, before) -> dict[str, DataFrame]:
        return {"tagged": asof_setting(batch, read_settings(), ts, setting_ts, setting_seq, value, out)}

    return fold_batches(rows, step, folder, checkpoint, **trigger)
