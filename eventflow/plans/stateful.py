"""A user-defined keyed process over the click stream: per-user visits closed by event-time timers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import new_output_dir
from eventflow.sources.streams import table_stream
from eventflow.streaming.jobs import drop_redelivered, keyed_process

VISIT_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("clicks", T.LongType()),
                             T.StructField("first_ts", T.LongType()), T.StructField("last_ts", T.LongType()),
                             T.StructField("closed_at", T.LongType())])
OPEN_VISIT = ["clicks", "first_ts", "last_ts"]
VISIT_STATE = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in OPEN_VISIT])


def add_clicks(visits: tuple, ts: np.ndarray, idle_ms: int) -> tuple:
    """Visits (``OPEN_VISIT`` as arrays) after more clicks, in any order: those at most ``idle_ms`` apart join."""
    clicks, first, last = (np.concatenate(pair) for pair in zip(visits, (np.ones_like(ts), ts, ts)))
    order = np.argsort(first, kind="stable")
    clicks, first, last = clicks[order], first[order], last[order]
    starts = np.flatnonzero(np.append(True, first[1:] - np.maximum.accumulate(last)[:-1] > idle_ms))
    return np.add.reduceat(clicks, starts), first[starts], np.maximum.reduceat(last, starts)


def close_idle_visits(idle_ms: int):
    """User logic: count a user's clicks per visit, which ends when no click came for ``idle_ms``.

    The state holds the visits that a click could still extend or join.  A
    timer stands at the earliest end; once the watermark has passed a visit's
    end no further click can reach it, and it is emitted.
    """
    def process(user, rows, state):
        visits = tuple(np.array(v, dtype="int64") for v in (state.get if state.exists else ([], [], [])))
        if rows is not None:
            visits = add_clicks(visits, rows["ts"].to_numpy("int64"), idle_ms)
        ends = visits[2] + idle_ms
        watermark = state.getCurrentWatermarkMs()
        closed = ends < watermark
        if not closed.all():
            state.update(tuple(v[~closed].tolist() for v in visits))
            state.setTimeoutTimestamp(max(int(ends[~closed].min()), watermark) + 1)
        elif state.exists:
            state.remove()
        if closed.any():
            for visit in zip(*(v[closed].tolist() for v in (*visits, ends))):
                yield user, *visit

    return process


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Visits that a stopped stream still holds in its state; their ``closed_at`` is null."""
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    users = state.select("value.groupState.*").select(F.explode(F.arrays_zip("user_name", *OPEN_VISIT)).alias("u")).select("u.*")
    visits = users.select("user_name", F.explode(F.arrays_zip(*OPEN_VISIT)).alias("v"))
    return visits.select("user_name", "v.*", F.lit(None).cast("long").alias("closed_at"))


def keyed_process_function(spark: SparkSession, base: str, idle_ms: int = 30 * 60_000, delay: str = "3 hours",
                           run_dir: str | None = None) -> DataFrame:
    """Per-user visits from a stream of clicks, closed by per-user event-time timers.

    Returns all closed visits and those still open when the stream has read
    the whole table.  A later run with the same ``run_dir`` goes on from there
    with the clicks that were added.  Clicks may arrive ``delay`` late.
    """
    run = run_dir or new_output_dir(spark, "visits")
    clicks = drop_redelivered(table_stream(spark, base, "page_events"), ["seq"], "arrival_ts")
    clicks = clicks.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull()).select("user_name", "ts")
    query = keyed_process(clicks, "user_name", "ts", close_idle_visits(idle_ms), VISIT_SCHEMA, VISIT_STATE,
                          delay, f"{run}/out", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    closed = spark.read.schema(VISIT_SCHEMA).parquet(f"{run}/out")
    return closed.unionByName(open_visits(spark, f"{run}/checkpoint"))
