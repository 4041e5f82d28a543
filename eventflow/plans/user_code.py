"""Jobs that run user-supplied functions over the click stream.

They show the extension points: per-task setup with batch maps, folds and
create/add/merge/result aggregates per window, and hand-written sinks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.scan import KeyedScan
from eventflow.operators.user_functions import (map_with_resource, running_fold, window_aggregate,
                                                window_process)
from eventflow.sources.tables import distinct_records, read_table

SEGMENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_name", T.StringType()),
    T.StructField("depth", T.IntegerType()), T.StructField("segment", T.StringType())])


def url_path_segments(batch: pd.DataFrame, pattern) -> pd.DataFrame:
    """Map, filter and flat-map in one user function: path segments of each click's URL.

    Clicks without a URL are filtered out; the query string is cut off; each
    remaining path segment becomes its own row with its depth.
    """
    rows = []
    for seq, user, url in zip(batch["seq"], batch["user_name"], batch["url"]):
        if url is None:
            continue
        path = pattern.split(url, maxsplit=1)[0]
        for depth, seg in enumerate(s for s in path.split("/") if s):
            rows.append((seq, user, depth, seg))
    return pd.DataFrame(rows, columns=[f.name for f in SEGMENT_SCHEMA.fields])


def custom_row_function(spark: SparkSession, base: str) -> DataFrame:
    """URL path segments per click, computed by a user function with a per-task compiled pattern."""
    clicks = distinct_records(read_table(spark, base, "page_events"), "user_name", "url")
    return map_with_resource(clicks, url_path_segments, SEGMENT_SCHEMA, setup=lambda: re.compile(r"[?#]"))


PV_UV_SCHEMA = T.StructType([T.StructField("pv", T.LongType()), T.StructField("uv", T.LongType()),
                             T.StructField("label", T.StringType())])


def custom_window_aggregate(spark: SparkSession, base: str, size_ms: int = 60_000) -> DataFrame:
    """Per URL and minute: page views and distinct users by a create/add/merge/result aggregate.

    The result function also receives the key and window bounds and labels
    each row with them.
    """
    clicks = distinct_records(read_table(spark, base, "page_events").where(F.col("url").isNotNull()),
                              "url", "user_name", "ts")

    def create():
        return [0, set()]

    def add(acc, rec):
        acc[0] += 1
        if rec["user_name"] is not None:
            acc[1].add(rec["user_name"])
        return acc

    def merge(a, b):
        return [a[0] + b[0], a[1] | b[1]]

    def result(key, start, end, acc):
        return {"pv": acc[0], "uv": len(acc[1]), "label": f"{key[0]} [{start}, {end})"}

    return window_aggregate(clicks, ["url"], "ts", size_ms, create, add, merge, result, PV_UV_SCHEMA,
                            with_bounds=True)


def later_visit(before: dict, click: dict) -> dict:
    """A visitor's record after one more click: clicks so far, first and last time, and the last known URL."""
    return {"clicks": before["clicks"] + click["clicks"], "first_ts": min(before["first_ts"], click["first_ts"]),
            "last_ts": max(before["last_ts"], click["last_ts"]),
            "last_url": before["last_url"] if click["last_url"] is None else click["last_url"]}


def custom_running_fold(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """For every click, its user's record so far, folded by a user function in delivery order."""
    clicks = distinct_records(read_table(spark, base, "page_events").where(F.col("user_name").isNotNull()),
                              "user_name", "url", "ts")
    records = clicks.select("seq", "user_name", F.lit(1).cast("long").alias("clicks"), F.col("ts").alias("first_ts"),
                            F.col("ts").alias("last_ts"), F.col("url").alias("last_url"))
    scan = KeyedScan(records, ["user_name"], ["seq"], rows_per_chunk=rows_per_chunk)
    return running_fold(scan, later_visit, ["clicks", "first_ts", "last_ts", "last_url"])


CUSTOM_RUNNING_FOLD_SQL = """
SELECT seq, user_name, count(*) OVER w AS clicks, min(ts) OVER w AS first_ts, max(ts) OVER w AS last_ts,
       last_value(url IGNORE NULLS) OVER w AS last_url
FROM (SELECT DISTINCT seq, user_name, url, ts FROM page_events WHERE user_name IS NOT NULL)
WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def busiest_second(key: tuple, start: int, end: int, batches: Iterator[pd.DataFrame]) -> list[tuple]:
    """A window function: the second of the window with the most clicks, the earliest of equals."""
    per_second = np.zeros((end - start) // 1000, dtype="int64")
    for batch in batches:
        per_second += np.bincount((batch["ts"].to_numpy() - start) // 1000, minlength=len(per_second))
    busiest = int(per_second.argmax())
    return [(*key, start, end, per_second.sum(), start + 1000 * busiest, per_second[busiest])]


BUSIEST_SCHEMA = T.StructType([T.StructField("url", T.StringType()), *(
    T.StructField(name, T.LongType()) for name in ("window_start", "window_end", "clicks", "busiest_ts", "busiest_clicks"))])


def custom_window_function(spark: SparkSession, base: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per URL and hour, the second with the most clicks, found by a user function over all rows of the window."""
    clicks = distinct_records(read_table(spark, base, "page_events").where(F.col("url").isNotNull()), "url", "ts")
    return window_process(clicks, ["url"], "ts", size_ms, busiest_second, BUSIEST_SCHEMA)


CUSTOM_WINDOW_FUNCTION_SQL = """
WITH s AS (SELECT url, ts - ts % 3600000 AS window_start, ts - ts % 1000 AS busiest_ts, count(*) AS busiest_clicks
           FROM (SELECT DISTINCT seq, url, ts FROM page_events WHERE url IS NOT NULL) GROUP BY ALL)
SELECT url, window_start, window_start + 3600000 AS window_end,
       sum(busiest_clicks) OVER (PARTITION BY url, window_start)::BIGINT AS clicks, busiest_ts, busiest_clicks
FROM s QUALIFY row_number() OVER (PARTITION BY url, window_start ORDER BY busiest_clicks DESC, busiest_ts) = 1
"""


def write_partition_as_json_lines(folder: str):
    """A record sink: every partition writes its records as one JSON-lines file in ``folder``.

    The folder may be a local path or an address such as ``hdfs://`` or
    ``s3://``.  The file is named by its partition, so a repeated task replaces
    it instead of adding a second copy.
    """
    def sink(rows) -> None:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path)
        with system.open_output_stream(f"{path}/part-{TaskContext.get().partitionId():06d}.json") as out:
            for row in rows:
                out.write((json.dumps(row.asDict(), ensure_ascii=False) + "\n").encode())

    return sink


def custom_record_sink(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Hand every click to a user sink (JSON lines on a shared file system) and read the output back."""
    from eventflow.session import new_output_dir

    folder = folder or new_output_dir(spark, "record_sink")
    clicks = distinct_records(read_table(spark, base, "page_events"), "user_name", "url", "ts")
    clicks.foreachPartition(write_partition_as_json_lines(folder))
    return spark.read.schema("seq BIGINT, user_name STRING, url STRING, ts BIGINT").json(folder)
