"""Live streams fed file by file, with a restart after each, give what the batch jobs give."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from eventflow.plans import live
from eventflow.sources.tables import SCHEMAS


def test_only_clicks_of_open_visits_are_kept(spark, tmp_path):
    rows = [(1, "a", "/", 0), (2, "b", "/", 10_900_000), (3, "b", "/x", 10_902_000), (3, "b", "/x", 10_902_000), (4, "c", None, 21_701_000)]
    clicks = spark.createDataFrame([(*r, None) for r in rows], "seq long, user_name string, url string, ts long, arrival_ts timestamp")
    clicks.select(*SCHEMAS["page_events"].names).coalesce(1).write.parquet(f"{tmp_path}/page_events.parquet")
    ended = live.visit_log(spark, str(tmp_path), run_dir=f"{tmp_path}/run", ended=False)
    assert [tuple(r) for r in ended.collect()] == [("a", 0, 0, 0, 1, 1, "/", "/")]
    assert sorted(r["seq"] for r in spark.read.parquet(f"{tmp_path}/run/clicks").collect()) == [2, 3, 4]


def test_order_alerts_are_raised_once_across_restarts(spark, tmp_path):
    def add(table, *rows):
        frame = spark.createDataFrame([{"seq": seq, "order_id": order, "ts": ts, "event_type": "Pay", "detail_id": seq}
                                       for seq, order, ts in rows])
        columns = [(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
        frame.select(columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def alerts(ended):
        found = live.order_deadline_alerts(spark, str(tmp_path), run_dir=f"{tmp_path}/run", ended=ended)
        return sorted((r["order_id"], r["kind"], r["due_ts"]) for r in found.collect())

    hours = 3 * 3_600_000
    add("order_events", (1, "a", 0), (2, "b", hours + 30_000))
    add("order_details", (1, "b", hours + 40_000))
    add("app_payments", (1, "x", 0))
    assert alerts(ended=False) == [("a", "no_detail", 10_000)]
    add("order_events", (3, "a", hours + 50_000))
    add("app_payments", (2, "a", 60_000))
    want = [("a", "no_detail", 10_000), ("b", "unpaid", hours + 90_000)]
    assert alerts(ended=True) == want
    assert alerts(ended=True) == want
