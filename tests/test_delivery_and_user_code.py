"""Topic publishing round trips and user-function jobs checked against built-in equivalents."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import clicks, stateful, user_code
from tests.helpers import assert_same_rows, scale_dir


def test_path_segments_match_a_column_expression(spark):
    base = scale_dir("sf0.001")
    got = user_code.custom_row_function(spark, base)
    rows = clicks.clicks(spark, base).where(F.col("url").isNotNull()).dropDuplicates(["seq"])
    path = F.regexp_extract("url", r"^([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    want = rows.select("seq", "user_name", F.posexplode(segs).alias("depth", "segment"))
    want = want.select("seq", "user_name", F.col("depth").cast("int"), "segment")
    assert_same_rows(got, want)


def test_window_aggregate_matches_builtin_counts(spark):
    base = scale_dir("sf0.001")
    got = user_code.custom_window_aggregate(spark, base).select("url", "window_start", "pv", "uv")
    rows = clicks.clicks(spark, base).where(F.col("url").isNotNull()).dropDuplicates(["seq"])
    want = (rows.withColumn("window_start", F.col("ts") - F.pmod("ts", F.lit(60_000)))
            .groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_name").alias("uv")))
    assert_same_rows(got, want)


def test_record_sink_writes_every_click_once(spark):
    base = scale_dir("sf0.001")
    got = user_code.custom_record_sink(spark, base)
    want = clicks.clicks(spark, base).select("seq", "user_name", "url", "ts").distinct()
    assert_same_rows(got, want)


def test_visits_count_every_click_once(spark):
    base = scale_dir("sf0.001")
    visits = stateful.keyed_process_function(spark, base).collect()
    times = clicks.clicks(spark, base).where(F.col("user_name").isNotNull()).select("seq", "user_name", "ts").distinct()
    previous = F.lag("ts").over(Window.partitionBy("user_name").orderBy("ts"))
    starts = times.withColumn("gap", F.col("ts") - previous).where("gap IS NULL OR gap > 30 * 60000").count()
    assert len(visits) == starts
    assert sum(v.clicks for v in visits) == times.count()


def test_visits_do_not_depend_on_batches(spark, tmp_path):
    """Two visits 12 hours apart, a late click that joins two parts of a visit, and a redelivered copy."""
    from eventflow.sources.tables import SCHEMAS

    minute = 60_000
    at = {1: 100, 2: 140, 3: 120, 4: 820, 5: 2100, 6: 120}
    arrived = dt.datetime(2024, 1, 1)
    rows = [{"seq": n, "user_name": "b" if n == 5 else "a", "url": "u", "ts": m * minute, "arrival_ts": arrived}
            for n, m in at.items()]
    rows.insert(3, rows[1])
    want = {("a", 4, 100 * minute, 140 * minute, 170 * minute), ("a", 1, 820 * minute, 820 * minute, 850 * minute),
            ("b", 1, 2100 * minute, 2100 * minute, None)}
    order = [0, 1, 2, 6, 3, 4, 5]
    for name, cuts in (("one", [7]), ("three", [2, 4, 7])):
        base, start = tmp_path / name, 0
        for cut in cuts:
            part = [tuple(rows[i].get(f) for f in SCHEMAS["page_events"].names) for i in order[start:cut]]
            part = spark.createDataFrame(part, SCHEMAS["page_events"])
            part.coalesce(1).write.mode("append").parquet(str(base / "page_events.parquet"))
            visits = stateful.keyed_process_function(spark, str(base), run_dir=str(base / "run"))
            start = cut
        assert {tuple(v) for v in visits.collect()} == want


def test_window_aggregate_row_and_batch_folds_agree(spark):
    from pyspark.sql import types as T

    from eventflow.operators.user_functions import window_aggregate, window_reduce

    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 5), ("b", 3, 7), ("a", 12_000, 1), ("b", 4, None)],
                               "k string, ts long, v long")
    schema = T.StructType([T.StructField("total", T.LongType())])

    def add(acc, rec):
        return acc + (rec["v"] if rec["v"] == rec["v"] and rec["v"] is not None else 0)

    def add_batch(acc, rows):
        return acc + int(rows["v"].fillna(0).sum())

    per_row = window_aggregate(df, ["k"], "ts", 10_000, lambda: 0, add, lambda a, b: a + b,
                               lambda acc: {"total": int(acc)}, schema)
    batched = window_aggregate(df, ["k"], "ts", 10_000, lambda: 0, add, lambda a, b: a + b,
                               lambda acc: {"total": int(acc)}, schema, add_batch=add_batch)
    assert_same_rows(per_row, batched)
    assert sorted((r.k, r.window_start, r.total) for r in per_row.collect()) == [("a", 0, 8), ("a", 10_000, 1),
                                                                                 ("b", 0, 7)]
    maxed = window_reduce(df.where("v IS NOT NULL"), ["k"], "ts", 10_000, "v", max, T.LongType())
    assert sorted((r.k, r.window_start, r.v) for r in maxed.collect()) == [("a", 0, 5), ("a", 10_000, 1), ("b", 0, 7)]


def test_window_aggregates_don_t_depend_on_how_many_accumulators_a_task_holds(spark):
    from eventflow.operators.user_functions import window_aggregate

    rows = spark.range(30_000).selectExpr("cast(nullif(id % 7, 0) AS string) AS k", "id AS ts").coalesce(1)
    sums = window_aggregate(rows, ["k"], "ts", 10_000, lambda: 0, lambda acc, row: acc + row["ts"], lambda a, b: a + b,
                            lambda acc: {"total": acc}, T.StructType([T.StructField("total", T.LongType())]), max_held=1)
    want = rows.groupBy("k", F.expr("ts - ts % 10000").alias("window_start")).agg(F.sum("ts").alias("total"))
    assert_same_rows(sums.select("k", "window_start", "total"), want)
