"""Hand-worked cases for each job, on tiny tables written by the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.functions.text import split_keep_inner
from eventflow.plans import cells, clicks, lateness, orders, sensors
from eventflow.sinks.merge import merge_replace, merge_update
from tests.helpers import write_tables

T0 = dt.datetime(2026, 5, 4)


def clock(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def click_rows(users_ts, url="/a"):
    return [(i + 1, u, url, ts, clock(i)) for i, (u, ts) in enumerate(users_ts)]


def sensor_rows(values, ts=None, clocks=None, sensor="s1"):
    rows = []
    for i, v in enumerate(values):
        t = ts[i] if ts else 1000 * (i + 1)
        c = clocks[i] if clocks else i * 1000
        rows.append((i + 1, sensor, v, t, clock(c)))
    return rows


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="eventflow-case-")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x \r",)], "line string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x", "\r"]]


def test_routes_keep_null_and_other_spellings_in_main(spark):
    df = spark.createDataFrame([(1, "guest"), (2, "crawler-7"), (3, "Guest"), (4, None)], "seq long, user_name string")
    assert collect(clicks.route_clicks(df), "seq", "route") == [(1, "guest"), (2, "crawler"), (3, "main"),
                                                                (4, "main")]


def test_tumbling_and_sliding_windows(spark, folder):
    write_tables(spark, folder, {"page_events": click_rows([("u", 0), ("u", 9999), ("u", 10000)])})
    assert collect(clicks.user_tumbling_counts(spark, folder), "window_start", "cnt") == [(0, 2), (10000, 1)]
    write_tables(spark, folder, {"page_events": click_rows([("u", 1000), ("u", 6000)])})
    assert collect(clicks.url_sliding_counts(spark, folder), "window_start", "window_end", "cnt") == [
        (-5000, 5000, 1), (0, 10000, 2), (5000, 15000, 1)]


def test_sessions_split_only_on_gaps_over_three_seconds(spark, folder):
    write_tables(spark, folder, {"page_events": click_rows([("u", 1000), ("u", 4000), ("u", 7001)])})
    got = collect(clicks.user_session_counts(spark, folder, rows_per_chunk=1), "session_start", "session_end", "cnt")
    assert got == [(1000, 7000, 2), (7001, 10001, 1)]


def test_count_windows(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows(list(range(1, 13)))})
    assert [r.sum_vc for r in sensors.sensor_count_window_sums(spark, folder, size=5).orderBy("block").collect()] == [
        15, 40]
    write_tables(spark, folder, {"sensor_readings": sensor_rows(list(range(1, 11)))})
    got = sensors.sensor_count_sliding_sums(spark, folder, rows_per_chunk=2).orderBy("row_no").collect()
    assert [(r.row_no, r.sum_vc, r.n) for r in got] == [(3, 6, 3), (6, 20, 5), (9, 35, 5)]


def test_running_sum_avg(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows([10, 20, 60])})
    assert [r.sum_vc for r in sensors.sensor_running_sum(spark, folder).orderBy("seq").collect()] == [10, 30, 90]
    assert [r.avg_vc for r in sensors.sensor_running_avg(spark, folder).orderBy("seq").collect()] == [10.0, 15.0,
                                                                                                     30.0]


def test_running_min_keeps_first_fields_and_min_by_keeps_earliest_row(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows([5, 3, 3], ts=[100, 200, 300])})
    got = sensors.sensor_running_min(spark, folder).orderBy("seq").collect()
    assert [(r.min_vc, r.first_ts) for r in got] == [(5, 100), (3, 100), (3, 100)]
    got = sensors.sensor_running_min_by(spark, folder).orderBy("seq").collect()
    assert [(r.min_vc, r.min_ts) for r in got] == [(5, 100), (3, 200), (3, 200)]


def test_running_distinct_and_top_three(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows([5, 5, 3])})
    assert [r.vcs for r in sensors.sensor_running_distinct_values(spark, folder).orderBy("seq").collect()] == [
        [5], [5], [3, 5]]
    write_tables(spark, folder, {"sensor_readings": sensor_rows([5, 9, 9, 1, 7])})
    top = sensors.sensor_running_top_three(spark, folder, rows_per_chunk=2).orderBy("seq").collect()
    assert [r.top3 for r in top] == [[5], [9, 5], [9, 9, 5], [9, 9, 5], [9, 9, 7]]
    top = sensors.sensor_running_top_three_distinct(spark, folder, rows_per_chunk=2).orderBy("seq").collect()
    assert [r.top3 for r in top] == [[5], [9, 5], [9, 5], [9, 5, 1], [9, 7, 5]]


def test_jump_alerts_with_and_without_ttl(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows([100, 110, 121, 115, 100])})
    got = sensors.sensor_jump_alerts(spark, folder).orderBy("seq").collect()
    assert [(r.vc, r.prev_vc, r.kind) for r in got] == [(100, None, "first"), (121, 110, "alert"),
                                                         (100, 115, "alert")]
    write_tables(spark, folder, {"sensor_readings": sensor_rows([100, 150, 200], clocks=[0, 9999, 19999])})
    got = sensors.sensor_jump_alerts_ttl(spark, folder).orderBy("seq").collect()
    assert [r.kind for r in got] == ["first", "alert", "first"]


def test_event_timers_fire_once_per_deadline(spark, folder):
    write_tables(spark, folder, {"sensor_readings": sensor_rows([1, 2, 3], ts=[1000, 1000, 2000])})
    assert collect(sensors.sensor_event_timers(spark, folder), "fire_ts", "n") == [(11000, 2), (12000, 1)]


def test_top_urls_tumbling_breaks_ties_by_url(spark, folder):
    urls = ["/c"] * 3 + ["/b"] * 2 + ["/a"] * 2
    rows = [(i + 1, "u", u, 1000 + i, clock(i)) for i, u in enumerate(urls)]
    write_tables(spark, folder, {"page_events": rows})
    got = lateness.top_urls_tumbling(spark, folder).orderBy("rank").collect()
    assert [(r.url, r.cnt) for r in got] == [("/c", 3), ("/a", 2)]


def test_window_and_interval_joins(spark, folder):
    write_tables(spark, folder, {
        "order_events": [(1, "o1", 1000), (2, "o1", 9999)],
        "order_details": [(10, "d1", "o1", 3000), (11, "d2", "o1", 10000), (12, "d3", None, 3000)]})
    assert collect(orders.order_detail_window_join(spark, folder), "order_ts", "detail_ts") == [(1000, 3000),
                                                                                                (9999, 3000)]
    write_tables(spark, folder, {
        "order_events": [(1, "o1", 5000)],
        "order_details": [(10 + i, f"d{i}", "o1", t) for i, t in enumerate([2999, 3000, 7000, 7001])]})
    assert collect(orders.order_detail_interval_join(spark, folder), "detail_ts") == [(3000,), (7000,)]


@pytest.mark.parametrize("app,prov,expected", [
    ([1000], [6000], ["matched_app_first"]),
    ([2000], [1000], ["matched_third_first"]),
    ([1000], [6001], ["app_missing", "third_missing"]),
    ([1000, 2000], [3000], ["matched_app_first"]),
])
def test_reconciliation_cases(spark, folder, app, prov, expected):
    write_tables(spark, folder, {
        "app_payments": [(i + 1, "o1", "pay", t) for i, t in enumerate(app)],
        "provider_payments": [(100 + i, "o1", "pay", "qpay", t) for i, t in enumerate(prov)]})
    got = orders.payment_reconciliation(spark, folder).collect()
    assert sorted(r.outcome for r in got) == expected
    if app == [1000, 2000]:
        assert got[0].app_seq == 2


def test_config_flag_in_force(spark, folder):
    write_tables(spark, folder, {
        "sensor_readings": sensor_rows([1, 2, 3, 4], ts=[1000, 3000, 5000, 7000]),
        "config_flags": [(1, "1", 2000), (2, "2", 4000), (3, "9", 6000)]})
    for limit in (None, 0):
        got = sensors.config_branch_tagging(spark, folder, max_broadcast_rows=limit).orderBy("seq").collect()
        assert [r.branch for r in got] == ["default", "1", "2", "default"]


def test_allowed_lateness_and_dropped_rows(spark, folder):
    times = [1000, 12000, 2000, 16999, 3000, 17000, 4000]
    write_tables(spark, folder, {"page_events": [(i + 1, "u", "/a", t, clock(i)) for i, t in enumerate(times)]})
    got = lateness.late_window_counts(spark, folder).where("window_start = 0").orderBy("cnt").collect()
    assert [r.cnt for r in got] == [1, 2, 3]
    dropped = lateness.late_rows_side_output(spark, folder).collect()
    assert [r.ts for r in dropped] == [4000]


def test_changelog_rows(spark, folder):
    write_tables(spark, folder, {"page_events": click_rows([("a", 1), ("a", 2)])})
    got = clicks.user_count_changelog(spark, folder).orderBy("seq", F.col("op").desc()).collect()
    assert [(r.op, r.cnt) for r in got] == [("+I", 1), ("-U", 1), ("+U", 2)]


def test_replace_and_update_merges(spark):
    stored = spark.createDataFrame([("a", 1, "x", None)], "url string, cnt long, note string, updated_at timestamp")
    new = spark.createDataFrame([("a", 5)], "url string, cnt long")
    assert collect(merge_replace(stored, new, ["url"]), "url", "cnt", "note") == [("a", 5, None)]
    assert collect(merge_update(stored, new, ["url"], ["cnt"]), "url", "cnt", "note") == [("a", 5, "x")]


def test_cells_deletes_apply_in_order(spark, folder):
    ops = [(1, "put", "r1", "f", "a", "1"), (2, "put", "r1", "f", "b", "2"), (3, "delete_row", "r1", None, None, None),
           (4, "put", "r1", "f", "a", "3"), (5, "put", "r2", "f", "a", None), (6, "delete_cell", "r2", "f", "a", None),
           (7, "put", "r3", "f", "a", None)]
    write_tables(spark, folder, {"cell_ops": ops})
    assert collect(cells.cells_apply_ops(spark, folder), "row_key", "qualifier", "value") == [
        ("r1", "a", "3"), ("r3", "a", None)]
