"""Text files, rejected messages, order reports and sessions against small cases worked out by hand."""

from pyspark.sql import functions as F

from eventflow.plans import clicks, lateness, orders, sensors, text
from tests.helpers import  write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "a.txt").write_bytes("Hello  hello\tyou\r\nHello \r\r\n".encode())
    (tmp_path / "below" / "b.txt").write_bytes("hello\tyou caf\u00e9\n\n".encode())
    index = text.text_file_index(spark, str(tmp_path)).withColumn("path", F.regexp_extract("path", "[^/]+$", 0))
    assert rows(index.select("word", "path", "cnt", "files")) == sorted([
        ("Hello", "a.txt", 2, 1), ("hello\tyou", "a.txt", 1, 2), ("\r", "a.txt", 1, 1),
        ("hello\tyou", "b.txt", 1, 2), ("caf\u00e9", "b.txt", 1, 1)], key=str)


def test_order_from_submission_to_payment(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {
        "order_events": [(1, "a", 100), (1, "a", 100), (2, "a", 90), (3, "b", 50)],
        "order_details": [(1, "d1", "a", 95), (1, "d1", "a", 95), (2, "d2", None, 95), (3, "d3", "x", 95)],
        "app_payments": [(1, "a", "PAY", 80), (2, "a", "refund", 300), (3, "x", "pay", 10)],
        "provider_payments": [(1, "a", "Pay", "p", 120), (1, "a", "Pay", "p", 120), (2, "a", "other", "p", 1)]})
    assert rows(orders.order_lifecycle(spark, base)) == [
        ("a", 90, 2, 1, 1, 1, 1, 80, -10), ("b", 50, 1, 0, 0, 0, 0, None, None)]


def visits(spark, folder, *urls_and_times):
    moment = F.timestamp_millis(F.lit(0))
    arrival = spark.range(1).select(moment).first()[0]
    return write_tables(spark, str(folder), {
        "page_events": [(i, "u", url, ts, arrival) for i, (url, ts) in enumerate(urls_and_times)]})


def test_steps_skip_clicks_without_a_url(spark, tmp_path):
    base = visits(spark, tmp_path, ("/a", 0), ("/b", 1000), (None, 4000), ("/a", 7000), ("/a", 7000), ("/c", 10_001))
    assert rows(clicks.url_transitions(spark, base)) == [("/a", "/a", 1, 0.5), ("/a", "/b", 1, 0.5), ("/b", "/a", 1, 1.0)]
    top = clicks.session_top_urls(spark, base)
    assert rows(top) == [("u", 0, 10_000, 1, "/a", 3), ("u", 0, 10_000, 2, "/b", 1), ("u", 10_001, 13_001, 1, "/c", 1)]


def test_late_share(spark, tmp_path):
    base = visits(spark, tmp_path, *(("/a", ts) for ts in (1000, 12_000, 2000, 16_999, 3000, 17_000, 4000)))
    assert rows(lateness.late_click_share_hourly(spark, base)) == [(0, 7, 2, 1, 3 / 7)]


def test_alert_streaks(spark, tmp_path):
    clock = spark.range(1).select(F.timestamp_millis(F.lit(0))).first()[0]
    base = write_tables(spark, str(tmp_path), {"sensor_readings": [
        (i, "s", vc, 10 * i, clock) for i, vc in enumerate((100, 111, 130, 125, 140))]})
    assert rows(sensors.sensor_alert_streaks(spark, base)) == [("s", 1, 2, 2, 10, 20, 10), ("s", 4, 4, 1, 40, 40, 0)]
