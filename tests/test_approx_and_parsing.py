"""Approximate distinct counts stay within their error bounds; payload parsing checks types exactly."""

from pyspark.sql import functions as F
from eventflow.plans import clicks, sensors
from tests.helpers import scale_dir


def test_unique_user_estimates_within_bounds(spark):
    base = scale_dir("sf0.01")
    est = clicks.url_unique_users_approx(spark, base)
    rows = clicks.clicks(spark, base).where(F.col("url").isNotNull() & F.col("user_name").isNotNull())
    exact = (rows.withColumn("window_start", F.col("ts") - F.pmod("ts", F.lit(3_600_000)))
             .groupBy("url", "window_start").agg(F.countDistinct("user_name").alias("uv")))
    j = est.join(exact, ["url", "window_start"], "full_outer").collect()
    assert all(r.uv_est is not None and r.uv is not None for r in j)
    small = [r for r in j if r.uv <= 10]
    assert all(r.uv_est == r.uv for r in small)
    big = [abs(r.uv_est - r.uv) / r.uv for r in j if r.uv > 10]
    assert all(e <= 0.10 for e in big)
    if big:
        assert sum(e <= 0.05 for e in big) >= 0.99 * len(big)


def test_mixed_streams_upper_case_users_and_decimal_values(spark):
    base = scale_dir("odd")
    got = sensors.connect_mixed_streams(spark, base)
    readings = sensors.readings(spark, base).where(F.col("vc").isNotNull()).select("seq", "vc").distinct().collect()
    users = clicks.clicks(spark, base).where(F.col("user_name").isNotNull()).select("seq", "user_name").distinct()
    want = {("sensor", r.seq, str(r.vc)) for r in readings}
    want |= {("click", r.seq, r.user_name.upper()) for r in users.collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r.source, r.seq, r.text) for r in rows} == want
