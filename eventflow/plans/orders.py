"""Order and payment jobs: window and interval joins, reconciliation, set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import interval_join, window_join
from eventflow.operators.scan import KeyedScan
from eventflow.sources.tables import distinct_records, read_table, register_views

APP, PROVIDER = 0, 1
MATCHED_APP_FIRST = "matched_app_first"
MATCHED_THIRD_FIRST = "matched_third_first"
THIRD_MISSING = "third_missing"
APP_MISSING = "app_missing"
DAY_MS = 86_400_000


def _orders(spark, base):
    o = distinct_records(read_table(spark, base, "order_events"), "order_id", "ts")
    return o.select(F.col("seq").alias("order_seq"), "order_id", F.col("ts").alias("order_ts"))


def _details(spark, base):
    d = distinct_records(read_table(spark, base, "order_details").where(F.col("order_id").isNotNull()),
                         "order_id", "ts")
    return d.select(F.col("seq").alias("detail_seq"), "order_id", F.col("ts").alias("detail_ts"))


def order_detail_window_join(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Every order paired with every detail of the same order in the same tumbling window."""
    joined = window_join(_orders(spark, base), _details(spark, base), "order_id", "order_ts", "detail_ts", size_ms)
    return joined.select("order_seq", "detail_seq", "order_id", "window_start", "order_ts", "detail_ts")


ORDER_DETAIL_WINDOW_JOIN_SQL = """
WITH o AS (SELECT DISTINCT seq, order_id, ts FROM order_events),
d AS (SELECT DISTINCT seq, order_id, ts FROM order_details WHERE order_id IS NOT NULL)
SELECT o.seq AS order_seq, d.seq AS detail_seq, o.order_id, o.ts - o.ts % 10000 AS window_start,
       o.ts AS order_ts, d.ts AS detail_ts
FROM o JOIN d ON o.order_id = d.order_id AND o.ts - o.ts % 10000 = d.ts - d.ts % 10000
"""


def order_detail_interval_join(spark: SparkSession, base: str, lower_ms: int = -2_000,
                               upper_ms: int = 2_000) -> DataFrame:
    """Every order paired with every detail of the same order within [ts + lower, ts + upper]."""
    joined = interval_join(_orders(spark, base), _details(spark, base), "order_id", "order_ts", "detail_ts",
                           lower_ms, upper_ms)
    return joined.select("order_seq", "detail_seq", "order_id", "order_ts", "detail_ts")


ORDER_DETAIL_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT DISTINCT seq, order_id, ts FROM order_events),
d AS (SELECT DISTINCT seq, order_id, ts FROM order_details WHERE order_id IS NOT NULL)
SELECT o.seq AS order_seq, d.seq AS detail_seq, o.order_id, o.ts AS order_ts, d.ts AS detail_ts
FROM o JOIN d ON o.order_id = d.order_id AND d.ts BETWEEN o.ts - 2000 AND o.ts + 2000
"""


# ---------------------------------------------------------------- reconciliation

def payment_events(spark: SparkSession, base: str) -> DataFrame:
    """Both payment sides as one stream: ``order_id, ts, side (0 app, 1 provider), seq``."""
    app = read_table(spark, base, "app_payments").select("order_id", "ts", F.lit(APP).alias("side"), "seq")
    prov = read_table(spark, base, "provider_payments").select(
        "order_id", "ts", F.lit(PROVIDER).alias("side"), "seq")
    return app.unionByName(prov)


def reconcile(events: DataFrame, wait_ms: int = 5_000, rows_per_chunk: int | None = None) -> DataFrame:
    """Match app and provider payments per order within ``wait_ms``.

    Rows of an order are taken in ``(ts, side, seq)`` order; at most one row
    waits.  Before any row arrives the waiting row is either nothing or the
    previous row, so row ``j`` matches exactly when the previous row is of the
    other side, at most ``wait_ms`` earlier, and did not itself match.  Within
    a run of such "matchable" steps matches therefore alternate, and the
    parity of the distance to the run's start decides.  Two chunked scan
    passes per order (previous row, row number and last row; then the run
    start) and one pass emitting 0-2 outcomes per row: a hot order never
    lands in one task.

    Returns one row per match or expiry: ``order_id, outcome, app_seq,
    provider_seq``.
    """
    scan = KeyedScan(events, ["order_id"], ["ts", "side", "seq"], rows_per_chunk=rows_per_chunk,
                     dedupe_on=["side", "seq"])
    scan = scan.step(previous={"_p_ts": F.col("ts"), "_p_side": F.col("side"), "_p_seq": F.col("seq")},
                     running={"_rn": ("count", F.lit(1))}, last="_last")
    cond = (F.col("_p_ts").isNotNull() & (F.col("side") != F.col("_p_side"))
            & (F.col("ts") - F.col("_p_ts") <= wait_ms))
    scan = scan.with_columns({"_cond": F.coalesce(cond, F.lit(False))})
    # the latest row number (before this row) that started a run of matchable steps
    scan = scan.running({"_run_before": ("max", F.when(~F.col("_cond"), F.col("_rn")))}, include_current=False)
    run = F.greatest(F.col("_run_before"), F.when(~F.col("_cond"), F.col("_rn")))
    df = scan.result().withColumns({
        "_m": F.col("_cond") & ((F.col("_rn") - run) % 2 == 1),
        "_p_m": F.coalesce((F.col("_rn") - 1 - F.col("_run_before")) % 2 == 1, F.lit(False))})

    none = F.lit(None).cast("long")
    app_first = F.col("_p_side") == APP
    match = F.struct(
        F.when(app_first, F.lit(MATCHED_APP_FIRST)).otherwise(F.lit(MATCHED_THIRD_FIRST)).alias("outcome"),
        F.when(F.col("side") == APP, F.col("seq")).otherwise(F.col("_p_seq")).alias("app_seq"),
        F.when(F.col("side") == PROVIDER, F.col("seq")).otherwise(F.col("_p_seq")).alias("provider_seq"))
    prev_expired = F.struct(
        F.when(app_first, F.lit(THIRD_MISSING)).otherwise(F.lit(APP_MISSING)).alias("outcome"),
        F.when(app_first, F.col("_p_seq")).otherwise(none).alias("app_seq"),
        F.when(~app_first, F.col("_p_seq")).otherwise(none).alias("provider_seq"))
    own_expired = F.struct(
        F.when(F.col("side") == APP, F.lit(THIRD_MISSING)).otherwise(F.lit(APP_MISSING)).alias("outcome"),
        F.when(F.col("side") == APP, F.col("seq")).otherwise(none).alias("app_seq"),
        F.when(F.col("side") == PROVIDER, F.col("seq")).otherwise(none).alias("provider_seq"))
    waited = F.col("_p_ts").isNotNull() & ~F.col("_p_m")
    at_row = (F.when(F.col("_m"), match)
              .when(waited & (F.col("ts") - F.col("_p_ts") > wait_ms), prev_expired))
    at_end = F.when(F.col("_last") & ~F.col("_m"), own_expired)
    outcomes = F.filter(F.array(at_row, at_end), lambda x: x.isNotNull())
    return df.select("order_id", F.inline(outcomes))


def payment_reconciliation(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    return reconcile(payment_events(spark, base), rows_per_chunk=rows_per_chunk)


def payment_outcome_counts(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    return payment_reconciliation(spark, base, rows_per_chunk).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- set operations

def _paid(spark, base, table):
    return distinct_records(read_table(spark, base, table), "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"))


def union_distinct_paid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order id paid on either side, once (``UNION``)."""
    app = read_table(spark, base, "app_payments").select("order_id")
    prov = read_table(spark, base, "provider_payments").select("order_id")
    return app.unionByName(prov).distinct()


UNION_DISTINCT_PAID_ORDERS_SQL = """
SELECT order_id FROM app_payments UNION SELECT order_id FROM provider_payments
"""


def intersect_paid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders paid on both sides with the bag-intersection multiplicity ``min(a, p)``.

    Counting per side and joining the counts is what ``INTERSECT ALL`` does,
    without replicating rows.
    """
    a = _paid(spark, base, "app_payments").withColumnRenamed("n", "a")
    p = _paid(spark, base, "provider_payments").withColumnRenamed("n", "p")
    return a.join(p, "order_id").select("order_id", F.least("a", "p").alias("n"))


INTERSECT_PAID_ORDERS_SQL = """
WITH a AS (SELECT order_id, count(*) AS a FROM (SELECT DISTINCT seq, order_id FROM app_payments) GROUP BY 1),
p AS (SELECT order_id, count(*) AS p FROM (SELECT DISTINCT seq, order_id FROM provider_payments) GROUP BY 1)
SELECT order_id, least(a, p) AS n FROM a JOIN p USING (order_id)
"""


def except_unconfirmed_orders(spark: SparkSession, base: str) -> DataFrame:
    """App payments the provider does not confirm, as bag difference ``a - p`` (``EXCEPT ALL``)."""
    a = _paid(spark, base, "app_payments").withColumnRenamed("n", "a")
    p = _paid(spark, base, "provider_payments").withColumnRenamed("n", "p")
    j = a.join(p, "order_id", "left").withColumn("p", F.coalesce("p", F.lit(0)))
    return j.where(F.col("a") > F.col("p")).select(
        "order_id", (F.col("a") - F.col("p")).alias("n"), (F.col("p") > 0).alias("in_provider"))


EXCEPT_UNCONFIRMED_ORDERS_SQL = """
WITH a AS (SELECT order_id, count(*) AS a FROM (SELECT DISTINCT seq, order_id FROM app_payments) GROUP BY 1),
p AS (SELECT order_id, count(*) AS p FROM (SELECT DISTINCT seq, order_id FROM provider_payments) GROUP BY 1)
SELECT order_id, a - coalesce(p, 0) AS n, coalesce(p, 0) > 0 AS in_provider
FROM a LEFT JOIN p USING (order_id) WHERE a > coalesce(p, 0)
"""


def payment_match_delays_hourly(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Per hour of the app payment: matches, and the mean and largest gap between the two sides in ms.

    Matched pairs come from the 5-second reconciliation; their event times
    are looked up by delivery number on each side (one equi-join per side).
    """
    matched = payment_reconciliation(spark, base, rows_per_chunk).where(F.col("outcome").startswith("matched"))
    app = distinct_records(read_table(spark, base, "app_payments"), "ts").select(
        F.col("seq").alias("app_seq"), F.col("ts").alias("app_ts"))
    prov = distinct_records(read_table(spark, base, "provider_payments"), "ts").select(
        F.col("seq").alias("provider_seq"), F.col("ts").alias("provider_ts"))
    pairs = matched.join(app, "app_seq").join(prov, "provider_seq")
    gap = F.abs(F.col("provider_ts") - F.col("app_ts"))
    return (pairs.withColumn("hour_start", F.col("app_ts") - F.pmod("app_ts", F.lit(3_600_000)))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("matches"), F.avg(gap).alias("mean_gap_ms"), F.max(gap).alias("max_gap_ms")))


# ---------------------------------------------------------------- whole orders

#: Plain SQL over views named after the tables.
ORDER_LIFECYCLE_SQL = """
WITH submitted AS (
  SELECT order_id, min(ts) AS ordered_ts, count(*) AS submissions
  FROM (SELECT DISTINCT seq, order_id, ts FROM order_events) AS o GROUP BY order_id),
detailed AS (
  SELECT order_id, count(DISTINCT seq) AS details FROM order_details GROUP BY order_id),
payments AS (
  SELECT DISTINCT 'app' AS side, seq, order_id, lower(event_type) AS kind, ts FROM app_payments
  UNION ALL
  SELECT DISTINCT 'provider' AS side, seq, order_id, lower(event_type) AS kind, ts FROM provider_payments),
paid AS (
  SELECT order_id,
         count(CASE WHEN side = 'app' AND kind = 'pay' THEN 1 END) AS app_pays,
         count(CASE WHEN side = 'provider' AND kind = 'pay' THEN 1 END) AS provider_pays,
         count(CASE WHEN kind = 'refund' THEN 1 END) AS refunds,
         min(CASE WHEN kind = 'pay' THEN ts END) AS paid_ts
  FROM payments GROUP BY order_id)
SELECT s.order_id, s.ordered_ts, s.submissions, coalesce(d.details, 0) AS details,
       coalesce(p.app_pays, 0) AS app_pays, coalesce(p.provider_pays, 0) AS provider_pays,
       coalesce(p.refunds, 0) AS refunds, p.paid_ts, p.paid_ts - s.ordered_ts AS pay_delay_ms
FROM submitted AS s
LEFT JOIN detailed AS d ON s.order_id = d.order_id
LEFT JOIN paid AS p ON s.order_id = p.order_id
"""


def order_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Every order from its submission through its detail lines to its payment on both sides, as SQL over views."""
    register_views(spark, base, ["order_events", "order_details", "app_payments", "provider_payments"])
    return spark.sql(ORDER_LIFECYCLE_SQL)


def order_stage_delays_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the spread of the time from an order's submission to its first detail line and to its payment."""
    first = lambda rows, name: rows.groupBy("order_id").agg(F.min("ts").alias(name))
    payments = [read_table(spark, base, name).where(F.lower("event_type") == "pay").select("order_id", "ts")
                for name in ("app_payments", "provider_payments")]
    orders = (first(read_table(spark, base, "order_events"), "ordered")
              .join(first(read_table(spark, base, "order_details"), "first_detail"), "order_id", "left")
              .join(first(payments[0].unionByName(payments[1]), "payment"), "order_id", "left"))
    stages = orders.select((F.floor(F.col("ordered") / DAY_MS) * DAY_MS).alias("day_start"), F.explode(F.array(*(
        F.struct(F.lit(stage).alias("stage"), (F.col(stage) - F.col("ordered")).alias("delay"))
        for stage in ("first_detail", "payment")))).alias("s")).select("day_start", "s.*")
    percentile = lambda n: F.expr(f"percentile_disc({n / 100}) WITHIN GROUP (ORDER BY delay)").cast("long").alias(f"p{n}_ms")
    return stages.groupBy("day_start", "stage").agg(
        F.count(F.lit(1)).alias("orders"), F.count("delay").alias("reached"), F.min("delay").alias("min_ms"),
        *(percentile(n) for n in (25, 50, 75, 95)), F.max("delay").alias("max_ms"))


ORDER_STAGE_DELAYS_DAILY_SQL = """
WITH o AS (SELECT order_id, min(ts) AS ordered FROM order_events GROUP BY ALL),
d AS (SELECT order_id, min(ts) AS ts FROM order_details GROUP BY ALL),
a AS (SELECT order_id, event_type, ts FROM app_payments UNION ALL SELECT order_id, event_type, ts FROM provider_payments),
p AS (SELECT order_id, min(ts) AS ts FROM a WHERE lower(event_type) = 'pay' GROUP BY ALL),
s AS (SELECT ordered, 'first_detail' AS stage, d.ts - ordered AS delay FROM o LEFT JOIN d USING (order_id)
      UNION ALL SELECT ordered, 'payment', p.ts - ordered FROM o LEFT JOIN p USING (order_id))
SELECT ordered - ordered % 86400000 AS day_start, stage, count(*) AS orders, count(delay) AS reached, min(delay) AS min_ms,
       quantile_disc(delay, 0.25) AS p25_ms, quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.75) AS p75_ms,
       quantile_disc(delay, 0.95) AS p95_ms, max(delay) AS max_ms
FROM s GROUP BY ALL
"""


def provider_scorecard_daily(spark: SparkSession, base: str, within_ms: int = 5_000) -> DataFrame:
    """Per provider and day, how many payments the app side confirms in time and how many orders it doesn't know."""
    rows = distinct_records(read_table(spark, base, "provider_payments"), "order_id", "event_type", "provider", "ts")
    app = read_table(spark, base, "app_payments").select(
        "order_id", F.when(F.lower("event_type") == "pay", F.col("ts")).alias("app_ts")).distinct()
    near = F.abs(F.col("app_ts") - F.col("ts")) <= within_ms
    judged = rows.join(app.withColumn("known", F.lit(True)), "order_id", "left").groupBy("seq", "provider", "event_type", "ts").agg(
        F.coalesce(F.max(near), F.lit(False)).alias("near"), F.max("known").alias("known"))
    paid = F.lower("event_type") == "pay"
    counts = judged.groupBy("provider", (F.floor(F.col("ts") / DAY_MS) * DAY_MS).alias("day_start")).agg(
        F.count_if(paid).alias("payments"), F.count_if(F.lower("event_type") == "refund").alias("refunds"),
        F.count_if(paid & F.col("near")).alias("confirmed"), F.count_if(paid & F.col("known").isNull()).alias("unknown"))
    return counts.withColumn("confirmed_share", F.try_divide("confirmed", "payments"))


PROVIDER_SCORECARD_DAILY_SQL = """
WITH r AS (SELECT DISTINCT seq, order_id, lower(event_type) AS kind, provider, ts FROM provider_payments),
j AS (SELECT *, EXISTS (FROM app_payments a WHERE a.order_id = r.order_id AND lower(a.event_type) = 'pay'
                        AND abs(a.ts - r.ts) <= 5000) AS near,
             EXISTS (FROM app_payments a WHERE a.order_id = r.order_id) AS known FROM r)
SELECT provider, ts - ts % 86400000 AS day_start, count(*) FILTER (WHERE kind = 'pay') AS payments,
       count(*) FILTER (WHERE kind = 'refund') AS refunds, count(*) FILTER (WHERE kind = 'pay' AND near) AS confirmed,
       count(*) FILTER (WHERE kind = 'pay' AND NOT known) AS unknown,
       count(*) FILTER (WHERE kind = 'pay' AND near) / nullif(count(*) FILTER (WHERE kind = 'pay'), 0) AS confirmed_share
FROM j GROUP BY ALL
"""
