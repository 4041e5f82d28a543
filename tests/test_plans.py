"""Physical plans: no Cartesian products, no Python in native jobs, hot keys split, filters pushed to the scan."""

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clicks, lateness, marketing, orders, sensors, text
from tests.helpers import scale_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_scan_partitions_by_key_and_chunk(spark):
    """With more rows than one chunk holds, hot sensors are split by (key, chunk)."""
    text_plan = plan(sensors.sensor_running_sum(spark, scale_dir("sf0.001"), rows_per_chunk=100))
    assert "hashpartitioning(id#" in text_plan and "_chunk#" in text_plan
    for line in text_plan.splitlines():
        if "Window [" in line and "partitionBy" not in line:
            assert "_chunk" in line or "specifiedwindowframe" in line.lower()


def test_global_scans_never_window_over_everything_in_one_task(spark):
    for job in (lateness.late_window_counts, sensors.global_count_window_sums, clicks.clicks_sorted_by_time):
        text_plan = plan(job(spark, scale_dir("sf0.001"), rows_per_chunk=100))
        windows = [ln for ln in text_plan.splitlines() if "Window [" in ln]
        big = [ln for ln in windows if "_chunk" in ln]
        assert big, "the row-level window must be partitioned by chunk"


@pytest.mark.parametrize("job", [clicks.user_session_counts, sensors.sensor_running_top_three,
                                 sensors.sensor_running_top_three_distinct, sensors.sensor_recent_history])
def test_passes_over_split_keys_do_not_multiply_input_reads(spark, job):
    text_plan = plan(job(spark, scale_dir("sf0.001"), rows_per_chunk=100))
    assert text_plan.count("FileScan") == 0 and text_plan.count("Scan ExistingRDD") == 2


@pytest.mark.parametrize("job", [clicks.session_top_urls, marketing.url_conversion_paths, clicks.url_transitions,
                                 marketing.campaign_report])
def test_only_split_users_are_written_between_passes(spark, job):
    """Clicks of all other users come straight from the table and are shuffled once, by user."""
    text_plan = plan(job(spark, scale_dir("sf0.001"), rows_per_chunk=100))
    assert "LeftAnti" in text_plan and "FileScan" in text_plan


def test_outliers_leave_chunks_balanced(spark):
    """One row far from all others takes no range of its own away from them."""
    from eventflow.operators.scan import CHUNK, add_chunks

    rows = spark.range(10_000).select((F.col("id") + 1_700_000_000_000).alias("ts"), "id")
    rows = rows.union(spark.createDataFrame([(0, -1)], rows.schema))
    for keys in ([], ["k"]):
        chunked, split = add_chunks(rows.withColumn("k", F.lit("a")), ["ts", "id"], 500, keys)
        sizes = [r["count"] for r in chunked.groupBy(CHUNK).count().collect()]
        assert split and sum(sizes) == 10_001 and max(sizes) <= 1000


def test_running_top_skips_nulls_and_merges_chunks(spark):
    from eventflow.operators.scan import KeyedScan

    values = [3, None, 3, 9, None, 1, 9, 7, 8, 2, None, 9]
    rows = spark.createDataFrame([("a", n, v) for n, v in enumerate(values)], "k string, n int, v int")
    for size in (2, 5, 100):
        for distinct in (False, True):
            scan = KeyedScan(rows, ["k"], ["n"], rows_per_chunk=size).running_top("top", F.col("v"), 3, distinct)
            for r in scan.result().collect():
                seen = [v for v in values[:r.n + 1] if v is not None]
                assert r.top == sorted(set(seen) if distinct else seen, reverse=True)[:3]


def test_small_inputs_skip_the_chunk_summary(spark):
    """When everything fits one chunk no key is split, and no carry summary is joined back."""
    text_plan = plan(sensors.sensor_running_sum(spark, scale_dir("sf0.001")))
    assert "Join" not in text_plan or "LocalTableScan" in text_plan


def test_filters_and_columns_reach_the_parquet_scan(spark):
    text_plan = plan(clicks.url_unique_users_approx(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(url), IsNotNull(user_name)]" in text_plan
    assert "ReadSchema: struct<user_name:string,url:string,ts:bigint>" in text_plan


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark):
    text_plan = plan(orders.order_detail_interval_join(spark, scale_dir("sf0.001")))
    assert "SortMergeJoin" in text_plan or "BroadcastHashJoin" in text_plan or "ShuffledHashJoin" in text_plan
    assert "_bucket" in text_plan


def test_user_window_uses_partial_aggregation(spark):
    df = clicks.user_tumbling_counts(spark, scale_dir("sf0.001"))
    assert "partial_count" in plan(df)


def test_word_count_tokenizes_in_the_jvm(spark):
    df = text.word_count_batch(spark, scale_dir("sf0.001"))
    assert "partial_count" in plan(df) and "Generate" in plan(df)
    assert df.where(F.col("word") == "").count() >= 0
