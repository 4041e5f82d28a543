"""Spark SQL over registered views, and the windowed stream jobs against their batch forms."""

import os
import shutil
import tempfile

from eventflow.functions.time import time_columns
from eventflow.plans import clicks
from eventflow.sources.tables import register_views
from tests.helpers import assert_same_rows, scale_dir


def test_sql_with_a_named_subquery_over_views(spark):
    base = scale_dir("sf0.001")
    assert "page_events" in register_views(spark, base)
    got = spark.sql("""
        WITH r AS (SELECT DISTINCT seq, user_name FROM page_events)
        SELECT user_name, count(*) AS cnt FROM r GROUP BY user_name""")
    assert_same_rows(got, clicks.user_click_totals(spark, base))


def test_time_columns(spark):
    df = spark.createDataFrame([(1_000,)], "ts long")
    row = time_columns(df, "ts").first()
    assert row.et.year == 1970 and row.pt is not None


def _one_table_folder(name):
    folder = tempfile.mkdtemp(prefix="eventflow-windows-")
    shutil.copy(os.path.join(scale_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder
