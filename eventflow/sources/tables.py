"""Typed readers for the raw event tables.

Every reader declares its schema instead of inferring it, so a changed file
fails loudly and Parquet only decodes the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "page_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "topic_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("kpart", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("clock_ts", T.TimestampType()),
    ]),
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_details": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("detail_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "app_payments": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "provider_payments": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "config_flags": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("flag", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "cell_ops": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "kv_commands": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("cmd", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "url_store": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below folder ``base``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def distinct_records(df: DataFrame, *cols: str, key: str = "seq") -> DataFrame:
    """Project ``cols`` and keep one row per delivery number ``key``.

    Redelivered records repeat their whole row, so after projecting, copies
    are equal rows and ``distinct`` removes them: a hash aggregate that also
    drops copies map-side, where ``dropDuplicates`` on the key alone would
    need a sort-based ``first`` of every other column.  Projecting first
    keeps the shuffle narrow.
    """
    wanted = [key] + [c for c in cols if c != key]
    return df.select(*wanted).distinct()


def register_views(spark: SparkSession, base: str, names=None) -> list[str]:
    """Register the tables below ``base`` as temporary views named after them, for Spark SQL."""
    import os

    registered = []
    for name in names or SCHEMAS:
        path = table_path(base, name)
        if path.startswith(("/", "file:")) and not os.path.exists(path.replace("file:", "")):
            continue
        read_table(spark, base, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
