"""Tables stored as folders of part files, and text that must survive delivery unchanged."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.plans import  user_code
from tests.helpers import scale_dir


def _in_parts(spark, name):
    folder = tempfile.mkdtemp(prefix="eventflow-parts-")
    spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_record_sink_takes_a_file_address(spark):
    out = tempfile.mkdtemp(prefix="eventflow-sink-")
    got = user_code.custom_record_sink(spark, scale_dir("sf0.001"), f"file://{out}/rows")
    clicks = spark.read.parquet(f"{scale_dir('sf0.001')}/page_events.parquet").select("seq").distinct().count()
    assert got.count() == clicks == got.select("seq").distinct().count()


def _messages(spark, rows):
    """A topic table with made-up messages: (topic, offset, seconds, value)."""
    folder = tempfile.mkdtemp(prefix="eventflow-topic-")
    schema = spark.read.parquet(f"{scale_dir('sf0.001')}/topic_messages.parquet").schema
    table = spark.createDataFrame(rows, "topic string, koffset long, at double, value string").select(
        "topic", F.lit(0).alias("kpart"), "koffset", F.lit(None).cast("string").alias("msg_key"), "value",
        F.timestamp_millis((1_777_852_800_000 + F.col("at") * 1000).cast("long")).alias("broker_ts"))
    table.select(*(F.col(f.name).cast(f.dataType) for f in schema)).write.parquet(f"{folder}/topic_messages.parquet")
    return folder
