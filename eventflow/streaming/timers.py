"""Streams whose state grows with the table.

State lies in RocksDB, which only holds in memory what a micro-batch touches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


def start_append(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                 interval: str | None = None) -> StreamingQuery:
    """Start a query that appends ``rows`` to a Parquet folder, with its state in RocksDB."""
    writer = (rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now or interval:
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with rocksdb_state(rows.sparkSession):
        return writer.start()


def distinct_values_processor(value: str, order: str, columns: Sequence[str], out: str) -> StatefulProcessor:
    """The processor behind ``distinct_values_so_far``."""

    class DistinctValues(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.seen = handle.getMapState("seen", "value long", "first long")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            frame = pd.concat(rows, ignore_index=True).sort_values(order)
            known = {entry[0] for entry in self.seen.keys()}
            sets = []
            for at, new in zip(frame[order].tolist(), frame[value].tolist()):
                if new not in known:
                    known.add(new)
                    self.seen.updateValue((new,), (at,))
                sets.append(sorted(known))
            yield frame[columns].assign(**{out: sets})

        def close(self) -> None:
            pass

    return DistinctValues()


def distinct_values_so_far(rows: DataFrame, key: str, value: str, order: str, out: str) -> DataFrame:
    """For every row, the distinct values of its key so far, in ascending order.

    Each value is an entry of its own in the state, so a new one doesn't rewrite the
    others.  The rows of a key within a micro-batch are held together to sort them by
    ``order``; bound the files of a trigger for large tables.
    """
    columns = [order, key]
    schema = (f"`{order}` {rows.schema[order].dataType.simpleString()}, `{key}` {rows.schema[key].dataType.simpleString()}, "
              f"`{out}` array<{rows.schema[value].dataType.simpleString()}>")
    processor = distinct_values_processor(value, order, columns, out)
    return rows.select(key, order, value).groupBy(key).transformWithStateInPandas(processor, schema, "append", "none")
