"""User code on the slow path: per-batch maps, window aggregates and per-window functions.

Built-in column expressions are always preferred; these helpers are for
logic they cannot express.  All of them move Arrow batches, never single
rows, between the JVM and Python.
"""

from __future__ import annotations

import functools
import itertools
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.scan import CHUNK, HOT, KeyedScan
from eventflow.operators.windows import window_start
from eventflow.session import shared_dir, ship_package


def map_with_resource(df: DataFrame, fn: Callable[[pd.DataFrame, Any], pd.DataFrame | None],
                      schema: T.StructType | str, setup: Callable[[], Any] | None = None,
                      teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``fn(batch, resource)`` to every Arrow batch of every task.

    ``setup`` runs once per task before the first batch (open a client, load
    a model, compile patterns) and ``teardown`` once after the last, even on
    failure.  ``fn`` may return fewer rows (a filter), more rows (a flat-map)
    or transformed rows (a map).
    """
    def run(batches: Iterable[pd.DataFrame]):
        resource = setup() if setup else None
        try:
            for batch in batches:
                out = fn(batch, resource)
                if out is not None and len(out):
                    yield out
        finally:
            if teardown:
                teardown(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                     create: Callable[[], Any], add: Callable[[Any, dict], Any],
                     merge: Callable[[Any, Any], Any], result: Callable[..., dict],
                     schema: T.StructType, with_bounds: bool = False,
                     add_batch: Callable[[Any, pd.DataFrame], Any] | None = None, max_held: int = 100_000) -> DataFrame:
    """User create/add/merge/result aggregate per key and tumbling window.

    Each task first folds its own rows into one accumulator per (key,
    window) (a map-side combine inside ``mapInPandas``), so only
    accumulators are shuffled, hashed by (key, window).  A task that holds
    ``max_held`` of them passes them on and starts afresh.  Each reducer gets
    them sorted, merges those of one (key, window) at a time and calls
    ``result(acc)`` or, with ``with_bounds``, ``result(key, start, end, acc)``.
    ``schema`` describes the dict ``result`` returns.  ``add_batch(acc,
    rows)``, when given, folds all of a task's rows of one (key, window) at
    once as a pandas DataFrame instead of calling ``add`` per row; it pays
    off when groups are large, since each group costs a pandas call.
    """
    keys = list(keys)
    group = [*keys, "_ws"]
    staged = df.withColumn("_ws", window_start(ts, size_ms))
    acc_schema = T.StructType([*(staged.schema[k] for k in keys), T.StructField("_ws", T.LongType()),
                               T.StructField("_acc", T.BinaryType())])

    def packed(accs: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame([[*k, pickle.dumps(a)] for k, a in accs.items()], columns=[*group, "_acc"])

    def partial(batches):
        accs: dict[tuple, Any] = {}
        for batch in batches:
            if add_batch is not None:
                for k, rows in batch.groupby(group, sort=False, dropna=False):
                    accs[k] = add_batch(accs[k] if k in accs else create(), rows)
            else:
                for rec in batch.to_dict("records"):
                    k = tuple(rec[c] for c in group)
                    accs[k] = add(accs[k] if k in accs else create(), rec)
            if len(accs) >= max_held:
                yield packed(accs)
                accs = {}
        if accs:
            yield packed(accs)

    out_schema = T.StructType([*(staged.schema[k] for k in keys), T.StructField("window_start", T.LongType()),
                               T.StructField("window_end", T.LongType()), *schema.fields])
    names = [f.name for f in out_schema.fields]

    def accumulators(batches):
        for batch in batches:
            of = batch[group].astype(object)
            yield from zip(of.where(of.notna(), None).itertuples(index=False, name=None), batch["_acc"])

    def results(batches):
        for (*key, start), parts in itertools.groupby(accumulators(batches), key=operator.itemgetter(0)):
            acc = functools.reduce(merge, (pickle.loads(blob) for _, blob in parts))
            end = start + size_ms
            res = result(tuple(key), start, end, acc) if with_bounds else result(acc)
            yield {**dict(zip(keys, key)), "window_start": start, "window_end": end, **res}

    def final(batches):
        for some in itertools.batched(results(batches), 10_000):
            yield pd.DataFrame(some, columns=names)

    ship_package(df.sparkSession)
    partials = staged.mapInPandas(partial, acc_schema)
    return partials.repartition(*group).sortWithinPartitions(*group).mapInPandas(final, out_schema)


def window_reduce(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, value: str,
                  fn: Callable[[Any, Any], Any], value_type: T.DataType) -> DataFrame:
    """User fold ``fn(a, b)`` of column ``value`` per key and tumbling window."""
    missing = object()

    def add(acc, rec):
        v = rec[value]
        return v if acc is missing else fn(acc, v)

    def merge(a, b):
        if a is missing:
            return b
        return a if b is missing else fn(a, b)

    schema = T.StructType([T.StructField(value, value_type)])
    return window_aggregate(df, keys, ts, size_ms, lambda: missing, add, merge,
                            lambda acc: {value: None if acc is missing else acc}, schema)


def window_process(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                   fn: Callable[[tuple, int, int, Iterator[pd.DataFrame]], Iterable[tuple]],
                   schema: T.StructType) -> DataFrame:
    """User function over *all* rows of each key and window, with the window bounds.

    ``fn(key, start, end, batches)`` gets the rows as an iterator of frames and
    gives result rows as tuples; a large window is never held whole.  One task works
    on a window; prefer ``window_aggregate`` when the logic can be folded.
    """
    group, names = [*keys, "_ws"], schema.names
    staged = df.withColumn("_ws", window_start(ts, size_ms))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        """The sorted rows cut at every change of key or window, which each new batch is as well."""
        for batch in batches:
            of, rows = batch[group], batch.drop(columns="_ws")
            cuts = [*np.flatnonzero(of.ne(of.shift()).any(axis=1)), len(batch)]
            for lo, hi, own in zip(cuts, cuts[1:], of.iloc[cuts[:-1]].itertuples(index=False, name=None)):
                yield tuple(None if pd.isna(k) else k for k in own), rows.iloc[lo:hi]

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (*key, start), parts in itertools.groupby(pieces(batches), key=operator.itemgetter(0)):
            yield from fn(tuple(key), int(start), int(start) + size_ms, (rows for _, rows in parts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in itertools.batched(results(batches), 10_000):
            yield pd.DataFrame(some, columns=names)

    ship_package(df.sparkSession)
    return staged.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)


def running_fold(scan: KeyedScan, fold: Callable[[dict, dict], dict], columns: Sequence[str]) -> DataFrame:
    """Every row of the scan with ``columns`` replaced by the fold of its key's rows so far.

    ``fold(before, row)`` takes and returns these columns as a dict and must be
    associative: the chunks of a split key are folded apart, and what comes
    before a chunk is put in front of its rows afterwards.  A task holds one
    folded record at a time.
    """
    columns = list(columns)

    def in_order(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, held = None, None
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    of, record = tuple(row[c] for c in group), {c: row[c] for c in columns}
                    held = fold(held, record) if of == current else record
                    current = of
                    row.update(held)
                yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

        together = df.repartition(*group) if group else df.repartition(1)
        return together.sortWithinPartitions(*group, *order).mapInArrow(run, df.schema)

    def put_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                before = row.pop("_before")
                if before is not None:
                    row.update(fold(before, {c: row[c] for c in columns}))
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema.remove(batch.schema.get_field_index("_before")))

    ship_package(scan.df.sparkSession)
    folded = in_order(scan.df, scan.part, scan.order)
    if scan.split:
        shared_dir(scan.df.sparkSession)
        folded = folded.checkpoint()
        record = F.struct(*columns)
        ends = folded.where(HOT).groupBy(*scan.part).agg(F.max_by(record, F.struct(*scan.order)).alias("_end"))
        ends = in_order(ends.select(*scan.part, "_end.*"), scan.keys, [CHUNK])
        before = F.lag(record).over(Window.partitionBy(*scan.keys).orderBy(CHUNK)).alias("_before")
        folded = (folded.join(ends.select(*scan.part, before), scan.part, "left").select(*folded.columns, "_before")
                  .mapInArrow(put_before, folded.schema))
    return folded.drop(CHUNK, HOT)
