"""Ordered scans per key that stay parallel when one key holds most rows.

Running totals, "previous row" lookups, count windows and watermarks all need
each key's rows in order.  A plain ``Window.partitionBy(key).orderBy(seq)``
sends every row of a key to one task, so a key holding a third of the data
becomes a third of the job in a single task.

``KeyedScan`` instead cuts the order into global ranges of about equally many
rows (``_chunk``).  Rows are partitioned by ``(key, chunk)``, so a hot key
spreads over many tasks.  Each pass runs in three steps:

1. a local window over ``(key, chunk)`` in the scan order;
2. a per-``(key, chunk)`` summary (one row per chunk, partially aggregated);
3. a prefix over the summary per key, ordered by chunk, joined back on
   ``(key, chunk)`` and merged with the local value.

The summary has at most ``keys x chunks`` rows and its prefix window holds at
most ``chunks`` rows per key, so no task ever sees an unbounded group.

A pass reads its rows twice, for steps 1 and 2.  So that a chain of passes
doesn't double that each time, the rows are written to the shared checkpoint
folder before each pass; cost and lineage then grow linearly with the number
of passes.  Where no key needs splitting, a pass is one plain window and
nothing is written.

Keys must be non-null (filter or coalesce them first): the join back uses
plain equality so that it can reuse the window's hash partitioning.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import shared_dir

CHUNK = "_chunk"
HOT = "_hot"
DEFAULT_ROWS_PER_CHUNK = 2_000_000
ROWS_PER_CHUNK_CONF = "eventflow.scan.rowsPerChunk"

_LOCAL = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
_COMBINE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _merge(kind: str, prefix: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return (F.when(prefix.isNull(), local)
                .when(local.isNull(), prefix)
                .otherwise(prefix + local))
    if kind == "min":
        return F.least(prefix, local)
    if kind == "max":
        return F.greatest(prefix, local)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _rows_per_chunk(df: DataFrame, rows_per_chunk: int | None) -> int:
    if rows_per_chunk:
        return int(rows_per_chunk)
    conf = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_CHUNK


def _split_keys(df: DataFrame, target: int, keys: Sequence[str]) -> tuple[int, DataFrame | None]:
    """Ranges to cut the order into, and the hashes of the keys to split (``None``: there are no keys).

    No ranges (0) are needed when every key has at most ``target`` rows.
    """
    rows = df.count()
    if rows <= target:
        return 0, None
    ranges = math.ceil(rows / target)
    if not keys:
        return ranges, None
    hot = (df.groupBy(F.xxhash64(*keys).alias("__ks_kh")).agg(F.count(F.lit(1)).alias("__ks_n"))
           .where(F.col("__ks_n") > target).select("__ks_kh").collect())
    if not hot:
        return 0, None
    return ranges, df.sparkSession.createDataFrame([(r[0], True) for r in hot], f"__ks_kh long, {HOT} boolean")


def _one_chunk(df: DataFrame) -> tuple[DataFrame, bool]:
    return df.withColumn(CHUNK, F.lit(0)).withColumn(HOT, F.lit(False)), False


def add_chunks(df: DataFrame, order: Sequence[str], rows_per_chunk: int | None = None,
               keys: Sequence[str] = ()) -> tuple[DataFrame, bool]:
    """Add ``_chunk`` (ranges of ``order``) and ``_hot`` (the key is split); tell whether any key is split.

    Only *hot* keys, with more than ``rows_per_chunk`` rows, are cut into
    ranges; every other key stays whole in chunk 0, a group no larger than
    one chunk.  Hot keys are found by a partial count per key; there are at
    most ``rows / rows_per_chunk`` of them, so collecting and broadcasting
    their 64-bit hashes is bounded (a hash collision only splits a cold key,
    which is harmless).  Without keys the whole input is one key.

    Spark's range partitioner draws the bounds from a sample of the rows, so
    ranges hold about equally many rows however uneven the values are, and
    rows with equal order columns share a range.
    """
    ranges, hot = _split_keys(df, _rows_per_chunk(df, rows_per_chunk), keys)
    if not ranges:
        return _one_chunk(df)
    df = df.repartitionByRange(ranges, *order).withColumn(CHUNK, F.spark_partition_id())
    if hot is None:
        return df.withColumn(HOT, F.lit(True)), True
    df = (df.withColumn("__ks_kh", F.xxhash64(*keys)).join(F.broadcast(hot), "__ks_kh", "left").drop("__ks_kh")
          .withColumn(HOT, F.coalesce(F.col(HOT), F.lit(False))))
    return df.withColumn(CHUNK, F.when(F.col(HOT), F.col(CHUNK)).otherwise(F.lit(0))), True


def _running_top(df: DataFrame, name: str, value: Column, k: int, part: Sequence[str], order: Sequence[str],
                 distinct: bool) -> DataFrame:
    """Add the ``k`` largest values so far within each group of ``part``, kept without a growing list.

    The j-th largest value of a prefix is the running maximum of the smaller of
    the value and the (j-1)-th largest before it, so each rank is one running
    maximum.  For distinct values only a value's first occurrence feeds the
    ranks below the first.
    """
    window = Window.partitionBy(*part).orderBy(*order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__rt_v", value)
    feeds = F.col("__rt_v").isNotNull()
    if distinct:
        firsts = Window.partitionBy(*part, "__rt_v").orderBy(*order)
        df = df.withColumn("__rt_first", F.row_number().over(firsts) == 1)
        feeds = feeds & F.col("__rt_first")
    df = df.withColumn("__rt_u1", F.col("__rt_v"))
    for j in range(1, k + 1):
        u, largest = F.col(f"__rt_u{j}"), F.col(f"__rt_q{j}")
        df = df.withColumn(f"__rt_q{j}", F.max(u).over(before))
        df = df.withColumns({f"__rt_t{j}": F.greatest(largest, u),
                             f"__rt_u{j + 1}": F.when(feeds & largest.isNotNull(), F.least("__rt_v", largest))})
    top = F.array_compact(F.array(*[f"__rt_t{j}" for j in range(1, k + 1)]))
    df = df.withColumn(name, top)
    return df.drop(*[c for c in df.columns if c.startswith("__rt_")])


class KeyedScan:
    """Rows of each key in a total order, cut into chunks of that order.

    ``order`` lists ascending columns that make the order total within a key.
    With ``dedupe_on`` adjacent rows repeating that column are dropped: copies
    of a redelivered record are identical, so they sit next to each other in
    the order and fall in the same chunk, and no separate de-duplicating
    shuffle is needed.  With ``whole_keys`` no key is split, however many rows
    it has.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 rows_per_chunk: int | None = None, dedupe_on: str | Sequence[str] | None = None,
                 whole_keys: bool = False):
        self.keys = list(keys)
        self.order = list(order)
        self.part = [*self.keys, CHUNK]
        self.window = Window.partitionBy(*self.part).orderBy(*self.order)
        df, self.split = _one_chunk(df) if whole_keys else add_chunks(df, self.order, rows_per_chunk, self.keys)
        if dedupe_on:
            ident = F.struct(*([dedupe_on] if isinstance(dedupe_on, str) else list(dedupe_on)))
            df = (df.withColumn("__ks_repeat", F.lag(ident).over(self.window) == ident)
                  .where(F.col("__ks_repeat").isNull() | ~F.col("__ks_repeat"))
                  .drop("__ks_repeat"))
        self.df = df
        self.written = False

    def _with(self, df: DataFrame, written: bool = False) -> "KeyedScan":
        scan = copy.copy(self)
        scan.df = df
        scan.written = written
        return scan

    def _write(self) -> "KeyedScan":
        """The same rows, read from the shared checkpoint folder if a key is split."""
        if self.written or not self.split:
            return self
        shared_dir(self.df.sparkSession)
        return self._with(self.df.checkpoint(), written=True)

    def _key_window(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy(CHUNK) if self.keys else Window.orderBy(CHUNK)

    def with_columns(self, cols: Mapping[str, Column]) -> "KeyedScan":
        return self._with(self.df.withColumns(dict(cols)), self.written)

    def where(self, cond: Column) -> "KeyedScan":
        return self._with(self.df.where(cond), self.written)

    def step(self, running: Mapping[str, tuple[str, Column]] | None = None,
             previous: Mapping[str, Column] | None = None, last: str | None = None,
             include_current: bool = True) -> "KeyedScan":
        """One pass over the scan: running aggregates, previous-row values and a last-row flag.

        Everything is computed from one local window, one per-chunk summary
        and one prefix over the summary, joined back once, so several results
        cost a single shuffle of the small summary.

        * ``running``: ``{name: (kind, expr)}`` with ``kind`` ``count`` (non-null
          values), ``sum``, ``min`` or ``max`` (``min``/``max`` also order
          structs, giving running arg-min and arg-max); ``include_current=False``
          leaves the current row out.
        * ``previous``: ``{name: expr}``, the value at the previous row of the key.
        * ``last``: name of a boolean column, true on the key's last row.
        """
        running = dict(running or {})
        previous = dict(previous or {})
        scan = self._write()
        frame = self.window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        local = {f"__stl_{n}": _LOCAL[k](e).over(frame) for n, (k, e) in running.items()}
        packed = F.struct(*[e.alias(n) for n, e in previous.items()]) if previous else None
        if previous:
            local["__st_lag"] = F.lag(packed).over(self.window)
        if last:
            local["__st_more"] = F.lead(F.lit(1)).over(self.window).isNotNull()
        out = scan.df
        if self.split:
            if previous:
                local["__st_rn"] = F.row_number().over(self.window)
            out = out.withColumns(local).join(scan._carried(running, packed, last), self.part, "left")
            final = {n: _merge(k, F.col(f"__stp_{n}"), F.col(f"__stl_{n}")) for n, (k, _) in running.items()}
            prev = F.when(F.col("__st_rn") == 1, F.col("__st_carry")).otherwise(F.col("__st_lag"))
            is_last = ~F.col("__st_more") & ~F.coalesce(F.col("__st_later"), F.lit(False))
        else:
            out = out.withColumns(local)
            final = {n: F.coalesce(F.col(f"__stl_{n}"), F.lit(0)) if k == "count" else F.col(f"__stl_{n}")
                     for n, (k, _) in running.items()}
            prev, is_last = F.col("__st_lag"), ~F.col("__st_more")
        final.update({n: prev[n] for n in previous})
        if last:
            final[last] = is_last
        out = out.withColumns(final)
        return self._with(out.drop(*[c for c in out.columns if c.startswith("__st")]))

    def _carried(self, running: Mapping[str, tuple[str, Column]], packed: Column | None, last: str | None) -> DataFrame:
        """What each (key, chunk) receives from the key's other chunks; chunks that receive nothing are left out."""
        totals = [_LOCAL[k](e).alias(f"__stt_{n}") for n, (k, e) in running.items()]
        if packed is not None:
            totals.append(F.max_by(packed, F.struct(*self.order)).alias("__st_tail"))
        summary = self.df.where(F.col(HOT)).groupBy(*self.part).agg(F.count(F.lit(1)).alias("__st_n"), *totals)
        kw = self._key_window()
        prior = kw.rowsBetween(Window.unboundedPreceding, -1)
        cols = [_COMBINE[k](F.col(f"__stt_{n}")).over(prior).alias(f"__stp_{n}") for n, (k, _) in running.items()]
        if packed is not None:
            cols.append(F.lag("__st_tail").over(kw).alias("__st_carry"))
        cols.append(F.lag(F.lit(True), 1, False).over(kw).alias("__st_earlier"))
        cols.append(F.lead(F.lit(True), 1, False).over(kw).alias("__st_later"))
        needed = F.col("__st_earlier") | F.col("__st_later") if last else F.col("__st_earlier")
        return summary.select(*self.part, *cols).where(needed)

    def running(self, aggs: Mapping[str, tuple[str, Column]],
                include_current: bool = True) -> "KeyedScan":
        """Add running aggregates per key (see ``step``)."""
        return self.step(running=aggs, include_current=include_current)

    def row_number(self, name: str) -> "KeyedScan":
        """1-based position of each row within its key."""
        return self.running({name: ("count", F.lit(1))})

    def previous(self, cols: Mapping[str, Column]) -> "KeyedScan":
        """Add the values of ``cols`` at the previous row of the same key."""
        return self.step(previous=cols)

    def recent(self, name: str, value: Column, n: int) -> "KeyedScan":
        """Add ``name``: the last ``n`` non-null values up to this row, oldest first."""
        if n < 1:
            raise ValueError("n must be at least 1")
        local = F.collect_list(value).over(self.window.rowsBetween(-(n - 1), 0))
        if not self.split:
            return self._with(self.df.withColumn(name, local))
        df = self._write().df.withColumn("__ks_loc", local)
        summary = df.where(F.col(HOT)).groupBy(*self.part).agg(
            F.max_by("__ks_loc", F.struct(*self.order)).alias("__ks_tail"))
        before = self._key_window().rowsBetween(-(n - 1), -1)
        carry = summary.select(*self.part, F.flatten(F.collect_list("__ks_tail").over(before)).alias("__ks_carry"))
        out = df.join(carry, self.part, "left")
        both = F.when(F.col("__ks_carry").isNull(), F.col("__ks_loc")).otherwise(F.concat("__ks_carry", "__ks_loc"))
        out = out.withColumn("__ks_both", both)
        out = out.withColumn(name, F.slice("__ks_both", F.greatest(F.size("__ks_both") - n + 1, F.lit(1)), n))
        return self._with(out.drop("__ks_loc", "__ks_carry", "__ks_both"))

    def distinct_so_far(self, name: str, value: Column) -> "KeyedScan":
        """Add ``name``: the sorted distinct non-null values of the key up to this row.

        Earlier chunks contribute the values first seen in them (each value is
        carried once), the current chunk a running set.
        """
        local = F.collect_set(value).over(self.window.rowsBetween(Window.unboundedPreceding, 0))
        if not self.split:
            return self._with(self.df.withColumn(name, F.array_sort(local)))
        scan = self._write()
        hot = scan.df.where(F.col(HOT))
        firsts = hot.groupBy(*self.keys, value.alias("__ks_v")).agg(F.min(CHUNK).alias(CHUNK))
        news = firsts.groupBy(*self.part).agg(F.collect_set("__ks_v").alias("__ks_new"))
        news = hot.select(*self.part).distinct().join(news, self.part, "left")
        prior = news.select(*self.part, F.flatten(F.collect_list("__ks_new").over(
            self._key_window().rowsBetween(Window.unboundedPreceding, -1))).alias("__ks_prior"))
        out = scan.df.withColumn("__ks_loc", local).join(prior, self.part, "left")
        both = F.when(F.col("__ks_prior").isNull(), F.col("__ks_loc")).otherwise(F.array_union("__ks_prior", "__ks_loc"))
        return self._with(out.withColumn(name, F.array_sort(both)).drop("__ks_loc", "__ks_prior"))

    def is_last(self, name: str) -> "KeyedScan":
        """Add boolean ``name``: true on the last row of each key."""
        return self.step(last=name)

    def running_top(self, name: str, value: Column, k: int, distinct: bool = False) -> "KeyedScan":
        """Add ``name``: the ``k`` largest non-null values so far, largest first; ``distinct`` counts equal ones once.

        One pass: each chunk passes its ``k`` largest values on, and those of
        all earlier chunks are merged with the values of the row's own chunk.
        """
        scan = self._write()
        df = _running_top(scan.df, name, value, k, self.part, self.order, distinct)
        if not self.split:
            return self._with(df)
        tops = (df.where(F.col(HOT)).groupBy(*self.part).agg(F.max_by(name, F.struct(*self.order)).alias("__ks_top"))
                .select(*self.part, F.posexplode_outer("__ks_top").alias("__ks_pos", "__ks_v"))
                .withColumn("__ks_pos", F.coalesce("__ks_pos", F.lit(0))))
        tops = _running_top(tops, "__ks_top", F.col("__ks_v"), k, self.keys, [CHUNK, "__ks_pos"], distinct)
        tops = tops.groupBy(*self.part).agg(F.max_by("__ks_top", "__ks_pos").alias("__ks_top"))
        carry = tops.select(*self.part, F.lag("__ks_top").over(self._key_window()).alias("__ks_carry"))
        both = F.concat(F.coalesce("__ks_carry", F.array()), F.col(name))
        merged = F.slice(F.sort_array(F.array_distinct(both) if distinct else both, asc=False), 1, k)
        out = df.join(carry, self.part, "left")
        return self._with(out.withColumn(name, merged).drop("__ks_carry"))

    def result(self) -> DataFrame:
        return self.df.drop(CHUNK, HOT)


def per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], job: Callable[[KeyedScan], DataFrame],
            rows_per_chunk: int | None = None, dedupe_on: str | Sequence[str] | None = None) -> DataFrame:
    """Unite what ``job`` makes of a scan over the keys that stay whole and of one over the keys to split.

    For jobs whose groups never span two keys.  Rows of whole keys are shuffled
    once, by key, for the scan and all groupings of the job; only those of the
    split keys are cut into ranges and written between passes.  ``df`` is read
    for either scan, so it should be cheap to read.
    """
    ranges, hot = _split_keys(df, _rows_per_chunk(df, rows_per_chunk), keys)
    if not ranges:
        return job(KeyedScan(df, keys, order, dedupe_on=dedupe_on, whole_keys=True))
    hashed = df.withColumn("__ks_kh", F.xxhash64(*keys))
    whole, split = (hashed.join(F.broadcast(hot), "__ks_kh", how).drop("__ks_kh") for how in ("left_anti", "left_semi"))
    return job(KeyedScan(whole, keys, order, dedupe_on=dedupe_on, whole_keys=True)).unionByName(
        job(KeyedScan(split, keys, order, rows_per_chunk, dedupe_on)))
