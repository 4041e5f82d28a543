"""Wide-column cells: applying writes and deletes, wide rows, lookups.

Cells are a long table ``(row_key, family, qualifier, value)``; a table of
operations ``(seq, op, row_key, family, qualifier, value)`` is applied in
``seq`` order with one version kept per cell.  Each step is a grouped
aggregate or an equi-join, so the work spreads over all row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.scan import KeyedScan
from eventflow.sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]


def cell_ops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_ops")


def latest_puts(ops: DataFrame) -> DataFrame:
    """Per cell, the value and seq of the put with the largest seq (a null value stays null)."""
    last = F.max(F.struct(F.col("seq"), F.col("value")))
    return (ops.where(F.col("op") == "put").groupBy(*CELL).agg(last.alias("_p"))
            .select(*CELL, F.col("_p.value").alias("value"), F.col("_p.seq").alias("seq")))


def current_cells(ops: DataFrame) -> DataFrame:
    """Cells present after applying puts, cell deletes and row deletes in seq order.

    A cell is present exactly when its latest put is later than every delete
    of that cell and of its row.  Replaying the log is therefore three
    aggregates and two joins, not a sequential loop.
    """
    puts = latest_puts(ops)
    cell_del = ops.where(F.col("op") == "delete_cell").groupBy(*CELL).agg(F.max("seq").alias("_dc"))
    row_del = ops.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("seq").alias("_dr"))
    cond = [puts[c].eqNullSafe(cell_del[c]) for c in CELL]
    j = puts.join(cell_del, cond, "left").select(puts["*"], cell_del["_dc"])
    j = j.join(row_del, "row_key", "left")
    alive = ((F.col("_dc").isNull() | (F.col("seq") > F.col("_dc")))
             & (F.col("_dr").isNull() | (F.col("seq") > F.col("_dr"))))
    return j.where(alive).select(*CELL, "value")


def cells_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Apply cell writes: the latest put of each cell wins."""
    return latest_puts(cell_ops(spark, base)).select(*CELL, "value", "seq")


CELLS_UPSERT_SQL = """
SELECT row_key, family, qualifier, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM cell_ops WHERE op = 'put') WHERE rn = 1
"""


def cells_apply_ops(spark: SparkSession, base: str) -> DataFrame:
    return current_cells(cell_ops(spark, base))


_CURRENT_SQL = """
WITH p AS (SELECT row_key, family, qualifier, value, seq FROM (
             SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
             FROM cell_ops WHERE op = 'put') WHERE rn = 1),
dc AS (SELECT row_key, family, qualifier, max(seq) AS ds FROM cell_ops WHERE op = 'delete_cell' GROUP BY ALL),
dr AS (SELECT row_key, max(seq) AS rs FROM cell_ops WHERE op = 'delete_row' GROUP BY ALL),
cur AS (SELECT p.row_key, p.family, p.qualifier, p.value FROM p
        LEFT JOIN dc ON p.row_key = dc.row_key AND p.family IS NOT DISTINCT FROM dc.family
                    AND p.qualifier IS NOT DISTINCT FROM dc.qualifier
        LEFT JOIN dr ON p.row_key = dr.row_key
        WHERE (ds IS NULL OR p.seq > ds) AND (rs IS NULL OR p.seq > rs))
"""

CELLS_APPLY_OPS_SQL = _CURRENT_SQL + "SELECT * FROM cur"


def cells_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per row key: a map from ``family:qualifier`` to value."""
    cur = current_cells(cell_ops(spark, base)).where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cur.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


CELLS_TO_ROWS_SQL = _CURRENT_SQL + """
SELECT row_key, map_from_entries(list((family || ':' || qualifier, value))) AS cells FROM cur
WHERE family IS NOT NULL AND qualifier IS NOT NULL GROUP BY row_key
"""


def cells_lookup(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All current cells of the row keys listed in ``keys`` (a one-column ``row_key`` table)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def lookup_current_cells(spark: SparkSession, base: str, keys: DataFrame) -> DataFrame:
    return cells_lookup(current_cells(cell_ops(spark, base)), keys)


def cell_value_history(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Every value that a cell held, from which write until which change.

    Operations are read backwards, so that what ends a version is the nearest row
    before it: the next change of its cell, or the next deletion of its whole row.
    """
    ops = read_table(spark, base, "cell_ops").withColumn("back", -F.col("seq"))
    by_row = KeyedScan(ops, ["row_key"], ["back"], rows_per_chunk=rows_per_chunk, dedupe_on="seq")
    by_row = by_row.running({"deleted_at": ("min", F.when(F.col("op") == "delete_row", F.col("seq")))}, include_current=False)
    changes = by_row.result().where(F.col("op") != "delete_row")
    by_cell = KeyedScan(changes, ["row_key", "family", "qualifier"], ["back"], rows_per_chunk=rows_per_chunk)
    puts = by_cell.previous({"changed_at": F.col("seq"), "changed_by": F.col("op")}).result().where(F.col("op") == "put")
    by_deletion = F.col("deleted_at") < F.coalesce("changed_at", F.lit(2 ** 63 - 1))
    return puts.select("row_key", "family", "qualifier", "value", F.col("seq").alias("from_seq"),
                       F.least("changed_at", "deleted_at").alias("to_seq"),
                       F.when(by_deletion, F.lit("delete_row")).otherwise(F.col("changed_by")).alias("ended_by"))


CELL_VALUE_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value FROM cell_ops),
e AS (SELECT p.*, n.seq AS to_seq, n.op AS ended_by FROM o p LEFT JOIN o n ON n.seq > p.seq AND n.row_key = p.row_key
      AND (n.op = 'delete_row' OR (n.family IS NOT DISTINCT FROM p.family AND n.qualifier IS NOT DISTINCT FROM p.qualifier))
      WHERE p.op = 'put')
SELECT row_key, family, qualifier, value, seq AS from_seq, min(to_seq) AS to_seq, arg_min(ended_by, to_seq) AS ended_by
FROM e GROUP BY ALL
"""
