"""Keyed merges of a stored table with new rows, as DataFrame operations.

These give the table an upsert leaves behind, for file tables or to check a
database upsert; both are full outer joins on the key, so they are
idempotent: merging the same rows twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_replace(stored: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """New rows replace stored rows with the same key whole; missing columns become null."""
    cols = stored.columns
    filled = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c)
                          for c in cols])
    kept = stored.join(new.select(*key), list(key), "left_anti")
    return kept.unionByName(filled)


def merge_update(stored: DataFrame, new: DataFrame, key: Sequence[str], update: Sequence[str]) -> DataFrame:
    """New rows update only the ``update`` columns of stored rows; unknown keys are inserted."""
    cols = stored.columns
    s = stored.alias("s")
    n = new.alias("n")
    joined = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in key], "full_outer")
    out = []
    for c in cols:
        if c in key:
            out.append(F.coalesce(F.col(f"n.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update:
            out.append(F.when(F.col(f"n.{key[0]}").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return joined.select(*out)
