"""Top-n per group, sorting and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` with a 1-based ``rank``.

    ``row_number() <= n`` lets Spark plan a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions (batch only).

    Spark computes this as a per-partition top-n merged in one small step.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))
