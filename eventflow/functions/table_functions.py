"""Table functions for SQL: called for each row in a lateral join, they give any number of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_table_function(spark: SparkSession, name: str, function: Callable[..., Iterable[tuple]], schema: str) -> None:
    """Make ``function``, which yields tuples for the values of one row, callable from SQL as ``name``.

    ``SELECT ... FROM t, LATERAL name(t.column)`` leaves out rows for which it yields
    nothing; ``LEFT JOIN LATERAL ... ON true`` keeps them.  Rows travel in Arrow batches.
    """
    class Rows:
        def eval(self, *values):
            yield from function(*values)

    spark.udtf.register(name, F.udtf(Rows, returnType=schema, useArrow=True))


def register_url_parameters(spark: SparkSession, name: str = "url_parameters") -> None:
    """``url_parameters(url)``: a row (name, value) for each parameter behind the first ``?``.

    Pieces between ``&`` are cut at their first ``=``; without one the value is null.
    Empty pieces are left out, and nothing is decoded.
    """
    def parameters(url):
        for piece in (url or "").partition("?")[2].split("&"):
            if piece:
                name, equals, value = piece.partition("=")
                yield name, value if equals else None

    register_table_function(spark, name, parameters, "name string, value string")
