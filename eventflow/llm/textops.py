"""Reading tables and cutting texts into words, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z, keeps digits and every non-ASCII byte, turns all other ASCII into blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes for no column of ``table`` to be called so."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


def blank_words(text: bytes | None) -> list[bytes]:
    """Runs between blanks, tabs and line ends, unchanged."""
    return text.split() if text else []


def utf8(column: str) -> Column:
    """The column's text as bytes, so that Python tasks need not decode it."""
    return F.col(column).cast("binary")
