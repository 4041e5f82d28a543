"""Word counts over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import split_keep_inner
from eventflow.operators.scan import KeyedScan
from eventflow.sources.tables import read_table


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files below ``folder``, with the address of their file in ``path``.

    A line ends at a newline, or at a carriage return and a newline.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("_metadata.file_path").alias("path"))


def text_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which files below ``folder`` hold each word, how often (cnt), and in how many files it stands (files).

    Words are cut at blanks only; case, accents and Unicode forms matter.
    """
    words = read_text_lines(spark, folder).select("path", F.explode(F.split("line", " ")).alias("word"))
    found = words.where("word != ''").groupBy("word", "path").agg(F.count(F.lit(1)).alias("cnt"))
    return found.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word")


def tokens(lines: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select("line_id", F.posexplode(split_keep_inner(F.col("line"), sep)).alias("pos", "word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive count of each distinct token; map-side partial counts keep the shuffle small."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, base: str) -> DataFrame:
    return word_count(read_table(spark, base, "text_lines"))


_TOKENS_SQL = """
WITH t AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM text_lines),
u AS (SELECT line_id, unnest(toks) AS word, unnest(range(len(toks))) AS pos FROM t)
"""

WORD_COUNT_BATCH_SQL = _TOKENS_SQL + "SELECT word, count(*) AS cnt FROM u GROUP BY word"


def word_running_counts(spark: SparkSession, base: str, rows_per_chunk: int | None = None) -> DataFrame:
    """For every token in (line_id, pos) order, the count of that word so far."""
    toks = tokens(read_table(spark, base, "text_lines"))
    scan = KeyedScan(toks, ["word"], ["line_id", "pos"], rows_per_chunk=rows_per_chunk)
    return scan.row_number("cnt").result().select("line_id", F.col("pos").cast("int"), "word", "cnt")


WORD_RUNNING_COUNTS_SQL = _TOKENS_SQL + """
SELECT line_id, pos::INT AS pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM u
"""
