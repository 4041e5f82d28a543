"""Fill-in-the-middle: documents cut in three, with the middle moved to the end.

A model trained on such texts learns to write what belongs between two given parts.
Marks are set in front of the three segments of a text's bytes, then neighbouring
segments change places where they lie: both are reversed, then the whole.  The same
rotations backwards restore the document exactly.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.textops import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of a hundred documents, how many stay plain, and how many of the others get their suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
RESULT = "form string, prefix_chars long, middle_chars long, output string"


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start`` to ``cut`` and ``cut`` to ``end`` in place."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def move_middle(prefix: bytes, middle: bytes, suffix: bytes, suffix_first: bool) -> bytearray:
    """The marked segments as prefix, suffix, middle, or as suffix, prefix, middle."""
    text = bytearray(prefix + middle + suffix)
    cuts = (0, len(prefix), len(prefix) + len(middle))
    for cut, mark in reversed(list(zip(cuts, (PREFIX, MIDDLE, SUFFIX)))):
        text[cut:cut] = mark
    middle_at, suffix_at = cuts[1] + len(PREFIX), cuts[2] + len(PREFIX + MIDDLE)
    rotate(text, middle_at, suffix_at, len(text))
    if suffix_first:
        rotate(text, 0, middle_at, len(text) - (suffix_at - middle_at))
    return text


def restore(output: bytes, form: str) -> bytes:
    """The document whose segments were moved."""
    if form == "plain":
        return output
    text = bytearray(output)
    if form == "spm":
        rotate(text, 0, text.index(PREFIX), text.index(MIDDLE))
    suffix_at = text.index(SUFFIX)
    rotate(text, suffix_at, text.index(MIDDLE), len(text))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(mark)
        del text[at:at + len(mark)]
    return bytes(text)


def transform(doc_id: int | None, text: str, plain_percent: int, suffix_first_percent: int, seed: int) -> tuple:
    """Form, characters of prefix and middle, and the text in that form; chosen by a hash of seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    marked = any(mark.decode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or three % 100 >= 100 - plain_percent:
        return "plain", None, None, text
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    parts = (part.encode() for part in (text[:first], text[first:second], text[second:]))
    suffix_first = four % 100 < suffix_first_percent
    return "spm" if suffix_first else "psm", first, second - first, move_middle(*parts, suffix_first).decode()


def add_fill_in_middle(docs: DataFrame, into: str = "fim", plain_percent: int = PLAIN_PERCENT,
                       suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """``docs`` with a column ``into`` of form, prefix_chars, middle_chars and output.

    ``docs`` has doc_id and text; a column that is named like ``into`` is replaced,
    all others stay.  Null texts count as empty.  Empty texts and those that contain a
    mark stay plain.  The same seed and id always give the same cuts for a text.
    """

    @F.pandas_udf(RESULT)
    def moved(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [transform(doc, text, plain_percent, suffix_first_percent, seed)
                for doc, text in zip(ids.astype("Int64").astype(object).where(ids.notna(), None), texts)]
        frame = pd.DataFrame(rows, columns=["form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(into, moved(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a transformed one and its form alone."""

    @F.pandas_udf("string")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(text.encode(), form).decode() for text, form in zip(outputs, forms)], dtype=object)

    return restored(output, form)


def transformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the transformed text and of what is restored from it."""
    docs = add_fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "fim.form",
                       "fim.prefix_chars", "fim.middle_chars", F.sha2("fim.output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
