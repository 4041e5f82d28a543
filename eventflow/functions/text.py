"""Tokenizing text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(line: Column, sep: str = " ") -> Column:
    """Cut ``line`` at every ``sep`` like Java's ``String.split``.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, an empty line gives ``[""]`` and a line made only of separators
    gives ``[]``.  ``sep`` is a literal string, not a pattern.
    """
    quoted = "\\Q" + sep + "\\E"
    trimmed = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))
