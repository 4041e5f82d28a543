"""License scans by diagonal voting, in DataFrame operations only.

The rolling hashes of two words of every text are joined to their positions in
the license templates.  A copied template leaves many hits on one diagonal
(text position minus template position); neighbouring diagonals are merged, so
that a dropped or added word does not split a copy, and a span is verified by
the share of the template that it covers.  Phrases of two to four words are
templates as well and must be covered whole and in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.textops import read_table

#: Short names that state a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Passages of license texts and notices, by label; of at most 64 words, as a span keeps the pairs it holds in one number.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright"),
]
#: Share of a notice's word pairs that a span must hold, and the slip in words within one span.
MIN_SHARE = 0.8
MAX_SLIP = 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: Column) -> Column:
    """Lower case; the Kelvin sign, the one foreign letter that would become ASCII, is replaced first."""
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))


def templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every template: gram, template, label, exact, pairs, at."""
    rows = ([(i, label, True, text.split()) for i, (text, label) in enumerate(PHRASES.items())]
            + [(len(PHRASES) + i, label, False, text.split()) for i, (label, text) in enumerate(NOTICES)])
    pairs = [(i, label, exact, len(words) - 1, at, a, b)
             for i, label, exact, words in rows for at, (a, b) in enumerate(zip(words, words[1:]))]
    return (spark.createDataFrame(pairs, "template int, label string, exact boolean, pairs int, at int, a string, b string")
            .select("template", "label", "exact", "pairs", "at", "a", "b", F.xxhash64("a", "b").alias("gram")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct text: text_key, n_words and an array ``spans`` of (label, exact, start, end, score).

    Starts and ends count words from 0, the end is exclusive.  Null texts count
    as empty; equal texts share a row, found again through ``text_key``.
    """
    texts = docs.select(text_key(F.col(text)).alias("text_key"), lowered(F.col(text)).alias("text"))
    words = (texts.select("text_key", F.array_remove(F.split("text", SEPARATORS), "").alias("a")).where(F.size("a") > 1)
             .withColumn("b", F.slice("a", F.lit(2), F.size("a") - 1)))
    grams = (words.select("text_key", F.posexplode(F.arrays_zip("a", "b")).alias("pos", "pair"))
             .select("text_key", "pos", "pair.a", "pair.b").where(F.col("b").isNotNull())
             .withColumn("gram", F.xxhash64("a", "b")))
    known = F.broadcast(templates(docs.sparkSession))
    hits = (grams.join(known, ["gram", "a", "b"])
            .select("text_key", "template", "label", "exact", "pairs", "at", "pos").distinct()
            .withColumn("diagonal", F.col("pos") - F.col("at")))
    votes = (hits.groupBy("text_key", "template", "label", "exact", "pairs", "diagonal")
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("held"), F.min("pos").alias("start"),
                  (F.max("pos") + 2).alias("end")))
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1000).over(order) > MAX_SLIP)
    spans = (votes.withColumn("run", F.sum(apart.cast("int")).over(order))
             .groupBy("text_key", "template", "label", "exact", "pairs", "run")
             .agg(F.bit_or("held").alias("held"), F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("score", F.bit_count("held") / F.col("pairs"))
             .where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE)))
    return spans.groupBy("text_key").agg(F.collect_list(
        F.struct("label", "exact", "start", "end", "score")).alias("spans"))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and under which licenses every document says that it stands."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                          F.regexp_count(lowered(F.col("text")), F.lit(WORDS)).cast("long").alias("n_words"))
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.coalesce(
        F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ","), F.lit(""))
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return counted.join(scan_licenses(docs), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
