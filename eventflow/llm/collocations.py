"""Phrase collocations: words that occur together far more often than apart.

Phrases are counted by dynamic itemset counting.  The documents lie in shards that are
scanned in a cycle.  Words are looked for from the first shard on; a longer phrase joins
as soon as both of its subphrases (without the last and without the first word) have
reached the threshold.  Lengths thus interleave instead of taking one pass each, and
phrases of rare words are never looked at.

What occurs ``least`` times in all shards occurs ``least / shards`` times in one of them.
So a phrase is first looked for during one cycle, by its hash and shard by shard.  If a
shard holds enough of it, it has reached the threshold, and its text is counted for one
full cycle.  When each phrase did so is read from a table of fixed size, in which phrases
share slots.  A shared slot can only make a phrase be counted early, so counts and
results are exact however many phrases there are.

Most phrases are rare, so nearly every place of a new one is a row of its own.  Tasks
therefore exchange phrases in packs, one for each range of hashes: four bytes for a phrase
that is looked for, the plain text for one that is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.textops import read_table
from eventflow.session import new_output_dir

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
PER_LANGUAGE = 2000
#: Parts of the documents; a phrase can join after each of them.
SHARDS = 3
#: The table that tells when phrases have reached the threshold has 2 ** SLOT_BITS entries of one byte.
SLOT_BITS = 23
NOT_YET = 255
#: Hashes are dealt by their first bits into 2 ** RANGE_BITS ranges; the next 32 bits tell phrases of a range apart.
RANGE_BITS = 10

BREAK = b"\n"
#: Lower-cases A-Z, turns tabs into blanks and all that ends a piece of text into line ends.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
#: Odd multipliers that make the hash of a phrase from those of its words.
WORD_FACTOR, PHRASE_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: The products outgrow 64 bits.
SCORE = """1000000 * CAST(a AS DECIMAL(38, 0)) * CAST(a AS DECIMAL(38, 0))
           DIV (CAST(l AS DECIMAL(38, 0)) * CAST(r AS DECIMAL(38, 0)))"""
#: Counts of many phrases whose hashes lie in one range; without a lang, ``phrases`` has parts of their hashes.
PACKS = "range int, lang string, phrases binary, n binary"
#: One step's sums: hashes of phrases that were looked for and found, and packs of those that were counted.
SUMS = f"hash long, {PACKS}"


def coded_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, int]:
    """The words of all texts as numbers, with their vocabulary and the number that stands between pieces."""
    joined = BREAK.join([*texts, BREAK]).translate(PIECES).replace(BREAK, b" \n ")
    coded = pc.split_pattern(pa.array([joined], pa.large_binary()), " ").flatten().dictionary_encode()
    words, vocabulary = coded.indices.to_numpy(), coded.dictionary
    blank, end = (pc.index(vocabulary, pa.scalar(word, pa.large_binary())).as_py() for word in (b"", BREAK))
    return words[words != blank].astype("int64"), vocabulary, end


def packs(hashed: np.ndarray, n: np.ndarray, lang: str | None = None, phrases: pa.Array | None = None) -> pa.RecordBatch:
    """The counts of phrases, packed by ranges of their hashes."""
    ranges = (hashed >> np.uint64(64 - RANGE_BITS)).astype("int32")
    order = np.argsort(ranges, kind="stable")
    found, starts = np.unique(ranges[order], return_index=True)
    cuts = np.append(starts, len(order)).astype("int32")

    def packed(numbers: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(numbers.itemsize * cuts), pa.py_buffer(numbers[order])]
        return pa.Array.from_buffers(pa.binary(), len(found), buffers)

    if phrases is None:
        joined = packed((hashed >> np.uint64(32 - RANGE_BITS)).astype("uint32"))
    else:
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), phrases.take(pa.array(order)).cast(pa.binary())), BREAK)
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array([lang] * len(found), pa.string()), joined, packed(n.astype("int64"))],
                                      names=["range", "lang", "phrases", "n"])


def summed(packs: pa.Table, lang: str | None) -> pa.Table:
    """phrase and n of all phrases of a language in packs of one range, or of those that are looked for."""
    own = packs.filter(pc.is_null(packs["lang"]) if lang is None else pc.equal(packs["lang"], lang))
    if lang is None:
        phrases = pa.array(np.frombuffer(b"".join(own["phrases"].to_pylist()), "uint32"))
    else:
        joined = pa.array([BREAK.join(own["phrases"].to_pylist())], pa.large_binary())
        phrases = pc.split_pattern(joined, BREAK.decode()).flatten()
    n = np.frombuffer(b"".join(own["n"].to_pylist()), "int64")
    return pa.table({"phrase": phrases, "n": n}).group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])


def step_sums(packs: pa.Table, enough: int) -> pa.Table:
    """One step's sums of a range; of the phrases looked for only the hashes of those with ``enough`` places."""
    part, rows = packs["range"][0].as_py(), []
    for lang in packs["lang"].unique().to_pylist():
        counts = summed(packs, lang)
        if lang is None:
            found = counts.filter(pc.greater_equal(counts["n"], enough))["phrase"].to_numpy().astype("uint64")
            hashed = (np.uint64(part << 32) | found) << np.uint64(32 - RANGE_BITS)
            rows += [(h, part, None, None, None) for h in hashed.view("int64").tolist()]
        else:
            rows.append((None, part, lang, BREAK.join(counts["phrase"].to_pylist()), counts["n"].to_numpy().tobytes()))
    types = [pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["hash", "range", "lang", "phrases", "n"])


def frequent(packs: pa.Table, least: int) -> pa.Table:
    """lang, phrase and n of the phrases of a range with ``least`` places in all steps, and of the empty one."""
    tables = []
    for lang in packs["lang"].unique().to_pylist():
        counts = summed(packs, lang)
        counts = counts.filter(pc.or_(pc.greater_equal(counts["n"], least), pc.equal(pc.binary_length(counts["phrase"]), 0)))
        tables.append(pa.table({"lang": pa.array([lang] * len(counts), pa.string()),
                                "phrase": counts["phrase"].cast(pa.binary()).cast(pa.string()), "n": counts["n"]}))
    return pa.concat_tables(tables)


def phrase_counts(texts: list[bytes], lang: str, step: int, reached: np.ndarray, shards: int,
                  longest: int) -> Iterator[pa.RecordBatch]:
    """What this step counts: hashes of the phrases that are looked for, and texts of those that reached the threshold.

    ``reached`` holds the step from which on the phrases of each slot are counted.  In
    the first cycle the empty phrase counts all words.
    """
    words, vocabulary, end = coded_words(texts)
    hashes = pd.util.hash_array(np.array([lang.encode(), *vocabulary.to_pylist()], dtype=object), categorize=False)
    word_hash = (hashes[1:] ^ hashes[0]) * WORD_FACTOR
    inside, hashed = words != end, word_hash[words]
    looked_for = np.where(inside, 0, NOT_YET)  # the step from which on the phrase at each place is looked for
    slot_shift = np.uint64(65 - len(reached).bit_length())

    if step < shards:
        yield packs(np.zeros(1, "uint64"), np.array([inside.sum()]), lang, pa.array([b""], pa.large_binary()))
    for size in range(1, longest + 1):
        if size > 1:
            looked_for = np.maximum(counted_from[:-1], counted_from[1:])
            hashed = hashed[:-1] * PHRASE_FACTOR + word_hash[words[size - 1:]]
        # another phrase of the slot may have reached the threshold before this one was looked for
        counted_from = np.maximum(looked_for, reached[hashed >> slot_shift])
        searched = (counted_from > step) & (looked_for <= step) & (step < looked_for + shards)
        yield packs(*np.unique(hashed[searched], return_counts=True))

        places = np.flatnonzero((counted_from <= step) & (step < counted_from + shards))
        key = words[places]
        for i in range(1, size):
            if i > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(vocabulary) + words[places + i]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        parts = [vocabulary.take(pa.array(words[places[first] + i])) for i in range(size)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if size > 1 else parts[0]
        yield packs(hashed[places[first]], n, lang, phrases)


def scan(texts: DataFrame, step: int, reached: np.ndarray, shards: int, longest: int, enough: int) -> DataFrame:
    """This step's counts over all ``texts`` (lang, text); of the phrases looked for only those with ``enough`` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch)
            for lang in rows["lang"].unique().to_pylist():
                own = rows.filter(pc.equal(rows["lang"], lang))["text"].to_pylist()
                yield from phrase_counts(own, lang, step, reached, shards, longest)

    counts = texts.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, PACKS)
    return counts.groupBy("range").applyInArrow(lambda packs: step_sums(packs, enough), SUMS)


def slots_found(counts: DataFrame, slot_bits: int) -> np.ndarray:
    """Whether each slot has a phrase that was looked for and found; the driver gets them as bitmaps."""
    slot = F.shiftrightunsigned("hash", 64 - slot_bits) + 1
    bitmaps = counts.where(F.col("hash").isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    found = np.zeros(max(2 ** slot_bits, 32768), dtype=bool)
    for part, bits in bitmaps:
        found[(part - 1) * 32768:part * 32768] = np.unpackbits(np.frombuffer(bits, dtype="uint8"), bitorder="little")
    return found[:2 ** slot_bits]


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, shards: int = SHARDS,
                  slot_bits: int = SLOT_BITS) -> DataFrame:
    """lang, phrase and n of all phrases up to ``longest`` words that occur ``least`` times; the empty one counts all words.

    ``docs`` has lang and text; a null lang is ``und``, and null texts have no words.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "phrases")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(f"{folder}/texts", compression="zstd"))
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    reached = np.full(2 ** slot_bits, NOT_YET, dtype="uint8")
    step = last = 0
    while step < last + shards:
        counts = scan(texts.where(F.col("shard") == step % shards), step, reached, shards, longest, -(-least // shards))
        counts.write.parquet(f"{folder}/counts/step={step}", compression="zstd")
        new = slots_found(spark.read.schema(SUMS).parquet(f"{folder}/counts/step={step}"), slot_bits) & (reached == NOT_YET)
        step += 1
        if new.any():
            reached[new] = last = step
    counts = spark.read.schema(SUMS).parquet(*(f"{folder}/counts/step={i}" for i in range(step)))
    packs = counts.where(F.col("hash").isNull()).drop("hash")
    return packs.groupBy("range").applyInArrow(lambda packs: frequent(packs, least), "lang string, phrase string, n long")


def inner_phrases(size: int) -> list[tuple[int, int]]:
    """Start and length of all phrases of two words or more that lie inside one of ``size`` words."""
    return [(start, length) for length in range(2, size) for start in range(1, size - length + 2)]


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 shards: int = SHARDS, slot_bits: int = SLOT_BITS, per_language: int | None = None) -> DataFrame:
    """Phrases by language with their counts and how much more often they occur than their parts would by chance.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at the cut with the lowest
    score, ``n`` all words of the language; ``score`` is a * a / (l * r) in millionths.
    A phrase is left out if a longer one covers ``covered_percent`` of its places.
    With ``per_language`` only so many of the strongest stay, and ``rank`` tells their
    place.  Columns of ``docs`` other than lang and text are ignored.
    """
    frequent = count_phrases(docs, longest, least, shards, slot_bits).checkpoint()
    totals = frequent.where("phrase = ''").select("lang", "n")
    found = (frequent.where("phrase LIKE '% %'").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
             .withColumn("size", F.size("words")))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left_part"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right_part"))
    for side, count in (("left_part", "l"), ("right_part", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", side])
    scored = (cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = [F.when(F.col("size") == size, F.array(*(part(*place) for place in inner_phrases(size))))
             for size in range(3, longest + 1)]
    if inner:
        covers = (found.select("lang", F.explode(F.coalesce(*inner)).alias("phrase"), F.col("a").alias("longer"))
                  .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
        scored = scored.join(covers, ["lang", "phrase"], "left")
        scored = scored.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    result = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    if per_language is not None:  # before the totals are joined, so that every task can drop the rest of its rows
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        result = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return result.join(totals, "lang")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    best = collocations(read_table(spark, tables_dir, "documents"), per_language=PER_LANGUAGE)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
