"""Packing documents into training sequences by lexical retrieval.

Documents become token ids and are cut into pieces of at most one window.  The
pieces are sorted by the rarest of their heaviest terms, so that lexical
neighbours lie together at every size of the input, and cut into shards of
bounded size, each with a BM25 inverted index.
The longest unused piece is the seed of a sequence; its unused neighbours in the
index fill the window greedily, and the best fitting length closes the gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventflow.llm.textops import read_table
from eventflow.llm.tokens import load_tokenizer
from eventflow.session import shared_dir

WINDOW = 2048
END_OF_TEXT = 1
VOCABULARY = 50_257
#: About so many pieces share an index, and never twice as many.
SHARD_PIECES = 4096
#: Pieces that are handed back to Spark at once.
PLACED_AT_ONCE = 1024
#: The heaviest terms of a seed that are looked up, and the usual BM25 constants.
QUERY_TERMS = 16
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, terms binary, counts binary"


def cut_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Token pieces of every document; the last piece carries the terms of the whole document with their counts.

    Ids, terms and counts are little-endian 16-bit numbers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                tokens = np.append(tokenizer.encode(text), END_OF_TEXT).astype("<u2")
                total = len(tokens)
                terms, counts = np.unique(tokens, return_counts=True)
                for start in range(0, total, window):
                    ids, last = tokens[start:start + window], start + window >= total
                    rows.append((doc, start, len(ids), ids.tobytes(), total, terms.tobytes() if last else b"",
                                 np.minimum(counts, 65535).astype("<u2").tobytes() if last else b""))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def document_frequencies(pieces: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs; summed per task first, and no longer than the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(VOCABULARY, dtype="int64")
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype="<u2"), minlength=VOCABULARY)
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": found, "n": held[found]})

    total = np.zeros(VOCABULARY)
    for term, n in pieces.select("terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


def bm25_weights(terms: np.ndarray, counts: np.ndarray, text_length: np.ndarray | float, idf: np.ndarray,
                 average: float) -> np.ndarray:
    return idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * text_length / average))


def likeness_order(held: np.ndarray, texts: int) -> np.ndarray:
    """Rank of each term as a meeting point: the rarest first, but terms that fill less than half a shard last."""
    enough = min(SHARD_PIECES, texts) / 2
    return np.argsort(np.argsort(np.where(held >= enough, held, 3 * texts - held), kind="stable"), kind="stable")


def likeness_key(terms: np.ndarray, counts: np.ndarray, ranks: np.ndarray, idf: np.ndarray, average: float) -> int:
    """The first three ranks among the terms that a search for this text looks up; texts alike get close keys."""
    counts = counts.astype(float)
    weight = bm25_weights(terms, counts, counts.sum(), idf, average)
    heaviest = np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS] if len(weight) > QUERY_TERMS else slice(None)
    best = np.sort(ranks[terms[heaviest]])[:3].tolist()
    first, second, third = (best + [0, 0, 0])[:3]
    return first << 32 | second << 16 | third


def in_shards(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all batches in order, cut into frames of ``size`` to twice as many rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        while rows >= 2 * size:
            joint = pd.concat(held, ignore_index=True)
            yield joint[:size]
            held, rows = [joint[size:]], rows - size
    if rows:
        yield pd.concat(held, ignore_index=True)


def fill_windows(lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], idf: np.ndarray,
                 average: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of a shard."""
    n = len(lengths)
    sizes = np.array([len(t) for t in terms])
    owner, term = np.repeat(np.arange(n), sizes), np.concatenate(terms).astype("int64")
    tf = np.concatenate(counts).astype(float)
    text_length = np.bincount(owner, tf, minlength=n)
    weight = bm25_weights(term, tf, text_length[owner], idf, average)
    by_term = np.argsort(term, kind="stable")
    postings, values = owner[by_term], weight[by_term]
    bounds = np.searchsorted(term[by_term], np.arange(len(idf) + 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])

    sequence, offset = np.full(n, -1), np.zeros(n, dtype="int64")
    waiting: dict[int, list[int]] = {}
    for piece in np.argsort(lengths, kind="stable"):
        waiting.setdefault(int(lengths[piece]), []).append(int(piece))
    present = sum(1 << length for length in waiting)  # bit i: a piece of length i may be waiting

    def longest(limit: int) -> int | None:
        nonlocal present
        while fitting := present & ((2 << limit) - 1):
            length = fitting.bit_length() - 1
            while waiting[length] and sequence[waiting[length][-1]] >= 0:
                waiting[length].pop()
            if waiting[length]:
                return waiting[length][-1]
            present ^= 1 << length
        return None

    number = 0
    while (seed := longest(window)) is not None:
        used = 0

        def place(piece: int) -> None:
            nonlocal used
            sequence[piece], offset[piece] = number, used
            used += int(lengths[piece])

        place(seed)
        if used < window and longest(window - used) is not None:
            own = slice(begins[seed], begins[seed + 1])
            scores = np.zeros(n)
            for t in term[own][np.argsort(-weight[own], kind="stable")[:QUERY_TERMS]]:
                found = slice(bounds[t], bounds[t + 1])
                scores[postings[found]] += values[found]
            scores[(sequence >= 0) | (lengths > window - used)] = 0
            for piece in np.argsort(-scores, kind="stable")[:np.count_nonzero(scores)]:
                if lengths[piece] <= window - used:
                    place(int(piece))
                    if longest(window - used) is None:
                        break
            while used < window and (piece := longest(window - used)) is not None:
                place(piece)
        number += 1
    return sequence, offset


PLACED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` tokens.

    ``docs`` has doc_id and text; other columns are ignored.  Every document ends
    with the id 1, so that null and empty texts are one token long.  ``ids`` holds
    the tokens from ``start`` on as little-endian 32-bit numbers; the pieces of a
    sequence, joined in the order of ``offset``, are its training window.
    """
    shared_dir(docs.sparkSession)
    pieces = cut_into_pieces(docs, tokenizer_dir, window).checkpoint()
    n, texts, tokens = pieces.agg(F.count("*"), F.count(F.when(F.length("terms") > 0, 1)), F.sum("length")).first()
    held = document_frequencies(pieces)
    idf, average = np.log1p((texts - held + 0.5) / (held + 0.5)), (tokens or 1) / (texts or 1)

    ranks = likeness_order(held, texts)
    read = lambda column: [np.frombuffer(b, dtype="<u2") for b in column]

    @F.pandas_udf(LongType())
    def likeness(terms: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([likeness_key(t, c, ranks, idf, average) if len(t) else -1
                          for t, c in zip(read(terms), read(counts))], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = 0
        for shard in in_shards(batches, SHARD_PIECES):
            sequence, offset = fill_windows(shard["length"].to_numpy(), read(shard["terms"]), read(shard["counts"]),
                                            idf, average, window)
            numbers = shard["part"].astype("int64") * 2 ** 32 + first + sequence
            first += int(sequence.max()) + 1
            placed = shard.drop(columns=["terms", "counts", "part"]).assign(sequence_id=numbers, offset=offset)
            for i in range(0, len(placed), PLACED_AT_ONCE):
                some = placed[i:i + PLACED_AT_ONCE]
                yield some.assign(ids=[ids.astype("<u4").tobytes() for ids in read(some["ids"])])

    # The row's number cuts large groups of the same key.
    order, shards = ("likeness", "row"), max(1, -(-n // SHARD_PIECES))
    keyed = pieces.select("*", likeness("terms", "counts").alias("likeness"), F.monotonically_increasing_id().alias("row"))
    dealt = keyed.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    return dealt.drop(*order).withColumn("part", F.spark_partition_id()).mapInPandas(run, PLACED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    placed = pack(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
