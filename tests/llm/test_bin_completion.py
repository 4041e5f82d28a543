"""Best-fit packing: few sequences, whole documents, exact ids."""

import itertools
import os
import random
import zlib

import numpy as np

from eventflow.llm import bin_completion, tokens

DATA = os.environ["TEST_DATA_DIR"]


def fewest(lengths, window):
    """The fewest sequences, by trying every way to join each piece to an earlier sequence or a new one."""
    best = len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i] and rooms[k] not in rooms[:k]:
                go(i + 1, rooms[:k] + [rooms[k] - lengths[i]] + rooms[k + 1:])
        go(i + 1, rooms + [window - lengths[i]])

    go(0, [])
    return best


def test_small_sets_get_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(300):
        window = rng.choice([10, 20, 50])
        lengths = np.array([rng.randint(1, window) for _ in range(rng.randint(0, 9))], dtype="int64")
        sequence, offset = bin_completion.place(lengths, window, steps_per_piece=10_000)
        assert len(set(sequence.tolist())) == fewest(sorted(lengths.tolist(), reverse=True), window)
        for number in set(sequence.tolist()):
            own = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == number))
            assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own)][:-1] and sum(n for _, n in own) <= window


def test_search_improves_on_best_fit():
    rng = np.random.default_rng(1)
    better = 0
    for _ in range(20):
        lengths = rng.integers(500, 1200, 60)
        found, first = bin_completion.complete_bins(lengths, 2048, 60 * 100), bin_completion.best_fit(lengths, 2048)
        assert sorted(itertools.chain(*found)) == sorted(lengths.tolist()) and max(map(sum, found)) <= 2048
        assert len(found) <= len(first)
        better += len(found) < len(first)
    assert better


def test_documents_are_packed_whole(spark, monkeypatch):
    table = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text", "source")
    # Made up: no text, an empty one, one of exactly a window with its end mark, and a repeated row.
    odd = spark.createDataFrame([(-1, None, "odd"), (-2, "", "odd"), (-3, " a" * 2047, "odd"), (-4, "b", "odd"),
                                 (-4, "b", "odd"), (None, " a" * 5000, "odd")], table.schema)
    docs = table.union(odd)
    monkeypatch.setattr(bin_completion, "SHARD_PIECES", 500)
    pieces = bin_completion.pack_whole(docs).toPandas()
    tokenizer = tokens.load_tokenizer(None)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc, own in pieces[pieces["doc_id"] != -4].groupby("doc_id", dropna=False):
        ids = tokenizer.encode(texts[None if doc != doc else doc]).tobytes() + b"\0\0\0\0"
        own = own.sort_values("piece")
        assert b"".join(own["ids"]) == ids and own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"][1:] == 2048).all()
        assert len(own) == -(-len(ids) // 8192)
    assert (pieces["doc_id"] == -4).sum() == 2
    pieces = pieces.sort_values(["sequence_id", "offset"])
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and len(filled) <= -(-filled.sum() // 2048) + 3
    assert bin_completion.pack_whole(docs.limit(0)).count() == 0


def test_checksums_stand_for_the_ids_of_each_piece(spark):
    tokenizer = tokens.load_tokenizer(None)
    texts = dict(spark.read.parquet(f"{DATA}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    pieces = bin_completion.sequences_of_documents(spark, f"{DATA}/sf0.001").collect()
    assert {p["doc_id"] for p in pieces} == set(texts)
    for p in pieces:
        ids = np.append(tokenizer.encode(texts[p["doc_id"]]), 0)[p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(ids.astype("<u4").tobytes())
