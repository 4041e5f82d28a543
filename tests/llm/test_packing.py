"""Packing: exact token ids, gapless sequences, little padding."""

import os
import random
import zlib

import pandas as pd
from tokenizers import Tokenizer

from eventflow.llm import packing, tokens

DATA = os.environ["TEST_DATA_DIR"]
# Made up: blanks, line ends and scripts that cut words in unusual places.
ODD_TEXTS = [None, "", " ", "a  b", " a b ", "a b", "it's 12 o'clock, don't", "a \n b\n\nc", "a  b", "日本 語 テキスト",
             "x" * 3000, "tab\t x", "é è ê ", "a\x1c b", "1 2 3 4 5", "...  !!! ?", "é ä ́ b",
             "one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b <|endoftext", "x <|endoftext|>\n"]


def test_ids_are_those_of_the_vocabulary_s_own_library():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = tokens.load_tokenizer(os.environ["TOKENIZER_DIR"])
    rng = random.Random(2)
    mixed = ["".join(rng.choice(["a", "B's", " ", " ", "\n", "7", ".", "ü", "'", "\t", "　"]) for _ in range(40))
             for _ in range(300)]
    for text in [t or "" for t in ODD_TEXTS] + mixed:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text).tolist() == expected


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    table = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text", "source")
    odd = spark.createDataFrame([(-i, t, "odd") for i, t in enumerate(ODD_TEXTS, 1)], table.schema)
    docs = table.union(odd).union(odd.limit(1))
    pieces = packing.pack(docs).toPandas()
    tokenizer = tokens.load_tokenizer(None)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc, own in pieces[pieces["doc_id"] != -1].groupby("doc_id"):
        ids = tokenizer.encode(texts[doc]).tobytes() + b"\x01\0\0\0"
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids) // 4
        for p in own.itertuples():
            assert p.ids == ids[4 * p.start:4 * (p.start + p.length)]
    assert (pieces["doc_id"] == -1).sum() == 2
    pieces = pieces.sort_values(["sequence_id", "offset"])
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and filled.sum() > 0.95 * 2048 * len(filled)
    assert packing.pack(docs.limit(0)).count() == 0


def test_checksums_stand_for_the_ids_of_each_piece(spark):
    tokenizer = tokens.load_tokenizer(None)
    texts = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    pieces = packing.packed_documents(spark, f"{DATA}/sf0.01").collect()
    assert {p["doc_id"] for p in pieces} == set(texts)
    for p in pieces:
        ids = tokenizer.encode(texts[p["doc_id"]]).tobytes() + b"\x01\0\0\0"
        assert p["ids_crc32"] == zlib.crc32(ids[4 * p["start"]:4 * (p["start"] + p["length"])])


def test_neighbours_share_a_sequence_however_many_shards_there_are(spark, monkeypatch):
    # Made up: 200 topics with 10 short texts each, and one text that is repeated 400 times.
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"]
    topics = [rng.sample(words, 12) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(topics[i % 200], k=40))) for i in range(2000)]
    rows += [(i, "the same words again and again") for i in range(2000, 2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(packing, "SHARD_PIECES", 60)
    pieces = packing.pack(docs, window=512).toPandas()
    assert sorted(pieces["doc_id"]) == list(range(2400))
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 512
    topical = pieces[pieces["doc_id"] < 2000]
    topic = topical["doc_id"] % 200
    together = topical.groupby([topical["sequence_id"], topic])["doc_id"].transform("size") > 1
    assert together.mean() > 0.5


def test_shards_are_bounded_whatever_the_batches():
    batches = [pd.DataFrame({"row": range(a, b)}) for a, b in [(0, 3), (3, 3), (3, 48), (48, 55)]]
    shards = list(packing.in_shards(iter(batches), 10))
    assert [row for shard in shards for row in shard["row"]] == list(range(55))
    assert all(10 <= len(shard) < 20 for shard in shards) and not list(packing.in_shards(iter([]), 10))
