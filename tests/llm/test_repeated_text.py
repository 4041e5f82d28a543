"""Removal of repeated passages and strings against brute force."""

import os
import random
import re

import pytest

from eventflow.llm import batches, substring_dedup, suffix_dedup

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def documents_of(spark):
    return [tuple(r) for r in spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "text").collect()]


def made_up_documents(seed, unit, n=40):
    """Random texts that share stretches of all lengths, with odd rows."""
    rng = random.Random(seed)
    pool = [unit(rng, 60) for _ in range(6)]
    docs = []
    for i in range(n):
        parts = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(pool)
            lo = rng.randrange(len(source))
            parts += source[lo:lo + rng.randrange(60)] + unit(rng, rng.randrange(5))
        docs.append((i, parts))
    return docs


def plain_passages(docs):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    earliest = {}
    for i, w in words:
        for p in range(len(w) - 12):
            key = tuple(w[p:p + 13])
            earliest[key] = min(earliest.get(key, i), i)
    out = []
    for i, w in words:
        gone = {q for p in range(len(w) - 12) if earliest[tuple(w[p:p + 13])] < i for q in range(p, p + 13)}
        out.append((i, len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)))
    return sorted(out)


@pytest.mark.parametrize("batch_bytes", [300, 5000, 4 << 20])
def test_passages_of_earlier_documents_go(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(batches, "BATCH_BYTES", batch_bytes)
    docs = [(i, " ".join(p)) for i, p in made_up_documents(
        batch_bytes, lambda rng, n: [rng.choice(["a", "b", "É", "c."]) + str(rng.randrange(9)) for _ in range(n)])]
    docs += [(90, None), (91, ""), (92, "x " * 50), (93, "x " * 50), (7, docs[8][1]), (94, " \n\t")]
    if batch_bytes > 300:
        docs += documents_of(spark)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"], bytes(r["text"]).decode())
                 for r in substring_dedup.remove_repeated_passages(rows).collect())
    assert got == plain_passages(docs)


def test_no_documents_and_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, text), (None, text), (5, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in
                  substring_dedup.remove_repeated_passages(rows).collect()) == [(0, 20), (0, 20), (5, 0)]


def plain_strings(docs):
    texts = [(i, (t or "").encode()) for i, t in docs]
    times = {}
    for _, t in texts:
        for p in range(len(t) - 199):
            times[t[p:p + 200]] = times.get(t[p:p + 200], 0) + 1
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 199):
            if times[t[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        out.append((i, len(t), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]),
                    bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("batch_bytes", [1000, 20_000, 4 << 20])
def test_strings_that_occur_elsewhere_go(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(batches, "BATCH_BYTES", batch_bytes)
    unit = lambda rng, n: [rng.choice("abcdefgé \n") for _ in range(8 * n)]
    rng = random.Random(batch_bytes)
    pool = [unit(rng, 80) for _ in range(5)]
    docs = []
    for i in range(40):
        parts = []
        for _ in range(rng.randrange(4)):
            source, size = rng.choice(pool), rng.choice([150, 185, 199, 200, 201, 230, 400])
            lo = rng.randrange(len(source))
            parts += source[lo:lo + size] + unit(rng, rng.randrange(4))
        docs.append((i, "".join(parts)))
    docs += [(90, None), (91, ""), (92, "z" * 199), (93, "y" * 201), (94, "x" * 900), (95, "ab" * 300), (7, docs[8][1]),
             (96, "abc" * 67)]
    if batch_bytes > 1000:
        docs += documents_of(spark)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["text"]))
                 for r in suffix_dedup.remove_repeated_strings(rows).collect())
    assert [g[:4] for g in got] == [e[:4] for e in plain_strings(docs)]
    assert got == plain_strings(docs)


def test_no_documents_have_no_strings(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
