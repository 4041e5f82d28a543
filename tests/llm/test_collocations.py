"""Collocations equal a plain count of all phrases."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventflow.llm import collocations as col

DATA = os.environ["TEST_DATA_DIR"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, longest, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:limit], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("longest, shards, slot_bits", [(3, 3, 23), (3, 4, 5), (4, 2, 16), (2, 1, 16)])
def test_all_counts_and_scores_are_exact(spark, longest, shards, slot_bits):
    # Made up: few words in every order, with odd blanks, ends of pieces, capitals, nulls and a repeated row.
    rng = np.random.default_rng(3)
    words = np.array(["a", "B", "the", "of", "é", "new", "York", "city", "日本", "x\x1cy", "w", "　"])
    gaps = np.array([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " \x0b"])
    rows = [(lang, "".join(w + g for w, g in zip(rng.choice(words, n, p=np.arange(12, 0, -1) / 78), rng.choice(gaps, n))))
            for lang, n in zip(["en", "en", None, "de"] * 10, rng.integers(0, 80, 40))]
    rows += [("en", None), ("en", ""), ("fr", " . "), (None, "new York new York"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    found = col.collocations(docs, longest, 4, shards=shards, slot_bits=slot_bits, per_language=30)
    got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == brute_force(rows, longest, 4, 30)


def test_phrases_that_share_slots_are_exact_where_words_are_spread_unevenly(spark):
    # Made up: every third text prefers other words, so a phrase often starts late, when others have filled its slot.
    words, p = np.array([f"w{i}" for i in range(60)]), 1 / np.arange(1, 61)
    rng = np.random.default_rng(2)
    rows = [("en", " ".join(rng.choice(np.roll(words, 15 * (i % 3)), 40, p=p / p.sum()))) for i in range(24)]
    found = col.collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1), slot_bits=8)
    got = sorted(tuple(r) for r in found.select("phrase", "a", "l", "r", "n", "score").collect())
    assert got == sorted((r[2], *r[3:]) for r in brute_force(rows, 3, 10, 10 ** 6))


def test_rare_phrases_are_exchanged_in_packs():
    # Made up: a text in which every pair of neighbours is new.
    text = " ".join(f"w{i}" for i in range(50_000)).encode()
    reached = np.full(2 ** 16, col.NOT_YET, dtype="uint8")
    batches = list(col.phrase_counts([text], "en", 0, reached, 3, 1))
    assert sum(b.num_rows for b in batches) <= 2 ** col.RANGE_BITS + 1
    looked_for = [b for b in batches if b["lang"].null_count]
    assert sum(len(p) for b in looked_for for p in b["phrases"].to_pylist()) == 4 * 50_000


def test_documents_match_the_plain_count(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{DATA}/sf0.001/documents.parquet").select("lang", "text").collect()]
    got = sorted(tuple(r) for r in col.document_collocations(spark, f"{DATA}/sf0.001").collect())
    assert got and got == brute_force(rows, 3, 10, 2000)


def test_scores_of_large_counts_are_exact(spark):
    rows = [(3, 7, 9), (9_876_543_210, 12_345_678_901, 99_999_999_977), (10 ** 12 + 7, 10 ** 12 + 9, 10 ** 13 + 1)]
    got = spark.createDataFrame(rows, "a long, l long, r long").selectExpr("a", "l", "r", f"{col.SCORE} AS score").collect()
    assert [r["score"] for r in got] == [1000000 * r["a"] ** 2 // (r["l"] * r["r"]) for r in got]


def test_no_documents(spark):
    assert col.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
