"""Decontamination and SimHash groups against brute force."""

import os
import random
import re

import numpy as np
import pytest
import xxhash

from eventflow.llm import components, decontamination, simhash

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_contamination(texts, items, window):
    holders = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1)) if words else ():
            holders.setdefault(tuple(words[i:i + window]), set()).add(item)
    sizes = {len(p) for p in holders}
    for text in texts:
        words, hit, held = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in holders:
                    hit.update(range(i, i + size))
                    held |= holders[tuple(words[i:i + size])]
        yield len(words), len(hit), sorted(str(i) for i in held if i is not None)


@pytest.mark.parametrize("block_words", [10, 4_000_000])
def test_contamination_matches_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 400)
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice("abcd") + rng.choice(["", ",", "É"]) for _ in range(n))
    items = [(i, line(rng.choice([1, 3, 4, 9]))) for i in range(12)] + [(3, "a a"), (None, "d d d"), (50, None), (51, " ")]
    texts = [line(rng.randrange(60)) for _ in range(40)] + [None, "", "-", items[3][1], items[3][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.add_contamination(docs, bench, window=4).withColumn(
        "n_hit", decontamination.hit_words()).orderBy("doc_id").collect()
    expected = list(plain_contamination(texts, items, 4))
    assert [(r["contamination"]["n_words"], r["n_hit"], r["contamination"]["items"]) for r in got] == expected
    assert decontamination.add_contamination(docs, bench.limit(0)).where("size(contamination.items) > 0").count() == 0
    assert decontamination.add_contamination(docs.limit(0), bench).count() == 0


def test_table_contamination_matches_brute_force(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{DATA}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r["doc_id"]: r for r in decontamination.document_contamination(spark, DATA).collect()}
    for doc, (n_words, n_hit, held) in zip(docs, plain_contamination([d["text"] for d in docs], items, 13)):
        row = got[doc["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(held))
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    group = list(range(len(ids)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [least[find(i)] for i in range(len(ids))]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "text").collect()
    texts = {r["doc_id"]: r["text"] for r in rows} | {-1: None, -2: "", -3: "One two", -4: "one  two", -5: "a b  "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_simhash(t) for t in texts.values()]
    groups = plain_groups(list(texts), prints)
    assert {i: (got[i]["fingerprint"] % 2 ** 64, got[i]["component_id"]) for i in texts} == dict(
        zip(texts, zip(prints, groups)))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_index_finds_all_links_in_large_groups(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 5000)
    rng = np.random.default_rng(3)
    patterns = np.unique(np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 64, (700, 5)).astype("uint64"), axis=1) ^ np.uint64(0xF0F0F0F0F0F0F0F0))
    groups = rng.integers(0, 3, len(patterns))
    index = simhash.GrayIndex(patterns, groups)
    found = {(int(a), int(b)) for x, y in index.links(4) for a, b in zip(x, y)}
    near = np.bitwise_count(index.patterns[:, None] ^ index.patterns) <= 4
    same = index.groups[:, None] == index.groups
    assert found == {(int(a), int(b)) for a, b in np.argwhere(near & same) if a < b}


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(i, 7) for i in range(8, 60)] + [(-5, 60), (60, 61), (1, 1)]
    rng = random.Random(1)
    rng.shuffle(links)
    got = {r["node"]: r["root"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}, 60: -5, 61: -5}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e", 1), (2, "a b c d e", 2), (2, "a b c d e", 2), (9, "other words", 3),
                                  (None, "a b c d e", 4)], "doc_id long, text string, component_id int")
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.keep_one_of_each(docs).collect()) == [
        (0, 4), (2, 2), (9, 3)]


def test_rows_that_share_an_id_stay_if_their_texts_differ(spark):
    # Made up: unrelated texts under one id, a row twice, and two texts that are alike.
    rows = [(1, "green tea grows on quiet hills in spring"), (1, "the ferry leaves at noon from the old harbour"),
            (2, "a lamp stood in the window all night long"), (2, "a lamp stood in the window all night long"),
            (3, "the ferry leaves at noon from the old harbour")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept_id string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted(set(rows[:4]))
