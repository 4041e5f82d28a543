"""Near duplicates by SimHash fingerprints and a Gray-ordered hierarchical index.

Fingerprints are 64 bits.  Two that differ in at most four bits agree on two of
six blocks at least, so the distinct fingerprints are dealt out by every pair of
blocks.  What meets there is sorted by Gray rank, in which similar patterns
stand together; bits that a stretch of fingerprints shares are factored into its
node, and a search adds up differences on the way down and leaves a whole group
once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.textops import LOWER_BYTES, blank_words, read_table, utf8
from eventflow.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
FANOUT = 16
#: Fingerprints searched at once, and candidate pairs held at once.
BUFFER_ROWS = 200_000
PAIRS_AT_ONCE = 2_000_000


def simhash(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The majority bits of all shingle hashes; a text without words has fingerprint 0."""
    words = blank_words(text.translate(LOWER_BYTES)) if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends)], dtype=">u8")
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: str, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64"),
                        "long")(utf8(text))


def gray_rank(patterns: np.ndarray) -> np.ndarray:
    """Place of each pattern in the order in which neighbours differ by one bit."""
    rank = patterns.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order below nodes that hold the bits which their members share.

    ``groups`` are the (sorted) group numbers of the fingerprints; only members
    of one group are compared.  A level is a tuple: first member of each node,
    bits that the node adds to those of its parent, their values.
    """

    def __init__(self, patterns: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((gray_rank(patterns), groups))
        self.patterns, self.groups = patterns[self.order], groups[self.order]
        group_start = np.flatnonzero(np.concatenate([[True], np.diff(self.groups) != 0]))
        place = np.arange(len(patterns)) - np.repeat(group_start, np.diff(np.append(group_start, len(patterns))))
        self.levels, width, largest = [], FANOUT, place.max() + 1
        while True:
            first = np.flatnonzero(place % width == 0)
            ones = np.bitwise_and.reduceat(self.patterns, first)
            shared = ones | ~np.bitwise_or.reduceat(self.patterns, first)
            self.levels.insert(0, [first, shared, ones])
            if width >= largest:
                break
            width *= FANOUT
        for parent, child in reversed(list(zip(self.levels, self.levels[1:]))):
            above = np.searchsorted(parent[0], child[0], side="right") - 1
            child[1] = child[1] & ~parent[1][above]

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of members, numbered in Gray order, that differ in at most ``max_bits`` bits."""
        n = len(self.patterns)
        roots = self.levels[0][0]
        root = np.searchsorted(roots, np.arange(n), side="right") - 1
        load = np.cumsum(np.diff(np.append(roots, n))[root])
        cuts = np.unique(np.append(np.searchsorted(load, np.arange(0, load[-1], PAIRS_AT_ONCE)), n))
        for lo, hi in zip(cuts, cuts[1:]):
            query, node = np.arange(lo, hi), root[lo:hi]
            differ = np.zeros(hi - lo, dtype="int64")
            for depth, (first, bits, values) in enumerate(self.levels):
                differ = differ + np.bitwise_count((self.patterns[query] ^ values[node]) & bits[node])
                end = np.append(first[1:], n)[node]
                near = (differ <= max_bits) & (end > query + 1)
                query, node, differ = query[near], node[near], differ[near]
                below = self.levels[depth + 1][0] if depth + 1 < len(self.levels) else np.arange(n)
                start = np.searchsorted(below, first[node])
                count = np.searchsorted(below, np.append(first[1:], n)[node]) - start
                node = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                query, differ = np.repeat(query, count), np.repeat(differ, count)
            pair = (node > query) & (np.bitwise_count(self.patterns[query] ^ self.patterns[node]) <= max_bits)
            yield query[pair], node[pair]


def local_roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches."""
    root = np.arange(n)
    for a, b in links:
        while len(a):
            least = np.minimum(root[a], root[b])
            apart = root[a] != root[b]
            if not apart.any():
                break
            a, b, least = a[apart], b[apart], least[apart]
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    Within a bucket each member is linked to one representative of its group
    only, so a group of copies yields as many links as members.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, dtype="uint64").view("int64")) for a, b in combinations(blocks, 2)]

    def search(buffer: pd.DataFrame) -> pd.DataFrame:
        patterns = buffer["fingerprint"].to_numpy("int64").view("uint64")
        changed = buffer[["mask", "bits"]].diff().ne(0).any(axis=1).to_numpy()
        groups = np.cumsum(changed)
        met = np.bincount(groups)[groups] > 1
        if not met.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        index = GrayIndex(patterns[met], groups[met])
        root = local_roots(len(index.patterns), index.links(max_bits))
        tied = np.flatnonzero(root != np.arange(len(root)))
        values = index.patterns.view("int64")
        return pd.DataFrame({"a": values[tied], "b": values[root[tied]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < BUFFER_ROWS:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = (rows[["mask", "bits"]] == rows[["mask", "bits"]].iloc[-1]).all(axis=1).to_numpy()
            held = [rows[last]]
            if not last.all():
                yield search(rows[~last])
        if held:
            yield search(pd.concat(held, ignore_index=True))

    buckets = distinct.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)))).alias("bucket")).select("fingerprint", "bucket.*")
    return (buckets.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInPandas(run, "a long, b long").distinct())


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct fingerprint of ``prints`` (doc_id, fingerprint) with the root and the smallest id of its group."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(link_fingerprints(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id").checkpoint()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest id reachable over near fingerprints) of every row.

    Null and empty texts have fingerprint 0 and are linked like all others; a
    group in which no row has an id has a null component_id.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"),
                         fingerprints(text, words_per_shingle).alias("fingerprint")).checkpoint()
    groups = group_fingerprints(prints, max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of every group of near duplicates.

    Rows that share an id but hold unrelated texts belong to several groups, and each
    group keeps its own.  Of rows equal in id and text one stays.  Rows without an id
    cannot be told apart by their group and all stay.
    """
    shared_dir(docs.sparkSession)
    text_hash = F.xxhash64("text")
    prints = docs.select("doc_id", text_hash.alias("text_hash"),
                         fingerprints("text", SHINGLE_WORDS).alias("fingerprint")).checkpoint()
    rows = prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    least = F.min(F.struct("doc_id", "text_hash", "n")).alias("least")
    kept = (rows.groupBy("fingerprint").agg(least).join(group_fingerprints(prints), "fingerprint")
            .groupBy("root").agg(F.min("least").alias("least"))
            .select(F.col("least.doc_id").alias("kept_id"), F.col("least.text_hash").alias("kept_hash"), "least.n"))
    found = docs.join(kept, (docs["doc_id"] == kept["kept_id"]) & (text_hash == kept["kept_hash"]))
    single = found.where(kept["n"] == 1).select(*(docs[c] for c in docs.columns))
    repeated = found.where(kept["n"] > 1).dropDuplicates(["kept_id", "kept_hash"]).select(*(docs[c] for c in docs.columns))
    return single.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
