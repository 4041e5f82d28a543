"""Benchmark decontamination with an FM-index per shard of training documents.

Texts count as words.  Each shard keeps the runs of words that occur in test
phrases at all, sorts their suffixes and stores the Burrows-Wheeler transform in
a wavelet matrix.  Backward search narrows the suffixes that start with a test
phrase, sampled suffix positions locate them, and the located occurrences are
merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.textops import plain_words, read_table, utf8

WINDOW = 13
#: Text bytes indexed together, and words of test items searched in one pass over the documents.
SHARD_BYTES = 8 << 20
BLOCK_WORDS = 4_000_000
SAMPLE_EVERY = 8
END, SEPARATOR, FIRST_WORD = 0, 1, 2


class BitRank:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype="int64")])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype("uint64")
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def get(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype("uint64")) & np.uint64(1) > 0


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.shifts = range(int(n_symbols).bit_length() - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((BitRank(bits), int((~bits).sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place."""
        start = np.zeros_like(place)
        for shift, (bits, zeros) in zip(self.shifts, self.levels):
            one = (symbol >> shift & 1).astype(bool)
            ones, ones_start = bits.ones(place), bits.ones(start)
            place = np.where(one, zeros + ones, place - ones)
            start = np.where(one, zeros + ones_start, start - ones_start)
        return place - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        found = np.zeros_like(place)
        for bits, zeros in self.levels:
            one, ones = bits.get(place), bits.ones(place)
            found = found << 1 | one
            place = np.where(one, zeros + ones, place - ones)
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order, by doubling the compared length."""
    n, reach = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype("int64")
    while True:
        following = np.full(n, -1)
        following[:max(0, n - reach)] = rank[reach:]
        key = rank * (n + 1) + following + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype="int64")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Finds phrases in a sequence of symbols that ends with the unique smallest one."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.transform = WaveletMatrix(symbols[order - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.places, self.size = BitRank(sampled), order[sampled], len(symbols)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, place) of every occurrence; phrases are right-aligned rows."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype="int64"), np.full(len(phrases), self.size)
        whole = []
        for step in range(1, phrases.shape[1] + 1):
            symbol = phrases[alive, -step]
            low = self.smaller[symbol] + self.transform.rank(symbol, low)
            high = self.smaller[symbol] + self.transform.rank(symbol, high)
            held, done = low < high, lengths[alive] == step
            whole.append((alive[held & done], low[held & done], high[held & done]))
            go_on = held & ~done
            alive, low, high = alive[go_on], low[go_on], high[go_on]
            if not len(alive):
                break
        phrase, low, high = (np.concatenate(parts) for parts in zip(*whole))
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(phrase, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk back through the text from each suffix to a sampled one."""
        places, walking, steps = np.empty_like(rows), np.arange(len(rows)), 0
        while len(walking):
            known = self.sampled.get(rows)
            places[walking[known]] = self.places[self.sampled.ones(rows[known])] + steps
            walking, rows = walking[~known], rows[~known]
            symbol = self.transform.symbol(rows)
            rows = self.smaller[symbol] + self.transform.rank(symbol, rows)
            steps += 1
        return places


class TestPhrases:
    """The windows of a block of test items, as symbols, and the items that hold each of them."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.symbols: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.symbols.setdefault(w, FIRST_WORD + len(self.symbols)) for w in words]
            for start in range(max(1, len(ids) - window + 1)) if ids else ():
                held = holders.setdefault(tuple(ids[start:start + window]), set())
                held.update([item] if item is not None else [])
        self.items = list(holders.values())
        self.lengths = np.array([len(p) for p in holders], dtype="int64")
        self.phrases = np.zeros((len(holders), window), dtype="int64")
        for i, phrase in enumerate(holders):
            self.phrases[i, window - len(phrase):] = phrase

    def search(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, first word, length, phrase) of every occurrence in the texts."""
        none = np.empty(0, dtype="int64")
        if not len(self.lengths):
            return none, none, none, none
        get = self.symbols.get
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        symbols = np.full(starts[-1] + 1, SEPARATOR)
        for start, words in zip(starts, texts):
            symbols[start:start + len(words)] = [get(w, SEPARATOR) for w in words]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], symbols != SEPARATOR, [False]])))
        first, end = edges[::2], edges[1::2]  # runs of words that some phrase holds
        long_enough = end - first >= self.lengths.min()
        first, size = first[long_enough], (end - first)[long_enough] + 1  # with the separator that follows
        if not len(first):
            return none, none, none, none
        kept = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        index = FMIndex(np.append(symbols[kept], END), FIRST_WORD + len(self.symbols))
        phrase, place = index.find(self.phrases, self.lengths)
        word = kept[place]
        doc = np.searchsorted(starts, word, side="right") - 1
        return doc, word - starts[doc], self.lengths[phrase], phrase


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Join spans that touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return starts[new].tolist(), ends[np.append(new[1:], len(starts)) - 1].tolist()


FOUND = "struct<n_words: long, starts: array<long>, ends: array<long>, items: array<string>>"


def _shards(texts: pd.Series) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= SHARD_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _searcher(phrases: TestPhrases) -> Column:
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, starts, ends, items in batches:
            rows = []
            for shard in _shards(text):
                texts = [plain_words(t) for t in text.iloc[shard]]
                spans = [(list(s), list(e), set(i)) for s, e, i in
                         zip(starts.iloc[shard], ends.iloc[shard], items.iloc[shard])]
                doc, first, length, phrase = phrases.search(texts)
                order = np.argsort(doc, kind="stable")
                cuts = np.searchsorted(doc[order], np.arange(len(texts) + 1))
                for i, (words, (s, e, held)) in enumerate(zip(texts, spans)):
                    own = order[cuts[i]:cuts[i + 1]]
                    if len(own):
                        s, e = merged(np.append(s, first[own]).astype(int), np.append(e, (first + length)[own]).astype(int))
                        held = held.union(*(phrases.items[p] for p in np.unique(phrase[own])))
                    rows.append((len(words), s, e, sorted(held)))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return F.pandas_udf(run, FOUND)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The test items, a bounded number of words at a time; one block even if there are none."""
    block, size = [], 0
    for item, words in benchmark.select(F.col(item_id).cast("string"), utf8(text)).toLocalIterator():
        block.append((item, plain_words(words)))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def add_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination",
                      item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with column ``into``: n_words, merged spans (starts, ends; in words) and the items found.

    A test item is searched as all its windows of ``window`` words, or whole if it
    is shorter.  Null texts have no words; an item without an id marks spans but
    is not listed.  The documents stay in place: nothing is shuffled, and a test
    set over ``BLOCK_WORDS`` words is searched block by block.
    """
    none = F.struct(F.lit(0).cast("long").alias("n_words"), *(
        F.array().cast(f"array<{kind}>").alias(name)
        for name, kind in (("starts", "long"), ("ends", "long"), ("items", "string"))))
    docs = docs.withColumn(into, none)
    for block in _blocks(benchmark, item_id, item_text):
        found = _searcher(TestPhrases(block, window))
        docs = docs.withColumn(into, found(
            utf8(text), F.col(f"{into}.starts"), F.col(f"{into}.ends"), F.col(f"{into}.items")))
    return docs


def hit_words(found: str = "contamination") -> Column:
    return F.aggregate(F.zip_with(f"{found}.starts", f"{found}.ends", lambda s, e: e - s),
                       F.lit(0).cast("long"), lambda a, b: a + b)


def is_contaminated(found: str = "contamination") -> Column:
    """At least a twentieth of the words, and one of them, lie in test phrases."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = add_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
