"""Removal of passages that an earlier document holds, by difference-cover anchors.

A passage counts as repeated from 13 words on.  Places of a text are taken modulo
7, and seven words are hashed only where the remainder lies in {0, 1, 3}.  Every
distance modulo 7 is a difference of two of these, so that two copies of a
passage share an aligned anchor wherever they start.  Anchors found in several
documents are extended to windows of 13 words, which decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import (BLOCKS, count_slices, covered, hash_blocks, in_several_batches, mix, pack_batches,
                                   unpack, with_answers)
from eventflow.llm.textops import blank_words, read_table

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Stands for a missing id: larger than all others, so that such a document is never an earlier one.
NO_ID = np.iinfo("int64").max


class Words:
    """The words of a batch in one row of hashes, with each word's document and place."""

    def __init__(self, payload: bytes):
        self.ids, texts = unpack(payload)
        self.texts = [blank_words(t) for t in texts]
        known: dict[bytes, int] = {}
        digest = xxhash.xxh3_64_intdigest
        flat = [known.get(w) or known.setdefault(w, digest(w) | 1) for words in self.texts for w in words]
        self.hashes = np.array(flat, dtype="uint64")
        sizes = np.array([len(t) for t in self.texts], dtype="int64")
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.place = np.arange(len(flat)) - np.repeat(self.starts[:-1], sizes)
        self.left = np.repeat(sizes, sizes) - self.place
        ids = np.array([NO_ID if i is None else i for i in self.ids], dtype="int64")
        self.doc = np.repeat(ids, sizes)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each place on; near the end of a document it means nothing."""
        out = np.zeros(len(self.hashes), dtype="uint64")
        for i in range(min(n, len(out))):
            out[:len(out) - i] = mix(out[:len(out) - i] * np.uint64(3) + self.hashes[i:])
        return out

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places at which an anchor starts, and their hashes."""
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, self.grams(ANCHOR)[at]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.left >= WINDOW)
        return at, self.grams(WINDOW)[at]


def _extend(batch: int, payload: bytes, shared: np.ndarray, slices: int) -> pd.DataFrame:
    """Windows that hold an anchor known elsewhere, with the least document of this batch.

    What repeats within the batch only needs no other batch to be found.
    """
    words = Words(payload)
    at, anchors = words.anchors()
    known = at[np.isin(anchors, shared)]
    near = np.zeros(len(words.hashes) + 1, dtype="int64")
    near[known] = 1
    before = np.concatenate([[0], np.cumsum(near)])
    at, windows = words.windows()
    held = before[at + PERIOD] > before[at]
    return hash_blocks(batch, *_least(windows[held], words.doc[at[held]]), slices)


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the least document of each."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] ^ np.uint64(1)) != 0)
    return keys[order][first], np.minimum.reduceat(docs[order], first) if len(first) else docs[:0]


RESULT = "doc_id long, text binary, n_words long, n_removed long"


def _remove(payload: bytes, shared: np.ndarray, low: np.ndarray) -> pd.DataFrame:
    words = Words(payload)
    at, windows = words.windows()
    docs = words.doc[at]
    keys, low = _least(np.append(windows, shared), np.append(docs, low))
    earlier = low[np.searchsorted(keys, windows)] < docs if len(keys) else np.zeros(0, dtype=bool)
    gone = covered(at[earlier], WINDOW, len(words.hashes))
    rows = []
    for doc, text, start in zip(words.ids, words.texts, words.starts):
        out = gone[start:start + len(text)]
        kept = [w for w, g in zip(text, out) if not g] if out.any() else text
        rows.append((doc, b" ".join(kept), len(text), len(text) - len(kept)))
    return pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed"]).astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the kept words of the text (joined by blanks, as bytes), n_words and n_removed of every row.

    A word goes if it lies in 13 words that also stand in a document with a
    smaller id.  Null texts have no words; a row without an id counts as later
    than all others; rows with one id never remove words from each other.
    """
    batches = pack_batches(docs, doc_id, text)
    slices = count_slices(batches)

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, payload in zip(frame["batch"], frame["payload"]):
                keys = np.unique(Words(payload).anchors()[1])
                yield hash_blocks(batch, keys, np.zeros(len(keys), dtype="int64"), slices)

    shared = in_several_batches(batches.mapInPandas(anchors, BLOCKS))
    windows = with_answers(batches, shared, BLOCKS,
                           lambda batch, payload, keys, _: _extend(batch, payload, keys, slices))
    return with_answers(batches, in_several_batches(windows, only_later=True), RESULT,
                        lambda _, payload, keys, low: _remove(payload, keys, low))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what stays."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
