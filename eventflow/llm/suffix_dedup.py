"""Removal of byte strings that occur more than once in a corpus.

A suffix is known by the polynomial hashes of its prefixes, which come from one
running sum per batch.  Suffixes are sorted at anchors only: every window of 200
bytes holds the anchor whose 100-byte prefix has the smallest hash, so that equal
windows share it.  Anchors are compared by two prefixes.  If the long one, which
spans all windows of the anchor, occurs elsewhere, these windows all repeat; if
only the short one does, the texts part nearby, and the windows there are compared
one by one, where a second hash with another base confirms each match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import (BLOCKS, count_slices, covered, hash_blocks, in_several_batches, mix, pack_batches,
                                   unpack, with_answers)
from eventflow.llm.textops import read_table

WINDOW = 200
ANCHOR = 100
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: Set apart the hashes of anchors, of their surroundings and of windows.
KINDS = {"anchor": np.uint64(0x1234567), "around": np.uint64(0x89ABCDE), "window": np.uint64(0xF012345)}
BYTE_VALUES = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype="uint64")


class PrefixHashes:
    """Hashes of any stretch of a text, by differences of running sums over powers of a base (modulo 2**64)."""

    def __init__(self, text: np.ndarray, base: int):
        def powers(x: int) -> np.ndarray:
            out = np.full(len(text) + 1, x, dtype="uint64")
            out[0] = 1
            return np.cumprod(out)

        self.sums = np.zeros(len(text) + 1, dtype="uint64")
        np.cumsum(BYTE_VALUES[text] * powers(base)[:-1], out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 2 ** 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each place on (fewer at the end)."""
    padded = np.full(-(-len(values) // width) * width + width, np.iinfo("uint64").max, dtype="uint64")
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:len(values)], from_left[width - 1:width - 1 + len(values)])


class Suffixes:
    """The texts of a batch with their anchors.

    An anchor stands for the consecutive windows, from ``first`` to before
    ``end``, whose smallest short prefix it is.
    """

    def __init__(self, payload: bytes):
        self.ids, self.texts = unpack(payload)
        self.text = np.frombuffer(b"".join(self.texts), dtype="uint8")
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in self.texts])]).astype("int64")
        sizes = np.maximum(np.diff(self.starts) - WINDOW + 1, 0)
        valid = np.repeat(self.starts[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.hashes = PrefixHashes(self.text, BASES[0])
        if not len(valid):
            self.first = self.end = valid
            self.anchor = self.around = np.zeros(0, dtype="uint64")
            return
        places = np.arange(len(self.text) - ANCHOR + 1)
        short = mix(self.hashes.of(places, places + ANCHOR))
        bits = np.uint64(len(places).bit_length())
        chosen = smallest_ahead(short >> bits << bits | places.astype("uint64"), WINDOW - ANCHOR + 1)[valid]
        chosen &= (np.uint64(1) << bits) - np.uint64(1)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(valid) != 1)]))
        self.first, self.end = valid[new], valid[np.append(new[1:], len(valid)) - 1] + 1
        self.anchor = mix(short[chosen[new].astype("int64")] ^ KINDS["anchor"])
        self.around = mix(self.hashes.of(self.first, self.end + WINDOW - 1) ^ KINDS["around"])

    def compare(self, batch: int, known: np.ndarray, speakers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all windows of the anchor repeat, its windows have to be compared one by one).

        ``known`` are the hashes that other batches hold too.  The windows of a
        repeated surrounding are compared by one batch for all, its speaker.
        """
        order = np.argsort(known)
        known, speakers = np.append(known[order], np.uint64(0)), np.append(speakers[order], batch)

        def find(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Place in ``known``, and whether the key stands there."""
            at = np.minimum(np.searchsorted(known[:-1], keys), len(known) - 1)
            return at, known[at] == keys

        _, first, number, times = np.unique(
            self.around, return_index=True, return_inverse=True, return_counts=True)
        at, elsewhere = find(self.around)
        speaks = (first[number] == np.arange(len(number))) & (~elsewhere | (speakers[at] == batch))
        repeated = elsewhere | (times[number] > 1)
        _, number, times = np.unique(self.anchor, return_inverse=True, return_counts=True)
        return repeated, speaks & (find(self.anchor)[1] | (times[number] > 1))

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and confirmed hashes of the windows of these anchors."""
        first, size = self.first[anchors], (self.end - self.first)[anchors]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        second = PrefixHashes(self.text, BASES[1])
        return at, mix(self.hashes.of(at, at + WINDOW) ^ KINDS["window"]) ^ mix(second.of(at, at + WINDOW))


#: In place of a speaker: marks answers about windows.
WINDOWS = -1


RESULT = "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"


def _remove(batch: int, payload: bytes, known: np.ndarray, speakers: np.ndarray) -> pd.DataFrame:
    suffixes, of_windows = Suffixes(payload), speakers == WINDOWS
    repeated, unsure = suffixes.compare(batch, known[~of_windows], speakers[~of_windows])
    at, windows = suffixes.windows(np.flatnonzero(unsure))
    _, number, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = (times[number] > 1) | np.isin(windows, known[of_windows])
    whole, size = suffixes.first[repeated], (suffixes.end - suffixes.first)[repeated]
    at = np.union1d(at[again], np.repeat(whole - np.cumsum(size) + size, size) + np.arange(size.sum()))
    gone = covered(at.astype("int64"), WINDOW, len(suffixes.text))
    rows = []
    for doc, text, start in zip(suffixes.ids, suffixes.texts, suffixes.starts):
        out = gone[start:start + len(text)]
        removed = int(out.sum())
        spans = int(np.count_nonzero(out[1:] & ~out[:-1]) + out[0]) if removed else 0
        kept = suffixes.text[start:start + len(text)][~out].tobytes() if removed else text
        rows.append((doc, kept, len(text), removed, spans))
    return pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans"]).astype({"doc_id": "Int64"})


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the kept bytes of the text, n_bytes, n_removed and n_spans of every row.

    A byte goes if it lies in 200 bytes of one text that also start at another
    place of the corpus, which may be in the same text; all copies go.  Null
    texts count as empty; what is kept need not be valid UTF-8.
    """
    batches = pack_batches(docs, doc_id, text)
    slices = count_slices(batches)

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, payload in zip(frame["batch"], frame["payload"]):
                suffixes = Suffixes(payload)
                keys = np.unique(np.concatenate([suffixes.anchor, suffixes.around]))
                yield hash_blocks(batch, keys, np.full(len(keys), batch), slices)

    def windows(batch: int, payload: bytes, known: np.ndarray, speakers: np.ndarray) -> pd.DataFrame:
        suffixes = Suffixes(payload)
        _, unsure = suffixes.compare(batch, known, speakers)
        keys = np.unique(suffixes.windows(np.flatnonzero(unsure))[1])
        return hash_blocks(batch, keys, np.full(len(keys), WINDOWS), slices)

    shared = in_several_batches(batches.mapInPandas(anchors, BLOCKS)).checkpoint()
    repeated = in_several_batches(with_answers(batches, shared, BLOCKS, windows))
    return with_answers(batches, shared.union(repeated), RESULT, _remove)


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere as well, and a digest of what stays."""
    found = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
