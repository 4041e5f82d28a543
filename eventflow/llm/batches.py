"""Texts in packed batches, and the question which of a batch's hashes occur in other batches.

Operators that compare all texts with each other hash many places of every text.
Each batch of documents sends a distinct hash once, however many of its documents
hold it, so that even the most frequent passage is sent no more often than there
are batches.  Hashes travel in sorted blocks, one per batch and slice of the
range of hashes.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.textops import utf8
from eventflow.session import shared_dir

BATCH_BYTES = 4 << 20
#: Batches whose hashes meet in one slice.
BATCHES_PER_SLICE = 3
BLOCKS = "slice long, batch long, keys binary, low binary"
ANSWERS = "batch long, keys binary, low binary"


def pack_batches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (batch, payload) with the compressed ids and texts of some documents, checkpointed so that they stay."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size, number = [], [], 0, 0

        def packed() -> pd.DataFrame:
            table = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.large_binary())})
            out = io.BytesIO()
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table)
            return pd.DataFrame({"batch": [part * 2 ** 32 + number], "payload": [out.getvalue()]})

        for frame in frames:
            for part, doc, data in zip(frame["part"], frame["doc_id"].astype("Int64"), frame["text"]):
                ids.append(None if doc is pd.NA else int(doc))
                texts.append(data or b"")
                size += len(texts[-1]) + 16
                if size >= BATCH_BYTES:
                    yield packed()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield packed()

    shared_dir(docs.sparkSession)
    return (docs.select(F.spark_partition_id().cast("long").alias("part"), F.col(doc_id).cast("long").alias("doc_id"),
                        utf8(text).alias("text"))
            .mapInPandas(run, "batch long, payload binary").checkpoint())


def unpack(payload: bytes) -> tuple[list[int | None], list[bytes]]:
    table = pa.ipc.open_stream(payload).read_all()
    return table["doc_id"].to_pylist(), table["text"].to_pylist()


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all first bytes together: what they share then compresses well."""
    return values.view("u1").reshape(-1, 8).T.tobytes()


def unpack_numbers(blocks: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype="u1").reshape(8, -1).T.copy().view("int64").ravel() for b in blocks]


def _block(keys: np.ndarray, low: np.ndarray) -> tuple[bytes, bytes]:
    return pack_numbers(np.diff(keys, prepend=keys[:1] * 0)), pack_numbers(low)


def _read_blocks(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, low values and the number of keys of each block."""
    keys = [np.cumsum(k.view("uint64"), dtype="uint64") for k in unpack_numbers(frame["keys"])]
    none = [np.zeros(0, dtype="uint64")], [np.zeros(0, dtype="int64")]
    return (np.concatenate(keys or none[0]), np.concatenate(unpack_numbers(frame["low"]) or none[1]),
            np.array([len(k) for k in keys], dtype="int64"))


def count_slices(batches: DataFrame) -> int:
    """So many that a slice holds the hashes of a few batches."""
    partitions = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, batches.count() // BATCHES_PER_SLICE)


def hash_blocks(batch: int, keys: np.ndarray, low: np.ndarray, slices: int) -> pd.DataFrame:
    """The sorted distinct ``keys`` of a batch, each with a number, cut by slice."""
    of = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype("int64")
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(of)) + 1, [len(keys)]]) if len(keys) else [0]
    rows = [(int(of[lo]), batch, *_block(keys[lo:hi], low[lo:hi])) for lo, hi in zip(cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=["slice", "batch", "keys", "low"]).astype({"slice": "int64", "batch": "int64"})


def in_several_batches(blocks: DataFrame, only_later: bool = False) -> DataFrame:
    """For each batch the keys that another one holds too, with the least number that any batch gave them.

    ``only_later`` answers only batches whose own number is larger than that.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        key, low, sizes = _read_blocks(frame)
        block = np.repeat(np.arange(len(frame)), sizes)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        times = np.diff(np.append(first, len(key)))
        least, met = np.empty_like(low), np.empty(len(key), dtype=bool)
        least[order] = np.repeat(np.minimum.reduceat(low[order], first), times)
        met[order] = np.repeat(times > 1, times)
        if only_later:
            met &= least < low
        cuts = np.searchsorted(block[met], np.arange(len(frame) + 1))
        key, least = key[met], least[met]
        rows = [(batch, *_block(key[lo:hi], least[lo:hi]))
                for batch, lo, hi in zip(frame["batch"], cuts, cuts[1:]) if hi > lo]
        return pd.DataFrame(rows, columns=["batch", "keys", "low"]).astype({"batch": "int64"})

    return blocks.groupBy("slice").applyInPandas(run, ANSWERS)


def with_answers(batches: DataFrame, answers: DataFrame, schema: str,
                 work: Callable[..., pd.DataFrame]) -> DataFrame:
    """Run ``work(batch, payload, keys, low)`` on every batch, with the answers to its hashes."""

    def run(held: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return work(int(held["batch"].iloc[0]), held["payload"].iloc[0], *_read_blocks(own)[:2])

    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(run, schema)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit hash over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(length + 1, dtype="int64")
    steps[starts] += 1
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:-1]) > 0
