"""Best-fit packing: whole documents in as few training sequences as a search can find.

Only documents longer than a sequence are cut, and all but their first piece fill a
sequence exactly.  The other pieces are dealt into shards of bounded size.  There each
sequence is built around the longest piece left: the search enumerates the fillings
that no other filling dominates, the tightest first, and gives up a branch when its
unused room exceeds what a better packing than the best known one may waste.  The
first known packing is best-fit's.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.packing import in_shards
from eventflow.llm.textops import read_table
from eventflow.llm.tokens import load_tokenizer

WINDOW = 2048
END_OF_TEXT = 0
#: About so many pieces are packed together, and never twice as many.
SHARD_PIECES = 8192
#: Steps of the search for each piece of a shard; after them the best packing so far stands.
STEPS_PER_PIECE = 30
#: Steps after which a sequence may waste one more token.
STEPS_PER_GAP = 100


def best_fit(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Lengths by sequence: the longest first, each into the fullest sequence that still takes it."""
    sequences: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit i: a sequence with room for exactly i tokens is open
    for length in np.sort(lengths)[::-1].tolist():
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            sequences[number].append(length)
        else:
            room, number = window, len(sequences)
            sequences.append([length])
        if room := room - length:
            by_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    return sequences


def widened(bits: int, by: int) -> int:
    """All bits that lie at most ``by`` places above a given one."""
    done = 0
    while done < by:
        further = min(done + 1, by - done)
        bits |= bits << further
        done += further
    return bits


class OutOfSteps(Exception):
    """The search has used up its steps."""


class Search:
    """Packing pieces into at most ``count`` sequences of ``window`` tokens, as far as ``steps`` go."""

    def __init__(self, lengths: np.ndarray, window: int, count: int, steps: int):
        kinds, counts = np.unique(lengths, return_counts=True)
        self.left = dict(zip(kinds.tolist(), counts.tolist()))
        self.present = sum(1 << length for length in self.left)  # bit i: a piece of length i is left
        self.mirrored = sum(1 << window - length for length in self.left)
        self.window, self.steps, self.next_gap_at = window, steps, 0
        self.spare = count * window - int(lengths.sum())  # tokens that may stay unused

    def take(self, filling: tuple[int, ...]) -> None:
        for length in filling:
            self.left[length] -= 1
            if not self.left[length]:
                self.present ^= 1 << length
                self.mirrored ^= 1 << self.window - length
        self.spare -= self.window - sum(filling)

    def put_back(self, filling: tuple[int, ...]) -> None:
        for length in filling:
            self.left[length] += 1
            self.present |= 1 << length
            self.mirrored |= 1 << self.window - length
        self.spare += self.window - sum(filling)

    def several(self, total: int, before: int, taken: int, shortest: int, gap: int) -> Iterator[tuple[int, ...]]:
        """Ways to make ``total`` of two or more pieces after ``taken`` ones of length ``before``; long pieces first."""
        self.steps -= 1
        if self.steps < 0:
            raise OutOfSteps
        if self.steps < self.next_gap_at or self.present & (1 << before) - 1 & (2 << total + gap) - (1 << total):
            return  # long enough at this gap, or one unused piece dominates them all
        longest = before if self.left[before] > taken else before - 1
        fitting = self.present & (2 << min(total, longest)) - 1
        pairs = fitting & self.mirrored >> self.window - total  # lengths whose counterpart is there too
        pairs = pairs >> (total + 1) // 2 << (total + 1) // 2
        while pairs:  # alike ones first: very short pieces fit best into the last sequences
            length = (pairs & -pairs).bit_length() - 1
            pairs ^= 1 << length
            if 2 * length > total or self.left[length] > 1 + taken * (length == before):
                yield length, total - length
        fitting &= (2 << max(0, total - 2 * shortest)) - 1  # two more have to follow
        while fitting and self.steps >= self.next_gap_at:
            length = fitting.bit_length() - 1
            fitting ^= 1 << length
            for rest in self.several(total - length, length, 1 + taken * (length == before), shortest, gap):
                yield length, *rest

    def dominated(self, longest: int, others: tuple[int, ...], gap: int) -> bool:
        """Whether a longer piece could stand in the place of some of the others, or of none."""
        self.steps -= 1
        one, more = 1, 0  # bit i: i tokens are the total of none or one of the others, or of several
        for length in others:
            more |= more << length | (one ^ 1) << length
            one |= 1 << length
        unused, sequence = self.present, (longest, *others)
        for length in set(sequence):
            if self.left[length] == sequence.count(length):
                unused ^= 1 << length
        return bool(unused & (widened(more, gap) | (widened(one, gap - 1) << 1 if gap else 0)))

    def fillings(self) -> Iterator[tuple[int, ...]]:
        """The longest piece left with every undominated set of others, the tightest first."""
        longest = self.present.bit_length() - 1
        shortest = (self.present & -self.present).bit_length() - 1
        room = self.window - longest
        least = 0 if room >= shortest else room
        for gap in range(least, min(room, self.spare) + 1):
            total, self.next_gap_at = room - gap, self.steps - STEPS_PER_GAP
            if total == 0:
                ways = iter([()])
            elif self.present >> total & 1 and (total < longest or self.left[longest] > 1):
                ways = itertools.chain([(total,)], self.several(total, longest, 1, shortest, gap))
            else:
                ways = self.several(total, longest, 1, shortest, gap)
            for others in ways:
                if not self.dominated(longest, others, gap):
                    yield longest, *others

    def run(self) -> list[tuple[int, ...]] | None:
        """The sequences found, or None if there is no such packing or the steps ran out."""
        packed: list[tuple[int, ...]] = []
        waiting: list[Iterator[tuple[int, ...]]] = []
        try:
            while self.present and self.spare >= 0:
                waiting.append(self.fillings())
                while (filling := next(waiting[-1], None)) is None:
                    waiting.pop()
                    if not packed:
                        return None
                    self.put_back(packed.pop())
                self.take(filling)
                packed.append(filling)
        except OutOfSteps:
            return None
        return packed if self.spare >= 0 else None


def complete_bins(lengths: np.ndarray, window: int, steps: int) -> list[list[int]]:
    """Lengths by sequence, in as few sequences as the search finds."""
    best = best_fit(lengths, window)
    while (search := Search(lengths, window, len(best) - 1, steps)).spare >= 0:
        better, steps = search.run(), search.steps
        if better is None:
            break
        best = [list(sequence) for sequence in better]
    return best


def place(lengths: np.ndarray, window: int = WINDOW, steps_per_piece: int = STEPS_PER_PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each of these pieces."""
    waiting: dict[int, list[int]] = {}
    for piece, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append(piece)
    sequence, offset = np.zeros(len(lengths), dtype="int64"), np.zeros(len(lengths), dtype="int64")
    whole = waiting.pop(window, [])
    sequence[whole] = np.arange(len(whole))
    packed = complete_bins(lengths[lengths < window], window, steps_per_piece * len(lengths))
    for number, filling in enumerate(packed, len(whole)):
        used = 0
        for length in filling:
            piece = waiting[length].pop()
            sequence[piece], offset[piece] = number, used
            used += length
    return sequence, offset


PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACED = f"{PIECES}, sequence_id long, offset long"


def cut_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Token pieces of every document, with their ids as little-endian 32-bit numbers.

    Of a document longer than ``window`` the first piece takes what the others, which
    are full, leave over.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(tokenizer.encode(text), END_OF_TEXT).astype("<u4")
                first = (len(ids) - 1) % window + 1
                for piece, end in enumerate(range(first, len(ids) + 1, window)):
                    start = max(0, end - window)
                    rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def pack_whole(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their place in as few sequences of at most ``window`` tokens as can be found.

    ``docs`` has doc_id and text; other columns are ignored.  Every document ends with
    the id 0, so that null and empty texts are one token long; repeated rows are packed
    as often as they occur.  The pieces of a sequence, joined in the order of
    ``offset``, are its training window.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = 0
        for shard in in_shards(batches, SHARD_PIECES):
            sequence, offset = place(shard["length"].to_numpy(), window)
            numbers = shard["part"].astype("int64") * 2 ** 32 + first + sequence
            first += int(sequence.max()) + 1
            yield shard.drop(columns="part").assign(sequence_id=numbers, offset=offset)

    shards = max(1, -(-docs.count() // SHARD_PIECES))
    pieces = cut_documents(docs, tokenizer_dir, window).withColumn("row", F.monotonically_increasing_id())
    dealt = pieces.repartition(shards, "row").drop("row")
    return dealt.withColumn("part", F.spark_partition_id()).mapInPandas(run, PLACED)


def sequences_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    placed = pack_whole(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
