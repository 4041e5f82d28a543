"""Chat formatting: turns become text segments with a loss flag, by a declarative template.

A finite-state machine over the roles checks the order of turns.  Texts are
escaped so that no control string of the template can occur inside them; the
formatted text can therefore be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a role and its text, which roles are learned, and which role may follow which."""

    open: str = "<turn role="
    body: str = ">\n"
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Allowed roles after each state; ``start`` is the state before the first turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open.rstrip(), self.body.rstrip(), self.close.rstrip()

    def escape(self, text: str) -> str:
        """Write a backslash as two, and control string number i as backslash, i, semicolon."""
        pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return re.sub(pattern, lambda m: "\\\\" if m[0] == "\\" else f"\\{self.controls.index(m[0])};", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(?:\\|(\d+);)", lambda m: "\\" if m[1] is None else self.controls[int(m[1])], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, counts for the loss)."""
        return [(f"{self.open}{self.escape(role)}{self.body}", False), (self.escape(text), role in self.learned),
                (self.close, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = formatted.removeprefix(self.open).removesuffix(self.close).partition(self.body)
        return self.unescape(role), self.unescape(text)


SEGMENTS = "conv_id long, turn_no long, segment int, text string, loss boolean, valid boolean"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per text segment: conv_id, turn_no, segment, text, loss, valid.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken by ``turn``, equal ones by role and text, nulls first.  Null roles
    and texts count as empty, and rows without a conv_id form one conversation.
    ``valid`` is false from the first turn on that may not follow its predecessor;
    such turns are still formatted.  Conversations stream through the tasks
    sorted, so their length needs no memory.  The result is grouped by
    conversation within its partitions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, number, valid = object(), "start", 0, True
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv_id"].astype("Int64"), batch["role"], batch["text"]):
                conv = None if conv is pd.NA else conv
                if conv != current:
                    current, state, number, valid = conv, "start", 0, True
                role, text = role or "", text or ""
                valid = valid and role in template.follows.get(state, ())
                out += [(conv, number, i, part, loss, valid)
                        for i, (part, loss) in enumerate(template.segments(role, text))]
                state, number = role, number + 1
            made = pd.DataFrame(out, columns=["conv_id", "turn_no", "segment", "text", "loss", "valid"])
            yield made.astype({"conv_id": "Int64"})

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, SEGMENTS))


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: digests of the turns and of the learned text, read from the formatted segments.

    Takes the output of ``format_conversations`` as it is, grouped by
    conversation, and keeps only running digests of the current one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, row, turns, learned, parts = None, None, None, None, []

        def closed() -> tuple:
            return (row[0], row[1], turns.hexdigest(), row[2], learned.hexdigest(), row[3], row[4])

        for batch in batches:
            done = []
            for conv, turn_no, segment, text, loss, valid in batch.astype({"conv_id": "Int64"}).itertuples(index=False):
                conv = None if conv is pd.NA else conv
                if row is None or conv != current or (turn_no == 0 and segment == 0):
                    if row is not None:
                        done.append(closed())
                    current, row = conv, [conv, 0, 0, 0, True]
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                parts.append(text)
                row[3] += len(text)
                row[4] = bool(valid)
                if loss:
                    plain = template.unescape(text)
                    row[2] += len(plain)
                    learned.update(plain.encode())
                if segment == 2:
                    role, plain = template.read_turn("".join(parts))
                    turns.update(f"{role}\n{plain}\n".encode())
                    row[1], parts = row[1] + 1, []
            yield _digest_frame(done)
        if row is not None:
            yield _digest_frame([closed()])

    return segments.mapInPandas(run, DIGESTS)


def _digest_frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
