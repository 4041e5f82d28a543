"""Token ids of texts by byte-level BPE."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """The ids of a vocabulary given as a file of ranks.

    The added tokens (such as ``<|endoftext|>``) stand in the JSON file beside the
    ranks; where a text spells one out, it gets that token's id.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as description:
            added = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit numbers; a null text has none."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all")


@functools.cache
def load_tokenizer(folder: str | None) -> Tokenizer:
    return Tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
