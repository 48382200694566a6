"""Load byte-level BPE vocabularies from tiktoken rank files or Hugging Face tokenizers JSON files."""

import base64
import json
import math
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

# Bytes that a JSON vocabulary encodes as themselves. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. Their size is fixed by the source file at a few megabytes, so they ship in task closures.

    ``pairs`` holds ``left id * size + right id`` for each merge in rank order, and ``merged_ids`` the
    resulting token IDs. ``joinable`` indicates whether two bytes are adjacent in any token.
    ``whole_words`` are single tokens that no merge produces, and ``special_strings`` is the subset
    that is matched anywhere in a text.
    """

    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    joinable: np.ndarray
    whole_words: dict[bytes, int]
    special_strings: tuple[str, ...] = ()

    @property
    def size(self) -> int:
        return len(self.token_bytes)


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` or ``.json`` vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` if it is not plain byte-level BPE.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.suffix == ".json":
        return _from_json(json.loads(path.read_bytes()))
    if path.suffix == ".tiktoken":
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
    raise ValueError(f"{name} is neither a .tiktoken nor a .json vocabulary")


def from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary in which each token's ID is also its merge rank."""
    parts = {
        token: _find_final_merge_pair(token, ranks)
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [pair for pair in parts.values() if len(pair) == 2]
    return _build_vocabulary(
        ranks, merges, {token: ranks[token] for token in parts if len(parts[token]) > 2}
    )


def _find_final_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes down to two parts if possible. In any text, only that pair can merge into the token."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, idx = min(
            (ranks.get(left + right, math.inf), idx)
            for idx, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts


def _from_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported = [
        tokenizer["normalizer"],
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in added_tokens
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE is supported")
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = {0x100 + offset: byte for offset, byte in enumerate(non_printable)}

    def to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    merges = [
        tuple(map(to_bytes, pair.split(" ") if isinstance(pair, str) else pair))
        for pair in model["merges"]
    ]
    special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token.encode() not in special_ids
    }
    return _build_vocabulary(
        ids | special_ids,
        merges,
        special_ids,
        tuple(token["content"] for token in added_tokens),
    )


def _build_vocabulary(
    ids: Mapping[bytes, int],
    merges: Sequence[Sequence[bytes]],
    whole_words: dict[bytes, int],
    special_strings: tuple[str, ...] = (),
) -> Vocabulary:
    token_bytes = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        token_bytes[token_id] = token
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        .reshape(-1, 3)
        .T
    )
    merge_ranks = np.full(len(token_bytes), -1)
    merge_ranks[merged] = np.arange(len(merges))
    # A merge must rank after its parts, or merging all occurrences at once could differ from merging one by one.
    if (
        np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(merges))
    ).any():
        raise ValueError("a merge is ranked before one of its own parts")
    byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
    pairs = pd.Index(left * len(token_bytes) + right)
    joinable = np.zeros((256, 256), bool)
    joinable[[a[-1] for a, _ in merges], [b[0] for _, b in merges]] = True
    return Vocabulary(
        token_bytes,
        byte_ids,
        pairs,
        merged.astype(np.int32),
        joinable,
        whole_words,
        special_strings,
    )
