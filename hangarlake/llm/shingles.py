"""Word shingling and similarity settings for near-duplicate detection."""

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from hangarlake.llm.corpus import chain_hashes, hash_words, words

Size = TypeVar("Size", int, np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. The number of LSH bands is chosen so that a pair exactly at the threshold
    is missed with probability ``miss_chance``; more similar pairs are far less likely to be missed.
    """

    percent: int = 75
    shingle_words: int = 5
    band_registers: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_chance < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_chance between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_chance, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def reached(self, intersection_size: Size, size_a: Size, size_b: Size) -> Size:
        """Return whether two sets with the given sizes and intersection size meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            size_a + size_b - intersection_size
        )


def shingle_set(text: str, shingle_words: int) -> set[tuple[bytes, ...]]:
    tokens = words(text)
    return set(
        zip(*(tokens[start:] for start in range(min(shingle_words, len(tokens)))))
    )


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return sorted 64-bit hashes, one per shingle in :func:`shingle_set`."""
    hashes = word_hashes = hash_words(text)
    for start in range(1, min(shingle_words, len(word_hashes))):
        hashes = chain_hashes(hashes[:-1], word_hashes[start:])
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
