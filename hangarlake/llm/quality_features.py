"""Language-agnostic surface features that distinguish prose from low-quality text."""

import sys
from collections.abc import Iterable

import numpy as np
import regex

from hangarlake.llm.corpus import chain_hashes

FEATURE_NAMES = (
    "capital_letters",
    "digits",
    "symbols",
    "exclamations",
    "shouted_words",
    "words_without_letters",
    "words_with_symbols",
    "words_with_runs_of_signs",
    "short_words",
    "long_words",
    "sentence_ends",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_five_grams",
    "commonest_word",
    "repeated_lines",
    "unfinished_lines",
    "brevity",
)
N_FEATURES = 2 * len(FEATURE_NAMES)
# Letters, uppercase, lowercase, digits, exclamation and question marks, symbols and sentence terminators.
_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{Ll}",
    r"\p{N}",
    r"[!?]",
    r"[\p{S}#%&*_\\]",
    r"\p{Sentence_Terminal}",
)


def build_character_table(texts: Iterable[str]) -> np.ndarray:
    """Build a lookup table from code point to character-class bitmask for the characters in ``texts``."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for char in set().union(*texts):
        table[ord(char)] = np.packbits(
            [bool(regex.match(pattern, char)) for pattern in _CHARACTER_CLASSES]
        )[0]
    return table


def extract_text_features(text: str, char_table: np.ndarray) -> np.ndarray | None:
    """Return the :data:`FEATURE_NAMES` ratios over the full text followed by their square roots, or None if blank.

    The square roots let a linear model distinguish small ratios from zero. ``char_table`` comes from
    :func:`build_character_table`.
    """
    words = text.split()
    if not words:
        return None
    lengths = np.fromiter(map(len, words), np.int64)
    ends = np.cumsum(lengths)
    flags = char_table[
        None, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    ]
    letter, upper, lower, digit, exclamation, symbol, terminal = np.unpackbits(
        flags, 0, len(_CHARACTER_CLASSES)
    ).view(bool)
    non_alnum = ~(letter | digit)

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, ends - lengths)

    hashes = _hash_strings(words)
    bigrams = chain_hashes(hashes[:-1], hashes[1:])
    word_counts = np.unique(hashes, return_counts=True)[1]
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    ratios = np.array(
        [
            *np.mean([upper, digit, symbol, exclamation], axis=1),
            *np.mean(
                [
                    (count_per_word(upper) > 1) & (count_per_word(lower) == 0),
                    count_per_word(non_alnum) == lengths,
                    count_per_word(symbol) > 0,
                    (lengths > 1) & non_alnum[ends - 1] & non_alnum[ends - 2],
                    lengths <= 3,
                    lengths > 20,
                    terminal[ends - 1],
                ],
                axis=1,
            ),
            np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
            1 - len(word_counts) / len(words),
            _duplicate_ratio(bigrams),
            _duplicate_ratio(
                chain_hashes(chain_hashes(bigrams[:-3], bigrams[2:-1]), hashes[4:])
            ),
            (word_counts.max() - 1) / len(words),
            _duplicate_ratio(_hash_strings(lines)),
            sum(line[-1].isalnum() for line in lines) / len(lines),
            1 / len(words),
        ]
    )
    return np.concatenate([ratios, np.sqrt(ratios)]).astype(np.float32)


def _hash_strings(strings: list[str]) -> np.ndarray:
    """Hash each string. The hashes differ between processes, but are only compared for equality."""
    return np.fromiter(map(hash, strings), np.int64).view(np.uint64)


def _duplicate_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(hashes), 1
    )
