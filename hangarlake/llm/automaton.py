"""A smoothed n-gram model as a weighted automaton with failure arcs."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from hangarlake.llm.ragged import Ragged

# The state for the empty history. It is the last element of state-indexed arrays.
_ROOT = -1
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing: a Dirichlet prior, then interpolation with the next lower order.

    ``P(w | h) = t * c(hw) / c(h) + (1 - t) * P(w | h without its first word)``, where the interpolation weight
    ``t = trust * c(h) / (c(h) + prior)`` grows with the count of ``h``. For unigrams,
    ``P(w) = (c(w) + pseudo_count) / (N + pseudo_count * (V + 1))`` with N tokens and vocabulary size V.
    """

    trust: float = 0.2
    prior: float = 2.0
    pseudo_count: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.trust < 1 and self.prior > 0 and self.pseudo_count > 0):
            raise ValueError(
                "trust must be at least 0 and below 1, prior and pseudo_count above 0"
            )


class Ngrams(NamedTuple):
    """The distinct n-grams of a set of token sequences, with ids ordered by length and one ``levels`` slice per length.

    ``history`` is the n-gram without its ``last_word``, and ``suffix`` is the n-gram without its first word.
    A unigram's id is its vocabulary index. ``occurrences`` is counted over the training sequences only.
    """

    history: np.ndarray
    last_word: np.ndarray
    suffix: np.ndarray
    occurrences: np.ndarray
    levels: list[slice]


def find_ngrams(
    tokens: Ragged, n_words: int, is_training_row: np.ndarray, order: int
) -> Ngrams:
    """Extract all n-grams of up to ``order`` words from ``tokens``, without crossing row boundaries."""
    train_mask = np.repeat(is_training_row, tokens.sizes)
    position = tokens.positions().astype(np.int32)
    roots = np.full(n_words, _ROOT)
    levels = [
        np.array(
            [
                roots,
                np.arange(n_words),
                roots,
                np.bincount(tokens.values, train_mask, n_words),
            ],
            np.int32,
        )
    ]
    offsets = [0, n_words]
    ngram_ids = tokens.values.copy()
    for length in range(2, order + 1):
        end_idx = np.flatnonzero(position >= length - 1)
        codes, uniques = pd.factorize(
            ngram_ids[end_idx - 1].astype(np.int64) * n_words + tokens.values[end_idx]
        )
        history, last_word, suffix, occurrences = level = np.empty(
            (4, len(uniques)), np.int32
        )
        history[:], last_word[:] = np.divmod(uniques, n_words)
        suffix[codes] = ngram_ids[end_idx]
        occurrences[:] = np.bincount(codes[train_mask[end_idx]], minlength=len(uniques))
        ngram_ids[end_idx] = offsets[-1] + codes
        offsets.append(offsets[-1] + len(uniques))
        levels.append(level)
    return Ngrams(
        *np.concatenate(levels, axis=1),
        [slice(*bounds) for bounds in pairwise(offsets)]
    )


class BackoffAutomaton:
    """The subset of a model's automaton reachable by the sequences that ``ngrams`` was extracted from.

    Each history seen in training is a state. Each seen n-gram is an arc from its history, weighted by
    its log10 probability. A state's failure arc leads to its suffix and carries the backoff weight that
    smoothing assigns to the shorter history. The root has an arc for every word, including unseen ones.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        n_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        unigrams = ngrams.levels[0]
        top_order = ngrams.levels[-1]
        self._n_words = unigrams.stop
        self._memory = len(ngrams.levels) - 1
        state_counts = counts[: top_order.start]
        lambdas = smoothing.trust * state_counts / (state_counts + smoothing.prior)

        probability = np.zeros(len(counts))
        total = n_tokens + smoothing.pseudo_count * (vocab_size + 1)
        probability[unigrams] = (counts[unigrams] + smoothing.pseudo_count) / total
        arcs = [np.arange(self._n_words)]
        for level in ngrams.levels[1:]:
            seen = level.start + np.flatnonzero(counts[level])
            history = ngrams.history[seen]
            # Only a hash collision can make an n-gram more frequent than its history.
            frequency = counts[seen] / np.maximum(counts[history], counts[seen])
            probability[seen] = (
                lambdas[history] * frequency
                + (1 - lambdas[history]) * probability[ngrams.suffix[seen]]
            )
            arcs.append(seen)
        arcs = np.concatenate(arcs)

        self._arcs = pd.Index(self._label(ngrams.history[arcs], ngrams.last_word[arcs]))
        self._arc_weight = np.log10(probability[arcs])
        self._arc_target = np.where(
            (arcs < top_order.start) & (counts[arcs] > 0), arcs, ngrams.suffix[arcs]
        )
        self._failure_target = np.append(ngrams.suffix[: top_order.start], _ROOT)
        self._failure_weight = np.append(np.log10(1 - lambdas), 0)

    def root_weights(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self._arc_weight[tokens]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over ``tokens`` and return each token's log10 probability given its history.

        A state depends only on the last ``order - 1`` words, so the tokens are split into lanes for
        vectorized traversal. Each lane derives its initial state from the words that precede it.
        """
        weights = np.empty(len(tokens))
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        for step in range(-self._memory, _LANE_TOKENS):
            lanes = np.flatnonzero((starts + step >= 0) & (starts + step < len(tokens)))
            states[lanes], log_probs = self._advance(
                states[lanes], tokens[starts[lanes] + step]
            )
            if step >= 0:
                weights[starts[lanes] + step] = log_probs
        return weights

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc = self._arcs.get_indexer(self._label(current_states, words[pending]))
            needs_backoff = arc < 0
            log_probs[pending] += np.where(
                needs_backoff,
                self._failure_weight[current_states],
                self._arc_weight[arc],
            )
            states[pending] = np.where(
                needs_backoff,
                self._failure_target[current_states],
                self._arc_target[arc],
            )
            pending = pending[needs_backoff]
        return states, log_probs

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words
