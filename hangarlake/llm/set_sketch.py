"""SetSketch (Ertl, 2021): a compact, mergeable and locality-sensitive summary of a set.

Each register assigns every element an exponentially distributed value, keeps the minimum, and quantizes
it to a power of a base. The register of a union is therefore the maximum of the two registers, and the
probability that two sets match in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

REGISTER_TYPE = np.dtype("<u2")
# The paper's base and rate for two-byte registers.
_BASE, _RATE = 1.001, 20
_ELEMENT_BATCH_SIZE = 512
_SEARCH_STEPS = 30


class SetSketcher:
    """Builds sketches of sets of 64-bit hashes. Sketches of the same size and seed can be merged and compared."""

    def __init__(self, registers: int, seed: int = 0):
        self._multipliers = np.random.RandomState(seed).randint(
            1 << 32, size=registers, dtype=np.uint32
        ) | np.uint32(1)

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of hashes. The empty set has all-zero registers."""
        elements = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            uniform = (
                elements[start : start + _ELEMENT_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, uniform.min(axis=0), out=min_hashes)
        # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minima.
        exponential = -np.log1p(-(min_hashes + 0.5) / 2**32) / _RATE
        level = np.floor(1 - np.log(exponential) / math.log(_BASE))
        return level.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(sketch_a: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch_a, sketch_b)


class JointLikelihood:
    """Jaccard similarity likelihood for pairs of sketches, one pair per row. Set sizes must be known and positive."""

    def __init__(
        self,
        sketches_a: np.ndarray,
        sketches_b: np.ndarray,
        sizes_a: np.ndarray,
        sizes_b: np.ndarray,
    ):
        self._outcomes = np.array(
            [sketches_a > sketches_b, sketches_a < sketches_b, sketches_a == sketches_b]
        ).sum(axis=2)
        self._first_share = sizes_a / (sizes_a + sizes_b)
        self._highest = np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        u, v = self._first_share, 1 - self._first_share
        exclusive = np.array([u - v * jaccard, v - u * jaccard])
        p_greater, p_less = -np.log1p(-exclusive * (_BASE - 1) / _BASE) / math.log(
            _BASE
        )
        probabilities = np.maximum(
            [p_greater, p_less, 1 - p_greater - p_less], np.finfo(float).tiny
        )
        return (self._outcomes * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, using ternary search since the likelihood is unimodal."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Flag pairs whose similarity may reach ``threshold``, using a likelihood-ratio test.

        A pair at or above the threshold is rejected with a probability of at most about ``false_negative_rate``.
        """
        estimate = self.estimate()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (
            log_likelihood_ratio < -math.log(false_negative_rate)
        )
