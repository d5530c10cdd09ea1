"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum over one exponential sample per element, quantized on a log scale to fit in a byte.
The probability that two sets have an equal register is at least their Jaccard similarity, and the sketch of a union is
the element-wise maximum of the two sketches.
"""

import numpy as np

from tierlens.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

BASE = 1.1
RATE = 20.0
LIKELIHOOD_GRID = np.linspace(0, 1, 65)


def compute_sketches(sets: RaggedArray, num_registers: int) -> np.ndarray:
    """Return one row of ``num_registers`` registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element samples increasing arrival times and assigns each to a random register. It stops once its latest time
    exceeds every register of its set, so a large set needs about one draw per element rather than one per register.
    """
    set_sizes = np.diff(sets.offsets)
    minima = np.full((len(set_sizes), num_registers), np.inf)
    elements = sets.values
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    last_times, num_draws = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        bits = mix64(elements + GOLDEN_GAMMA * draws[:, None])
        times = last_times - np.log(
            ((bits >> 24).view(np.int64) + 0.5) / 2**40
        ).cumsum(axis=0)
        registers = (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        np.minimum.at(
            minima.ravel(), (set_ids * num_registers + registers).ravel(), times.ravel()
        )
        active = np.flatnonzero(times[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        num_draws = num_draws + len(draws)
    return np.clip(
        np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood estimate of Jaccard similarity for pairs of sketches with known set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._share = left_sizes / (left_sizes + right_sizes)
        candidates = (
            LIKELIHOOD_GRID[:, None]
            * np.minimum(left_sizes, right_sizes)
            / np.maximum(left_sizes, right_sizes)
        )
        self.similarity = candidates[
            self.log_likelihood(candidates).argmax(axis=0), np.arange(len(left))
        ]

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the counts of greater, smaller and equal registers."""
        p_above = _prob_register_greater(self._share - (1 - self._share) * similarity)
        p_below = _prob_register_greater(1 - self._share - self._share * similarity)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log1p(-p_above - p_below)
        )

    def may_reach(self, threshold: float, alpha: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects ``threshold``. The false negative rate is about ``alpha``."""
        log_ratio = self.log_likelihood(self.similarity) - self.log_likelihood(
            threshold
        )
        return (self.similarity >= threshold) | (log_ratio <= -np.log(alpha))


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to that set."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
