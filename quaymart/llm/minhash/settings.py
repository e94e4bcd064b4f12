"""Near-duplicate similarity settings, and the LSH bands and pruning bounds derived from them.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012) on b-bit MinHash signatures that keep
one byte of each minimum (Li and König, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    LSH banding misses a pair exactly at the threshold with probability at most ``miss_probability``.
    A pair's ``hashes`` are compared in rounds of ``batch``. It is pruned only if the posterior probability
    that it reaches the threshold falls below ``miss_probability`` divided by the number of rounds.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    hashes: int = 256
    batch: int = 32

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"out of range: {self}")
        if self.hashes % self.batch:
            raise ValueError("hashes must be a multiple of batch")
        if self._bands_needed(1) > self.hashes:
            raise ValueError("too few hashes for this threshold and miss probability")

    @property
    def match_rate(self) -> float:
        """The probability that a signature byte matches for a pair at the threshold, including chance collisions."""
        return 1 - (1 - self.percent / 100) * 255 / 256

    @cached_property
    def band_width(self) -> int:
        """The largest, and so most selective, band width for which the required bands fit in the signature."""
        return max(
            width
            for width in range(1, 17)
            if width * self._bands_needed(width) <= self.hashes
        )

    @property
    def bands(self) -> int:
        return self._bands_needed(self.band_width)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative matches a pair needs after each round to avoid being pruned.

        Under a uniform prior, m matches in n bytes give the match rate a Beta(m + 1, n - m + 1)
        posterior, whose mass above p is the probability of at most m successes in n + 1 trials.
        """
        sample_sizes = range(self.batch, self.hashes + 1, self.batch)
        round_alpha = self.miss_probability / len(sample_sizes)
        return [
            sum(
                mass < round_alpha for mass in _binomial_cdf(n + 1, self.match_rate)[:n]
            )
            for n in sample_sizes
        ]

    def _bands_needed(self, width: int) -> int:
        p_collision = self.match_rate**width
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(self.miss_probability) / math.log1p(-p_collision))
        )


def _binomial_cdf(trials: int, rate: float) -> list[float]:
    """Return the probabilities of at most 0, 1, ..., ``trials - 1`` successes."""
    if rate == 1:
        return [0.0] * trials
    log_success = math.log(rate)
    log_failure = math.log1p(-rate)
    log_pmf = (
        math.log(math.comb(trials, k)) + k * log_success + (trials - k) * log_failure
        for k in range(trials)
    )
    return list(accumulate(map(math.exp, log_pmf)))
