"""Compute shingle sets and MinHash signatures for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from quaymart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    factorize,
    is_first_occurrence,
    mix64,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.words import TokenizedTexts

SKETCH_SCHEMA = "n_shingles bigint, signature binary"


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return each text's exact distinct shingle count and MinHash signature (empty if it has no shingles)."""
    size = similarity.shingle_words
    words = TokenizedTexts(texts, lower=True)
    start_mask = _shingle_start_mask(words, size)
    hashes = _hash_shingles(words, size)[start_mask]
    counts = words.count_per_text(start_mask)
    signatures = _compute_signatures(
        hashes, counts_to_offsets(counts[counts > 0])[:-1], similarity.hashes
    )
    return struct_array(
        n_shingles=words.count_per_text(
            start_mask & is_first_occurrence(words.window_codes(size, per_text=True))
        ),
        signature=binary_array(
            signatures.tobytes(), counts_to_offsets(similarity.hashes * (counts > 0))
        ).cast(pa.binary()),
    )


def list_shingles(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``node`` and ``shingle`` hash, with one row per distinct shingle of each text."""
    for batch in batches:
        words = TokenizedTexts(batch["text"], lower=True)
        distinct_mask = _shingle_start_mask(words, size) & is_first_occurrence(
            words.window_codes(size, per_text=True)
        )
        hashes = _hash_shingles(words, size)[distinct_mask].view(np.int64)
        yield pa.record_batch(
            [batch["node"].take(words.text[distinct_mask]), hashes], ["node", "shingle"]
        )


class ShingleSets:
    """Exact shingle sets for texts with at least one word. Shingles are compared by their words, never by hash."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts(texts, lower=True)
        codes = words.window_codes(shingle_words)
        distinct_mask = _shingle_start_mask(words, shingle_words) & is_first_occurrence(
            factorize(words.text * len(codes) + codes)
        )
        self.sizes = words.count_per_text(distinct_mask)
        self._members, self._offsets = codes[distinct_mask], counts_to_offsets(
            self.sizes
        )
        self._marks = np.zeros(len(codes), bool)

    def shared(self, text_index: int, other_indexes: np.ndarray) -> np.ndarray:
        """Count the shingles that the text at ``text_index`` shares with each text in ``other_indexes``."""
        shingle_codes = self._members[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        self._marks[shingle_codes] = True
        is_shared = self._marks[
            self._members[
                concat_ranges(self._offsets[other_indexes], self.sizes[other_indexes])
            ]
        ]
        self._marks[shingle_codes] = False
        return np.add.reduceat(
            is_shared, counts_to_offsets(self.sizes[other_indexes])[:-1], dtype=np.int64
        )


def _shingle_start_mask(words: TokenizedTexts, size: int) -> np.ndarray:
    """Return a mask of the words that start a shingle. A text of fewer than ``size`` words is a single shingle."""
    return words.remaining >= np.minimum(size, words.counts)[words.text]


def _hash_shingles(words: TokenizedTexts, size: int) -> np.ndarray:
    return next(islice(words.window_hashes(), size - 1, None))


def _compute_signatures(
    hashes: np.ndarray, text_starts: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one signature row per text. Each permutation multiplies the odd hashes by an odd factor modulo 2**32."""
    shingles = _odd_hash32(hashes)
    factors = _odd_hash32(np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    permuted = np.empty_like(shingles)
    signatures = np.empty((len(text_starts), num_perm), np.uint8)
    for i, factor in enumerate(factors):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, factor, out=permuted), text_starts
        )
        signatures[:, i] = (min_hashes * GOLDEN_GAMMA) >> 56
    return signatures


def _odd_hash32(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 32).astype(np.uint32) | 1
