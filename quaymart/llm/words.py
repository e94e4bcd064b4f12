"""Tokenizes a batch of texts into words and word windows (n-grams), as flat arrays with one entry per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from quaymart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    factorize,
    flat_bytes,
    hash_bytes,
    counts_to_offsets,
    parent_indices,
)

WHITESPACE = b" \t\n\v\f\r"


class TokenizedTexts:
    """Texts split into words on ASCII ``separators``, optionally after lowercasing A to Z.

    ``values`` holds the words of all texts in order. For each word, ``text`` is its row index, ``starts``
    and ``ends`` are its byte offsets in that text, and ``remaining`` is the number of words left in that
    text, including itself. ``counts`` and ``offsets`` are indexed by text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, text_offsets = flat_bytes(texts)
        text_bytes = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(
            text_bytes.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(text_bytes) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        self.values = binary_array(
            text_bytes.translate(None, separators), counts_to_offsets(ends - starts)
        )
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.text = parent_indices(self.counts)
        self.starts, self.ends = (
            starts - text_offsets[self.text],
            ends - text_offsets[self.text],
        )
        self.remaining = self.offsets[1:][self.text] - np.arange(len(starts))
        encoded = self.values.dictionary_encode()
        self._distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

    def window_hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of the windows of 1, 2, 3, ... words starting at each word, truncated at the end of its text."""
        word_hashes = hash_bytes(self._distinct)[self._codes]
        hashes = np.zeros_like(word_hashes)
        for offset in count():
            hashes = (hashes ^ (hashes >> 32)) * GOLDEN_GAMMA + self._ahead(
                word_hashes, offset
            )
            yield hashes

    def window_codes(self, size: int, per_text: bool = False) -> np.ndarray:
        """Return ``factorize`` codes for the windows of ``size`` words, truncated as in ``window_hashes``.

        Codes are collision-free: only equal windows share one. With ``per_text``, they must also be in the same text.
        """
        keys, key_bound = (
            (self.text, len(self.counts)) if per_text else (np.zeros_like(self.text), 1)
        )
        word_codes = self._codes + 1
        base = len(self._distinct) + 1
        for offset in range(size):
            if key_bound * base >= 2**63:
                keys, key_bound = factorize(keys), len(keys)
            keys = keys * base + self._ahead(word_codes, offset)
            key_bound = key_bound * base
        return factorize(keys)

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an array of indices."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def covered(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        length = len(self.text) + 1
        deltas = np.bincount(starts, minlength=length) - np.bincount(
            starts + sizes, minlength=length
        )
        return np.cumsum(deltas[:-1]) > 0

    def _ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words ahead in the same text, like SQL ``lead`` with a default of 0."""
        shifted = np.zeros_like(values)
        shifted[: max(0, len(values) - offset)] = values[offset:]
        shifted[self.remaining <= offset] = 0
        return shifted
