"""A hash set of word windows (n-grams) from benchmark items, used to scan batches of texts for overlap."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaymart.llm.arrays import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from quaymart.llm.words import TokenizedTexts

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPANS_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, start_byte: bigint, end_byte: bigint>>"
HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_SCHEMA}"
)

_SLOTS_PER_WINDOW = 16


@dataclass(frozen=True)
class WindowSet:
    """Distinct windows sorted by ``hashes``, stored as ``starts`` and ``sizes`` into the items' ``words``.

    ``items`` and ``item_offsets`` form an inverted index from each window to the rows of ``item_ids`` containing it.
    ``occupied`` is a bitmap indexed by the low bits of each hash, so most misses cost a single lookup.
    """

    words: pa.Array
    item_ids: pa.Array
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    distinct_sizes: frozenset[int]
    items: np.ndarray
    item_offsets: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_size: int) -> WindowSet:
        if window_size < 1:
            raise ValueError("a window needs at least one word")
        words = TokenizedTexts(texts, SEPARATORS, lower=True)
        sizes = np.minimum(window_size, words.counts)[words.text]
        hashes = np.zeros(len(sizes), np.uint64)
        for size, hashes_for_size in zip(
            range(1, window_size + 1), words.window_hashes()
        ):
            np.copyto(hashes, hashes_for_size, where=sizes == size)
        codes = words.window_codes(window_size)
        starts = np.flatnonzero(words.remaining >= sizes)
        starts = starts[np.lexsort((codes[starts], hashes[starts]))]
        is_new_window = np.diff(codes[starts], prepend=-1) != 0
        is_new_item = is_new_window | (np.diff(words.text[starts], prepend=-1) != 0)
        distinct_starts = starts[is_new_window]
        occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(distinct_starts)).bit_length(), bool
        )
        occupied[hashes[distinct_starts] & (len(occupied) - 1)] = True
        return cls(
            words=words.values,
            item_ids=item_ids,
            hashes=hashes[distinct_starts],
            starts=distinct_starts,
            sizes=sizes[distinct_starts],
            distinct_sizes=frozenset(np.unique(sizes).tolist()),
            items=words.text[starts[is_new_item]],
            item_offsets=np.flatnonzero(np.append(is_new_window[is_new_item], True)),
            occupied=occupied,
        )

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return a ``HITS_SCHEMA`` struct for each text. Words in its ``previous_spans`` also count as hits."""
        words = TokenizedTexts(texts, SEPARATORS, lower=True)
        starts, window_indices = self._verified(words, *self._candidates(words))
        flat_spans = previous_spans.flatten()
        text_starts = np.repeat(
            words.offsets[:-1], previous_spans.value_lengths().fill_null(0)
        )
        hit_mask = words.covered(
            np.concatenate(
                [starts, text_starts + flat_spans.field("first_word").to_numpy()]
            ),
            np.concatenate(
                [self.sizes[window_indices], flat_spans.field("n_words").to_numpy()]
            ),
        )
        return struct_array(
            n_words=words.counts,
            n_hit=words.count_per_text(hit_mask),
            item_ids=self._item_ids(words.text[starts], window_indices, len(texts)),
            spans=_build_hit_spans(words, np.flatnonzero(hit_mask)),
        )

    def _candidates(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate matches by hash and size, and return their start words and window indices in this set."""
        candidates = [np.empty((2, 0), np.int64)]
        for size, hashes in zip(
            range(1, max(self.distinct_sizes, default=0) + 1), words.window_hashes()
        ):
            if size in self.distinct_sizes:
                slots = (hashes & (len(self.occupied) - 1)).view(np.int64)
                starts = np.flatnonzero(
                    self.occupied[slots] & (words.remaining >= size)
                )
                left, right = (
                    np.searchsorted(self.hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                pairs = np.stack(
                    [np.repeat(starts, right - left), concat_ranges(left, right - left)]
                )
                candidates.append(pairs[:, self.sizes[pairs[1]] == size])
        starts, window_indices = np.hstack(candidates)
        return starts, window_indices

    def _verified(
        self, words: TokenizedTexts, starts: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(max(self.distinct_sizes, default=0)):
            clamped_offsets = np.minimum(offset, self.sizes[window_indices] - 1)
            is_match = pc.equal(
                words.values.take(starts + clamped_offsets),
                self.words.take(self.starts[window_indices] + clamped_offsets),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            window_indices = window_indices[is_match]
        return starts, window_indices

    def _item_ids(
        self, text_indices: np.ndarray, window_indices: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, window_indices = _distinct_pairs(text_indices, window_indices)
        item_counts = (
            self.item_offsets[window_indices + 1] - self.item_offsets[window_indices]
        )
        item_indices = self.items[
            concat_ranges(self.item_offsets[window_indices], item_counts)
        ]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, item_counts), item_indices
        )
        return list_array(
            self.item_ids.take(item_indices),
            counts_to_offsets(np.bincount(text_indices, minlength=num_texts)),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)


def _build_hit_spans(words: TokenizedTexts, hit_indices: np.ndarray) -> pa.Array:
    """Group the ascending ``hit_indices`` into spans of consecutive words for each text, as ``SPANS_SCHEMA``."""
    gapped_indices = hit_indices + words.text[hit_indices]
    first = hit_indices[np.diff(gapped_indices, prepend=-2) != 1]
    last = hit_indices[np.diff(gapped_indices, append=-2) != 1]
    spans = struct_array(
        first_word=first - words.offsets[words.text[first]],
        n_words=last - first + 1,
        start_byte=words.starts[first],
        end_byte=words.ends[last],
    )
    return list_array(spans, counts_to_offsets(words.count_per_text(first)))
