"""Word, symbol, line and repetition counts used to assess text quality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quaymart.llm.arrays import struct_array
from quaymart.llm.words import WHITESPACE, TokenizedTexts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))


def count_texts(texts: pa.Array) -> pa.Array:
    """Compute exact values of ``COUNT_COLUMNS`` for each text in a batch."""
    words = TokenizedTexts(texts)
    ngram_codes = words.window_codes(REPEAT_WINDOW, per_text=True)
    repeat_starts = np.flatnonzero(
        (np.bincount(ngram_codes)[ngram_codes] > 1) & (words.remaining >= REPEAT_WINDOW)
    )
    char_and_line_counts = np.array(
        [_count_chars_and_lines(text) for text in texts.to_pylist()], np.int64
    ).reshape(-1, 4)
    counts = (
        words.counts,
        *char_and_line_counts.T,
        words.count_per_text(words.covered(repeat_starts, REPEAT_WINDOW)),
    )
    return struct_array(**dict(zip(COUNT_COLUMNS, counts)))


def _count_chars_and_lines(text: bytes) -> tuple[int, int, int, int]:
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    num_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return word_chars, num_symbols, len(lines), len(lines) - len(set(lines))
