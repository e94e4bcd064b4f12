"""Pre-tokenizes a batch of texts into separately encoded words: the matches of ``PRETOKENIZER_PATTERN``.

Word boundaries are computed from character classes, vectorized over all bytes. This is several times
faster than regex matching, and Arrow's Unicode tables are newer than the JVM's.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaymart.llm.arrays import binary_array, flat_bytes

# The pre-tokenizer regex of GPT-2's byte-level vocabularies, and the English contractions it keeps intact.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_ASCII_CLASSES = bytes(
    _LETTER * (char in string.ascii_letters)
    + _NUMBER * (char in string.digits)
    + _SPACE * (char in string.whitespace)
    for char in map(chr, range(256))
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and the offsets of each text's words. Texts must be valid UTF-8."""
    data, text_offsets = flat_bytes(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    word_starts = 1 + np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    space_starts = word_starts - 1
    while (is_continuation := _is_continuation_byte(data[space_starts])).any():
        space_starts -= is_continuation
    is_word_boundary[space_starts] = True
    is_word_boundary[word_starts[data[space_starts] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_boundary[matches + 1], is_word_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_boundary)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(data.tobytes().translate(_ASCII_CLASSES), np.uint8).copy()
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    offsets = np.append(
        np.flatnonzero(~_is_continuation_byte(non_ascii_bytes)), len(non_ascii_bytes)
    )
    characters = binary_array(non_ascii_bytes, offsets).cast(pa.large_string())
    predicates = {
        _LETTER: "utf8_is_alpha",
        _NUMBER: "utf8_is_numeric",
        _SPACE: "utf8_is_space",
    }
    char_classes = sum(
        char_class * np.asarray(pc.call_function(predicate, [characters]))
        for char_class, predicate in predicates.items()
    )
    classes[non_ascii_indices] = np.repeat(char_classes, np.diff(offsets))
    return classes
