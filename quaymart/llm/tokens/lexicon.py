"""Vectorized batch operations: counting words, looking up their token IDs, and converting IDs to bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles

from quaymart.llm.arrays import (
    binary_array,
    flat_bytes,
    hash_bytes,
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from quaymart.llm.tokens.splitting import split_words

SEGMENTS_SCHEMA = "array<struct<ids: array<int>, then_word: binary>>"

# Number of leading word-hash bits used to partition the lexicon into pages.
PAGE_BITS = 4


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = split_words(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch([words.cast(pa.binary()), counts], ["word", "count"])


def join_pieces(pieces: pa.Array, texts: pa.Array) -> pa.Array:
    """Concatenate the ``pieces`` for each list of token IDs. The last piece is the fallback for unknown IDs."""
    ids = np.minimum(
        texts.flatten().fill_null(-1).to_numpy().astype(np.uint32), len(pieces) - 1
    )
    data, offsets = flat_bytes(pieces.take(ids))
    return _to_nullable_binary(texts, data, offsets[_id_offsets(texts)])


def pack_ids(texts: pa.Array) -> pa.Array:
    return _to_nullable_binary(
        texts, texts.flatten().to_numpy().astype("<u4"), 4 * _id_offsets(texts)
    )


def _id_offsets(texts: pa.Array) -> np.ndarray:
    return counts_to_offsets(texts.value_lengths().fill_null(0))


def _to_nullable_binary(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pc.if_else(
        texts.is_valid(), binary_array(data, offsets).cast(pa.binary()), None
    )


def page_numbers(words: pa.Array) -> pa.Array:
    return pa.array((hash_bytes(words) >> (64 - PAGE_BITS)).astype(np.int32))


def pack_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize one page's words and token IDs as an Arrow IPC stream, sorted by word hash."""
    if non_empty_batches := list(filter(len, batches)):
        entries = pa.concat_batches(non_empty_batches)
        sink = pa.BufferOutputStream()
        page = entries.append_column(
            "hash", pa.array(hash_bytes(entries["word"]))
        ).sort_by("hash")
        with pa.ipc.new_stream(sink, page.schema) as writer:
            writer.write_batch(page)
        yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], ["page"])


class Lexicon:
    """A lookup table from words to token IDs, backed by page files added to the Spark context.

    Tasks memory-map the files, so an executor's workers share one copy and do not need to build an index.
    """

    def __init__(self, file_names: Sequence[str]):
        self._file_names = file_names

    def stretches(self, texts: pa.Array) -> pa.Array:
        """Segment each text per ``SEGMENTS_SCHEMA``: IDs for a run of known words, then the next unknown word, if any."""
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        dict_token_ids = self._ids_of(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy().astype(np.intp)
        dict_offsets = _id_offsets(dict_token_ids)
        token_counts = np.diff(dict_offsets)[codes]
        ids = dict_token_ids.flatten().to_numpy()[
            concat_ranges(dict_offsets[codes], token_counts)
        ]
        unknown_indices = np.flatnonzero(token_counts == 0)
        unknown_offsets = np.searchsorted(unknown_indices, offsets)
        segment_ends = np.insert(unknown_indices, unknown_offsets[1:], offsets[1:])
        is_last_segment = np.insert(
            np.zeros(len(unknown_indices), bool), unknown_offsets[1:], True
        )
        segments = struct_array(
            ids=list_array(
                ids, counts_to_offsets(token_counts)[np.append(0, segment_ends)]
            ),
            then_word=words.take(pa.array(segment_ends, mask=is_last_segment)).cast(
                pa.binary()
            ),
        )
        return list_array(segments, unknown_offsets + np.arange(len(offsets)))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up each word's token IDs by hash, or null if unknown. Bytes are compared to rule out collisions."""
        if not self._pages:
            return pa.nulls(len(words), pa.list_(pa.int32()))
        hashes = hash_bytes(words)
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        matched_indices = []
        ids = []
        for page in self._pages:
            page_hashes = page["hash"].to_numpy()
            query_slice = slice(
                np.searchsorted(sorted_hashes, page_hashes[0]),
                np.searchsorted(sorted_hashes, page_hashes[-1], "right"),
            )
            candidate_rows = np.searchsorted(page_hashes, sorted_hashes[query_slice])
            is_match = np.asarray(
                pc.equal(
                    page["word"].take(candidate_rows), words.take(order[query_slice])
                )
            )
            matched_indices.append(order[query_slice][is_match])
            ids.append(page["ids"].take(candidate_rows[is_match]))
        result_indices = np.full(len(words), -1)
        result_indices[np.concatenate(matched_indices)] = np.arange(
            sum(map(len, matched_indices))
        )
        return pa.concat_arrays(ids).take(
            pa.array(result_indices, mask=result_indices < 0)
        )

    @cached_property
    def _pages(self) -> list[pa.RecordBatch]:
        files = (pa.memory_map(SparkFiles.get(name)) for name in self._file_names)
        return [
            pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()
        ]
