"""Pairwise comparison within tiles. A tile compares one block of a bucket with itself or with another block.

Input rows must be sorted by tile and block. Pairs are generated only as array indexes, in batches of
bounded size, and a tile never outputs more rows than it receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quaymart.llm.arrays import flat_bytes, concat_ranges
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.minhash.shingles import ShingleSets

TILE_KEY = ("bucket", "low_block", "high_block")
PAIR_BATCH_SIZE = 50_000


def screen(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that are in at least one candidate pair after signature pruning."""
    for rows in _rebatch_by_tile(batches):
        has_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(rows, similarity):
            has_candidate[left] = has_candidate[right] = True
        yield rows.filter(has_candidate)


def confirm(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    for rows in _rebatch_by_tile(batches):
        sets = ShingleSets(rows["text"], similarity.shingle_words)
        labels, edges = np.arange(len(rows)), []
        for row, candidates in _group_by_left_row(
            _iter_candidate_pairs(rows, similarity)
        ):
            candidates = candidates[labels[candidates] != labels[row]]
            if not len(candidates):
                continue
            overlap = sets.shared(row, candidates)
            matches = candidates[
                100 * overlap
                >= similarity.percent
                * (sets.sizes[row] + sets.sizes[candidates] - overlap)
            ]
            matched_labels, first_indexes = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[row]
            edges.extend((row, neighbour) for neighbour in matches[first_indexes])
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [rows["node"].take(indexes) for indexes in endpoints], ["node", "neighbour"]
        )


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with enough matches after every signature batch. Pruned pairs skip the remaining batches."""
    matches = np.zeros(len(left), np.int64)
    for batch, min_matches in zip(
        np.hsplit(signatures, len(similarity.least_matches)), similarity.least_matches
    ):
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _iter_candidate_pairs(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unpruned cross-component pairs, skipping those that also collide in one of the ``earlier_bands``."""
    signatures = flat_bytes(rows["signature"])[0].reshape(len(rows), -1)
    bands = (
        signatures[:, : similarity.bands * similarity.band_width]
        .copy()
        .view(f"V{similarity.band_width}")
    )
    component = rows["component"].to_numpy()
    earlier_bands = rows["earlier_bands"].to_numpy()
    for left, right in _pairs(rows):
        is_cross_component = component[left] != component[right]
        left, right = prune_pairs(
            signatures, left[is_cross_component], right[is_cross_component], similarity
        )
        for band in range(earlier_bands[left].max(initial=0)):
            keep_mask = (band >= earlier_bands[left]) | (
                bands[left, band] != bands[right, band]
            )
            left, right = left[keep_mask], right[keep_mask]
        yield left, right


def _pairs(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs: all pairs in a single-block tile, or cross-block pairs in a two-block tile."""
    row_indexes = np.arange(len(rows))
    is_diagonal = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal, row_indexes + 1, _run_ends(rows, *TILE_KEY, "block")
    )
    counts = _run_ends(rows, *TILE_KEY) - right_starts
    for indexes in np.split(
        row_indexes, np.flatnonzero(np.diff(np.cumsum(counts) // PAIR_BATCH_SIZE)) + 1
    ):
        yield np.repeat(indexes, counts[indexes]), concat_ranges(
            right_starts[indexes], counts[indexes]
        )


def _group_by_left_row(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    for left, right in pairs:
        rows, starts = np.unique(left, return_index=True)
        yield from zip(rows, np.split(right, starts[1:]))


def _run_ends(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values in ``columns``."""
    changes = np.any(
        [rows[name].to_numpy()[1:] != rows[name].to_numpy()[:-1] for name in columns],
        axis=0,
    )
    ends = np.append(np.flatnonzero(changes) + 1, len(rows))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = np.searchsorted(_run_ends(rows, *TILE_KEY), len(rows))
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered
