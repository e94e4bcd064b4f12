"""Byte-pair encoding (BPE) of a single word, using higher-order functions over a literal rank map."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymart.llm.frames import bind_once
from quaymart.llm.tokens.vocabulary import Vocabulary

# Spark map lookups are linear scans, so the rank map is split into a prime number of small buckets.
RANK_BUCKETS = 8191

# Words with more tokens than this merge all occurrences of the lowest-ranked pair in one step.
LONG_WORD = 2048

_ID_BITS = 32
_ID_MASK = 2**_ID_BITS - 1
_NO_MERGE_RANK = 2**31 - 1
_SENTINEL_ID = 2**31 - 1


def with_encoder(
    vocabulary: Vocabulary, build_column: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``build_column`` with a function that encodes a binary word as token ids, and return the result.

    The rank map is bound outside that expression, because printing a plan copies a literal once per enclosing expression.
    """
    buckets = [{} for _ in range(RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges.items():
        pair_key = left << vocabulary.id_bits | right
        buckets[pair_key % RANK_BUCKETS][pair_key] = rank
    ranks = _foldable_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )
    return bind_once(
        ranks,
        lambda bound_ranks: build_column(_BpeMerger(vocabulary, bound_ranks).encode),
    )


class _BpeMerger:
    """Applies BPE merges as a fold over an array of cells, one per token, between two sentinels that never merge.

    A cell packs the token id into its low bits and the rank of its merge with the next token into
    its high bits. The minimum cell is therefore the next merge, and applying it changes only two cells.
    """

    def __init__(self, vocabulary: Vocabulary, ranks: Column):
        self._vocabulary, self._ranks = vocabulary, ranks

    def encode(self, word: Column) -> Column:
        """Encode a word's bytes by merging the lowest-ranked pair until none is left. Null yields an empty array."""
        byte_ids = _foldable_literal(self._vocabulary.byte_ids, "array<bigint>")
        sentinel = F.array(F.lit(_SENTINEL_ID).cast("bigint"))
        ids = F.transform(
            F.split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: byte_ids[F.ascii(byte)],
        )
        merged_ids = F.aggregate(
            F.sequence(F.lit(1), F.octet_length(word)),
            bind_once(_concat_arrays(sentinel, ids, sentinel), self._cells),
            lambda cells, _: self._step(cells),
            lambda padded_ids: F.slice(padded_ids, 2, F.size(padded_ids) - 2),
        )
        return F.when(
            F.octet_length(word) > 0, merged_ids.cast("array<int>")
        ).otherwise(F.array())

    def _step(self, cells: Column) -> Column:
        """Apply the next merge. If none is left, unpack the cells to token ids, which later steps pass through."""

        def merge_or_unpack(min_cell: Column) -> Column:
            def merge_at(position: Column) -> Column:
                merged_id = F.shiftright(min_cell, _ID_BITS)
                all_merged = self._merge_everywhere(cells, position, merged_id)
                return F.when(F.size(cells) > LONG_WORD, all_merged).otherwise(
                    self._merge_first(cells, position, merged_id)
                )

            next_cells = bind_once(
                F.array_position(cells, min_cell).cast("int"), merge_at
            )
            return F.when(min_cell < _NO_MERGE_RANK << _ID_BITS, next_cells).otherwise(
                F.transform(cells, _token_id)
            )

        return F.when(cells[0] == _SENTINEL_ID, cells).otherwise(
            bind_once(F.array_min(cells), merge_or_unpack)
        )

    def _merge_first(
        self, cells: Column, position: Column, merged_id: Column
    ) -> Column:
        updated_cells = F.array(
            self._cell(_token_id(cells[position - 2]), merged_id),
            self._cell(merged_id, _token_id(cells[position + 1])),
        )
        return _concat_arrays(
            F.slice(cells, 1, position - 2),
            updated_cells,
            F.slice(cells, position + 2, F.size(cells)),
        )

    def _merge_everywhere(
        self, cells: Column, position: Column, merged_id: Column
    ) -> Column:
        """Merge all occurrences of a pair by string replacement, which like BPE is left-to-right and non-overlapping."""
        joined_ids = F.array_join(
            F.transform(cells, _token_id).cast("array<string>"), "  "
        )
        pair = F.format_string(
            " %d  %d ", _token_id(cells[position - 1]), _token_id(cells[position])
        )
        ids = F.split(
            F.replace(joined_ids, pair, F.format_string(" %d ", merged_id)), "  "
        ).cast("array<bigint>")
        return bind_once(ids, self._cells)

    def _cells(self, ids: Column) -> Column:
        return F.transform(
            ids, lambda token_id, index: self._cell(token_id, F.get(ids, index + 1))
        )

    def _cell(self, token_id: Column, next_token_id: Column) -> Column:
        pair_key = F.shiftleft(token_id, self._vocabulary.id_bits).bitwiseOR(
            next_token_id
        )
        rank = self._ranks[(pair_key % RANK_BUCKETS).cast("int")][pair_key]
        return F.shiftleft(F.coalesce(rank, F.lit(_NO_MERGE_RANK)), _ID_BITS).bitwiseOR(
            token_id
        )


def _token_id(cell: Column) -> Column:
    return cell.bitwiseAND(_ID_MASK)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays. Inside a lambda, where codegen does not apply, this is several times faster than ``concat``."""
    return F.flatten(F.array(*arrays))


def _foldable_literal(value: list, data_type: str) -> Column:
    """Build an expression that the optimizer constant-folds into one literal, avoiding a call per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
