"""A byte-level BPE vocabulary, read from a rank file with one Base64-encoded token and its rank per line."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token. A token's index is both its id and the rank of the merge that produces it."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Read a rank file from a local ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        lines = (
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
            .read_bytes()
            .splitlines()
        )
        pieces = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if sorted(pieces) != list(range(len(pieces))):
            raise ValueError(f"the ranks in {filename} have gaps")
        return cls(tuple(pieces[rank] for rank in range(len(pieces))))

    @property
    def id_bits(self) -> int:
        """The bit width that fits every token id while leaving the all-ones value unused."""
        return len(self.pieces).bit_length()

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.ranks[bytes([byte])] for byte in range(256)]

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The merged id for each pair of ids. Rank files omit the pairs, so they are recovered by replaying earlier merges."""
        merges = {}
        for rank, piece in enumerate(self.pieces):
            ids = [self.byte_ids[byte] for byte in piece]
            while len(ids) > 2:
                merged_id, index = min(
                    (merges.get(pair, rank), index)
                    for index, pair in enumerate(zip(ids, ids[1:]))
                )
                if merged_id == rank:
                    raise ValueError(
                        f"token {rank} is not the merge of two earlier ones"
                    )
                ids[index : index + 2] = [merged_id]
            if len(ids) == 2:
                merges[ids[0], ids[1]] = rank
        return merges
