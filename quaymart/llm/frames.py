"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.operators.joins import look_up

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SIEVE_BITS = 2**26


class AliasedFrame:
    """DataFrame wrapper that temporarily aliases input columns to avoid name collisions with working columns."""

    def __init__(self, table: DataFrame, **working_cols: Column):
        self._names = {f"_carried_{i}": name for i, name in enumerate(table.columns)}
        self.rows = table.select("*", *working_cols.values()).toDF(
            *self._names, *working_cols
        )

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns and append ``results``. A result replaces an input column of the same name."""
        input_names = {name.lower() for name in self._names.values()}
        restored_cols = (
            (
                results[name.lower()].alias(name.lower())
                if name.lower() in results
                else F.col(alias).alias(name)
            )
            for alias, name in self._names.items()
        )
        return rows.select(
            *restored_cols,
            *(
                value.alias(name)
                for name, value in results.items()
                if name not in input_names
            ),
        )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often ``body`` and its lambdas reference it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def utf8_bytes(text: str) -> Column:
    """Cast the column named by ``text`` to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def concat_bytes(pieces: Column) -> Column:
    """Concatenate an array of binary values."""
    return F.array_join(pieces.cast("array<string>"), "").cast("binary")


def fits_broadcast(numeric_df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows of an all-numeric DataFrame fit within ``MAX_BROADCAST_BYTES``."""
    return row_count * 8 * (1 + len(numeric_df.columns)) <= MAX_BROADCAST_BYTES


def join_numeric_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    key: str,
    how: str,
    source: DataFrame,
) -> DataFrame:
    """Join an all-numeric lookup table of at most ``max_rows`` rows, by broadcast if it fits or else with ``look_up``."""
    if fits_broadcast(lookup_df, max_rows):
        return rows.join(F.broadcast(lookup_df), key, how)
    return look_up(rows, {key: lookup_df}, how, source)


def split_by_bitmap_filter(
    rows: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose ``key`` may occur in ``keys_df``, and the rest.

    The filter is a broadcast bitmap of at most ``SIEVE_BITS`` bits. Its false positive rate grows
    with the number of keys, so an exact join must follow.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(F.shiftright(bit_index, 6).alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    probe_index = F.pmod(F.xxhash64(rows[key]), F.lit(SIEVE_BITS))
    is_set = (F.shiftright(probe_index, 6) == bitmap.word) & (
        F.bit_get(bitmap.bits, (probe_index % 64).cast("int")) == 1
    )
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")
