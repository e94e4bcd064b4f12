"""Joins that choose a strategy by input size and handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.operators.sizes import estimate_bytes, is_broadcastable

JoinKey = str | tuple[str, ...]

# A key is hot if it makes up at least this fraction of the sample, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.002
MIN_HOT_KEY_SAMPLES = 3
SALTS_PER_PARTITION = 4

# Fraction of rows to sample, reduced if the sample would exceed SAMPLE_BYTES.
SAMPLE_FRACTION = 0.01
SAMPLE_BYTES = 16 * 1024 * 1024

# Maximum size of the broadcast Bloom filter, in 64-bit words.
SIEVE_WORDS = 2**18

_SALT = "_salt"


def look_up(
    rows: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to each lookup table in ``tables``, which must be unique by its join key.

    Small tables are broadcast. If only ``rows`` is small, as in a micro-batch, its keys filter
    the table at scan time. If both sides are large, rows with hot keys (including null) are
    salted across all partitions by a hash of their columns, so ``rows`` should be narrow
    and include an id. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    If ``rows`` is expensive to compute, pass the stored table that it and its keys derive from
    as ``source``, which is then used for size estimation and sampling instead.
    """
    joined_df, large_tables = rows, {}
    source = rows if source is None else source
    for key, table in tables.items():
        if is_broadcastable(table):
            joined_df = joined_df.join(F.broadcast(table), _key_columns(key), how)
        else:
            large_tables[key] = table
    if large_tables and is_broadcastable(source):
        for key, table in large_tables.items():
            joined_df = joined_df.join(
                _semi_join(table, source, key), _key_columns(key), how
            )
    elif large_tables:
        for (key, table), hot_hashes in zip(
            large_tables.items(), _sample_hot_key_hashes(source, list(large_tables))
        ):
            joined_df = _salted_join(joined_df, table, key, hot_hashes, how)
    return joined_df


def look_up_wide_rows(
    rows: DataFrame, row_id: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a left ``look_up`` that shuffles ``rows`` at most once, however many of ``tables`` are large.

    Only the unique ``row_id`` and the join keys pass through the joins with the large tables.
    """
    large_tables = (
        {}
        if is_broadcastable(rows)
        else {
            key: table for key, table in tables.items() if not is_broadcastable(table)
        }
    )
    if len(large_tables) < 2:
        return look_up(rows, tables)
    lookups_df = look_up(rows.selectExpr(row_id, *large_tables), large_tables)
    small_tables = {
        key: table for key, table in tables.items() if key not in large_tables
    }
    return look_up(rows.drop(*large_tables).join(lookups_df, row_id), small_tables)


def selective_join(rows: DataFrame, subset_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide ``rows`` to a stored table that matches only a small fraction of their unique keys.

    If ``subset_df`` is too large to broadcast, a single-hash Bloom filter is broadcast to drop most unmatched
    rows before the shuffle. The join still compares the keys, so a saturated filter only affects performance.
    """
    if is_broadcastable(subset_df):
        return rows.join(F.broadcast(subset_df), key)
    # Cast to a common type first, because equal numbers of different widths hash differently.
    key_hash = F.xxhash64(F.col(key).try_cast(subset_df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bloom_filter = subset_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return rows.join(F.broadcast(bloom_filter), might_match, "semi").join(
        subset_df, key
    )


def anti_join(
    rows: DataFrame,
    stored: DataFrame | None,
    key: JoinKey,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the ``rows`` (unique by ``key``) with no match in ``stored``, or all of them if ``stored`` is None.

    ``source`` is the table their keys come from and defaults to ``rows``. If it is small and
    ``stored`` is not, it filters ``stored`` at scan time, so the full history is never shuffled.
    """
    if stored is None:
        return rows
    stored = stored.selectExpr(*_key_columns(key))
    source = rows if source is None else source
    if is_broadcastable(stored):
        stored = F.broadcast(stored)
    elif is_broadcastable(source.selectExpr(*_key_columns(key))):
        stored = _semi_join(stored, source, key)
    return rows.join(stored, _key_columns(key), "anti")


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_expr(key: JoinKey) -> str:
    return f"xxhash64({', '.join(_key_columns(key))})"


def _semi_join(table: DataFrame, small_df: DataFrame, key: JoinKey) -> DataFrame:
    """Filter ``table`` to the keys in ``small_df`` using a broadcast semi join."""
    return table.join(
        F.broadcast(small_df.selectExpr(*_key_columns(key))), _key_columns(key), "semi"
    )


def _sample_hot_key_hashes(rows: DataFrame, keys: list[JoinKey]) -> list[list[int]]:
    """Return the hashes of each join key's most frequent values. Sampling only affects partitioning, not results."""
    sample_df = rows.sample(
        min(SAMPLE_FRACTION, SAMPLE_BYTES / (1 + estimate_bytes(rows))), seed=0
    )
    hashes_df = sample_df.selectExpr(
        f"posexplode(array({', '.join(map(_key_hash_expr, keys))})) AS (key, hash)"
    )
    counts_df = hashes_df.groupingSets([["key", "hash"], []], "key", "hash").count()
    total, *top_counts = counts_df.orderBy(F.desc("count"), "key").take(
        1 + int(len(keys) / HOT_KEY_FRACTION)
    ) or [None]
    hot_hashes = [[] for _ in keys]
    for key_index, key_hash, count in top_counts:
        if count >= max(
            MIN_HOT_KEY_SAMPLES, HOT_KEY_FRACTION * total["count"] / len(keys)
        ):
            hot_hashes[key_index].append(key_hash)
    return hot_hashes


def _salted_join(
    rows: DataFrame, table: DataFrame, key: JoinKey, hot_hashes: list[int], how: str
) -> DataFrame:
    if not hot_hashes:
        return rows.join(table, _key_columns(key), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = f"{_key_hash_expr(key)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    salt_count_expr = f"IF({is_hot}, {SALTS_PER_PARTITION * num_partitions}, 1)"
    hashable_columns = (
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({', '.join(hashable_columns)}), {salt_count_expr}) AS {_SALT}"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS {_SALT}"
    )
    return salted_df.join(replicated_df, [*_key_columns(key), _SALT], how).drop(_SALT)
