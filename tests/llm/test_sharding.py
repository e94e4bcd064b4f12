"""Tests for hypergeometric sampling and the shard shuffle built on it."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaymart.llm import frames
from quaymart.llm.hypergeometric import sample_hypergeometric
from quaymart.llm.queries import read_table, shuffled_shards
from quaymart.llm.robust import chi_square_cdf
from quaymart.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, uses_python_workers, table


def assert_chi_square_fit(observed, expected, degrees_of_freedom):
    statistic = sum(
        (observed[key] - mean) ** 2 / mean for key, mean in expected.items()
    )
    assert 1e-6 < chi_square_cdf(statistic, degrees_of_freedom) < 1 - 1e-6


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def draws(spark, num_samples, *distribution_params):
    sample_col = sample_hypergeometric(
        *(F.lit(param).cast("bigint") for param in distribution_params),
        seed=F.col("id"),
    )
    return [value for (value,) in spark.range(num_samples).select(sample_col).collect()]


def test_samples_follow_hypergeometric_distribution(spark):
    expected = {
        k: 20_000 * math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
        for k in range(3, 8)
    }
    observed = Counter(draws(spark, 20_000, 7, 12, 8))
    assert observed.keys() == expected.keys()
    assert_chi_square_fit(observed, expected, 4)


def test_samples_from_large_population_have_expected_mean_and_std(spark):
    samples = np.array(draws(spark, 400, 10**10, 10**12, 10**6))
    assert (samples.mean(), samples.std()) == pytest.approx((10_000, 99.5), abs=20)


def test_communication_matrix_has_exact_marginals_and_random_cells(spark):
    sender_counts = {3 * sender: 400 + 10 * sender for sender in range(70)}
    cells = collect_sorted_rows(
        communication_matrix(
            table(spark, sender_counts.items(), "sender int, count bigint"),
            70,
            5,
            seed=1,
        )
    )
    sent = Counter()
    received = Counter()
    total_rows = sum(sender_counts.values())
    for sender, shard, num_rows, sent_before, received_before in cells:
        assert (sent_before, received_before) == (sent[sender], received[shard])
        sent[sender] += num_rows
        received[shard] += num_rows
    assert (sent, received) == (
        sender_counts,
        Counter(shard for shard, _ in expected_shard_positions(total_rows, 5)),
    )
    expected = {
        (sender, shard): sender_counts[sender] * received[shard] / total_rows
        for sender, shard, *_ in cells
    }
    assert_chi_square_fit({cell[:2]: cell[2] for cell in cells}, expected, 69 * 4)


def test_output_position_is_independent_of_input_position(spark, tmp_path):
    df = spark.range(0, 9000, 1, 7)
    sharded_df = shuffle_into_shards(df, 3, seed=5, stored=True)
    sharded_rows = collect_sorted_rows(sharded_df)
    assert sorted(row[1:] for row in sharded_rows) == expected_shard_positions(9000, 3)
    transition_counts = Counter(
        (row_id // 450, shard, slot // 500) for row_id, shard, slot in sharded_rows
    )
    assert_chi_square_fit(
        transition_counts, dict.fromkeys(transition_counts, 25), 19 * 17
    )
    assert sharded_rows != collect_sorted_rows(
        shuffle_into_shards(df, 3, seed=6, stored=True)
    )

    write_shards(
        shuffle_into_shards(df, 3, seed=5, stored=True), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    written_rows = [
        (row["id"], 1, row["slot"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1 and written_rows == sorted(
        (row for row in sharded_rows if row[1] == 1), key=lambda row: row[2]
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 10**6]],
    ids=["none", "one", "odd"],
)
def test_shuffle_preserves_rows_with_broadcast_disabled(
    spark, as_if_large, monkeypatch, texts
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    df = table(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'old' AS shard", "1 AS ticket"
    )
    sharded_df = shuffle_into_shards(df, 4)
    assert sharded_df.columns == ["doc_id", "text", "shard", "ticket", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter((row.text, row.ticket) for row in sharded_rows) == Counter(
        (text, 1) for text in texts
    )
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_positions(len(texts), 4)


def test_sample_is_sharded_evenly_with_content_unchanged(spark, sample):
    sharded_df = shuffled_shards(spark, sample)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted_rows(
            read_table(spark, sample, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(t) + 8, zlib.crc32(t)) for doc_id, t in texts
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(texts), 24
    )
    assert not uses_python_workers(sharded_df)
