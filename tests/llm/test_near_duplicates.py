"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from quaymart.llm.arrays import flat_bytes
from quaymart.llm.minhash import links
from quaymart.llm.minhash.classes import drop_near_duplicates, cluster_near_duplicates
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.minhash.shingles import sketch
from quaymart.llm.minhash.tiles import prune_pairs
from quaymart.llm.queries import near_duplicates, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    generate_words,
    ascii_lowercase,
    table,
    split_on_whitespace,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def brute_force_clusters(documents, config):
    def build_shingles(words):
        size = min(config.shingle_words, len(words))
        return {
            " ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
            if words
        }

    shingles = {
        doc_id: build_shingles(split_on_whitespace(ascii_lowercase(text)))
        for doc_id, text in documents
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 100 * min_size >= config.percent * max_size
            and cluster_ids[left_id] != cluster_ids[right_id]
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= config.percent * (
                min_size + max_size - intersection_size
            ):
                min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
                cluster_ids = {
                    doc_id: min_id if cluster_id == max_id else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        words[index] = word
    return words


def test_sample_clusters_match_brute_force(spark, sample):
    documents = collect_sorted_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(near_duplicates(spark, sample)) == brute_force_clusters(
        documents, STRICT_SIMILARITY
    )


def test_clusters_near_threshold_match_brute_force_across_blocks(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 8)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(1)
    base_words, loose_cluster_words, boundary_words, long_doc_words = (
        generate_words(rng, count) for count in (80, 60, 22, 150_000)
    )
    edit_chain = [generate_words(rng, 60)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    word_lists = [
        *[base_words] * 50,
        *(apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(150)),
        *(apply_random_edits(rng, loose_cluster_words, 1) for _ in range(80)),
        *edit_chain,
        # The first two share exactly 17 of 20 shingles; the last is just below the threshold.
        *(boundary_words, boundary_words[:19], boundary_words[4:]),
        *(
            long_doc_words,
            apply_random_edits(rng, long_doc_words, 100),
            long_doc_words[:100_000],
        ),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\t".join(base_words).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO",
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_sorted_rows(
        cluster_near_duplicates(table(spark, documents), STRICT_SIMILARITY)
    ) == brute_force_clusters(documents, STRICT_SIMILARITY)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 8)
    original_remaining_tiles = links._remaining_tiles
    tile_row_counts = []

    def spy_on_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(links, "_remaining_tiles", spy_on_remaining_tiles)
    rng = random.Random(3)
    template = generate_words(rng, 87)
    # A text with 15 extra words shares exactly 85 of its 100 shingles with the template.
    word_lists = [
        template + generate_words(rng, count) for count in (*[16] * 600, 15, 15, 0)
    ]
    documents = list(enumerate(map(" ".join, [*word_lists, word_lists[0][:-1]])))
    assert collect_sorted_rows(
        cluster_near_duplicates(table(spark, documents), STRICT_SIMILARITY)
    ) == brute_force_clusters(documents, STRICT_SIMILARITY)
    # Comparing all block pairs would replicate each text to about 20 tiles per shared band.
    assert tile_row_counts[0] < STRICT_SIMILARITY.bands * len(documents) / 2


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    text = "the same five words twice"
    other_text = "something else altogether"
    rows = [
        (3, text),
        (3, text),
        (3, other_text),
        (4, text.upper()),
        (None, text),
        (5, None),
        (6, None),
        (7, other_text),
    ]
    documents_df = table(spark, rows).selectExpr(
        "*", "false AS kept", "'x' AS digest", "map(1, 2) AS node"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, other_text),
        (3, text),
        (5, None),
        (6, None),
        (None, text),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [30, 80, 85, 95, 100])
def test_lsh_bands_satisfy_miss_probability_bound(percent):
    config = SimilarityConfig(percent=percent)
    assert config.bands * config.band_width <= config.hashes
    assert (
        1 - config.match_rate**config.band_width
    ) ** config.bands <= config.miss_probability


def test_pruning_bounds_match_integrated_posterior():
    rates = np.linspace(STRICT_SIMILARITY.match_rate, 1, 200_001)
    max_miss_probability = STRICT_SIMILARITY.miss_probability / len(
        STRICT_SIMILARITY.least_matches
    )
    for batch_number, min_matches in enumerate(STRICT_SIMILARITY.least_matches, 1):
        num_hashes = batch_number * STRICT_SIMILARITY.batch
        pruned_posterior, retained_posterior = (
            np.trapezoid(
                float((num_hashes + 1) * math.comb(num_hashes, m))
                * rates**m
                * (1 - rates) ** (num_hashes - m),
                rates,
            )
            for m in (min_matches - 1, min_matches)
        )
        assert pruned_posterior < max_miss_probability <= retained_posterior


@pytest.mark.parametrize("shared, survivors", [(170, 1000), (100, 0)])
def test_signature_matches_are_binomial_and_only_dissimilar_pairs_are_pruned(
    shared, survivors
):
    rng = random.Random(2)
    word_lists = [generate_words(rng, 202) for _ in range(1000)]
    texts = to_binary_array(
        map(" ".join, word_lists + [words[: shared + 2] for words in word_lists])
    )
    signatures = flat_bytes(sketch(STRICT_SIMILARITY, texts).field("signature"))[
        0
    ].reshape(2000, -1)
    match_counts = (signatures[:1000] == signatures[1000:]).sum(axis=1)
    match_rate = SimilarityConfig(percent=shared // 2).match_rate
    assert match_counts.mean() == pytest.approx(256 * match_rate, abs=1)
    assert match_counts.var() == pytest.approx(
        256 * match_rate * (1 - match_rate), rel=0.2
    )
    assert (
        len(
            prune_pairs(
                signatures, np.arange(1000), np.arange(1000, 2000), STRICT_SIMILARITY
            )[0]
        )
        == survivors
    )
