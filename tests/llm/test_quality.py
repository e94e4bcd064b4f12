"""Tests for text statistics, robust covariance estimation and quality filtering."""

import random

import numpy as np
import pytest

from quaymart.llm import frames
from quaymart.llm.quality import drop_low_quality, evaluate_quality
from quaymart.llm.queries import quality_verdicts, read_table
from quaymart.llm.robust import RobustCovariance, chi_square_quantile
from quaymart.llm.text_statistics import count_texts
from quaymart.storage.scratch import materialize
from tests.comparing import assert_matches_definition, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, to_binary_array, generate_text, table

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_text_counts_match_hand_computed_values():
    texts = ["", "a a a a", "é# <b>\n \né# <b>\n \né# <b> ", "x y z", "x y z X y z"]
    assert [
        tuple(row.values()) for row in count_texts(to_binary_array(texts)).to_pylist()
    ] == [
        (0, 0, 0, 0, 0, 0),
        (4, 4, 0, 1, 0, 4),
        (6, 15, 9, 3, 1, 6),
        (3, 3, 0, 1, 0, 0),
        (6, 6, 0, 1, 0, 0),
    ]


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.975, 5),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 1),
    ]
    assert actual == pytest.approx([12.8325, 1.3863, 10.8276], abs=1e-4)


def test_robust_covariance_tolerates_one_third_outliers(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = np.random.default_rng(7)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    group_samples = [
        (1, rng.multivariate_normal([10, -3], covariance, 6000)),
        (1, rng.normal([4, 4], 0.5, (3000, 2))),
        (2, np.ones((100, 2))),
        (3, np.ones((9, 2))),
    ]
    rows = [
        (group, *point) for group, points in group_samples for point in points.tolist()
    ]
    points_df = materialize(table(spark, rows, "group bigint, x0 double, x1 double"))
    estimates_df, num_groups = RobustCovariance((0.01, 0.02)).fit(
        points_df, min_size=10
    )
    contaminated_estimate, constant_estimate = collect_sorted_rows(
        estimates_df, "group", "size", "m0", "m1", "l0_0", "l1_0", "l1_1"
    )
    assert num_groups == 2
    assert contaminated_estimate == pytest.approx(
        (1, 9000, 10, -3, 2, 0.8, 0.6), abs=0.12
    )
    assert constant_estimate == pytest.approx((2, 100, 1, 1, 0.01, 0, 0.02), abs=1e-6)


def test_sample_counts_match_definition_and_verdicts_agree_with_labels(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    assert_matches_definition(verdicts_df, "base_quality", sample)
    labelled_rows = (
        verdicts_df.join(read_table(spark, sample, "labels"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    for quality, min_keep_rate, max_keep_rate in ((1, 0.99, 1), (0, 0, 0.1)):
        assert (
            min_keep_rate
            <= np.mean([row.kept for row in labelled_rows if row.quality == quality])
            <= max_keep_rate
        )


def test_quality_is_evaluated_within_peer_groups(spark):
    rng = random.Random(8)

    def generate_tabular_text():
        return generate_text(rng, 6).replace(" ", " | ")

    expected_kept = [
        *((generate_text(rng, 6), "en", None) for _ in range(300)),
        *((generate_tabular_text(), "en", "tables") for _ in range(60)),
        *[(generate_text(rng, 6), "en", "rare")] * 2,
        (generate_text(rng, 5000), "en", None),
        (generate_text(rng, 6), None, "without peers"),
    ]
    expected_dropped = [
        (generate_tabular_text(), "en", None),
        (generate_tabular_text(), "en", "rare"),
        ("again and " * 99, None, None),
    ]
    expected_dropped += [(generate_tabular_text(), None, "without peers")]
    expected_dropped += [(text, "en", None) for text in EDGE_CASE_TEXTS]
    documents_df = table(
        spark, [(None, *row) for row in expected_kept + expected_dropped], SCHEMA
    ).selectExpr("*", "0 AS kept", "1 AS x0")
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "text", "kept") == sorted(
        (text, 0) for text, *_ in expected_kept
    )


@pytest.mark.parametrize("others", [100, 20])
def test_rare_language_falls_back_to_corpus_statistics(spark, others):
    rng = random.Random(17)
    # Synthetic low-quality text with a high symbol ratio.
    noisy_text = generate_text(rng, 6).replace(" ", " #{}# ")
    rows = [(noisy_text, "rare"), (noisy_text, None), (generate_text(rng, 6), "rare")]
    rows += [(generate_text(rng, 6), "en") for _ in range(others)]
    verdicts = evaluate_quality(
        table(spark, [(doc_id, *row, "web") for doc_id, row in enumerate(rows)], SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in verdicts if not row.kept) == [0, 1]
    assert all(row.distance is not None for row in verdicts)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).isEmpty()
