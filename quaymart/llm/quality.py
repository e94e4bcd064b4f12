"""Filters out documents that are too short, too repetitive, or outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.batches import make_arrow_udf, prevent_inlining
from quaymart.llm.frames import AliasedFrame, join_numeric_lookup, utf8_bytes
from quaymart.llm.robust import RobustCovariance, chi_square_quantile
from quaymart.llm.text_statistics import COUNT_COLUMNS, count_texts
from quaymart.storage.scratch import Scratch, materialize

# Log-scale features and their minimum standard deviations. Six standard deviations in one feature make an outlier:
# words 40% longer than usual, one symbol in five words, or three in five lines or words repeated.
FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.06,
    "log1p(n_symbols / (n_words + 1))": 0.03,
    "ln((n_words + 1) / (n_lines + 1))": 0.5,
    "ln((n_lines + 1) / (n_lines - n_dup_lines + 1))": 0.15,
    "ln((n_words + 1) / (n_words - n_repeat_words + 1))": 0.15,
}

_ESTIMATOR = RobustCovariance(tuple(FEATURES.values()))
_FEATURE_EXPRS = [f"{feature} AS x{i}" for i, feature in enumerate(FEATURES)]

# ID of the corpus-wide group. All other group IDs are hashes.
_CORPUS_GROUP_ID = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection among documents that pass them.

    A document is an outlier if the tail probability of its distance, assuming normally distributed
    features, is below ``outlier_probability``. Its peers are the documents with the same language and
    source that pass the base rules. With fewer than ``min_peers``, the peer group falls back to the
    language alone, and then to all documents that pass the base rules, with no minimum size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    outlier_probability: float = 1e-6
    min_peers: int = 50


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, counts, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words covered by repeated trigrams).

    Null or empty text has no words and fails the base rules. A null language or source is grouped
    like any other value. Every row is counted and evaluated regardless of its ID, and other columns
    are ignored. The distance is null for documents that fail the base rules.
    """
    stats = materialize(
        _with_text_statistics(
            documents.select("doc_id", "text", "lang", "source"), rules
        )
    )
    return _flag_outliers(stats, stats, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents ``evaluate_quality`` keeps, unchanged. Counts are recomputed to avoid shuffling the text."""
    aliased = AliasedFrame(
        documents, **{name: F.col(name) for name in ("text", "lang", "source")}
    )
    stats = _with_text_statistics(aliased.rows, rules)
    with Scratch(documents.sparkSession) as scratch:
        materialized_stats = scratch.save(
            stats.select(*COUNT_COLUMNS, "base_failed", "own_group", "language_group")
        )
        return aliased.restore(
            _flag_outliers(stats, materialized_stats, rules).filter("kept")
        )


def _with_text_statistics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    count_udf = make_arrow_udf(
        documents.sparkSession,
        count_texts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    group_ids = {
        "own_group": _group("lang", "source"),
        "language_group": _group("lang"),
    }
    texts = documents.withColumn("text", prevent_inlining(utf8_bytes("text")))
    stats = texts.withColumn("counts", count_udf("text")).select("*", "counts.*")
    return stats.withColumns({"base_failed": F.expr(base_failed), **group_ids}).drop(
        "counts", "text", "lang", "source"
    )


def _group(*columns: str) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _flag_outliers(
    stats: DataFrame, materialized_stats: DataFrame, rules: QualityRules
) -> DataFrame:
    """Fit group estimates on ``materialized_stats`` and flag outliers in ``stats``, which has the same counts."""
    memberships = (
        f"explode(array(own_group, language_group, {_CORPUS_GROUP_ID}L)) AS group"
    )
    points = materialized_stats.filter("NOT base_failed").selectExpr(
        memberships, *_FEATURE_EXPRS
    )
    estimates, num_groups = _ESTIMATOR.fit(
        points, F.when(F.col("group") == _CORPUS_GROUP_ID, 1).otherwise(rules.min_peers)
    )

    def with_peer_group(df: DataFrame) -> DataFrame:
        for key in ("own_group", "language_group"):
            fitted_groups = estimates.selectExpr(
                f"group AS {key}", f"group AS fitted_{key}"
            )
            df = join_numeric_lookup(
                df, fitted_groups, num_groups, key, "left", materialized_stats
            )
        most_specific_group = (
            f"coalesce(fitted_own_group, fitted_language_group, {_CORPUS_GROUP_ID}L)"
        )
        return df.withColumn(
            "group", F.expr(f"IF(base_failed, NULL, {most_specific_group})")
        )

    joined = join_numeric_lookup(
        with_peer_group(stats),
        estimates,
        num_groups,
        "group",
        "left",
        with_peer_group(materialized_stats),
    )
    cutoff = chi_square_quantile(1 - rules.outlier_probability, len(FEATURES))
    return _ESTIMATOR.with_distance(joined.selectExpr("*", *_FEATURE_EXPRS)).selectExpr(
        "*",
        "sqrt(distance2) AS distance",
        f"NOT base_failed AND (distance2 > {cutoff}D) IS NOT TRUE AS kept",
    )
