"""Predict at arrival whether a call will be delayed, using logistic regression."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.learning.training import (
    DEFAULT_CUTOFF,
    build_feature_encoder,
    load_model,
    report_metrics,
    save_model,
    split_by_arrival,
)
from quaymart.model.record import DELAYED, NOT_DELAYED
from quaymart.model.star import ARRIVAL_KEY, CALL, PORT, SERVICE, VESSEL
from quaymart.operators.joins import look_up
from quaymart.plans.common import first_facts, is_delayed, with_arrival
from quaymart.sources.star import Star
from quaymart.storage.scratch import get_output_folder

CATEGORICAL_FEATURES = (PORT.key, SERVICE.key, "vessel_class")

# L2 (ridge) penalty, expressed as the number of pseudo-observations shrinking each coefficient toward zero.
PRIOR_STRENGTH = 3.0


def arrival_features() -> dict[str, Column]:
    """Return the features available at berthing time: anchorage wait and seasonality."""
    log_wait = F.log1p(F.greatest("anchorage_time_in_hours", F.lit(0)))
    season_angle = F.dayofyear("full_date") * (2 * math.pi / 365.25)
    return {
        "wait": log_wait,
        "wait_squared": log_wait * log_wait / 4,
        "wait_unknown": F.isnull("anchorage_time_in_hours"),
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
    }


def predict_call_delay(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on calls before ``cutoff`` and predict the delay probability of the remaining calls.

    Saves the model and its area under the ROC curve. If the training set is empty, every
    probability is 0.5.
    """
    features = arrival_features()
    train_df, test_df = split_by_arrival(
        _build_labelled_calls(Star(spark, location)).withColumns(features), cutoff
    )
    train_count = train_df.count()
    if not train_count:
        return test_df.select(
            CALL.key, "is_delayed", F.lit(0.5).alias("delay_probability")
        )
    encoder = build_feature_encoder(list(features), CATEGORICAL_FEATURES, buckets=4096)
    estimator = LogisticRegression(
        family="binomial",
        regParam=PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    output_dir = get_output_folder(spark, "delay_model", output)
    save_model(
        output_dir, [*encoder.stages, estimator.fit(encoder.transform(train_df))]
    )
    # Score with the reloaded model: a freshly fitted one references the session, which cannot be serialised to tasks.
    predictions_df = load_model(output_dir).transform(test_df)
    auc = (
        None
        if test_df.isEmpty()
        else BinaryClassificationEvaluator().evaluate(predictions_df)
    )
    report_metrics(output_dir, training_calls=train_count, area_under_roc=auc)
    return predictions_df.select(
        CALL.key,
        "is_delayed",
        vector_to_array("probability")[1].alias("delay_probability"),
    )


def _build_labelled_calls(star: Star) -> DataFrame:
    delay_label = F.when(
        F.col("status").isin(DELAYED, NOT_DELAYED), is_delayed()
    ).alias("is_delayed")
    first_facts_df = first_facts(
        star,
        PORT.key,
        SERVICE.key,
        VESSEL.key,
        ARRIVAL_KEY,
        "anchorage_time_in_hours",
        delay_label,
    )
    calls_df = with_arrival(
        first_facts_df.dropna(subset="is_delayed"), star, "full_date"
    )
    enriched_df = look_up(
        calls_df, {VESSEL.key: star.read(VESSEL, "vessel_class")}, source=star.facts
    )
    return enriched_df.withColumn("label", F.col("is_delayed").cast("double"))
