"""Predict a call's operation hours using robust regression on a log scale.

Hours are roughly cargo volume divided by port and crane throughput, which is linear in log space.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.derived import CONTAINER_KINDS
from quaymart.learning.training import (
    DEFAULT_CUTOFF,
    build_feature_encoder,
    report_metrics,
    save_model,
    split_by_arrival,
)
from quaymart.model.star import ARRIVAL_KEY, CALL, EQUIPMENT, FACT, PORT, VESSEL
from quaymart.operators.joins import look_up
from quaymart.plans.common import with_arrival
from quaymart.sources.star import Star
from quaymart.storage.scratch import get_output_folder

CATEGORICAL_FEATURES = (PORT.key, "vessel_class", "class_if_cargo_unknown")

# L2 (ridge) penalty, expressed as the number of pseudo-observations shrinking each coefficient toward zero.
PRIOR_STRENGTH = 0.5

# A call with a log-hours residual of this size gets half weight in the next fit.
RESIDUAL_SCALE = 0.3
REWEIGHTING_ITERATIONS = 2


def workload_features() -> dict[str, Column]:
    """Return cargo and crane features. A missing cargo total falls back to the sum over container kinds."""
    container_sum = sum(F.col(kind).cast("bigint") for kind in CONTAINER_KINDS)
    cargo = F.coalesce(
        *(
            F.when(total > 0, total)
            for total in (F.col("containers_handled"), container_sum)
        )
    )
    return {
        "cargo": F.zeroifnull(F.log(cargo)),
        "cargo_unknown": F.isnull(cargo),
        "cranes": F.log(F.greatest("units", F.lit(1))),
        "cranes_unknown": F.col("units") == 0,
    }


def predict_operation_hours(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on calls before ``cutoff`` and predict the operation hours of the remaining calls.

    Saves the model and its median absolute error. If the training set is empty, every
    prediction is 0.
    """
    features = workload_features()
    calls_df = _build_labelled_calls(Star(spark, location)).withColumns(features)
    calls_df = calls_df.withColumn(
        "class_if_cargo_unknown", F.when(F.col("cargo_unknown"), F.col("vessel_class"))
    )
    train_df, test_df = split_by_arrival(calls_df, cutoff)
    train_count, max_log_hours = train_df.agg(F.count("label"), F.max("label")).first()
    if not train_count:
        return test_df.select(
            CALL.key, "actual_hours", F.lit(0.0).alias("predicted_hours")
        )
    encoder = build_feature_encoder(list(features), CATEGORICAL_FEATURES, buckets=512)
    model = _fit_robust_regression(encoder.transform(train_df), train_count)
    predicted_hours = F.exp(F.least("prediction", F.lit(max_log_hours))).alias(
        "predicted_hours"
    )
    predictions_df = model.transform(encoder.transform(test_df)).select(
        CALL.key, "actual_hours", predicted_hours
    )
    median_abs_error = predictions_df.selectExpr(
        "percentile_approx(abs(predicted_hours - actual_hours), 0.5)"
    ).first()[0]
    output_dir = get_output_folder(spark, "hours_model", output)
    save_model(output_dir, [*encoder.stages, model])
    report_metrics(
        output_dir, training_calls=train_count, median_absolute_error=median_abs_error
    )
    return predictions_df


def _fit_robust_regression(
    train_df: DataFrame, train_count: int
) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares, using Cauchy weights to downweight outliers such as typos."""
    estimator = LinearRegression(
        solver="normal",
        regParam=PRIOR_STRENGTH / train_count,
        standardization=False,
        weightCol="weight",
    )
    model = estimator.fit(train_df.withColumn("weight", F.lit(1.0)))
    weight = 1 / (1 + F.pow((F.col("label") - F.col("prediction")) / RESIDUAL_SCALE, 2))
    for _ in range(REWEIGHTING_ITERATIONS):
        model = estimator.fit(
            model.transform(train_df).withColumn("weight", weight).drop("prediction")
        )
    return model


def _build_labelled_calls(star: Star) -> DataFrame:
    call_columns = (
        PORT.key,
        VESSEL.key,
        ARRIVAL_KEY,
        "containers_handled",
        *CONTAINER_KINDS,
    )
    calls_df = star.facts.groupBy(CALL.key).agg(
        *(F.min_by(column, FACT.key).alias(column) for column in call_columns),
        F.min_by("operation_time", FACT.key).alias("actual_hours"),
        F.count_distinct(EQUIPMENT.key).alias("units"),
    )
    dated_calls_df = with_arrival(
        calls_df.filter("actual_hours > 0"), star, "full_date"
    )
    enriched_df = look_up(
        dated_calls_df,
        {VESSEL.key: star.read(VESSEL, "vessel_class")},
        source=star.facts,
    )
    return enriched_df.withColumn("label", F.log("actual_hours"))
