"""Segment vessels using k-means on their standardised mean cargo, operation hours and delay."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.model.star import VESSEL
from quaymart.sources.star import Star
from quaymart.storage.scratch import materialize, get_output_folder
from quaymart.storage.tables import replace_table

SEGMENT_CENTRES = "segment_centres"

# Maps each vessel feature to the fact column it averages.
FEATURE_SOURCE_COLUMNS = {
    "avg_containers": "containers_handled",
    "avg_operation_hours": "operation_time",
    "avg_delay_weight": "delay_weight",
}


def vessel_segments(
    spark: SparkSession, location: str, output: str | None = None, segments: int = 4
) -> DataFrame:
    """Assign a segment to every vessel that has all three features, and write the cluster centres to ``output``."""
    star = Star(spark, location)
    # The sums are exact, so the means do not depend on how the facts are partitioned.
    mean_exprs = [
        F.try_divide(F.sum(column), F.count(column)).cast("double").alias(name)
        for name, column in FEATURE_SOURCE_COLUMNS.items()
    ]
    vessel_means_df = star.facts.groupBy(VESSEL.key).agg(*mean_exprs).dropna()
    features_df = (
        star.read(VESSEL, "imo").join(vessel_means_df, VESSEL.key).drop(VESSEL.key)
    )
    segmented_df = _with_segments(materialize(features_df), segments)
    centres_df = segmented_df.groupBy("segment").agg(
        F.count("imo").alias("vessels"),
        *(F.avg(name).alias(name) for name in FEATURE_SOURCE_COLUMNS),
    )
    replace_table(
        get_output_folder(spark, "vessel_segments", output).table(SEGMENT_CENTRES),
        centres_df,
    )
    return segmented_df


def _with_segments(features_df: DataFrame, segments: int) -> DataFrame:
    """Add a k-means ``segment`` column, numbered by ascending cargo so IDs are comparable across runs."""
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    model = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=list(FEATURE_SOURCE_COLUMNS), outputCol="figures"
            ),
            StandardScaler(inputCol="figures", outputCol="features", withMean=True),
            KMeans(k=segments, seed=0, maxIter=20, tol=0.01),
        ]
    ).fit(features_df)
    centres = [tuple(centre) for centre in model.stages[-1].clusterCenters()]
    segment_ids = [sorted(centres).index(centre) for centre in centres]
    return model.transform(features_df).select(
        *features_df.columns, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )
