"""Shared utilities for the call models: time-based train/test split, feature encoding and model persistence."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.operators.rows import create_literal_df
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import materialize
from quaymart.storage.tables import get_current_version, next_version, replace_table

log = logging.getLogger(__name__)

# Calls before this date form the training set; calls on or after it form the test set.
DEFAULT_CUTOFF = date(2023, 1, 1)

MODEL_DIR = "model"
METRICS_TABLE = "quality"


def split_by_arrival(calls_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split calls into those that arrived before ``cutoff`` and those that arrived on or after it."""
    calls_df = materialize(calls_df)
    return calls_df.filter(F.col("full_date") < cutoff), calls_df.filter(
        F.col("full_date") >= cutoff
    )


def build_feature_encoder(
    numeric_columns: Sequence[str], categorical_columns: Sequence[str], buckets: int
) -> PipelineModel:
    """Build the ``features`` pipeline. Feature hashing needs no vocabulary and handles null and unseen categories."""
    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        categoricalCols=list(categorical_columns),
        numFeatures=buckets,
        outputCol="hashed",
    )
    return PipelineModel(
        [
            hasher,
            VectorAssembler(
                inputCols=[*numeric_columns, "hashed"], outputCol="features"
            ),
        ]
    )


def save_model(output_dir: Folder, stages: Sequence[Transformer]) -> None:
    """Save a model as the next version under ``output_dir``."""
    with next_version(output_dir / MODEL_DIR) as version_dir:
        PipelineModel(list(stages)).save(version_dir.path)


def load_model(output_dir: Folder) -> PipelineModel:
    """Load the latest model saved under ``output_dir``."""
    return PipelineModel.load(get_current_version(output_dir / MODEL_DIR).path)


def report_metrics(output_dir: Folder, **metrics: float | None) -> None:
    """Log the evaluation metrics and write them to the ``quality`` table alongside the model."""
    log.info("quality of the model in %s: %s", output_dir.path, metrics)
    metrics_df = create_literal_df(
        output_dir.spark, list(metrics.items()), "metric string, value double"
    )
    replace_table(output_dir.table(METRICS_TABLE), metrics_df)
