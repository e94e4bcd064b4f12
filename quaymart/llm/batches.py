"""Run this package's vectorized code on small Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.workers import pickle_modules_by_value

# The vectorized code needs about 30x the batch size in working memory, and is fastest when that fits in CPU cache.
BATCH_BYTES = "2m"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in an optimization barrier. Select the result as a column before passing it to a UDF.

    The optimizer would otherwise inline the expression into the call, and Spark fails to plan a Python
    UDF whose argument contains nested lambdas.
    """
    return F.explode(F.array(value))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, marked nondeterministic so the optimizer never duplicates the call."""
    _prepare_workers(spark)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(on_batch, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to small batches with ``mapInArrow``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_workers(spark: SparkSession) -> None:
    pickle_modules_by_value(__package__)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
