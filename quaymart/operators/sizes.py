"""Size-based heuristics for broadcast joins and repartitioning."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to this size, such as the port and date dimensions, are broadcast regardless of the session threshold.
ALWAYS_SMALL_BYTES = 256 * 1024

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 1024 * 1024


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but too high after a filter or join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_bytes(rows) <= max(
        _get_size_setting(rows, "spark.sql.autoBroadcastJoinThreshold"),
        ALWAYS_SMALL_BYTES,
    )


def broadcast_if_small(rows: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough.

    If ``bound`` is given, its size is checked instead; ``rows`` must have at most one row per row of ``bound``.
    """
    return (
        F.broadcast(rows)
        if is_broadcastable(rows if bound is None else bound)
        else rows
    )


def estimate_task_count(rows: DataFrame, at_most: int) -> int:
    """Estimate a task count from the size of ``rows``, capped at ``at_most``."""
    return max(1, min(at_most, math.ceil(estimate_bytes(rows) / MIN_TASK_BYTES)))


def is_underpartitioned(stored: DataFrame) -> bool:
    """Return whether a table has fewer files than its estimated task count and fewer input splits than cores."""
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    num_splits = estimate_bytes(stored) / _get_size_setting(
        stored, "spark.sql.files.maxPartitionBytes"
    )
    return num_splits < num_cores and len(stored.inputFiles()) < estimate_task_count(
        stored, num_cores
    )


def repartition_if_needed(stored: DataFrame, *key: str) -> DataFrame:
    """Repartition a table before parsing if it would leave cores idle. Passing a unique ``key`` avoids a sort."""
    if is_underpartitioned(stored):
        return stored.repartition(
            estimate_task_count(
                stored, stored.sparkSession.sparkContext.defaultParallelism
            ),
            *key,
        )
    return stored


def _get_size_setting(rows: DataFrame, name: str) -> int:
    """Read a size from the session config, such as ``10MB``, and convert it to bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", rows.sparkSession.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
