"""A sort-merge range join that matches keys to their prefixes.

In sorted order, the keys with a given prefix form one interval, and these intervals nest. A sweep
line pushes each prefix at the start of its interval and pops it at the end, so at any key the stack
holds exactly that key's prefixes. Events are split into evenly sized range partitions that are
swept in parallel, and an interval that crosses a partition boundary is reopened in the next one.
Neither side is broadcast, and the rows of a skewed key are spread over several partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymart.storage.scratch import materialize

_PUSH, _MEET, _POP = 1, 0, -1

# This byte never occurs in UTF-8, so it sorts after every possible suffix.
_UPPER_BOUND_SENTINEL = b"\xff"


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each matched ``point`` with a ``stack`` of its prefixes' entries, shortest prefix first.

    ``points`` has the columns key and point. ``prefixes`` has a unique key and an entry. Keys must
    be non-null strings.
    """
    key = F.col("key").cast("binary")
    bounds = F.stack(
        F.lit(2),
        key,
        F.lit(_PUSH),
        F.concat(key, F.lit(_UPPER_BOUND_SENTINEL)),
        F.lit(_POP),
    ).alias("key", "step")
    events = prefixes.select(bounds, key.alias("prefix"), "entry").unionByName(
        points.select(key.alias("key"), F.lit(_MEET).alias("step"), "point"),
        allowMissingColumns=True,
    )
    range_partitioned = events.repartitionByRange(
        "key", F.desc("step"), F.xxhash64("point")
    )
    partitioned_events = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )

    prefix_events = partitioned_events.filter(F.col("step") != _MEET)
    reopened = (
        prefix_events.groupBy("prefix", "entry")
        .agg(F.min("slice").alias("opens"), F.max("slice").alias("closes"))
        .filter("opens < closes")
        .selectExpr(
            "prefix AS key",
            f"{_PUSH} AS step",
            "entry",
            "explode(sequence(opens + 1, closes)) AS slice",
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    depths = prefix_events.unionByName(reopened, allowMissingColumns=True).select(
        depth.alias("depth")
    )
    max_depth = depths.agg(F.max("depth")).first()[0] or 1

    # Each stack level holds the entry most recently pushed at that depth.
    levels = (
        F.last(
            F.when(
                (F.col("step") == _PUSH) & (F.col("depth") == level), F.col("entry")
            ),
            True,
        ).over(running_window)
        for level in range(1, max_depth + 1)
    )
    return (
        partitioned_events.unionByName(reopened, allowMissingColumns=True)
        .repartitionById(len(partitioned_events.inputFiles()), "slice")
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(F.array(*levels), 1, F.col("depth")))
        .filter((F.col("step") == _MEET) & (F.col("depth") > 0))
        .select("point", "stack")
    )
