"""A uniformly random shuffle into shards of exact size, with a single exchange of the rows.

This is the method of Gustedt ("Efficient sampling of random permutations", 2008). A communication
matrix specifies how many rows each partition sends to each shard, and is sampled from the
hypergeometric distribution induced by a random permutation. Each partition permutes its rows and
splits them according to its row of the matrix, and each shard permutes the rows it receives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.llm.frames import AliasedFrame, fits_broadcast
from quaymart.llm.hypergeometric import array_sum, sample_multivariate_hypergeometric
from quaymart.storage.scratch import materialize

# The matrix is sampled by recursive bisection. Repartition after this many levels to rebalance the work.
BISECTIONS_PER_STAGE = 6

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both zero-based. Every order is equally likely.

    Shard sizes differ by at most one row, and the larger shards come first. Column values are not
    inspected, so nulls, duplicates and texts of any length are shuffled alike. Existing ``shard``
    and ``slot`` columns are overwritten, and empty input yields empty output.

    The input is scanned twice, once to count rows, so it is first materialized in the shared folder.
    Set ``stored`` to skip that write when the input is read directly from files: the same files,
    split size and ``seed`` then produce the same order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    _pin_min_partitions(df.sparkSession)
    aliased = AliasedFrame(df)
    source = aliased.rows if stored else materialize(aliased.rows)
    partition_sizes = materialize(
        source.select(F.spark_partition_id().alias("sender")).groupBy("sender").count()
    )
    num_partitions, total_rows, max_partition_rows = partition_sizes.selectExpr(
        "count(*)", "zeroifnull(sum(count))", "ifnull(max(count), 1)"
    ).first()

    permuted = (
        source.withColumn(
            "lot",
            F.xxhash64(F.lit(seed), F.lit("send"), F.monotonically_increasing_id()),
        )
        .sortWithinPartitions("lot")
        .withColumn("sender", F.spark_partition_id())
        .withColumn(
            "place", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    matrix = communication_matrix(partition_sizes, num_partitions, num_shards, seed)
    indexed = _with_global_index(
        permuted,
        matrix,
        num_shards,
        num_partitions,
        stride=math.ceil(max_partition_rows / num_shards),
    )
    sharded = _with_slots(
        indexed,
        total_rows,
        num_shards,
        segments=max(1, math.ceil(num_partitions / num_shards)),
        seed=seed,
    )
    return aliased.restore(
        sharded, shard=(F.col("ticket") % num_shards).cast("int"), slot=F.col("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled rows to a new ``path``, partitioned by shard. Reading files in name order yields slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    partition_sizes: DataFrame, num_partitions: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the nonzero cells: ``sender``, ``shard``, ``rows``, and exclusive prefix sums along both matrix axes.

    ``partition_sizes`` has the row ``count`` of each source partition (``sender``). A group of
    partitions starts with a row quota per shard. One multivariate hypergeometric sample splits that
    quota between the group's two halves, recursively down to single partitions.
    """
    total_rows = array_sum(F.col("group.count"))
    quota_numerators = F.sequence(total_rows + (num_shards - 1), total_rows, F.lit(-1))
    groups = partition_sizes.agg(
        F.sort_array(F.collect_list(F.struct("sender", "count"))).alias("group")
    ).select(
        "group",
        F.transform(
            quota_numerators,
            lambda numerator: F.call_function("div", numerator, F.lit(num_shards)),
        ).alias("quota"),
        F.array_repeat(F.lit(0).cast("bigint"), num_shards).alias("received"),
    )
    for level in range(1, max(num_partitions - 1, 0).bit_length() + 1):
        groups = _bisect_groups(
            groups, F.xxhash64(F.lit(seed), F.lit(level), F.get("group.sender", 0))
        )
        if level % BISECTIONS_PER_STAGE == 0:
            groups = groups.repartition(
                min(
                    2**level,
                    partition_sizes.sparkSession.sparkContext.defaultParallelism,
                )
            )
    cells = groups.selectExpr(
        "get(group.sender, 0) AS sender",
        "posexplode(arrays_zip(quota, received)) AS (shard, cell)",
    )
    sender_window = Window.partitionBy("sender").orderBy("shard")
    return cells.filter("cell.quota > 0").select(
        "sender",
        "shard",
        F.col("cell.quota").alias("rows"),
        (F.sum("cell.quota").over(sender_window) - F.col("cell.quota")).alias(
            "sent_before"
        ),
        F.col("cell.received").alias("received_before"),
    )


def _pin_min_partitions(spark: SparkSession) -> None:
    """Keep file splits stable. By default they depend on the core count, which changes when an executor is lost."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)


def _bisect_groups(groups: DataFrame, seed: Column) -> DataFrame:
    sampled = groups.withColumn(
        "half", F.expr("slice(group, 1, int(size(group) / 2))")
    ).withColumn(
        "part",
        sample_multivariate_hypergeometric(
            F.col("quota"), array_sum(F.col("half.count")), seed
        ),
    )
    split_expr = """inline(array(
        struct(half AS group, part AS quota, received),
        struct(
            slice(group, size(half) + 1, size(group)) AS group,
            zip_with(quota, part, (whole, taken) -> whole - taken) AS quota,
            zip_with(received, part, (earlier, taken) -> earlier + taken) AS received
        )
    ))"""
    return sampled.selectExpr(split_expr).filter("size(group) > 0")


def _with_global_index(
    permuted: DataFrame,
    matrix: DataFrame,
    num_shards: int,
    num_partitions: int,
    stride: int,
) -> DataFrame:
    """Add ``ticket``, a zero-based global index such that shard s gets s, s + num_shards, s + 2 * num_shards, ...

    The range join uses bins of ``stride`` row positions, so each row is compared with about two matrix cells.
    """
    bins_expr = f"explode(sequence(sent_before div {stride}, (sent_before + rows - 1) div {stride})) AS stride"
    cells = materialize(
        matrix.selectExpr("*", bins_expr).withColumnRenamed("sender", "line")
    )
    if fits_broadcast(cells, 2 * num_partitions * num_shards):
        cells = F.broadcast(cells)
    join_condition = f"sender = line AND place div {stride} = stride AND place >= sent_before AND place < sent_before + rows"
    global_index = F.expr(
        f"(received_before + place - sent_before) * {num_shards} + shard"
    )
    mismatch_error = F.raise_error(
        "the partitions changed between two reads; do not pass stored=True for these rows"
    )
    return permuted.join(cells, F.expr(join_condition), "left").withColumn(
        "ticket", F.coalesce(global_index, mismatch_error)
    )


def _with_slots(
    indexed: DataFrame, total_rows: int, num_shards: int, segments: int, seed: int
) -> DataFrame:
    """Permute each shard, splitting it randomly into ``segments``, one task each, so no task needs a whole shard."""
    sort_key = F.xxhash64(F.lit(seed), F.lit("receive"), "ticket")
    target_partition = (
        F.col("ticket") % num_shards * segments
        + F.pmod(F.xxhash64(sort_key), F.lit(segments))
    ).cast("int")
    repartitioned = indexed.withColumn("receiver", target_partition).repartitionById(
        num_shards * segments, "receiver"
    )
    ranked = repartitioned.withColumn(
        "rank", F.row_number().over(Window.partitionBy("receiver").orderBy(sort_key))
    )
    offsets = _compute_segment_offsets(
        indexed.sparkSession, total_rows, target_partition, segments
    )
    if fits_broadcast(offsets, num_shards * segments):
        offsets = F.broadcast(offsets)
    return ranked.join(offsets, "receiver", "left").withColumn(
        "slot", F.col("first_slot") + F.col("rank") - 1
    )


def _compute_segment_offsets(
    spark: SparkSession, total_rows: int, target_partition: Column, segments: int
) -> DataFrame:
    """Compute each segment's first slot from the global indices alone, without scanning the data."""
    counts = (
        spark.range(total_rows)
        .toDF("ticket")
        .groupBy(target_partition.alias("receiver"))
        .count()
    )
    shard_window = Window.partitionBy(F.expr(f"receiver div {segments}")).orderBy(
        "receiver"
    )
    return counts.select(
        "receiver",
        (F.sum("count").over(shard_window) - F.col("count")).alias("first_slot"),
    )
