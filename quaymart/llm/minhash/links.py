"""Find connected components of distinct texts from their LSH buckets, without materializing every pair.

Buckets are split into blocks of bounded size and compared in two passes:

1. Each text is assigned to one block of its largest bucket, and that bucket's most central text is
   replicated to every block. This connects a cluster of near duplicates of any size at linear cost.
2. In buckets that still span multiple components, all cross-component pairs are compared. Blocks
   of a bucket's largest component are never compared with each other.

The second pass covers every candidate, so the first is only an optimization. Texts that merely share
a template can also create a hot bucket. Those that provably cannot match any other text are pruned
before the second pass, also at linear cost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.batches import map_batches
from quaymart.llm.frames import split_by_bitmap_filter
from quaymart.llm.minhash import tiles
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.minhash.shingles import list_shingles
from quaymart.operators.components import with_connected_components
from quaymart.operators.joins import look_up
from quaymart.storage.scratch import Scratch

# Target block size: about BLOCK_TEXTS texts, or fewer if they would exceed BLOCK_SHINGLES shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 256 * 1024

# A bucket with more than this many blocks is considered hot.
HOT_BUCKET_BLOCKS = 4


def find_text_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``node`` and ``component`` of every text that shares a bucket with another.

    ``nodes`` is a materialized table of distinct texts: node, doc_id, digest, n_shingles and signature.
    ``texts`` has the doc_id, digest and text of all documents.
    """
    members = _find_candidate_buckets(nodes, similarity, scratch)
    node_stats = members.groupBy("node").agg(
        F.max(F.struct("load", "bucket")).bucket.alias("home"),
        F.sum("load").alias("centrality"),
    )
    candidates = scratch.save(nodes.join(node_stats, "node"))
    possible_matches, _ = split_by_bitmap_filter(texts, "doc_id", candidates)
    matched = possible_matches.distinct().join(
        candidates.select("doc_id", "digest", "node"), ["doc_id", "digest"]
    )
    candidate_texts = scratch.save(matched.select("node", "text"))
    find_edges = partial(
        _find_similarity_edges, candidates, candidate_texts, similarity
    )

    initial_edges = scratch.save(
        find_edges(_assign_diagonal_tiles(members, candidates, scratch))
    )
    components = scratch.save(
        with_connected_components(candidates.select("node"), "node", initial_edges)
    )
    eligible = _prune_hot_buckets(members, candidates, candidate_texts, similarity)
    remaining = _remaining_tiles(
        scratch.save(eligible.drop("load").join(components, "node")),
        similarity,
        scratch,
    )
    new_edges, new_edge_count = scratch.save_counted(find_edges(remaining))
    return (
        with_connected_components(
            candidates.select("node"), "node", initial_edges.union(new_edges)
        )
        if new_edge_count
        else components
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of buckets with multiple texts: bucket, node, weight and load (the bucket's total weight).

    Bucket ids encode the band index as ``bucket % bands``.
    """
    width = similarity.band_width
    bands = similarity.bands
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    band_hash = F.xxhash64(F.substring("signature", F.col("band") * width + 1, width))
    members = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    ).select(
        (
            F.shiftrightunsigned(band_hash, bands.bit_length() + 1) * bands
            + F.col("band")
        ).alias("bucket"),
        "node",
        F.least(weight, F.lit(BLOCK_SHINGLES)).alias("weight"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"), F.count("*").alias("texts")
    )
    return scratch.save(
        look_up(
            members, {"bucket": bucket_stats.filter("texts > 1").drop("texts")}, "inner"
        )
    )


def _assign_diagonal_tiles(
    members: DataFrame, suspects: DataFrame, scratch: Scratch
) -> DataFrame:
    primary_weight = F.when(F.col("home") == F.col("bucket"), F.col("weight"))
    primary_buckets = scratch.save(
        members.join(suspects.select("node", "home", "centrality"), "node")
        .groupBy("bucket")
        .agg(
            F.max_by("node", "centrality").alias("hub"),
            _num_blocks(F.sum(primary_weight)).alias("blocks"),
        )
        .filter("blocks > 0")
    )
    non_hub_nodes = look_up(
        suspects.selectExpr("home AS bucket", "node"),
        {"bucket": primary_buckets},
        "inner",
    ).filter("node != hub")
    assignments = non_hub_nodes.selectExpr(
        "bucket", "node", "pmod(xxhash64(node), blocks) AS block"
    ).union(
        primary_buckets.selectExpr("bucket", "hub", "explode(sequence(0L, blocks - 1))")
    )
    return assignments.selectExpr(
        "*",
        "block AS low_block",
        "block AS high_block",
        "node AS component",
        "0L AS earlier_bands",
    )


def _prune_hot_buckets(
    members: DataFrame,
    suspects: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop the members of hot buckets that cannot reach the similarity threshold.

    The fraction of a text's shingles found in other hot-bucket texts is an upper bound on its similarity to them.
    """
    is_hot = F.col("load") > HOT_BUCKET_BLOCKS * BLOCK_SHINGLES
    if members.filter(is_hot).isEmpty():
        return members
    hot_texts = texts.join(members.filter(is_hot).select("node").distinct(), "node")
    shingles = map_batches(
        hot_texts,
        partial(list_shingles, similarity.shingle_words),
        "node bigint, shingle bigint",
    )
    node_ranges = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unshared_counts = (
        node_ranges.filter("node = last").groupBy("node").count().join(suspects, "node")
    )
    isolated_nodes = unshared_counts.filter(
        f"100 * (n_shingles - count) < {similarity.percent} * n_shingles"
    )
    flagged = members.join(
        isolated_nodes.selectExpr("node", "true AS is_loner"), "node", "left"
    )
    return flagged.filter(~is_hot | F.isnull("is_loner")).drop("is_loner")


def _remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign second-pass tiles for the buckets that span multiple components.

    Blocks of a bucket's smaller components are numbered first and paired with every block in the bucket.
    """
    largest = F.max(F.struct("load", "component"))
    multi_component_buckets = scratch.save(
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("load"))
        .groupBy("bucket")
        .agg(
            largest.component.alias("main"),
            _num_blocks(largest.load).alias("main_blocks"),
            _num_blocks(F.sum("load") - largest.load).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    assignments = look_up(
        members, {"bucket": multi_component_buckets}, "inner"
    ).selectExpr(
        "*",
        "IF(component = main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks))"
        " AS block",
        "explode(sequence(0L, other_blocks + IF(component = main, 0, main_blocks) - 1)) AS partner",
    )
    return assignments.selectExpr(
        "bucket",
        "node",
        "block",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "component",
        f"bucket % {similarity.bands} AS earlier_bands",
    )


def _find_similarity_edges(
    suspects: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    placed: DataFrame,
) -> DataFrame:
    """Return the verified similarity edges for the tile assignments in ``placed``.

    Signatures are shuffled to every tile, but a full text only to tiles where it has an unpruned candidate pair.
    """
    signatures = placed.join(suspects.select("node", "signature"), "node")
    screened = map_batches(
        _partition_by_tile(signatures),
        partial(tiles.screen, similarity),
        signatures.schema.toDDL(),
    )
    with_texts = _partition_by_tile(screened.join(texts, "node"))
    return map_batches(
        with_texts, partial(tiles.confirm, similarity), "node bigint, neighbour bigint"
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*tiles.TILE_KEY).sortWithinPartitions(
        *tiles.TILE_KEY, "block"
    )


def _num_blocks(total_weight: Column) -> Column:
    return F.ceil(total_weight / BLOCK_SHINGLES)
