"""Cluster near-duplicate documents and keep one document per cluster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.batches import make_arrow_udf, prevent_inlining
from quaymart.llm.frames import AliasedFrame, split_by_bitmap_filter, utf8_bytes
from quaymart.llm.minhash.links import find_text_components
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.minhash.shingles import SKETCH_SCHEMA, sketch
from quaymart.operators.joins import look_up
from quaymart.storage.scratch import Scratch, materialize


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of distinct shingles; a text shorter than the shingle size forms a single shingle.
    ``component_id`` is the smallest id in the document's connected component of the similarity
    graph, and the document with that id is marked ``kept``.

    A text that is null or has no words has no shingles and no edges. A row with a null id has no
    edges and a null component, and is kept. Rows that share an id are each evaluated on their own
    text, so identical rows get identical results. Other columns are ignored, and empty input
    returns no rows.
    """
    return _build_clusters(documents, similarity).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``kept`` documents with all their columns, deduplicated by id and text."""
    join_keys = ["doc_id", "digest"]
    row_counts = (
        _build_clusters(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy(*join_keys, "kept")
        .count()
    )
    duplicate_keys = materialize(
        row_counts.filter("NOT kept OR count > 1").drop("count")
    )
    aliased = AliasedFrame(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    possible_matches, unique = split_by_bitmap_filter(
        aliased.rows, "doc_id", duplicate_keys
    )
    flagged = possible_matches.withColumn("digest", _text_digest()).join(
        duplicate_keys, join_keys, "left"
    )
    deduplicated = flagged.filter("kept").dropDuplicates(join_keys)
    return aliased.restore(unique).union(
        aliased.restore(flagged.filter("kept IS NULL").union(deduplicated))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(utf8_bytes("text"), 256))


def _build_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", _text_digest().alias("digest"), utf8_bytes("text").alias("text")
    )
    sketch_udf = make_arrow_udf(spark, partial(sketch, similarity), SKETCH_SCHEMA)
    with_sketches = texts.withColumn(
        "text", prevent_inlining(F.col("text"))
    ).withColumn("sketch", sketch_udf("text"))
    with Scratch(spark) as scratch:
        sketches = scratch.save(with_sketches.select("doc_id", "digest", "sketch.*"))
        # Collapse exact duplicates into one node so they cannot skew the LSH buckets.
        nodes = scratch.save(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = find_text_components(nodes, texts, similarity, scratch)
        component_nodes = scratch.save(
            nodes.select("node", "digest", "doc_id").join(components, "node")
        )
        min_doc_ids = component_nodes.groupBy("component").agg(
            F.min("doc_id").alias("reached")
        )
        component_ids = look_up(component_nodes, {"component": min_doc_ids}).select(
            "digest", "reached"
        )
        reachable_ids = component_ids.union(nodes.select("digest", "doc_id"))
        clusters = reachable_ids.groupBy("digest").agg(
            F.min("reached").alias("reached")
        )
        return materialize(
            look_up(sketches.drop("signature"), {"digest": clusters}).selectExpr(
                "doc_id",
                "n_shingles",
                "IF(reached < doc_id, reached, doc_id) AS component_id",
                "(reached < doc_id) IS NOT TRUE AS kept",
                "digest",
            )
        )
