"""Connected components by iterative graph contraction.

Each pass sorts the edges to co-locate a node's neighbours, then runs union-find within each
partition. Only the edges linking local components from different partitions go on to the next
pass. Each local component is labelled with a pseudo-randomly chosen node, so even a long chain
shrinks by a constant factor per pass. The sort spreads a high-degree node's edges across tasks,
and each task processes its edges in chunks of ``EDGES_PER_MERGE`` to bound memory. Once the
remaining edges fit in one chunk, a single union-find is the final pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.operators.joins import look_up
from quaymart.storage.scratch import Scratch
from quaymart.workers import pickle_modules_by_value

COMPONENT = "component"
EDGES_PER_MERGE = 2_000_000


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the ``key`` of the component's representative node.

    ``nodes`` must be unique by ``key``, and ``edges`` must have two columns of non-null keys.
    """
    labels = _compute_component_labels(edges.toDF("node", "neighbour")).toDF(
        key, COMPONENT
    )
    return nodes.join(labels, key, "left").withColumn(
        COMPONENT, F.coalesce(COMPONENT, key)
    )


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    pickle_modules_by_value(__name__)
    scratch = Scratch.lasting(edges.sparkSession)
    labels_by_pass = []
    while True:
        local_components = scratch.save(_pieces(edges, seed=len(labels_by_pass)))
        labels = local_components.groupBy("node").agg(F.min("piece").alias("label"))
        labels_by_pass.append(labels)
        contracted_edges = (
            local_components.join(labels, "node")
            .filter("piece != label")
            .select("piece", "label")
            .distinct()
        )
        edges, edge_count = scratch.save_counted(
            contracted_edges.toDF("node", "neighbour")
        )
        if edge_count < EDGES_PER_MERGE:
            break
    labels = (
        scratch.save(_merged(edges.coalesce(1), seed=len(labels_by_pass)))
        if edge_count
        else labels_by_pass.pop()
    )
    for previous_labels in reversed(labels_by_pass):
        joined_labels = look_up(
            previous_labels, {"label": labels.toDF("label", "later")}
        )
        labels = scratch.save(
            joined_labels.select("node", F.coalesce("later", "label").alias("label"))
        )
    return labels


def _pieces(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to every local component it belongs to."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return _merged(symmetric_edges.orderBy("node", "neighbour"), seed)


def _merged(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.select(
        "*", *(F.xxhash64(F.lit(seed), endpoint) for endpoint in edges.columns)
    )
    node_type = edges.dtypes[0][1]
    return ranked_edges.mapInArrow(
        partial(_merge_chunks, EDGES_PER_MERGE), f"node {node_type}, piece {node_type}"
    )


def _merge_chunks(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield _union_find(chunk)
            chunk, row_count = [], 0
    if row_count:
        yield _union_find(chunk)


def _union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run vectorised union-find over batches of (node, neighbour, node rank, neighbour rank)."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in (0, 1) for batch in chunk]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [batch[column].to_numpy() for column in (2, 3) for batch in chunk]
    )
    rank_order = np.argsort(ranks)
    left, right = np.split(np.argsort(rank_order)[codes], 2)
    root = np.arange(len(rank_order))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch(
        [
            endpoints.dictionary.take(rank_order),
            endpoints.dictionary.take(rank_order[root]),
        ],
        ["node", "piece"],
    )
