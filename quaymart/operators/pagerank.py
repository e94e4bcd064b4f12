"""Weighted PageRank by power iteration over a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quaymart.operators.joins import look_up
from quaymart.operators.sizes import is_broadcastable, estimate_task_count
from quaymart.storage.scratch import Scratch

# Iteration stops when the L1 change in scores between consecutive checkpoints falls below this.
TOLERANCE = 1e-11
ITERATIONS_PER_CHECKPOINT = 6


def pagerank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the ``score`` of each ``node`` from a stored table of (source, target, positive weight).

    Each node distributes a ``damping`` fraction of its score in proportion to its outgoing edge
    weights. Dangling nodes distribute it uniformly over all nodes. The scores sum to 1.
    """
    edges, scratch = edges.toDF("source", "target", "weight"), Scratch.lasting(
        edges.sparkSession
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    nodes, node_count = scratch.save_counted(
        endpoints.groupBy("source").agg(F.sum("weight").alias("weight_out"))
    )
    scores = nodes.selectExpr("source", f"1D / {max(node_count, 1)} AS score")
    transitions = scratch.save(_compute_transition_weights(edges, nodes, damping))
    transitions = transitions.coalesce(
        estimate_task_count(transitions, at_most=max(node_count, 1))
    )
    total_mass = 1.0
    edge_mass = (
        damping * nodes.filter("weight_out IS NOT NULL").count() / max(node_count, 1)
    )
    delta = 1.0 if node_count else 0.0
    while delta >= TOLERANCE:
        # Teleport and dangling-node mass is distributed uniformly, and is held constant between checkpoints.
        next_scores = scores.withColumn(
            "score", F.col("score") / total_mass
        ).withColumn("before", F.col("score"))
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            next_scores = _step(
                transitions,
                next_scores,
                (1 - edge_mass / total_mass) / node_count,
                is_broadcastable(nodes),
            )
        observation = Observation()
        metrics = {
            "moved": "abs(score - before)",
            "mass": "score",
            "kept": f"IF(has_edges, {damping}D * score, 0)",
        }
        scores = scratch.save(
            next_scores.observe(
                observation, *(F.expr(f"sum({v}) AS {k}") for k, v in metrics.items())
            )
        )
        delta, total_mass, edge_mass = (observation.get[name] for name in metrics)
    return scores.select(
        F.col("source").alias("node"), (F.col("score") / total_mass).alias("score")
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability, plus zero-weight self-loops so that no node is dropped."""
    transition_expr = f"{damping}D * weight / weight_out AS share"
    transitions = look_up(edges, {"source": nodes}).selectExpr(
        "source", "target", transition_expr
    )
    self_loops = nodes.selectExpr(
        "source",
        "source AS target",
        "0D AS share",
        "weight_out IS NOT NULL AS has_edges",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _step(
    transitions: DataFrame,
    scores: DataFrame,
    teleport_score: float,
    broadcast_scores: bool,
) -> DataFrame:
    scores = scores.select("source", "score", "before")
    contributions = (
        transitions.join(F.broadcast(scores), "source")
        if broadcast_scores
        else look_up(transitions, {"source": scores}, "inner")
    )
    return contributions.groupBy(F.col("target").alias("source")).agg(
        (F.sum(F.col("share") * F.col("score")) + teleport_score).alias("score"),
        F.max(F.when(F.isnotnull("has_edges"), F.col("before"))).alias("before"),
        F.max("has_edges").alias("has_edges"),
    )
