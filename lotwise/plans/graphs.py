"""Connected components and PageRank implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lotwise.plans import folds
from lotwise.plans.joins import skew_aware_join
from lotwise.plans.ordered import task_rows
from lotwise.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` that has an ``(a, b)`` edge to another node.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). Every node merges into the neighbour with the smallest hash, which removes a constant fraction of
    the nodes regardless of path length. Only minima are aggregated, so a high-degree node costs no more than its edges.
    Each iteration is checkpointed to the shared folder, so losing an executor costs at most that iteration.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    checkpointer = IterationCheckpointer()
    merge_history = []
    edges = checkpointer.advance(_deduplicate_edges(edges))
    while edges.count() > task_rows(edges.sparkSession):
        merge_targets = materialize(
            _choose_merge_targets(edges, salt=len(merge_history))
        )
        edges = checkpointer.advance(
            _deduplicate_edges(
                _relabel(_relabel(edges, "a", merge_targets), "b", merge_targets)
            )
        )
        merge_history.append(merge_targets)

    # coalesce(1) is safe: the loop exits only once the remaining edges fit in one task.
    labels = edges.coalesce(1).mapInArrow(
        folds.merge_edges, "node bigint, label bigint"
    )
    for merge_targets in reversed(merge_history):
        labels = _relabel(merge_targets, "label", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, dropping self-loops and edges with a null endpoint."""
    valid_edges = edges.where(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the node that has the smallest hash among itself and its neighbours."""

    def hash_endpoint(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_endpoint("a"), hash_endpoint("b")).alias("target"),
    )
    return candidates.groupBy("node").agg(F.min("target")["node"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return (
        skew_aware_join(df, mapping, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def assign_group_ids(
    members: DataFrame, member_col: str, group_id_col: str, size: str
) -> DataFrame:
    """Replace ``label`` with the group's minimum ``member_col`` value, and add the member count as column ``size``."""
    groups = members.groupBy("label").agg(
        F.min(member_col).alias(group_id_col), F.count("*").alias(size)
    )
    return skew_aware_join(members, groups, "label", "left").drop("label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Add each ``node``'s PageRank ``score`` after exactly ``steps`` iterations from uniform scores. Scores sum to 1.

    ``edges`` has ``node``, ``target`` and the ``share`` of the node's score sent to that target. A dangling node
    distributes its score over all nodes. Each score is therefore the node's inflow over edges plus a uniform base
    score that brings the total to 1. Only the inflow is checkpointed between iterations.
    """
    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    inflow = None
    checkpointer = IterationCheckpointer()
    for _ in range(steps):
        contributions = (
            _with_score(edges, inflow, base_score)
            .groupBy(F.col("target").alias("node"))
            .agg((damping * F.sum(F.col("score") * F.col("share"))).alias("received"))
        )
        observation = Observation()
        inflow = checkpointer.advance(
            contributions.observe(observation, F.sum("received").alias("total"))
        )
        base_score = (1 - (observation.get["total"] or 0.0)) / node_count
    return _with_score(nodes, inflow, base_score)


def _with_score(
    df: DataFrame, inflow: DataFrame | None, base_score: float
) -> DataFrame:
    if inflow is None:
        return df.withColumn("score", F.lit(base_score))
    score = base_score + F.coalesce("received", F.lit(0.0))
    return (
        skew_aware_join(df, inflow, "node", "left")
        .withColumn("score", score)
        .drop("received")
    )
