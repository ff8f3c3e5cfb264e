"""Iterative, join-based graph algorithms that checkpoint each iteration."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import skew_aware_join
from tillflow.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `other`) with its `component`.

    Each node is merged into its minimum neighbour, and the graph is contracted repeatedly until no
    edges remain. After the first iteration, nodes are ordered by a newly seeded hash each time.
    This removes a constant fraction of the nodes in expectation, so even a long chain takes only
    O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). A self-loop represents an isolated node.
    """
    with Workspace() as workspace:
        mappings = []
        edges = workspace.store(edges)
        while not mappings or not edges.isEmpty():
            mappings.append(workspace.store(_min_neighbours(edges, step=len(mappings))))
            edges = workspace.store(
                _contract_graph(edges, mappings[-1]), replacing=edges
            )
        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = skew_aware_join(
                mapping, labels.toDF("component", "merged"), ["component"], "left"
            )
            labels = joined.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        return materialize(labels)


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-ranked of itself and its neighbours."""

    def rank_node(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(step), endpoint) if step else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(rank_node("node"), rank_node("other")).alias("least")
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = skew_aware_join(edges, mapping.toDF("node", "one"), ["node"])
    mapped = skew_aware_join(mapped, mapping.toDF("other", "two"), ["other"]).filter(
        F.col("one") != F.col("two")
    )
    endpoints = [
        F.least("one", "two").alias("node"),
        F.greatest("one", "two").alias("other"),
    ]
    return mapped.select(*endpoints).distinct()


def page_rank(
    strengths: DataFrame,
    sum_neighbours: Callable[[DataFrame], DataFrame],
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in an undirected, weighted graph.

    `strengths` gives each node's total edge weight as `strength`. `sum_neighbours` maps a `value`
    per node to the weighted `total` of its neighbours' values, so no explicit edge list is needed.

    Substituting score = strength * level gives a symmetric linear system in `level`. The conjugate
    gradient method solves it in a few iterations, where power iteration may need dozens. Once no
    residual exceeds `tolerance` times the teleport term, every score has a relative error of at
    most `tolerance`.
    """
    node_count, total_strength = strengths.agg(F.count("*"), F.sum("strength")).first()
    strength = F.col("strength")
    residual = F.col("residual")
    direction = F.col("value")
    teleport = (1 - damping) / max(node_count, 1)
    initial_level = 1 / (total_strength or 1)
    state = strengths.withColumns(
        {
            "level": F.lit(initial_level),
            "residual": teleport - (1 - damping) * initial_level * strength,
            "value": F.lit(0.0),
        }
    )
    prev_norm, checkpoint = float("inf"), None
    with Workspace() as workspace:
        while True:
            norm, max_residual = state.agg(
                F.sum(residual**2 / strength), F.max(F.abs(residual))
            ).first()
            if not node_count or max_residual <= tolerance * teleport:
                return materialize(
                    state.select("node", (strength * F.col("level")).alias("score"))
                )
            state = state.withColumn(
                "value", residual / strength + norm / prev_norm * direction
            )
            neighbour_sums = sum_neighbours(state.select("node", "value"))
            matvec = (strength * direction - damping * F.col("total")).alias("image")
            checkpoint = workspace.store(
                state.join(neighbour_sums, "node").select(*state.columns, matvec),
                checkpoint,
            )
            step_size = (
                norm / checkpoint.agg(F.sum(direction * F.col("image"))).first()[0]
            )
            state = checkpoint.withColumns(
                {
                    "level": F.col("level") + step_size * direction,
                    "residual": residual - step_size * F.col("image"),
                }
            ).drop("image")
            prev_norm = norm
