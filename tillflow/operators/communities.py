"""Community detection in weighted graphs by greedy modularity maximization.

A graph is an edge list of `node`, `other` and an integer weight `link`, with each edge in both
directions. Every node also has a self-loop whose `link` is the node's weight. The gain from merging
two nodes is their edge weight times the total edge weight, minus the product of their node weights.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.sources.scratch import Workspace, materialize


def detect_communities(
    graph: DataFrame, total_weight: int, max_communities: int
) -> DataFrame:
    """Assign each string `node` a `community` ID, numbered by descending community weight.

    Spark merges nodes and contracts the graph until no merge increases modularity. Only the
    contracted graph is collected to the driver, which merges further if there are more than
    `max_communities` communities.
    """
    is_self_loop = F.col("node") == F.col("other")
    with Workspace() as workspace:
        initial_graph = graph = workspace.store(graph)
        members = initial_graph.filter(is_self_loop).select(
            F.col("node").alias("member"), "node"
        )
        while not (
            merges := workspace.store(_select_merges(graph, total_weight))
        ).isEmpty():
            graph = workspace.store(
                _contract_graph(graph, merges),
                None if graph is initial_graph else graph,
            )
            members = _relabel_endpoint(members, "node", merges)
        groups = _merge_greedily(
            graph.filter(F.col("node") <= F.col("other")).collect(),
            total_weight,
            max_communities,
        )
        community_ids = {
            "node": pa.array([node for group in groups for node in group], pa.string()),
            "community": pa.array(
                [n for n, group in enumerate(groups) for _ in group], pa.int32()
            ),
        }
        assigned = members.join(
            graph.sparkSession.createDataFrame(pa.table(community_ids)), "node"
        )
        return materialize(assigned.select(F.col("member").alias("node"), "community"))


def _select_merges(graph: DataFrame, total_weight: int) -> DataFrame:
    """Select this iteration's (`node`, `target`) merges. Empty only if no gain is positive.

    Each node proposes to merge into its highest-gain neighbour, provided that neighbour has a
    higher weight and proposes no merge itself. A target accepts its most strongly connected nodes
    first, while the gain stays positive given its cumulative weight. A hub can therefore absorb
    many nodes at once, and every iteration increases modularity.
    """

    def sort_key(weight_col: str, node_col: str) -> Column:
        # Break ties by hash so that a chain of equal-weight nodes does not merge one at a time.
        return F.struct(
            F.col(weight_col).alias("weight"),
            F.xxhash64(node_col),
            F.col(node_col).alias("node"),
        )

    is_self_loop = F.col("node") == F.col("other")
    node_weights = graph.filter(is_self_loop).select(
        "node", F.col("link").alias("weight")
    )
    edges = (
        graph.filter(~is_self_loop)
        .join(node_weights, "node")
        .join(node_weights.toDF("other", "held"), "other")
    )
    scaled_edge_weight = F.col("link") * float(total_weight)
    node_weight = F.col("weight").cast("double")
    gain = scaled_edge_weight - node_weight * F.col("held")
    priority = F.struct(gain, sort_key("held", "other"))
    best = F.max_by(F.struct("other", "link", "weight", "held"), priority)
    best_edges = (
        edges.filter(gain > 0)
        .groupBy("node")
        .agg(best.alias("best"))
        .select("node", "best.*")
    )
    proposals = best_edges.filter(
        sort_key("weight", "node") < sort_key("held", "other")
    )
    proposals = proposals.join(
        proposals.select(F.col("node").alias("other")), "other", "left_anti"
    )
    target_window = Window.partitionBy("other").orderBy(
        F.desc(scaled_edge_weight / node_weight), "node"
    )
    preceding_weight = F.sum("weight").over(target_window) - F.col("weight")
    accepted = proposals.withColumn("held", F.col("held") + preceding_weight).filter(
        gain > 0
    )
    return accepted.select("node", F.col("other").alias("target"))


def _relabel_endpoint(df: DataFrame, endpoint: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(endpoint, "target"), endpoint, "left")
    return joined.withColumn(endpoint, F.coalesce("target", endpoint)).drop("target")


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the merges, summing node and edge weights and dropping edges within a merged node."""
    is_self_loop = F.col("node") == F.col("other")
    relabeled = _relabel_endpoint(
        _relabel_endpoint(graph.withColumn("is_weight", is_self_loop), "node", merges),
        "other",
        merges,
    )
    edges = relabeled.filter(F.col("is_weight") | ~is_self_loop)
    return edges.groupBy("node", "other").agg(F.sum("link").alias("link"))


def _merge_greedily(
    edges: Iterable[tuple[str, str, int]], total_weight: int, max_communities: int
) -> list[list[str]]:
    """Merge nodes greedily (Clauset, Newman and Moore, 2004); return groups by descending weight.

    Merging continues while there are too many groups or it increases modularity. The best merge is
    either along an edge or between the two lowest-weight groups, so no other pair is evaluated.
    """
    weights, adjacency = {}, defaultdict(Counter)
    for u, v, edge_weight in edges:
        if u == v:
            weights[u] = edge_weight
        else:
            adjacency[u][v] = adjacency[v][u] = edge_weight

    def score_merge(u: str, v: str) -> tuple[int, str, str]:
        return weights[u] * weights[v] - adjacency[u][v] * total_weight, *sorted([u, v])

    def is_current(merge: tuple[int, str, str]) -> bool:
        return all(
            endpoint in weights for endpoint in merge[1:]
        ) and merge == score_merge(*merge[1:])

    groups = {node: [node] for node in weights}
    weight_heap = sorted((weight, node) for node, weight in weights.items())
    loss_heap = sorted(
        score_merge(u, v) for u in weights for v in adjacency[u] if u < v
    )
    while len(groups) > 1:
        lightest = []
        while len(lightest) < 2:
            weight, node = heapq.heappop(weight_heap)
            if weights.get(node) == weight:
                lightest.append(node)
        while loss_heap and not is_current(loss_heap[0]):
            heapq.heappop(loss_heap)
        loss, *endpoints = min([score_merge(*lightest), *loss_heap[:1]])
        if loss >= 0 and len(groups) <= max_communities:
            break
        source, target = sorted(endpoints, key=weights.get)
        groups[target] += groups.pop(source)
        weights[target] += weights.pop(source)
        for node, edge_weight in adjacency.pop(source).items():
            del adjacency[node][source]
            if node != target:
                adjacency[target][node] = adjacency[node][target] = (
                    adjacency[target][node] + edge_weight
                )
        for node in adjacency[target]:
            heapq.heappush(loss_heap, score_merge(target, node))
        for node in {target, *lightest} - {source}:
            heapq.heappush(weight_heap, (weights[node], node))
    return [
        groups[node] for node in sorted(groups, key=lambda node: (-weights[node], node))
    ]
