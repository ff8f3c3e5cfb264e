"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each document has a few small
collections of minhashes, and every pair of collections forms the key of one table, so m collections
serve m(m-1)/2 tables (Andoni and Indyk, 2006; Christiani, "Fast locality-sensitive hashing
frameworks", 2019). Every edge is verified against the full shingle sets. Shingles are identified by
64-bit hashes.

Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with one pivot from its buckets, which resolves dense groups of any size
   in linear time.
3. In buckets that still span multiple groups, nodes are pruned if too few of their shingles occur
   in other groups. This resolves documents that only share a passage, also in linear time.
4. The remaining nodes are compared exactly in pairs of blocks, and only edges that merge groups
   are emitted.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    from_list_array,
    to_struct_array,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    reduce_runs,
)
from tillflow.llm.batches import SLICE_BYTES, map_texts, release_memory
from tillflow.llm.tokens import NON_SPACE_BYTE_CLASSES, Tokens, window_hashes
from tillflow.operators.graph import connected_components
from tillflow.operators.skew import skew_aware_join
from tillflow.sources.scratch import Workspace, materialize

_SKETCH_SCHEMA = "size long, digest struct<low:long,high:long>, keys array<long>"
_MAX_BROADCAST_IDS = 2_000_000
# When sizing blocks, each node counts as at least this many shingles.
_SHINGLES_PER_NODE = 512
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold for near duplicates and the LSH parameters for finding candidates.

    The defaults use 78 minhashes for 325 tables, each keyed by six minhashes. The probability that
    a pair shares no bucket is 1 in 77,000 at the threshold, and 1 in 4 million at similarity 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    collections: int = 26
    hashes_per_collection: int = 3
    seed: int = 0

    def links(
        self, overlap: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold, given two sets' intersection size and their summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Tokens.split(pc.ascii_lower(texts), NON_SPACE_BYTE_CLASSES)
        windows = window_hashes(words.hashes(), words.offsets, self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = words.offsets.tolist()
        offsets = lengths_to_offsets(counts)
        sorted_hashes = np.concatenate(
            [np.sort(windows[start : start + n]) for start, n in zip(starts, counts)]
        )
        is_first = np.ones(len(sorted_hashes) + 1, bool)
        is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return sorted_hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        shingles, offsets = self._sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, its 128-bit digest and one key per minhash collection."""
        shingles, offsets = self._sets(texts)
        shape = self.collections, self.hashes_per_collection
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        keys = np.tile(np.arange(self.collections, dtype=np.uint64), (len(texts), 1))
        for key, multipliers in zip(keys.T, coefficients | np.uint64(1)):
            for multiplier in multipliers:
                key[:] = mix64(
                    key + reduce_runs(np.minimum, shingles * multiplier, offsets)
                )
        low, high = (
            reduce_runs(np.add, hashes, offsets)
            for hashes in (shingles, mix64(shingles))
        )
        return to_struct_array(
            size=np.diff(offsets),
            digest=to_struct_array(low=low.view(np.int64), high=high.view(np.int64)),
            keys=matrix_to_list_array(keys.view(np.int64)),
        )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to a materialized column of ids.

    Small id sets are broadcast to avoid shuffling the text.
    """
    ids = ids.toDF("doc_id")
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(ids) if can_broadcast else ids, docs["doc_id"] == ids["doc_id"], how
    )


def _build_lsh_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a (`bucket`, `node`, `pivot`) row for each member of a bucket with multiple nodes.

    A key unique to one node cannot form a shared bucket, so it is dropped before keys are paired.
    The pivot is the bucket's most central node, measured by how many nodes share its keys.
    """
    node_keys = nodes.select("node", F.explode("keys").alias("key"))
    shared_keys = node_keys.groupBy("key").count().where(F.col("count") > 1)
    candidates = skew_aware_join(node_keys, shared_keys, ["key"]).groupBy("node")
    candidates = candidates.agg(
        F.collect_set("key").alias("keys"), F.sum("count").alias("centrality")
    )

    def hash_key_pairs(first_key: Column) -> Column:
        larger_keys = F.filter("keys", lambda second_key: second_key > first_key)
        return F.transform(
            larger_keys, lambda second_key: F.xxhash64(first_key, second_key)
        )

    bucket = F.explode(F.flatten(F.transform("keys", hash_key_pairs))).alias("bucket")
    members = workspace.store(candidates.where(F.size("keys") > 1)).select(
        "node", "centrality", bucket
    )
    pivots = members.groupBy("bucket").agg(
        F.max_by("node", F.shiftleft("centrality", 20) - F.pmod("node", 1 << 20)).alias(
            "pivot"
        ),
        F.count("*").alias("count"),
    )
    shared_buckets = skew_aware_join(
        members, pivots.where(F.col("count") > 1), ["bucket"]
    )
    return workspace.store(shared_buckets.select("bucket", "node", "pivot"))


def _join_pivots(
    node_pivots: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set each node's `group` to its pivot if the two meet the threshold, otherwise to itself."""
    pairs = node_pivots.where(F.col("node") != F.col("pivot")).join(
        shingle_sets, "node"
    )
    pairs = pairs.join(shingle_sets.toDF("pivot", "others"), "pivot")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    is_similar = similarity.links(
        overlap, F.size("shingles").cast("long") + F.size("others")
    )
    matched = pairs.where(is_similar).select("node", "pivot")
    assignments = matched.unionByName(
        node_pivots.select("node"), allowMissingColumns=True
    )
    return assignments.groupBy("node").agg(
        F.coalesce(F.min("pivot"), "node").alias("group")
    )


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values that occur in multiple groups, with the minimum group as `anchor`."""
    group_bounds = df.groupBy(key).agg(
        F.min("group").alias("anchor"), F.max("group").alias("last")
    )
    return group_bounds.where(F.col("anchor") < F.col("last")).drop("last")


def _find_unresolved_nodes(
    buckets: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the nodes that could still match another group, once per `anchor` of their buckets.

    Buckets with the same anchor are searched together, which avoids most shingle set replication.
    """
    members = buckets.join(groups, "node")
    cross_group_members = skew_aware_join(
        members, _find_cross_group_keys(members, "bucket"), ["bucket"]
    )
    anchors = cross_group_members.groupBy("node", "group").agg(
        F.collect_set("anchor").alias("anchors")
    )
    nodes = workspace.store(anchors.join(shingle_sets, "node"))
    shingles = nodes.select("node", "group", F.explode("shingles").alias("shingle"))
    overlaps = (
        skew_aware_join(
            shingles, _find_cross_group_keys(shingles, "shingle"), ["shingle"]
        )
        .groupBy("node")
        .count()
    )
    size = F.size("shingles")
    max_overlap = F.col("count")
    candidates = nodes.join(overlaps, "node").where(
        similarity.links(max_overlap, size + max_overlap)
    )
    return workspace.store(
        candidates.select(F.explode("anchors").alias("anchor"), "group", "shingles")
    )


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes, guaranteed exact only for sets in different groups."""
    rows, (columns, unique_shingles) = parent_indices(np.diff(offsets)), pd.factorize(
        shingles
    )
    reference_group = np.empty(len(unique_shingles), groups.dtype)
    reference_group[columns] = groups[rows]
    is_cross_group = np.bincount(columns, reference_group[columns] != groups[rows]) > 0
    entries = np.flatnonzero(is_cross_group[columns])
    entries = entries[np.argsort(columns[entries])]
    rows = rows[entries]
    columns = (np.cumsum(is_cross_group) - 1)[columns[entries]]
    batch_bounds = np.searchsorted(
        columns, range(0, is_cross_group.sum() + _COLUMNS_PER_BATCH, _COLUMNS_PER_BATCH)
    )
    overlaps = np.zeros((len(groups), len(groups)), np.int64)
    for start, end in pairwise(batch_bounds):
        row_codes, batch_rows = pd.factorize(rows[start:end])
        incidence = np.zeros(
            (len(batch_rows), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[row_codes, columns[start:end] - columns[start]] = 1
        overlaps[np.ix_(batch_rows, batch_rows)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return overlaps


def _find_edges_by_block(
    unresolved: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Find edges (`node`, `other`) between groups. Each task compares two blocks of one anchor."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        shingles, offsets = from_list_array(block_pair["shingles"].combine_chunks())
        groups = block_pair["group"].to_numpy()
        sizes = np.diff(offsets)
        overlaps = _count_shared_shingles(shingles, offsets, groups)
        roots = groups.copy()
        for row, size in enumerate(sizes):
            linked_roots = np.append(
                roots[similarity.links(overlaps[row], sizes + size)], roots[row]
            )
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots)] = linked_roots.min()
        merged_groups, first_indices = np.unique(
            groups[roots != groups], return_index=True
        )
        if block_pair.nbytes > SLICE_BYTES:
            release_memory()
        return pa.table(
            {"node": merged_groups, "other": roots[roots != groups][first_indices]}
        )

    total_size = F.sum(F.greatest(F.size("shingles"), F.lit(_SHINGLES_PER_NODE)))
    n_blocks = F.ceil(total_size / (block_nodes * _SHINGLES_PER_NODE)).alias("blocks")
    with_block_counts = skew_aware_join(
        unresolved, unresolved.groupBy("anchor").agg(n_blocks), ["anchor"]
    )
    assigned = with_block_counts.withColumn(
        "own", F.pmod(F.xxhash64("shingles"), "blocks")
    )
    assigned = assigned.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    # Group by a hash: with `anchor` as a key, Spark would keep all its block pairs in one partition.
    pair_key = F.xxhash64(
        "anchor", F.least("own", "facing"), F.greatest("own", "facing")
    )
    block_pairs = assigned.select(pair_key.alias("cell"), "group", "shingles").groupBy(
        "cell"
    )
    return block_pairs.applyInArrow(compare_blocks, "node long, other long")


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Label each `node` that has an LSH candidate with its component's minimum node (`least`)."""
    with Workspace() as workspace:
        buckets = _build_lsh_buckets(nodes, workspace)
        node_pivots = workspace.store(
            buckets.groupBy("node").agg(F.mode("pivot", True).alias("pivot"))
        )
        candidates = _filter_by_ids(docs, node_pivots.select("node"), "left_semi")
        shingles = map_texts(similarity.shingles, "array<long>").alias("shingles")
        shingle_sets = workspace.store(
            candidates.distinct().select(F.col("doc_id").alias("node"), shingles)
        )
        groups = workspace.store(_join_pivots(node_pivots, shingle_sets, similarity))
        unresolved = _find_unresolved_nodes(
            buckets, groups, shingle_sets, similarity, workspace
        )

        group_edges = groups.where(F.col("node") != F.col("group")).toDF(
            "node", "other"
        )
        pivot_edges = group_edges.join(
            group_edges.select(F.col("other").alias("node")).distinct(), "node"
        )
        edges = _find_edges_by_block(unresolved, similarity, block_nodes).unionByName(
            pivot_edges
        )
        merged = groups.join(
            connected_components(edges).toDF("group", "root"), "group", "left"
        )
        merged = merged.select("node", F.coalesce("root", "group").alias("root"))
        min_nodes = merged.groupBy("root").agg(F.min("node").alias("least"))
        return materialize(skew_aware_join(merged, min_nodes, ["root"]).drop("root"))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 512,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text shorter than
    the shingle size has one shingle. `component_id` is the minimum id in the connected component,
    and that document is kept.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing
    and are kept. Duplicate rows get identical results, and different texts with the same id may be
    linked through that id. Other columns are ignored, and empty input returns no rows. Each task
    compares about twice `block_nodes` shingle sets at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = docs.select(
        "doc_id", map_texts(similarity.sketches, _SKETCH_SCHEMA).alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    is_valid = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    exact_groups = sketches.where(is_valid).groupBy("digest", "keys")
    nodes = materialize(exact_groups.agg(F.min("doc_id").alias("node")))
    labelled = nodes.join(
        _find_connected_components(docs, nodes, similarity, block_nodes), "node", "left"
    )
    labels = labelled.select("digest", F.coalesce("least", "node").alias("least"))
    component_id = F.when(is_valid, F.col("least")).otherwise(F.col("doc_id"))
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of one document per near-duplicate group, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    return _filter_by_ids(docs, materialize(duplicate_ids), "left_anti")
