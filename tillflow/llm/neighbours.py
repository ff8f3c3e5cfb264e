"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree is a sorted array of long random-hyperplane hashes. A search descends to the longest
prefix that any tree shares with the query, then ascends all trees together, scoring the candidates
added by each shorter prefix (Bawa, Condie and Ganesan, "LSH Forest", 2005). It stops once a row as
close as its worst result would have been found with the target probability (Aumueller et al.,
"PUFFINN", 2019), so recall needs no per-dataset tuning. Searches terminate early on clustered data,
but cannot on uniform data.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, so heavily
duplicated vectors do not cause skew. Queries are sent to the shards in blocks.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillflow.llm.arrays import from_list_array
from tillflow.operators.skew import top_per_group

_HASH_BITS = 32
# Shards are replicated per block and blocks per shard, so equal sizes minimize replication.
_SHARD_ROWS = _BLOCK_ROWS = 16_384
# Fraction of the allowed miss rate reserved for neighbours being concentrated in one shard.
_CROWDING_SHARE = 0.01

SearchResult = tuple[np.ndarray, np.ndarray]


class BruteForceIndex:
    """An exhaustive search index over one shard's vectors, which are ordered by id."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors

    def _best(self, query: np.ndarray, count: int, rows: np.ndarray) -> SearchResult:
        """Return the top `count` of `rows` and their scores.

        `rows` must be in ascending order. Identical vectors get exactly the same score.
        """
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > count:
            top_mask = scores >= np.partition(scores, -count)[-count]
            rows, scores = rows[top_mask], scores[top_mask]
        order = np.argsort(-scores, kind="stable")[:count]
        return rows[order], scores[order]

    def search(
        self, query: np.ndarray, count: int, allowed: np.ndarray
    ) -> SearchResult:
        """Return the `count` allowed rows with the largest inner products, and their scores."""
        return self._best(query, count, np.flatnonzero(allowed))


@cache
def _compute_shard_quota(count: int, shards: int, risk: float) -> tuple[int, float]:
    """Return the per-shard result quota and the probability that a neighbour ranks beyond it.

    Each other neighbour falls in the same shard with probability 1 / `shards`, so this is a
    binomial tail. The quota is chosen to keep it within `risk`.
    """
    if shards == 1:
        return count, 0.0
    tail_prob = 0.0
    for n_same_shard in range(count - 1, 0, -1):
        n_elsewhere = count - 1 - n_same_shard
        log_comb = (
            math.lgamma(count)
            - math.lgamma(n_same_shard + 1)
            - math.lgamma(n_elsewhere + 1)
        )
        prob = math.exp(
            log_comb
            - n_same_shard * math.log(shards)
            + n_elsewhere * math.log1p(-1 / shards)
        )
        if tail_prob + prob > risk:
            return n_same_shard + 1, tail_prob
        tail_prob += prob
    return 1, tail_prob


class LshForestIndex(BruteForceIndex):
    """One shard's LSH forest, stored as a single sorted array with the tree index in the high bits.

    An extra coordinate maps all vectors onto a sphere, where a larger inner product with a query
    means a smaller angle (Neyshabur and Srebro, 2015). With many `shards`, each holds few of a
    query's neighbours, so the stopping criterion only covers the shard's quota of results. The
    small probability of exceeding the quota counts towards the miss rate, so `recall` holds for any
    number of shards.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, recall: float, seed: int, shards: int = 1
    ):
        super().__init__(vectors)
        self._recall, self._shards = recall, shards
        self._trees = np.arange(trees) << _HASH_BITS
        shape = vectors.shape[1] + 1, trees * _HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._radius = norms.max()
        self._coarse = (vectors / self._radius).astype(np.float32)
        augmented = np.column_stack(
            [self._coarse, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        chunks = np.array_split(augmented, len(augmented) // 1024 + 1)
        hashes = np.concatenate([self._hash(chunk) for chunk in chunks]).ravel()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._rows = order // trees

    def _hash(self, points: np.ndarray) -> np.ndarray:
        sign_bits = np.packbits(points.astype(np.float32) @ self._planes > 0, axis=-1)
        return sign_bits.view(">u4") + self._trees

    def search(
        self, query: np.ndarray, count: int, allowed: np.ndarray
    ) -> SearchResult:
        """Return the approximate top `count` allowed rows and their inner products."""
        unit_query = (query / np.hypot.reduce(np.abs(query))).astype(np.float32)
        quota, overflow_prob = _compute_shard_quota(
            count, self._shards, _CROWDING_SHARE * (1 - self._recall)
        )
        # Single-precision scores only prune rows that miss the cutoff by more than rounding error.
        tolerance = 4 * (len(query) + 2) * np.finfo(np.float32).eps
        rows = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        for depth, candidates in self._ascend(
            self._hash(np.append(unit_query, 0)), allowed, count
        ):
            chunks = (
                self._coarse.take(candidates[i : i + 512], 0)
                for i in range(0, len(candidates), 512)
            )
            cosines = np.concatenate(
                [cosines, *(chunk @ unit_query for chunk in chunks)]
            )
            rows = np.append(rows, candidates)
            if len(rows) >= count:
                top_cosines = np.sort(np.partition(cosines, -count)[-count:])
                top_mask = cosines >= top_cosines[0] - tolerance
                rows, cosines = rows[top_mask], cosines[top_mask]
                if self._is_enough(top_cosines[-quota], depth, overflow_prob):
                    break
        return self._best(query, count, np.sort(rows))

    def _ascend(
        self, query_hashes: np.ndarray, allowed: np.ndarray, min_matches: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length and its new rows, from the longest with `min_matches` matches.

        A prefix length that adds fewer than `min_matches` matches per tree is merged into the next.
        """
        low = high = self._hashes.searchsorted(query_hashes)
        adjacent = self._hashes.take(
            low + np.arange(-min_matches, min_matches)[:, None], mode="clip"
        )
        min_shift = int(
            np.partition(adjacent ^ query_hashes, min_matches - 1, axis=None)[
                min_matches - 1
            ]
        ).bit_length()
        unseen = allowed.copy()
        for shift in range(min(min_shift, _HASH_BITS), _HASH_BITS + 1):
            prefix = query_hashes >> shift << shift
            new_low, new_high = self._hashes.searchsorted(
                [prefix, prefix + (1 << shift)]
            )
            if shift < _HASH_BITS and (
                new_high - high + low - new_low
            ).sum() < min_matches * len(query_hashes):
                continue
            new_ranges = zip(
                new_low.tolist() + high.tolist(), low.tolist() + new_high.tolist()
            )
            new_rows = [
                self._rows[start:end] for start, end in new_ranges if start < end
            ]
            low = new_low
            high = new_high
            is_candidate = np.zeros(len(unseen), bool)
            is_candidate[np.concatenate([self._rows[:0], *new_rows])] = True
            is_candidate &= unseen
            unseen ^= is_candidate
            yield _HASH_BITS - shift, is_candidate.nonzero()[0]

    def _is_enough(self, cosine: float, depth: int, overflow_prob: float) -> bool:
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - bit_collision_prob**depth) ** len(
            self._trees
        ) + overflow_prob <= 1 - self._recall


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, nonzero embedding.

    Single-precision embeddings are shuffled as they are and only upcast inside the task.
    """
    dtype = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast(dtype))
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.dropna().filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values, _ = from_list_array(table["embedding"].combine_chunks())
    return table["vec_id"].to_numpy(), values.astype(float, copy=False).reshape(
        len(table), -1
    )


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    index_factory: Callable[[np.ndarray, int], BruteForceIndex],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            ids, matrix = _to_matrix(shard)
            index = index_factory(matrix, n_partitions["shard"])
            for query_id, query in zip(*_to_matrix(block)):
                rows, scores = index.search(query, count, ids != query_id)
                results.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        replicated = deduplicated.select(
            "*",
            F.size("embedding").alias("dimensions"),
            F.pmod(F.hash("vec_id"), F.lit(n_partitions[partition_col])).alias(
                partition_col
            ),
            F.explode(F.sequence(F.lit(0), F.lit(n_partitions[replica_col] - 1))).alias(
                replica_col
            ),
        )
        return replicated.groupBy("dimensions", "shard", "block")

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_partitions = {
        "shard": vectors.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }
    cogrouped = partition_and_replicate(vectors, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    trees: int = 64,
    shard_rows: int = _SHARD_ROWS,
    block_rows: int = _BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. The result has `query_id`,
    `rank`, `vec_id` and `score`. The score is the double-precision inner product, and ties go to
    the smaller id. Each true neighbour is found with a probability of about `recall` or higher. A
    query never matches its own id or a vector of a different dimension.

    Rows are dropped if their id or vector is null, or if the vector is zero or has a null or
    non-finite component. Duplicate ids are resolved by keeping the minimum vector. Empty input
    returns no rows. Each task holds about `shard_rows` vectors and `block_rows` queries.
    """

    def build_forest(matrix: np.ndarray, shards: int) -> LshForestIndex:
        return LshForestIndex(matrix, trees, recall, seed, shards)

    return _search_shards(vectors, queries, count, build_forest, shard_rows, block_rows)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, count: int
) -> float:
    """Return the fraction of the queries' exact (brute-force) neighbours present in `results`."""
    exact = _search_shards(
        vectors,
        queries,
        count,
        lambda matrix, _: BruteForceIndex(matrix),
        _SHARD_ROWS,
        _BLOCK_ROWS,
    )
    hits = results.select("query_id", "vec_id", F.lit(True).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0
