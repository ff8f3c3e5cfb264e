"""Test LSH forest nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import queries
from tillflow.llm.neighbours import LshForestIndex, measure_recall, nearest_neighbours


def table(spark, ids, vectors):
    columns = {"vec_id": pa.array(ids, pa.int64()), "score": ["x"] * len(ids)}
    columns["embedding"] = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(columns))


def test_recall_across_shards_with_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = table(spark, range(3000), list(matrix))
    query_vectors = vectors.filter("vec_id % 20 = 0")
    neighbours = nearest_neighbours(
        vectors, query_vectors, shard_rows=1100, block_rows=100
    ).cache()
    hits = 0
    for row in neighbours.collect():
        dot_products = (matrix * matrix[row.query_id]).sum(axis=1)
        assert row.score == pytest.approx(dot_products[row.vec_id], rel=1e-12)
        dot_products[row.query_id] = -math.inf
        hits += row.vec_id in np.argsort(-dot_products, kind="stable")[:20]
    assert neighbours.count() == 3000 and hits / 3000 >= 0.95
    assert measure_recall(neighbours, vectors, query_vectors, 20) == pytest.approx(
        hits / 3000
    )
    neighbours.unpersist()


def test_search_scores_few_candidates_on_clustered_vectors():
    rng, candidates = np.random.default_rng(0), set()
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    class SpyIndex(LshForestIndex):
        def _ascend(self, *args):
            for depth, rows in super()._ascend(*args):
                candidates.update(rows)
                yield depth, rows

    rows, _ = SpyIndex(matrix, 64, 0.95, 0).search(matrix[0], 20, np.ones(4000, bool))
    assert max(rows) < 40 and len(candidates) < 200


@pytest.mark.parametrize("shards", [128, 1000])
def test_near_duplicate_does_not_mask_second_neighbour_with_many_shards(shards):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(16_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = LshForestIndex(matrix, 64, 0.95, 0, shards)
    hits = 0
    for query in matrix[:300] + rng.normal(0, 0.001, (300, 64)):
        rows, _ = index.search(query, 20, np.ones(len(matrix), bool))
        hits += np.argsort(matrix @ query)[-2] in rows
    assert hits / 300 >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors = table(
        spark, *zip(*valid_rows, *enumerate(invalid_vectors, 6), (None, [9, 9]))
    )
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id = 1 OR vec_id > 4"))
    assert sorted(map(tuple, neighbours.collect())) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty()
    assert nearest_neighbours(vectors, vectors.limit(0)).isEmpty()


def test_recall_on_corpus(spark, medium_shop):
    vectors = queries.read_corpus_table(spark, medium_shop, "embeddings")
    neighbours = queries.nearest_embeddings(spark, medium_shop)
    assert (
        measure_recall(neighbours, vectors, vectors.filter("vec_id % 20 = 0"), 20)
        >= 0.95
    )
