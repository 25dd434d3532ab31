"""Tests that multi-index probing is exact within its radius and search recall is near brute force."""

import math

import numpy as np
import pytest

from blotter.llm import neighbours
from blotter.llm.binary_codes import Coder, MultiIndex
from blotter.llm.jobs import embedding_neighbours
from blotter.llm.neighbours import nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_rows, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbour_rows, vectors, query_ids):
    """Validate scores and ranking, then return recall@10 against brute-force search."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        query_results = sorted(
            row[1:] for row in neighbour_rows if row.query_id == query_id
        )
        ranks, ids, scores = zip(*query_results)
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert sorted(scores) == list(scores)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("rows, bits", [(1, 8), (40, 13), (3000, 64), (3000, 256)])
def test_probing_finds_all_codes_within_hamming_radius(rows, bits):
    rng = np.random.default_rng(rows)
    centres = rng.random((5, bits)) < 0.5
    codes = centres[rng.integers(0, 5, rows)] ^ (rng.random((rows, bits)) < 0.15)
    index = MultiIndex(codes)
    for query in (*codes[:10], ~codes[0]):
        distances = (codes != query).sum(axis=1)
        for k in (1, 7, 900):
            radius = np.sort(distances)[min(k, rows) - 1]
            assert np.array_equal(
                index.nearest(query, k), np.flatnonzero(distances <= radius)
            )


def test_learned_rotation_recovers_rotated_hypercube_axes():
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(2, 2)))
    points = (rng.choice([-1, 1], (2000, 2)) + rng.normal(0, 0.1, (2000, 2))) @ rotation
    normals = Coder.fit(points, 2, seed=0).normals
    assert np.abs(rotation @ normals).max(axis=0) == pytest.approx([1, 1], abs=0.01)


def test_recall_on_sample_embeddings(spark, large_corpus):
    rows = sorted(read_rows(large_corpus, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbour_rows = embedding_neighbours(spark, large_corpus).collect()
    assert recall(neighbour_rows, vectors, range(0, len(rows), 100)) >= 0.95


def test_recall_across_shards_and_blocks_with_varied_norms_and_hot_vector(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24)) * rng.uniform(0.2, 5, (12, 1))
    vectors = centres[rng.integers(0, 12, 1500)] + rng.normal(0, 0.4, (1500, 24))
    vectors[1::3] = vectors[1]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 330"), shard_rows=300, sample_rows=600
    )
    assert recall(neighbours_df.collect(), vectors, range(330)) >= 0.95


def test_duplicate_rows_and_ids_do_not_skew_shards(spark, monkeypatch):
    original_search = neighbours._searched

    def search_with_row_limit(shard, *args):
        if shard.num_rows > 200:
            raise MemoryError(f"a shard of {shard.num_rows} rows")
        return original_search(shard, *args)

    monkeypatch.setattr(neighbours, "_searched", search_with_row_limit)
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), *[(2, [1.0, 2.0])] * 500]
    rows += [(3, [-9.0, float(n)]) for n in range(500)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=3, shard_rows=100
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (0, 3, 2, 2.0)])


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    rows += [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (1, [4.0, 5.0]),
        (0, [1.0, 1.0]),
    ]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "score", "shard", "vector"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 10"), k=3
    )
    first_query_neighbours = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 5.0)]
    assert_rows_equal(
        neighbours_df,
        [
            *first_query_neighbours,
            (2, 1, 0, 1.0),
            (2, 2, 0, 1.0),
            (2, 3, 3, math.sqrt(2)),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(vectors_df, vectors_df)
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
