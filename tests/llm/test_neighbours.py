"""Test nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest

from tests.support import table
from wardline.llm.neighbours import SearchSettings, measure_recall, nearest_neighbours
from wardline.llm.stable_hashing import HashFamily, HashTables


def create_vectors_df(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<float>").selectExpr(
        "*", "'x' AS score", "1 AS shard"
    )


def random_matrix(kind):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 32))
    if kind == "uneven lengths":
        matrix *= rng.lognormal(0, 1, (3000, 1))
    if kind == "a third are copies":
        matrix[::3] = matrix[0]
    return matrix.astype(np.float32).astype(float)


@pytest.mark.parametrize("kind", ["plain", "uneven lengths", "a third are copies"])
def test_recall_with_index_tuned_on_sample(spark, kind):
    matrix = random_matrix(kind)
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    inner_products = np.einsum("ij,kj->ik", matrix, matrix)
    settings = SearchSettings(
        sample_vectors=1000, sample_queries=60, shard_vectors=700, block_queries=40
    )
    neighbours = (
        nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20, settings)
        .orderBy("query_id", "rank")
        .collect()
    )

    assert [(row.query_id, row["rank"]) for row in neighbours] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 21)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    np.fill_diagonal(inner_products, -np.inf)
    assert all(
        row.score == pytest.approx(inner_products[row.query_id, row.vec_id], rel=1e-12)
        for row in neighbours
    )
    ground_truth = np.argsort(-inner_products[::20], axis=1, kind="stable")[:, :20]
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in neighbours])
        >= 0.9
    )


def test_lsh_has_high_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.15 * rng.standard_normal((4000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = np.argsort(-matrix[::20] @ matrix.T, axis=1)[:, :10]
    family = HashFamily.random(32, 1.0, 32, 10, seed=0).tuned(
        matrix[:2000:20], list(matrix[ground_truth[:100]]), 0.97
    )
    candidates = list(HashTables(family, matrix).candidates(matrix[2000::20]))
    assert (
        np.mean(
            [
                np.isin(expected_ids, candidate_ids)
                for expected_ids, candidate_ids in zip(ground_truth[100:], candidates)
            ]
        )
        >= 0.9
    )
    assert np.mean(list(map(len, candidates))) < 0.03 * len(matrix)


def test_handles_invalid_rows_ties_and_fewer_than_k_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (3, [9, 9]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        *enumerate(
            [None, [], [0, 0], [1, None], [1, np.nan], [-np.inf, 1], [1, 2, 3]], 4
        ),
    ]
    vectors = create_vectors_df(spark, valid_rows + invalid_rows)
    queries = vectors.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    neighbours = nearest_neighbours(queries, vectors, 20)
    assert sorted(neighbours.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    ground_truth = nearest_neighbours(queries, vectors, 2, exact=True)
    assert (
        measure_recall(neighbours, ground_truth),
        measure_recall(neighbours.where("rank > 1"), ground_truth),
    ) == (1, 0.5)


def test_returns_no_neighbours_for_empty_input_or_single_vector(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(0, [1.0])])
    for queries, vectors in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        neighbours = nearest_neighbours(queries, vectors, 3)
        assert neighbours.collect() == [] and neighbours.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
