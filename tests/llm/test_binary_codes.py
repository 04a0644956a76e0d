"""Tests for nearest-neighbour search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.binary_codes import build_index, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)
    return with_conflicting_columns(df, "vector", "score", "code", "rank")


def collect_ranked_neighbors(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall_at_k(results: dict, vectors: np.ndarray, k: int) -> float:
    hits = 0
    for query_id, neighbours in results.items():
        exact_scores = vectors.astype(float) @ vectors[query_id].astype(float)
        exact_scores[query_id] = -np.inf
        ids, scores = map(list, zip(*neighbours))
        assert (
            scores == pytest.approx(exact_scores[ids], rel=1e-12)
            and scores == sorted(scores)[::-1]
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / (k * len(results))


def test_blocked_search_has_high_recall_with_skewed_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(
        rng.normal(size=(3_000, 150)) * rng.lognormal(size=(3_000, 1)) + 2
    )
    vectors[7] *= 1e30
    df = table(spark, enumerate(vectors.tolist()))
    query_df = df.filter("vec_id % 30 = 0")
    results = collect_ranked_neighbors(
        nearest_neighbours(build_index(df), query_df, 10, values_per_block=90_000)
    )
    assert len(results) == 100 and recall_at_k(results, vectors, 10) > 0.99


def test_estimates_are_unbiased_and_errors_are_calibrated(spark):
    vectors = np.random.default_rng(1).normal(size=(2_000, 64))
    quantiser = build_index(table(spark, enumerate(vectors[:200].tolist()))).quantiser
    codes, scales, errors = quantiser.encode(vectors[100:])
    residuals = [
        (quantiser.estimate(query, codes.T, scales) - vectors[100:] @ query)
        / np.linalg.norm(query)
        for query in vectors[:100]
    ]
    assert (
        abs(np.mean(residuals / errors)) < 0.03
        and 0.9 < np.std(residuals / errors) < 1.1
    )


def test_breaks_ties_by_smallest_id(spark):
    df = table(spark, [(n, [0.1, 0.7, 0.3]) for n in range(300)])
    results = collect_ranked_neighbors(
        nearest_neighbours(build_index(df), df, 3, values_per_block=400)
    )
    assert len(results) == 300
    for query_id, neighbours in results.items():
        assert [n for n, _ in neighbours] == [n for n in range(4) if n != query_id][:3]


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.5, 0.5]),
        (3, [1.0, 1.0]),
    ]
    df = table(
        spark, [*enumerate(invalid_vectors, start=10), *valid_rows, (None, [9.0, 9.0])]
    )
    assert collect_ranked_neighbors(nearest_neighbours(build_index(df), df, 20)) == {
        1: [(3, 3.0), (2, -3.0)],
        2: [(3, -1.5), (1, -3.0)],
        3: [(1, 3.0), (2, -1.5)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    rows = table(spark, rows)
    assert nearest_neighbours(build_index(rows), rows, 5).collect() == []


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    results = collect_ranked_neighbors(queries.nearest_neighbours(spark, data_dir))
    assert sorted(results) == list(range(0, len(rows), 20))
    assert recall_at_k(results, np.array([row.embedding for row in rows]), 20) > 0.99
