"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from skyledger.llm import queries, simhash, vantage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(points: np.ndarray, radius: int) -> list[int]:
    adjacency = np.bitwise_count(points[:, None] ^ points) <= radius
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def clustered_points(count: int) -> np.ndarray:
    """Generate isolated points, chains of nearby points and a dense cluster of about a third of the points."""
    rng, points = random.Random(0), [0]
    while len(points) < count:
        origin = rng.choice([points[0], points[-1], rng.getrandbits(64)])
        flipped_bits = rng.sample(range(64), rng.randint(0, 5))
        points.append(origin ^ sum(1 << bit for bit in flipped_bits))
    return np.array(points, np.uint64)


def test_query_matches_brute_force(spark, tmp_path):
    original = prose(1, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        prose(2),
        f"{original} more",
        original.upper(),
        prose(3, 40_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "component_id", "salt"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(queries.simhash_groups(spark, str(tmp_path)))
    expected = np.array(list(map(plain_simhash, texts)), np.uint64)
    assert [rows[n].fingerprint for n in sorted(rows)] == [
        f"{value:016x}" for value in expected
    ]
    assert [rows[n].component_id for n in sorted(rows)] == compute_reference_components(
        expected, 3
    )
    assert rows[12].component_id == 10 and rows[2].component_id == 0


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_overlapping_shards_preserve_connected_components(spark, radius):
    points = clustered_points(2_400)
    rows = list(enumerate(points.view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, fingerprint long"
    ).coalesce(2)
    actual = collect_by_key(
        simhash.group_fingerprints(fingerprints_df, radius, shard_size=300)
    )
    assert [
        actual[n].component_id for n in range(len(points))
    ] == compute_reference_components(points, radius)


def dense_cluster(draws: int) -> np.ndarray:
    """Generate distinct fingerprints for a large near-duplicate group, varying the flip probability per bit."""
    rng = np.random.default_rng(0)
    bit_flips = rng.random((draws, 64)) < rng.exponential(0.05, 64)
    return np.unique(np.packbits(bit_flips, axis=1).view(np.uint64))


@pytest.mark.parametrize("radius", [1, 3, 6])
@pytest.mark.parametrize("make", [clustered_points, dense_cluster])
def test_pruned_tree_search_matches_brute_force_pairs(make, radius):
    points = np.unique(make(4_000))
    adjacency = np.zeros((len(points), len(points)), bool)
    for pairs in vantage.find_pairs_within_radius(
        points, vantage.HammingMetric(vantage.ALL_BITS, radius), radius
    ):
        adjacency[pairs] = True
    assert np.array_equal(
        adjacency, np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )


def test_shard_size_is_bounded_in_dense_cluster():
    rng = np.random.default_rng(0)
    points = np.append(
        rng.integers(2**64, size=60_000, dtype=np.uint64), dense_cluster(60_000)
    )
    tree = vantage.ShardTree.fit(
        rng.choice(points, len(points) // 32), 3, leaf_points=64
    )
    shard_ids = np.concatenate([leaves for _, leaves in tree.route(points)])
    assert np.bincount(shard_ids).max() < 2 * 32 * 64 and len(shard_ids) < 10 * len(
        points
    )


def test_deduplication_keeps_one_document_per_group(spark):
    ids_and_texts = [
        (5, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(2)),
        (None, prose(3)),
    ]
    rows = [(*row, None, None, None) for row in [*ids_and_texts, (7, None), (8, "")]]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "row", "place", "component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_key(
        deduplicated_df
    ).keys() == {3, 4, 7}


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []
