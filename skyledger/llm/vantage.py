"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), with overlapping branches.

Each node splits points by Hamming distance to its vantage point. By the triangle inequality, that
distance differs by at most ``radius`` for two points within ``radius`` of each other. Overlapping
the inner and outer branches by ``radius`` therefore keeps every matching pair together in at least
one branch, so no cross-branch comparisons are needed.

Points in the overlap are duplicated at every level, so pruning is ineffective when distances are
tightly clustered. In that case the node splits the bit mask instead: a matching pair is within
``radius // 2`` on at least one half of the bits, so one subtree per half finds the same pairs with
much less overlap. This also prevents a large group of near-duplicates from landing in one leaf.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BITS = 64
ALL_BITS = 2**_BITS - 1

_LEAF_SIZE = 384
_PAIR_BATCH_SIZE = 2**20
_VANTAGE_CANDIDATES = 4
_MASK_SPLIT_SAMPLE_SIZE = 2_048
# Maximum fraction of pairs left to compare after an overlapping split and a mask split, respectively.
_AFTER_SPLIT, _AFTER_FORK = 0.8, 0.6


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``radius`` as the match threshold."""

    mask: int
    radius: int


class Split(NamedTuple):
    """A split by distance to ``vantage``: inner is <= ``reach``, outer is >= ``boundary``."""

    vantage: np.uint64
    mask: np.uint64
    boundary: int
    reach: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.reach, distances >= self.boundary


_FULL_OVERLAP_SPLIT = Split(np.uint64(0), np.uint64(0), 0, 0)


def _split_node(
    points: np.ndarray, metric: HammingMetric, radius: int, rng: np.random.Generator
) -> tuple[Split, list[HammingMetric]]:
    """Return a node's split and child metrics. The list is empty if it should remain a leaf."""
    if split := _find_best_split(points, metric, rng):
        return split, [metric, metric]
    # Fall back to the full mask when the current one no longer separates the points.
    sample = points[:: len(points) // _MASK_SPLIT_SAMPLE_SIZE + 1]
    return _FULL_OVERLAP_SPLIT, _split_metric(sample, metric) or _split_metric(
        sample, HammingMetric(ALL_BITS, radius)
    )


def _split_metric(points: np.ndarray, metric: HammingMetric) -> list[HammingMetric]:
    """Divide the varying bits between two metrics, or return none if too few pairs are pruned."""
    one_counts = np.unpackbits(
        points[:, None].view(np.uint8), axis=1, bitorder="little"
    ).sum(axis=0)
    minority_counts = np.minimum(one_counts, len(points) - one_counts)
    varying_bits = (
        1 << int(bit)
        for bit in np.argsort(minority_counts, kind="stable")
        if minority_counts[bit]
    )
    bits = [bit for bit in varying_bits if bit & metric.mask]
    # After halving down to radius 0, candidate pairs match exactly on one of this many bands.
    num_bands = 2 ** metric.radius.bit_length()
    bands = (
        points & np.uint64(sum(bits[band::num_bands])) for band in range(num_bands)
    )
    pair_count = sum((np.unique_counts(values).counts ** 2).sum() for values in bands)
    if not metric.radius or pair_count > _AFTER_FORK * len(points) ** 2:
        return []
    return [HammingMetric(sum(bits[half::2]), metric.radius // 2) for half in (0, 1)]


def _find_best_split(
    points: np.ndarray, metric: HammingMetric, rng: np.random.Generator
) -> Split | None:
    """Return the sampled split with the fewest pairs to compare, or None if none prunes enough."""
    mask = np.uint64(metric.mask)
    radius = metric.radius
    min_pairs = (_AFTER_SPLIT if radius else 1) * len(points) ** 2
    best_split = None
    for vantage in points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]:
        distances = np.bitwise_count((points ^ vantage) & mask)
        cumulative_counts = np.bincount(
            distances, minlength=_BITS + 1 + radius
        ).cumsum()
        pair_counts = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[: _BITS + 1]) ** 2
        )
        if pair_counts[cutoff := int(pair_counts.argmin())] < min_pairs:
            min_pairs = pair_counts[cutoff]
            best_split = Split(vantage, mask, cutoff + 1, cutoff + radius)
    return best_split


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, with one shard per leaf.

    ``splits`` has one row per node. A node's children are at indices ``inner`` and ``inner + 1``;
    ``inner`` is 0 for a leaf. Each node covers the pairs that match under its entry in
    ``metrics``.
    """

    splits: np.ndarray
    inner: np.ndarray
    metrics: list[HammingMetric]

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_points: int) -> "ShardTree":
        """Fit a tree with target leaf size ``leaf_points``. The sample only affects balance."""
        rng = np.random.default_rng(0)
        queue = deque([sample])
        metrics = [HammingMetric(ALL_BITS, radius)]
        splits = []
        inner = []
        while queue:
            points, split, child_metrics = queue.popleft(), _FULL_OVERLAP_SPLIT, []
            if len(points) > leaf_points:
                split, child_metrics = _split_node(
                    points, metrics[len(splits)], radius, rng
                )
            splits.append(tuple(map(int, split)))
            inner.append(len(metrics) if child_metrics else 0)
            if child_metrics:
                metrics += child_metrics
                queue.extend(points[side] for side in split.sides(points))
        return cls(np.array(splits, np.uint64), np.array(inner), metrics)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``points`` and their shard IDs, one tree level at a time."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        while len(indices):
            is_leaf = self.inner[nodes] == 0
            if is_leaf.any():
                yield indices[is_leaf], nodes[is_leaf]
            indices = indices[~is_leaf]
            nodes = nodes[~is_leaf]
            is_inner, is_outer = Split(*self.splits[nodes].T).sides(points[indices])
            indices = np.concatenate([indices[is_inner], indices[is_outer]])
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )


def find_pairs_within_radius(
    points: np.ndarray, metric: HammingMetric, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within ``radius``, possibly with duplicates.

    Every such pair that also matches under ``metric`` is guaranteed to be included.
    """
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(points)), metric)]
    while stack:
        indices, node_metric = stack.pop()
        node_points = points[indices]
        if len(indices) > _LEAF_SIZE:
            split, child_metrics = _split_node(node_points, node_metric, radius, rng)
            stack.extend(
                (indices[side], child_metric)
                for side, child_metric in zip(split.sides(node_points), child_metrics)
            )
            if child_metrics:
                continue
        step = max(_PAIR_BATCH_SIZE // max(len(indices), 1), 1)
        for start in range(0, len(indices), step):
            is_match = (
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def label_components(
    num_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using union-find."""
    parent = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while not np.array_equal(roots, ancestors := parent[roots]):
            parent[nodes] = roots = ancestors
        return roots

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            needs_merge = left != right
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(num_nodes))
