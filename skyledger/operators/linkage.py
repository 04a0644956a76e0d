"""Link points within a radius of each other without enumerating every pair.

Points are grouped into cells small enough to be fully connected. Two cells are linked if any pair
of their points is, so finding one such pair is enough. The resulting graph has a bounded number of
edges per cell, even under heavy skew, such as a third of all points falling in one town.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_squared, reach
from skyledger.operators.grid import (
    bounding_box,
    min_box_distance_squared,
    join_nearby_boxes,
    clique_cell_size,
    prefix_columns,
)
from skyledger.runtime import stage, union_all

MAX_DIRECT_COMPARISONS = 4096
_SUBDIVISION_FACTOR = 4


def _cell_id(cell_size: float, on: Sequence[str]) -> Column:
    return F.concat_ws(":", *(F.floor(F.col(axis) / cell_size) for axis in AXES), *on)


def clique_id(radius_m: int, on: Sequence[str] = ()) -> Column:
    """Return a point's graph node ID. Points with the same ID are all linked to each other."""
    return _cell_id(clique_cell_size(radius_m), on)


def build_clique_edges(
    points: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Build ``(src, dst)`` edges between cliques that have points within ``radius_m``.

    Most cell pairs are resolved by their bounding boxes or by one sample point from each. Of the
    rest, sparse pairs are compared point by point, and dense pairs are subdivided into smaller
    boxes for the next iteration.
    """
    max_distance_squared = reach(radius_m) ** 2
    within_radius = chord_squared("", "other_") < max_distance_squared
    cell_size = clique_cell_size(radius_m)
    pairs = join_nearby_boxes(_summarise_cells(points, cell_size, on), radius_m, on)
    pairs = pairs.filter(F.col("box") < F.col("other_box"))
    pairs = pairs.withColumns({"src": F.col("box"), "dst": F.col("other_box")})
    edge_columns, edge_dfs = ["src", "dst"], []
    while True:
        is_sparse = F.col("points") * F.col("other_points") <= max_comparisons
        outcome = (
            F.when(within_radius, "linked")
            .when(is_sparse, "compare")
            .otherwise("divide")
        )
        classified_pairs = stage(
            pairs.select(*edge_columns, "box", "other_box", outcome.alias("outcome")),
            "pairs",
        )
        linked_pairs, sparse_pairs, dense_pairs = (
            classified_pairs.filter(F.col("outcome") == name)
            for name in ("linked", "compare", "divide")
        )
        cell_points = points.select(_cell_id(cell_size, on).alias("box"), *AXES)
        matched_pairs = _join_both_sides(sparse_pairs, cell_points, "box").filter(
            within_radius
        )
        edge_dfs += [
            linked_pairs.select(*edge_columns),
            matched_pairs.select(*edge_columns),
        ]
        if dense_pairs.isEmpty():
            return union_all(edge_dfs).distinct()
        parent_pairs = dense_pairs.join(linked_pairs, edge_columns, "left_anti").select(
            *edge_columns, "box", "other_box"
        )
        cell_size /= _SUBDIVISION_FACTOR
        subcells = _summarise_cells(points, cell_size, on).drop(*on)
        pairs = _join_both_sides(
            parent_pairs.toDF(*edge_columns, "parent", "other_parent"),
            subcells,
            "parent",
        )
        pairs = pairs.filter(min_box_distance_squared() < max_distance_squared)


def _summarise_cells(
    points: DataFrame, cell_size: float, on: Sequence[str]
) -> DataFrame:
    """Return each cell's ID, parent ID, point count, bounding box and one sample point."""
    cells = points.groupBy(
        *on, *(F.floor(F.col(axis) / cell_size).alias(f"at_{axis}") for axis in AXES)
    )
    # Coordinates are never null, so all three come from the same row.
    sample_point = (F.first(axis).alias(axis) for axis in AXES)
    id_columns = {
        "box": _cell_id(cell_size, on),
        "parent": _cell_id(cell_size * _SUBDIVISION_FACTOR, on),
    }
    return cells.agg(
        F.count("*").alias("points"), *bounding_box(), *sample_point
    ).withColumns(id_columns)


def _join_both_sides(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    return pairs.join(df, key).join(
        prefix_columns(df, "other_", keep=()), f"other_{key}"
    )
