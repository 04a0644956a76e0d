"""Spatial joins that avoid quadratic cost in dense areas.

Points that are close together have nearly the same neighbours. They are grouped into an *area*,
whose candidate rows are reduced once for all its points, by pre-aggregation or pruning. Only
candidates near the search boundary cannot be reduced. Dense areas are therefore repeatedly halved
along every axis, and each subarea further reduces its parent's candidates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_squared, reach
from skyledger.operators.grid import bounding_box, farthest_in_box, nearest_in_box
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage, union_all

MAX_PAIRS = 16_384
OTHER_AXES = tuple(f"other_{axis}" for axis in AXES)

# Areas with at most this many candidates are cheap per point, regardless of their point count.
_SMALL_AREA_ROWS = 32


def area_id(columns: Sequence[str]) -> Column:
    """Build an area ID from the values of ``columns``."""
    return F.concat_ws(
        "/", *(F.col(name).cast("string") for name in columns), F.lit("")
    )


def narrowed_pairs(
    points: DataFrame,
    candidates: DataFrame,
    reduce_candidates: Callable[[DataFrame], DataFrame],
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Join ``points`` to ``candidates`` on ``area``, subdividing dense areas first.

    ``reduce_candidates`` receives candidates with their area's bounding box, and must return rows
    that give the same result for any point in that box. ``max_pairs`` is the threshold for
    splitting an area and only affects performance.
    """
    point_columns = points.columns
    candidate_columns = candidates.columns
    pair_dfs = []
    while True:
        candidates = stage(candidates.select(*candidate_columns), "nearby")
        boxes = points.groupBy("area").agg(
            F.count("*").alias("points"), *bounding_box()
        )
        dense_areas = (
            candidates.groupBy("area")
            .count()
            .filter((F.col("count") > _SMALL_AREA_ROWS) & ~F.col("area").endswith("."))
            .join(boxes, "area")
            .filter(F.col("count") * F.col("points") > max_pairs)
        )
        if dense_areas.isEmpty():
            return union_all([*pair_dfs, points.join(candidates, "area")])
        dense_areas = stage(dense_areas.drop("count", "points"), "crowded")
        pair_dfs.append(
            points.join(dense_areas, "area", "left_anti").join(candidates, "area")
        )

        subarea_points = points.join(dense_areas, "area").withColumns(
            {"whole": F.col("area"), "area": _subarea_id()}
        )
        subarea_points = stage(subarea_points.select("whole", *point_columns), "points")
        subareas = subarea_points.groupBy("whole", "area").agg(*bounding_box())
        candidates = reduce_candidates(
            join_lookup(
                candidates.withColumnRenamed("area", "whole"), subareas, ["whole"]
            )
        )
        points = subarea_points.drop("whole")


def _subarea_id() -> Column:
    """Return the ID of a point's octant in its box. A trailing dot marks an unsplittable area."""
    octant_bit_sql = "if({0} > (low_{0} + high_{0}) / 2 OR {0} = high_{0}, '1', '0')"
    single_point_sql = " AND ".join(f"low_{axis} = high_{axis}" for axis in AXES)
    return F.expr(
        f"concat(area, if({single_point_sql}, '.', concat({', '.join(map(octant_bit_sql.format, AXES))})))"
    )


def prune_by_bounding_box(candidates: DataFrame, radius_m: int) -> DataFrame:
    """Drop out-of-range candidates and null the coordinates of those in range of the entire box."""
    max_distance_squared = reach(radius_m) ** 2
    is_known_match = F.col("other_x").isNull()
    needs_distance_check = farthest_in_box("other_") >= max_distance_squared
    in_range = candidates.filter(
        is_known_match | (nearest_in_box("other_") < max_distance_squared)
    )
    return in_range.withColumns(
        {axis: F.when(needs_distance_check, F.col(axis)) for axis in OTHER_AXES}
    )


def is_within_radius(radius_m: int) -> Column:
    """Check whether a pair is within ``radius_m``. A null ``other_x`` marks a known match."""
    return F.col("other_x").isNull() | (
        chord_squared("", "other_") < reach(radius_m) ** 2
    )
