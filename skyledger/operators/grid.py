"""A grid of cubic cells covering the Earth, used to express proximity searches as equi-joins.

* A *point* is a row with ``x``, ``y`` and ``z`` (see ``functions.geo``).
* A *box* is the bounding box of a set of points: ``low_x`` to ``high_x`` and so on.
* A *clique* is a cell small enough that all its points are within the radius of each other.

After a join, right-side columns are prefixed with ``other_``. The ``on`` parameter lists additional
join keys, such as a date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    norm_squared,
    to_cartesian,
    reach,
)
from skyledger.operators.locations import get_valid_locations

CELL = ("cell_x", "cell_y", "cell_z")


def locations_to_points(locations: DataFrame) -> DataFrame:
    """Return the ``name`` and Cartesian coordinates of each valid location."""
    return (
        get_valid_locations(locations)
        .withColumns(to_cartesian(F.col("lat"), F.col("lon")))
        .drop("lat", "lon")
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``keep``."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def with_cell(
    points: DataFrame, cell_size: Column | float, prefix: str = ""
) -> DataFrame:
    """Add the ``CELL`` columns for the coordinates whose names start with ``prefix``."""
    return points.withColumns(
        {c: F.floor(F.col(prefix + a) / cell_size) for c, a in zip(CELL, AXES)}
    )


def explode_nearby_cells(
    df: DataFrame,
    margin: Column | float,
    cell_size: Column | float,
    low_prefix: str = "",
    high_prefix: str = "",
) -> DataFrame:
    """Explode each point or bounding box into one row per ``CELL`` within ``margin``.

    ``low_prefix`` and ``high_prefix`` identify a box's corner columns. Cells entirely above or
    below the Earth's surface contain no points and are dropped.
    """
    for cell, axis in zip(CELL, AXES):
        lower = F.col(low_prefix + axis) - margin
        upper = F.col(high_prefix + axis) + margin
        cell_range = F.sequence(F.floor(lower / cell_size), F.floor(upper / cell_size))
        df = df.withColumn(cell, F.explode(cell_range))
    min_radius = F.sqrt(norm_squared("abs(cell_{axis} + 0.5D) - 0.5D")) * cell_size
    max_radius = F.sqrt(norm_squared("abs(cell_{axis} + 0.5D) + 0.5D")) * cell_size
    return df.filter(
        (min_radius <= EARTH_RADIUS_M + 1) & (max_radius >= EARTH_RADIUS_M - 1)
    )


def clique_cell_size(radius_m: int) -> float:
    """Return a cell side length that keeps any two points in a cell within ``radius_m``."""
    return reach(radius_m) / 1.7321


def bounding_box(low_prefix: str = "", high_prefix: str = "") -> list[Column]:
    """Return aggregates for the ``low_*`` and ``high_*`` bounds of a group of points or boxes."""
    lower_bounds = [F.min(low_prefix + axis).alias(f"low_{axis}") for axis in AXES]
    return lower_bounds + [
        F.max(high_prefix + axis).alias(f"high_{axis}") for axis in AXES
    ]


def nearest_in_box(point: str) -> Column:
    """Return the minimum squared distance from coordinates prefixed ``point`` to the row's box."""
    coord = point + "{axis}"
    return norm_squared(
        f"greatest(low_{{axis}} - {coord}, {coord} - high_{{axis}}, 0D)"
    )


def farthest_in_box(point: str) -> Column:
    """Return the maximum squared distance from coordinates prefixed ``point`` to the row's box."""
    coord = point + "{axis}"
    return norm_squared(f"greatest({coord} - low_{{axis}}, high_{{axis}} - {coord})")


def min_box_distance_squared() -> Column:
    """Return the minimum squared distance between the row's box and its ``other_`` box."""
    return norm_squared(
        "greatest(low_{axis} - other_high_{axis}, other_low_{axis} - high_{axis}, 0D)"
    )


def join_nearby_boxes(
    boxes: DataFrame, radius_m: int, on: Sequence[str] = ()
) -> DataFrame:
    """Self-join boxes within ``radius_m`` of each other, prefixing the right side with ``other_``.

    Each box summarises a clique cell, so join fan-out is bounded regardless of point density.
    """
    # Search cells consist of whole clique cells, so any corner of a box identifies its search cell.
    max_distance = reach(radius_m)
    cell_size = 4 * clique_cell_size(radius_m)
    probes = explode_nearby_cells(boxes, max_distance, cell_size, "low_", "high_")
    targets = prefix_columns(
        with_cell(boxes, cell_size, "low_"), "other_", keep=(*on, *CELL)
    )
    return (
        probes.join(targets, [*on, *CELL])
        .filter(min_box_distance_squared() < max_distance**2)
        .drop(*CELL)
    )


def points_near_boxes(
    boxes: DataFrame, points: DataFrame, radius_m: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join each box to the points (as ``other_*``) within ``radius_m`` of any part of the box."""
    max_distance = reach(radius_m)
    probes = explode_nearby_cells(
        boxes, max_distance, 2 * max_distance, "low_", "high_"
    )
    targets = prefix_columns(
        with_cell(points, 2 * max_distance), "other_", keep=(*on, *CELL)
    )
    within_radius = nearest_in_box("other_") < max_distance**2
    return probes.join(targets, [*on, *CELL]).filter(within_radius).drop(*CELL)
