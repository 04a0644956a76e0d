"""Positions and distances on a spherical Earth.

Positions are Cartesian coordinates ``(x, y, z)`` in metres from the Earth's centre. A grid over
that space has no discontinuity at the antimeridian and no singularity at the poles, and comparing
distances needs no trigonometry.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are in range; false for nulls and NaN."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude in degrees to ``x``, ``y`` and ``z`` columns."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def norm_squared(component_template: str) -> Column:
    """Return a vector's squared norm, given a SQL template for its component on each ``{axis}``."""
    terms = (component_template.format(axis=axis) for axis in AXES)
    return F.expr(" + ".join(f"({term}) * ({term})" for term in terms))


def chord_squared(left_prefix: str, right_prefix: str) -> Column:
    """Return the squared Euclidean distance between two positions, given their column prefixes."""
    return norm_squared(f"{left_prefix}{{axis}} - {right_prefix}{{axis}}")


def distance_m(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance, rounded to the nearest metre."""
    half_angle = F.asin(
        F.least(F.sqrt(squared_chord) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    )
    return F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5).cast("int")


def reach(radius_m: int) -> float:
    """Return the chord length below which rounded great-circle distance is at most ``radius_m``."""
    return 2 * EARTH_RADIUS_M * math.sin((radius_m + 0.5) / (2 * EARTH_RADIUS_M))


def format_coordinate(degrees: Column) -> Column:
    """Format ``degrees`` as the shortest decimal that round-trips: ``0.0003``, never ``3.0E-4``."""
    text = degrees.cast("string")
    # Before version 19, Java can format very small numbers with one more digit than necessary.
    rounded_text = F.format_string("%.15E", degrees)
    has_extra_digit = text.rlike(r"\.\d{16}") & (
        rounded_text.try_cast("double") == degrees
    )
    scientific = F.when(has_extra_digit, rounded_text).otherwise(text)
    digits = F.regexp_replace(F.substring_index(scientific, "E", 1), r"[-.]|0+$", "")
    zeros = F.repeat(
        F.lit("0"), F.substring_index(scientific, "E-", -1).try_cast("int") - 1
    )
    decimal_text = F.concat(F.when(degrees < 0, "-0.").otherwise("0."), zeros, digits)
    return F.when(text.contains("E-"), decimal_text).otherwise(text)
