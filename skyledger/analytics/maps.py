"""Geospatial reports: location clusters, rain systems and interpolated temperatures."""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_squared,
    distance_m,
    to_cartesian,
)
from skyledger.functions.times import slot_of, slot_start
from skyledger.functions.weather import is_wet
from skyledger.operators.components import connected_components
from skyledger.operators.grid import locations_to_points
from skyledger.operators.linkage import clique_id, build_clique_edges
from skyledger.operators.locations import get_valid_locations
from skyledger.operators.narrowing import MAX_PAIRS
from skyledger.operators.proximity import may_have_dense_areas, sum_within_radius
from skyledger.operators.readings import daily_temperatures
from skyledger.operators.skew import blocked_cross_join, join_lookup
from skyledger.runtime import scratch_folder, scratch_scope, stage
from skyledger.sources.tables import scan_parquet, write_table

GRID_POINTS_PER_DEGREE = 20
# Distances to a grid point are clamped to this minimum when computing weights.
_MIN_WEIGHTING_DISTANCE_M = 100


def _with_connected_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = join_lookup(members, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def location_clusters(locations: DataFrame, radius_m: int = 3000) -> DataFrame:
    """Find single-linkage clusters at ``radius_m``, each labelled by its minimum location name."""
    points = locations_to_points(locations).withColumn("node", clique_id(radius_m))
    members = _with_connected_component(
        points, build_clique_edges(points, radius_m)
    ).select("name", "component")
    members = stage(members, "members")
    clusters = members.groupBy("component").agg(
        F.min("name").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"]).drop("component")


def rain_systems(
    locations: DataFrame, observations: DataFrame, radius_m: int = 5000
) -> DataFrame:
    """Summarise connected components of wet (location, slot) pairs adjacent in space or time."""
    wet_slots = (
        observations.filter(F.col("timestamp").isNotNull() & is_wet())
        .select(F.col("district").alias("name"), slot_of("timestamp").alias("slot"))
        .distinct()
        .join(locations_to_points(locations), "name")
        .withColumn("node", clique_id(radius_m, ["slot"]))
    )
    window = Window.partitionBy("name").orderBy("slot")
    is_consecutive = F.lag("slot").over(window) == F.col("slot") - 1
    cells = stage(
        wet_slots.withColumn(
            "earlier", F.when(is_consecutive, F.lag("node").over(window))
        ),
        "wet",
    )
    temporal_edges = (
        cells.select("earlier", "node").dropna().distinct().toDF("src", "dst")
    )
    edges = build_clique_edges(cells, radius_m, ["slot"]).unionByName(temporal_edges)

    per_location = _with_connected_component(cells, edges).groupBy("component", "name")
    per_location = per_location.agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.count("*").alias("cells"),
    )
    systems = per_location.groupBy("component").agg(
        slot_start(F.min("first")).alias("first_slot"),
        F.min(F.struct("first", "name"))["name"].alias("origin"),
        slot_start(F.max("last")).alias("last_slot"),
        F.sum("cells").alias("cells"),
        F.count("*").alias("places"),
    )
    return systems.drop("component")


def temperature_map(
    locations: DataFrame, history: DataFrame, radius_m: int = 10_000
) -> DataFrame:
    """Interpolate daily temperatures onto a regular grid by inverse-square distance weighting."""
    weight = F.pow(F.greatest("distance_m", F.lit(_MIN_WEIGHTING_DISTANCE_M)), -2)
    weights = _grid_points_near(get_valid_locations(locations), radius_m).select(
        F.col("name").alias("district"), "grid_y", "grid_x", weight.alias("weight")
    )
    weighted_mean = F.sum(F.col("weight") * F.col("temp")) / F.sum("weight")
    # Floating-point rounding can push a weighted mean just outside the range of its inputs.
    clamped = F.least(F.greatest(weighted_mean, F.min("temp")), F.max("temp"))
    return (
        daily_temperatures(history)
        .join(weights, "district")
        .groupBy("date", "grid_y", "grid_x")
        .agg(F.count("*").alias("places"), clamped.alias("temp"))
    )


def _grid_points_near(locations: DataFrame, radius_m: int) -> DataFrame:
    """Explode each location's coordinates into one row per grid point within ``radius_m``."""
    per_degree = GRID_POINTS_PER_DEGREE
    y_limit = F.lit(90 * per_degree)
    x_limit = F.lit(180 * per_degree)
    radius_rad = (radius_m + 1) / EARTH_RADIUS_M
    lat = F.col("lat")
    lon = F.col("lon")
    lat_delta = math.degrees(radius_rad)
    grid_rows = F.sequence(
        F.greatest(F.floor((lat - lat_delta) * per_degree), -y_limit),
        F.least(F.ceil((lat + lat_delta) * per_degree), y_limit),
    )
    lon_delta = F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(lat))))
    covers_pole = F.abs(lat) + lat_delta >= 90 - 1e-9
    grid_columns = F.when(covers_pole, F.sequence(-x_limit, x_limit - 1)).otherwise(
        F.sequence(
            F.floor((lon - lon_delta) * per_degree),
            F.ceil((lon + lon_delta) * per_degree),
        )
    )
    wrapped_x = F.pmod(F.col("column") + x_limit, 2 * x_limit) - x_limit
    grid_point = to_cartesian(
        F.col("grid_y") / per_degree, F.col("grid_x") / per_degree
    )
    return (
        locations.withColumns(to_cartesian(lat, lon))
        .withColumn("row", F.explode(grid_rows))
        .withColumn("column", F.explode(grid_columns))
        .withColumns(
            {"grid_y": F.col("row").cast("int"), "grid_x": wrapped_x.cast("int")}
        )
        .withColumns({f"point_{axis}": value for axis, value in grid_point.items()})
        .withColumn("distance_m", distance_m(chord_squared("", "point_")))
        .filter(F.col("distance_m") <= radius_m)
    )


def fill_from_neighbours(
    locations: DataFrame,
    history: DataFrame,
    radius_m: int = 3000,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Impute missing daily temperatures by breadth-first search from the reporting locations.

    A location gets the mean of its neighbours in the first round in which any has a value. Those
    values can only come from the previous round, so each round searches only around that frontier
    and writes only newly filled rows. Locations with identical coordinates always get the same
    result, so they are processed as one site.
    """
    daily = stage(
        daily_temperatures(history).withColumnRenamed("district", "name"), "daily"
    )
    points = stage(locations_to_points(locations), "points")
    expected = blocked_cross_join(points, daily.select("date").distinct())
    missing = stage(expected.join(daily, ["name", "date"], "left_anti"), "silent")

    site_keys = ["date", *AXES]
    sites = stage(
        missing.groupBy(*site_keys).agg(F.count("*").alias("places")), "sites"
    )
    observed_by_site = daily.join(points, "name").groupBy(*site_keys)
    frontier = observed_by_site.agg(
        F.sum("temp").alias("total"), F.count("*").alias("sources")
    )
    pair_limit = (
        max_pairs if may_have_dense_areas(points, radius_m, max_pairs) else None
    )
    rounds_dir = scratch_folder(points.sparkSession, "waves")
    recent_rounds = []
    for fill_round in count(1):
        with scratch_scope():
            neighbour_sums = sum_within_radius(
                sites, frontier, radius_m, ["date"], pair_limit
            )
            # Any already-filled site next to the frontier was filled in the last two rounds.
            for previous_round in recent_rounds:
                neighbour_sums = neighbour_sums.join(
                    previous_round, site_keys, "left_anti"
                )
            fill_cols = {
                "temp": F.col("total") / F.col("sources"),
                "fill_round": F.lit(fill_round),
            }
            imputed = write_table(
                neighbour_sums.withColumns(fill_cols), f"{rounds_dir}/{fill_round}"
            )
        if imputed.isEmpty():
            break
        recent_rounds = [*recent_rounds[-1:], imputed]
        total = F.col("temp") * F.col("places")
        frontier = imputed.select(
            *site_keys, total.alias("total"), F.col("places").alias("sources")
        )
    filled = missing.join(
        scan_parquet(points.sparkSession, rounds_dir, imputed.schema), site_keys, "left"
    )
    return filled.select("date", "name", "temp", "fill_round", "sources")
