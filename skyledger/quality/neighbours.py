"""Detect spatial temperature outliers by comparing nearby locations in the same time slot.

Locations are static, so they are assigned to spatial tiles once. Each tile receives the daily
profiles of the locations in and around it and compares them locally, without shuffling pairs.

In dense tiles, the cost per slot would be quadratic in the number of locations. Two exact
optimisations avoid this: count-based pruning rules out most values without computing a median,
and the remaining candidates share the work for their common neighbours.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, reach
from skyledger.functions.times import SLOTS_PER_DAY, floor_div, slot_start
from skyledger.operators.grid import (
    CELL,
    bounding_box,
    join_nearby_boxes,
    locations_to_points,
    points_near_boxes,
    explode_nearby_cells,
)
from skyledger.operators.linkage import clique_id
from skyledger.operators.narrowing import (
    MAX_PAIRS,
    OTHER_AXES,
    area_id,
    is_within_radius,
    narrowed_pairs,
    prune_by_bounding_box,
)
from skyledger.operators.readings import daily_slot_profiles, slot_temperatures
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage

MIN_NEIGHBOURS = 3

_AREA_KEY = ["slot", "clique"]
_BAND_KEY = [*_AREA_KEY, "degree"]
_BINS_PER_DEGREE = 1024
_TILE_RADII = 4
_TILE_DAYS = 32
# Number of pairs compared in a tile's arrays that count as one joined pair against ``max_pairs``.
_ARRAY_PAIRS_FACTOR = 64
_MEDIANS_SCHEMA = (
    "name string, slot long, temp double, neighbours long, neighbour_median double"
)


def neighbour_check(
    locations: DataFrame,
    observations: DataFrame,
    radius_m: int = 10_000,
    threshold: int = 4,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Find slots where a location is over ``threshold`` degrees from its neighbours' median."""
    tiles = stage(
        _assign_tiles(locations_to_points(locations), radius_m, max_pairs), "tiles"
    )
    dense_tiles = tiles.filter("crowded")
    sparse_tiles = tiles.filter(~F.col("crowded"))
    medians = _tile_medians(sparse_tiles, observations, radius_m, threshold)
    if not dense_tiles.isEmpty():
        dense_medians = _dense_tile_medians(
            dense_tiles, observations, radius_m, threshold, max_pairs
        )
        medians = medians.unionByName(dense_medians)
    candidates = medians.withColumn("slot", slot_start(F.col("slot")))
    is_outlier = F.abs(F.col("temp") - F.col("neighbour_median")) > threshold
    return candidates.filter((F.col("neighbours") >= MIN_NEIGHBOURS) & is_outlier)


def _assign_tiles(points: DataFrame, radius_m: int, max_pairs: int) -> DataFrame:
    """Assign each point to its ``own`` tile and those in range; flag dense tiles as ``crowded``."""
    tile_size = _TILE_RADII * reach(radius_m)
    own_cell = F.array(*(F.floor(F.col(axis) / tile_size) for axis in AXES))
    members = explode_nearby_cells(points, reach(radius_m), tile_size)
    members = members.withColumn("own", F.array(*CELL) == own_cell)
    is_dense = F.count("*") > math.sqrt(_ARRAY_PAIRS_FACTOR * max_pairs)
    tiles = members.groupBy(*CELL).agg(
        is_dense.alias("crowded"), F.bool_or("own").alias("used")
    )
    return join_lookup(members, tiles.filter("used").drop("used"), CELL)


def _tile_medians(
    tiles: DataFrame, observations: DataFrame, radius_m: int, threshold: int
) -> DataFrame:
    """Return outliers and their neighbour medians, computed per tile and ``_TILE_DAYS`` period."""
    max_distance_sq = reach(radius_m) ** 2

    def find_outliers(batch: pa.Table) -> pa.Table:
        name_codes = (
            batch["name"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        _, first_row, location_idx = np.unique(
            name_codes, return_index=True, return_inverse=True
        )
        dates, date_idx = np.unique(batch["day"].to_numpy(), return_inverse=True)
        slots = (dates[:, None] * SLOTS_PER_DAY + np.arange(SLOTS_PER_DAY)).ravel()
        flat_temps = (
            batch["temps"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        temps = np.full((len(first_row), len(dates), SLOTS_PER_DAY), np.nan)
        temps[location_idx, date_idx] = flat_temps.reshape(-1, SLOTS_PER_DAY)
        temps = temps.reshape(len(first_row), -1)
        locations = batch.take(first_row)
        coords = np.stack([locations[axis].to_numpy() for axis in AXES], axis=1)

        counts = np.zeros(temps.shape, np.int64)
        medians = np.full(temps.shape, np.nan)
        for i in np.flatnonzero(locations["own"].to_numpy()):
            is_neighbour = np.square(coords - coords[i]).sum(axis=1) < max_distance_sq
            is_neighbour[i] = False
            if is_neighbour.any():
                # Missing values (NaN) sort last.
                sorted_temps = np.sort(temps[is_neighbour], axis=0)
                counts[i] = count = np.count_nonzero(~np.isnan(sorted_temps), axis=0)
                median_idx = np.stack([(count - 1) // 2, count // 2])
                medians[i] = np.take_along_axis(sorted_temps, median_idx, axis=0).mean(
                    axis=0
                )
        outlier_idx = np.nonzero(np.abs(temps - medians) > threshold)
        columns = [
            locations["name"].take(outlier_idx[0]),
            slots[outlier_idx[1]],
            temps[outlier_idx],
            counts[outlier_idx],
            medians[outlier_idx],
        ]
        return pa.table(
            columns, names=["name", "slot", "temp", "neighbours", "neighbour_median"]
        )

    profiles = daily_slot_profiles(observations).withColumnRenamed("district", "name")
    tiled_profiles = profiles.join(tiles.drop("crowded").hint("merge"), "name")
    tiled_profiles = tiled_profiles.withColumn(
        "period", floor_div(F.col("day"), _TILE_DAYS)
    )
    return tiled_profiles.groupBy(*CELL, "period").applyInArrow(
        find_outliers, _MEDIANS_SCHEMA
    )


def _dense_tile_medians(
    tiles: DataFrame,
    observations: DataFrame,
    radius_m: int,
    threshold: int,
    max_pairs: int,
) -> DataFrame:
    """Compute the neighbour median for each candidate outlier. Supports tiles of any size."""
    points = tiles.groupBy("name", *AXES).agg(F.bool_or("own").alias("own"))
    points = points.withColumn("clique", clique_id(radius_m))
    values = slot_temperatures(observations).withColumnRenamed("district", "name")
    values = values.join(points, "name").withColumn("degree", F.floor("temp"))
    values = stage(values, "slot-temperatures")
    bands = _find_candidate_bands(values, radius_m, threshold)
    candidates = values.filter("own").drop("own").join(bands, _BAND_KEY, "left_semi")
    candidates = stage(
        candidates.withColumn("area", area_id(_AREA_KEY)), "doubtful-values"
    )

    boxes = candidates.groupBy("slot", "area").agg(*bounding_box())
    nearby = points_near_boxes(
        boxes, values.select("slot", "temp", *AXES), radius_m, on=["slot"]
    )
    nearby = nearby.select("area", "other_temp", *OTHER_AXES, F.lit(1).alias("places"))
    pairs = narrowed_pairs(
        candidates, nearby, lambda df: _compress_neighbours(df, radius_m), max_pairs
    )

    # Each location is also paired with itself, so subtract that match from the counts.
    location_window = Window.partitionBy("name", "slot")
    self_count = (F.col("other_temp") >= F.col("temp")).cast("int")
    ranked = pairs.filter(is_within_radius(radius_m)).withColumns(
        {
            "neighbours": F.sum("places").over(location_window) - 1,
            "rank": F.sum("places").over(location_window.orderBy("other_temp"))
            - self_count,
        }
    )
    midpoint_offset = 2 * F.col("rank") - F.col("neighbours")
    median_low, median_high = (
        F.min(F.when(midpoint_offset >= min_offset, F.col("other_temp")))
        for min_offset in (0, 1)
    )
    return ranked.groupBy("name", "slot", "temp", "neighbours").agg(
        ((median_low + median_high) / 2).alias("neighbour_median")
    )


def _find_candidate_bands(
    values: DataFrame, radius_m: int, threshold: int
) -> DataFrame:
    """Return the (slot, clique, whole degree) bands that may contain outliers, with bounding boxes.

    The median can deviate beyond the threshold only if at least half of the neighbours do so in the
    same direction. Bands in range give an upper bound on the number of such neighbours, and the
    value's own clique gives a lower bound on the rest.
    """
    bands = values.groupBy(*_BAND_KEY).agg(
        F.count("*").alias("places"), *bounding_box()
    )
    degree_diff = F.col("other_degree") - F.col("degree")
    conditions = {
        "warmer": degree_diff >= threshold,
        "cooler": degree_diff <= -threshold,
        "close": (F.abs(degree_diff) < threshold)
        & (F.col("other_clique") == F.col("clique")),
    }
    counts = (
        join_nearby_boxes(bands, radius_m, on=["slot"])
        .filter(conditions["warmer"] | conditions["cooler"] | conditions["close"])
        .groupBy(*bands.columns)
        .agg(
            *(
                F.sum(F.when(condition, F.col("other_places"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    min_count = F.greatest(F.col("close") - 1, F.lit(MIN_NEIGHBOURS / 2))
    return counts.filter(F.greatest("warmer", "cooler") >= min_count).select(
        *bands.columns
    )


def _compress_neighbours(nearby: DataFrame, radius_m: int) -> DataFrame:
    """Aggregate neighbours into rows weighted by ``places``, preserving every median in an area.

    A histogram identifies values that lie below or above the median for every point in the area's
    bounding box, regardless of which boundary neighbours are in range. Only their side of the
    median matters, so they are merged.
    """
    nearest_bin = F.rint(F.col("other_temp") * _BINS_PER_DEGREE)
    binned = prune_by_bounding_box(nearby, radius_m).withColumn("bin", nearest_bin)
    histogram = binned.groupBy("area", "bin").agg(
        F.sum("places").alias("possible"),
        F.sum(F.when(F.col("other_x").isNull(), F.col("places")).otherwise(0)).alias(
            "certain"
        ),
    )
    area_window = Window.partitionBy("area")
    tail_exprs = []
    for order, sentinel in ((F.asc("bin"), -math.inf), (F.desc("bin"), math.inf)):
        running_window = area_window.orderBy(order)
        min_remaining = F.sum("certain").over(area_window) - F.sum("certain").over(
            running_window
        )
        tail_exprs.append(
            F.when(F.sum("possible").over(running_window) < min_remaining - 1, sentinel)
        )
    tail_lookup = histogram.select(
        "area", "bin", F.coalesce(*tail_exprs).alias("extreme")
    )
    return (
        join_lookup(binned, tail_lookup, ["area", "bin"])
        .groupBy(
            "area", F.coalesce("extreme", "other_temp").alias("other_temp"), *OTHER_AXES
        )
        .agg(F.sum("places").alias("places"))
    )
