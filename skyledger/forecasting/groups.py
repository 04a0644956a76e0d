"""Cluster districts by their daily temperature profiles."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.times import SLOTS_PER_DAY, slot_of, time_of_day
from skyledger.operators.readings import filter_timestamped_readings
from skyledger.runtime import array_literal, stage

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33
# Squared distances below this are rounding error.
_SAME_PROFILE_TOLERANCE = 1e-20


def daily_profiles(observations: DataFrame) -> DataFrame:
    """Return the mean temperature per slot of the day, for districts with all eight slots."""
    readings = filter_timestamped_readings(observations).withColumn(
        "phase", time_of_day(slot_of("timestamp"))
    )
    slot_means = (
        F.avg(F.when(F.col("phase") == n, F.col("temp"))) for n in range(SLOTS_PER_DAY)
    )
    profiles = readings.groupBy("district").agg(F.array(*slot_means).alias("profile"))
    total = F.aggregate("profile", F.lit(0.0), lambda acc, temp: acc + temp)
    return profiles.withColumn("mean_temp", total / SLOTS_PER_DAY).dropna(
        subset="mean_temp"
    )


def climate_groups(
    observations: DataFrame, num_clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Run k-means on daily profiles until the relative cost reduction is at most ``tolerance``.

    The initial clusters are equal-sized buckets ordered by mean temperature. The cost never
    increases, so the result is deterministic and no worse than the initial assignment. (MLlib's
    k-means does not accept initial centroids.) An empty cluster is reinitialised with the profile
    farthest from its centroid.
    """
    profiles = _assign_initial_clusters(daily_profiles(observations), num_clusters)
    centroids = [
        summary.centre
        for summary in _summarise_clusters(profiles.withColumn("cost", F.lit(0.0)))
    ]
    assignments, previous_cost = profiles, math.inf
    while centroids:
        assignments = _assign_clusters(profiles, centroids)
        summaries = _summarise_clusters(assignments)
        centroids = [summary.centre for summary in summaries]
        cost = sum(summary.cost for summary in summaries)
        farthest = max(summary.worst for summary in summaries)
        if len(centroids) < num_clusters and farthest.cost > _SAME_PROFILE_TOLERANCE:
            centroids.append(farthest.profile)
        elif cost >= (1 - tolerance) * previous_cost:
            break
        previous_cost = cost
    return assignments.select("district", "mean_temp", "cluster")


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and its squared distance as ``cost``."""

    def squared_distance(centroid):
        squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    costs = F.transform(array_literal(centroids, "array<double>"), squared_distance)
    nearest_cluster = (F.array_position("costs", F.array_min("costs")) - 1).cast("int")
    scored = profiles.withColumn("costs", costs)
    return scored.withColumns(
        {"cluster": nearest_cluster, "cost": F.array_min("costs")}
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect each cluster's centroid, total cost and farthest profile."""
    summaries = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[n]) for n in range(SLOTS_PER_DAY))).alias(
            "centre"
        ),
        F.sum("cost").alias("cost"),
        F.max(F.struct("cost", "profile")).alias("worst"),
    )
    return sorted(summaries.collect())


def _assign_initial_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column that splits profiles into equal-sized buckets by mean temperature.

    Rows are numbered within each range partition, then offset by the sizes of the preceding
    partitions. This gives a global rank without moving all rows to a single partition.
    """
    sorted_profiles = stage(profiles, "profiles").orderBy("mean_temp", "district")
    indexed = stage(
        sorted_profiles.withColumn("id", F.monotonically_increasing_id()), "ranked"
    )
    partition_id = F.shiftright("id", _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(n, 0) for n in range(max(row_counts, default=0) + 1)
        ),
    ]
    rank = array_literal(offsets, "bigint")[partition_id] + F.col("id") % (
        1 << _ROW_BITS
    )
    bucket_size, remainder = divmod(offsets[-1], num_clusters)
    boundaries = (i * bucket_size + min(i, remainder) for i in range(1, num_clusters))
    cluster = sum(((rank >= boundary).cast("int") for boundary in boundaries), F.lit(0))
    return indexed.withColumn("cluster", cluster).drop("id")
