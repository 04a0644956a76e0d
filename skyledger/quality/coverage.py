"""Freshness, completeness and name-matching checks for the configured locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.text import normalise_name
from skyledger.functions.times import (
    MAX_POLL_GAP,
    SECOND,
    SLOT,
    SLOTS_PER_DAY,
    floor_div,
    local_slot_of_day,
    add_micros,
    slot_of,
)
from skyledger.operators.locations import get_configured_names
from skyledger.operators.skew import join_lookup

STALE_AFTER = 2 * SLOT


def location_freshness(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the time range of each location's readings and its freshness ``state``.

    A location is ``cold`` if it has no readings, ``stale`` if it lags the latest reading across all
    districts by more than two polls, and otherwise ``fresh``.
    """
    time_ranges = observations.groupBy(F.col("district").alias("name")).agg(
        F.count("timestamp").alias("readings"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("newest"),
    )
    latest_timestamp = observations.agg(F.max("timestamp")).scalar()
    state = (
        F.when(F.col("newest").isNull(), "cold")
        .when(add_micros("newest", STALE_AFTER) < latest_timestamp, "stale")
        .otherwise("fresh")
    )
    location_stats = (
        get_configured_names(locations)
        .join(time_ranges, "name", "left")
        .fillna({"readings": 0})
    )
    return location_stats.withColumn("state", state)


def reporting_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps between a district's readings that are long enough to indicate a missed poll.

    A gap is longer than a slot, so only a slot's first and last readings can be gap boundaries.
    """
    timestamped = observations.filter(F.col("timestamp").isNotNull())
    slots = timestamped.groupBy("district", slot_of("timestamp").alias("slot")).agg(
        F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last")
    )
    gap_start = F.lag("last").over(Window.partitionBy("district").orderBy("slot"))
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    poll_intervals = floor_div(F.col("gap_seconds") * SECOND + SLOT // 2, SLOT)
    return (
        slots.select("district", gap_start.alias("gap_start"), "gap_end")
        .filter(gap_micros > MAX_POLL_GAP)
        .withColumn("gap_seconds", floor_div(gap_micros, SECOND))
        .withColumn("missed_polls", poll_intervals - 1)
    )


def daily_completeness(
    history: DataFrame, locations: DataFrame, zone: str = ZONE
) -> DataFrame:
    """Count the configured locations that reported in all, some or no slots of each stored date."""
    names = get_configured_names(locations).toDF("district")
    slot_bit = F.call_function(
        "shiftleft", F.lit(1), local_slot_of_day("timestamp", zone)
    )
    daily_slot_counts = (
        history.dropna(subset=["timestamp", "date"])
        .groupBy("district", "date")
        .agg(F.bit_count(F.bit_or(slot_bit)).alias("slots"))
        .join(names.withColumn("listed", F.lit(1)), "district", "left")
    )
    slot_count = F.col("slots") * F.coalesce("listed", F.lit(0))
    totals = daily_slot_counts.groupBy("date").agg(
        F.count_if(slot_count == SLOTS_PER_DAY).alias("complete"),
        F.count_if(slot_count.between(1, SLOTS_PER_DAY - 1)).alias("incomplete"),
        F.sum(slot_count).alias("filled"),
    )
    location_count = names.agg(F.count("*")).scalar()
    return totals.select(
        "date",
        "complete",
        "incomplete",
        (location_count - F.col("complete") - F.col("incomplete")).alias("silent"),
        F.try_divide("filled", location_count * SLOTS_PER_DAY).alias("coverage"),
    )


def match_district_names(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Match each stored district name to a configured name, exactly or after normalisation."""
    names = get_configured_names(locations)
    district_counts = observations.groupBy("district").agg(
        F.count("*").alias("readings")
    )
    name_lookup = (
        names.withColumn("folded", normalise_name(F.col("name")))
        .groupBy("folded")
        .agg(F.count("*").alias("candidates"), F.min("name").alias("candidate"))
    )
    candidate_count = F.coalesce("candidates", F.lit(0))
    match_type = (
        F.when(F.col("name").isNotNull(), "exact")
        .when(candidate_count == 1, "folded")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("none")
    )
    return (
        district_counts.join(names, F.col("district") == F.col("name"), "left")
        .withColumn("folded", normalise_name(F.col("district")))
        .transform(join_lookup, name_lookup, ["folded"], "left")
        .select(
            "district",
            "readings",
            candidate_count.alias("candidates"),
            match_type.alias("kind"),
            F.coalesce("name", F.when(candidate_count == 1, F.col("candidate"))).alias(
                "name"
            ),
        )
    )
