"""Plan provider requests for current-conditions polls and historical backfills."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.geo import format_coordinate
from skyledger.functions.times import (
    DAY,
    HOUR,
    floor_div,
    floor_to_hour,
    timestamp_literal,
    add_micros,
    slot_of,
    slot_start,
)
from skyledger.operators.skew import blocked_cross_join
from skyledger.runtime import union_all

# The provider's two endpoints.
CURRENT_ENDPOINT = "/2.5/weather"
HISTORY_ENDPOINT = "/3.0/onecall/timemachine"


@dataclass(frozen=True)
class BackfillPolicy:
    """Backfill request count and interval per location, and the cold-start offset if it has no data."""

    steps: int = 40
    step_hours: int = 3
    cold_start_days: int = 5
    zone: str = ZONE

    def __post_init__(self) -> None:
        if self.steps < 1 or self.step_hours < 1:
            raise ValueError("a backfill needs at least one step of at least one hour")


def _path(endpoint: str, *query_parts: Column) -> Column:
    lat = format_coordinate(F.col("lat"))
    lon = format_coordinate(F.col("lon"))
    base_parts = (F.lit(f"{endpoint}?lat="), lat, F.lit("&lon="), lon)
    return F.concat(*base_parts, *query_parts, F.lit("&units=metric"))


def single_poll_schedule(spark: SparkSession, scheduled_at: datetime) -> DataFrame:
    """Return a schedule containing a single poll."""
    return spark.range(1).select(timestamp_literal(scheduled_at).alias("requested_at"))


def build_current_requests(locations: DataFrame, polls: DataFrame) -> DataFrame:
    """Build one request per location and poll ``requested_at``. Paths never include the API key."""
    paths = locations.select("name", _path(CURRENT_ENDPOINT).alias("path"))
    requests = blocked_cross_join(paths, polls.select("requested_at"))
    return requests.select("name", "requested_at", "path")


def build_history_requests(plan: DataFrame) -> DataFrame:
    """Replace the coordinates of a backfill plan with each request's epoch ``dt`` and ``path``."""
    path = _path(HISTORY_ENDPOINT, F.lit("&dt="), F.col("dt").cast("string"))
    requests = plan.withColumn("dt", F.unix_seconds("requested_at"))
    return requests.withColumn("path", path).drop("lat", "lon")


def high_water_marks(observations: DataFrame) -> DataFrame:
    """Return each district's latest timestamp as ``mark``, so a backfill refreshes recent days."""
    return observations.groupBy("district").agg(F.max("timestamp").alias("mark"))


def low_water_marks(observations: DataFrame) -> DataFrame:
    """Return each district's earliest timestamp as ``mark``, so a backfill extends the history."""
    return observations.groupBy("district").agg(F.min("timestamp").alias("mark"))


def join_high_water_marks(locations: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Left join each location to its ``mark`` by exact name. Unconfigured districts are dropped."""
    return locations.join(
        watermarks.withColumnRenamed("district", "name"), "name", "left"
    )


def backfill_anchor(watermark: Column, now: datetime, policy: BackfillPolicy) -> Column:
    """Return the hour that a backfill counts back from.

    This is the watermark's hour or, if it is null, ``policy.cold_start_days`` before that of ``now``.
    """
    current_hour = floor_to_hour(timestamp_literal(now), policy.zone)
    cold_start = add_micros(current_hour, -policy.cold_start_days * DAY)
    return F.coalesce(floor_to_hour(watermark, policy.zone), cold_start)


def backfill_grid(
    locations: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    policy: BackfillPolicy = BackfillPolicy(),
) -> DataFrame:
    """Generate evenly spaced request timestamps before each location's anchor, newest first."""
    anchors = join_high_water_marks(locations, watermarks).select(
        *locations.columns,
        F.col("mark").isNull().alias("cold"),
        backfill_anchor(F.col("mark"), now, policy).alias("anchor"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(policy.steps))).alias("step")
    offset_micros = F.col("step").cast("bigint") * -policy.step_hours * HOUR
    grid = anchors.select(*locations.columns, steps, "cold", "anchor")
    return grid.withColumn("requested_at", add_micros("anchor", offset_micros))


def count_redundant_requests(plan: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the planned requests per location that existing readings make redundant.

    A request is ``stored`` if a reading has the same timestamp, ``covered`` if one is elsewhere in
    the same polling slot, and otherwise ``needed``.
    """
    readings = observations.selectExpr("district AS name", "timestamp", "1 AS known")
    combined_df = union_all(
        [readings, plan.selectExpr("name", "requested_at AS timestamp", "1 AS asked")]
    )
    has_reading = F.count("known") > 0
    n_requests = F.count("asked")
    by_timestamp = combined_df.groupBy("name", "timestamp").agg(
        has_reading.alias("known"), n_requests.alias("asked")
    )
    slot_counts = by_timestamp.groupBy("name", slot_of("timestamp")).agg(
        F.sum("asked").alias("requests"),
        F.sum(F.col("asked") * F.col("known").cast("int")).alias("stored"),
        F.when(F.bool_or("known"), 0).otherwise(F.sum("asked")).alias("needed"),
    )
    by_name = slot_counts.filter(F.col("requests") > 0).groupBy("name")
    totals = by_name.agg(
        *(F.sum(name).alias(name) for name in ("requests", "stored", "needed"))
    )
    n_covered = F.col("requests") - F.col("stored") - F.col("needed")
    return totals.select(
        "name", "requests", "stored", n_covered.alias("covered"), "needed"
    )


def gap_grid(
    locations: DataFrame, observations: DataFrame, max_slots: int = 40
) -> DataFrame:
    """Return up to ``max_slots`` of each location's most recent polling slots without a reading.

    The expected range runs from the first to the last reading across all districts.
    ``missing_slots`` is a location's total number of empty slots. A location has at most eight
    filled slots per day, regardless of its row count.
    """
    timestamped_df = observations.filter(F.col("timestamp").isNotNull())
    first = slot_of(F.min("timestamp"))
    last = slot_of(F.max("timestamp"))
    slot_range = timestamped_df.agg(
        F.struct(first.alias("first"), last.alias("last"))
    ).scalar()
    filled_slots = _filled_slots(timestamped_df)
    coverage = locations.join(filled_slots, "name", "left").withColumns(
        {"filled": F.coalesce("filled", F.array()), "span": slot_range}
    )
    # A lookback of the filled slot count plus max_slots always covers enough empty slots.
    earliest_slot = F.greatest(
        "span.first", F.col("span.last") - F.size("filled") - max_slots
    )
    empty_slots = F.array_except(
        F.sequence("span.last", earliest_slot, F.lit(-1)), "filled"
    )
    n_missing = F.col("span.last") - F.col("span.first") + 1 - F.size("filled")
    return coverage.select(
        *locations.columns,
        n_missing.alias("missing_slots"),
        F.posexplode(F.slice(empty_slots, 1, max_slots)).alias("index", "slot"),
    ).select(
        *locations.columns,
        (F.col("index") + 1).alias("priority"),
        slot_start(F.col("slot")).alias("requested_at"),
        "missing_slots",
    )


def _filled_slots(observations: DataFrame) -> DataFrame:
    """Return each district's slots that have a reading. Slots are shuffled as 64-bit bitmaps."""
    slots = observations.select(
        F.col("district").alias("name"), slot_of("timestamp").alias("slot")
    )
    bitmaps = slots.groupBy("name", floor_div(F.col("slot"), 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(pmod(slot, 64))))").alias("bits")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("bits", bit) == 1
    )
    filled_slots = F.transform(set_bits, lambda bit: F.col("word") * 64 + bit)
    return bitmaps.groupBy("name").agg(
        F.flatten(F.collect_list(filled_slots)).alias("filled")
    )
