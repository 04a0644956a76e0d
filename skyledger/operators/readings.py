"""Common views of an observation table, used as inputs to reports and models.

These aggregates reduce each district to at most eight rows (one per slot) or one row per day,
regardless of input size. A window over one district's aggregated rows is therefore bounded by the
number of days, even for a skewed catch-all name that holds a large share of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import SLOTS_PER_DAY, floor_div, slot_of, time_of_day
from skyledger.functions.weather import plausible
from skyledger.runtime import union_all
from skyledger.schemas import RECORD_COLUMNS


def union_observations(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Union the timestamped rows of both tables; ``stored`` is true for rows from ``history``."""
    combined_df = union_all(
        df.select(*RECORD_COLUMNS, F.lit(is_stored).alias("stored"))
        for df, is_stored in ((history, True), (raw, False))
    )
    return combined_df.filter(F.col("timestamp").isNotNull())


def filter_timestamped_readings(observations: DataFrame) -> DataFrame:
    """Return the rows with a timestamp and a plausible temperature."""
    return observations.filter(F.col("timestamp").isNotNull() & plausible("temp"))


def filter_dated_readings(history: DataFrame) -> DataFrame:
    """Return the rows with a date and a plausible temperature."""
    return history.filter(F.col("date").isNotNull() & plausible("temp"))


def daily_slot_profiles(observations: DataFrame) -> DataFrame:
    """Return ``temps`` per district and polling ``day``: eight slot means, null for empty slots."""
    readings = filter_timestamped_readings(observations).withColumn(
        "slot", slot_of("timestamp")
    )
    temps = (
        F.avg(F.when(time_of_day("slot") == n, F.col("temp")))
        for n in range(SLOTS_PER_DAY)
    )
    by_day = readings.groupBy(
        "district", floor_div(F.col("slot"), SLOTS_PER_DAY).alias("day")
    )
    return by_day.agg(F.array(*temps).alias("temps"))


def course_days_away(days: int) -> Column:
    """Return the district's ``temps`` at a signed offset of ``days``, or all nulls if missing."""
    offset_window = (
        Window.partitionBy("district").orderBy("day").rangeBetween(days, days)
    )
    return F.coalesce(
        F.first("temps").over(offset_window), F.array_repeat(F.lit(None), SLOTS_PER_DAY)
    )


def explode_slots(profiles: DataFrame) -> DataFrame:
    """Explode daily profiles into one row per non-null slot, with ``temp``, ``slot`` and ``phase``.

    ``phase`` is the slot's index within the day. Apply this last where possible, as shuffles and
    windows are much cheaper on daily rows.
    """
    slots = profiles.select("*", F.posexplode("temps").alias("phase", "temp")).dropna(
        subset="temp"
    )
    return slots.withColumn("slot", F.col("day") * SLOTS_PER_DAY + F.col("phase"))


def slot_temperatures(observations: DataFrame) -> DataFrame:
    """Return the mean ``temp`` per district and polling ``slot``, partitioned by district."""
    profiles = daily_slot_profiles(observations).repartition("district")
    return explode_slots(profiles).select("district", "slot", "temp")


def daily_temperatures(history: DataFrame) -> DataFrame:
    """Return the mean ``temp`` per district and ``date``."""
    return (
        filter_dated_readings(history)
        .groupBy("district", "date")
        .agg(F.avg("temp").alias("temp"))
    )
