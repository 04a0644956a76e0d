"""Time series anomaly checks per district: stuck readings and temperature spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, DAY, MAX_POLL_GAP, floor_div, add_micros
from skyledger.operators.readings import filter_timestamped_readings
from skyledger.operators.series import run_number, with_adjacent_values
from skyledger.operators.skew import estimate_task_count

MIN_STUCK_READINGS = 4
MIN_STUCK_DURATION = 9 * HOUR
SPIKE_THRESHOLD_DEGREES = 8.0


def stuck_readings(observations: DataFrame) -> DataFrame:
    """Find runs of readings with identical temperature, humidity and pressure.

    A run must have at least four readings and last at least nine hours. Segments are first found
    within each day. Only a day's first and last segments, and those that already meet the minimum
    duration, are then merged across the district's history: at most four per day.
    """
    num_partitions = estimate_task_count(observations)
    readings = (
        observations.filter(F.col("timestamp").isNotNull())
        .groupBy("timestamp", "district")
        .agg(F.max(F.struct("temp", "humidity", "pressure")).alias("measures"))
        .withColumn("day", floor_div(F.unix_micros("timestamp"), DAY))
        .repartition(num_partitions, "day", "district")
    )
    day_window = Window.partitionBy("day", "district").orderBy("timestamp")
    measures = F.col("measures")
    segments = (
        readings.withColumns(
            {
                "piece": run_number(
                    measures == F.lag(measures).over(day_window), day_window
                ),
                "closes": F.lead("timestamp").over(day_window).isNull(),
            }
        )
        .groupBy("district", "day", "piece", "measures")
        .agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count("*").alias("readings"),
            F.bool_or("closes").alias("closes"),
        )
    )
    is_first_segment = F.col("piece") == 1
    meets_min_duration = F.col("ended") >= add_micros("started", MIN_STUCK_DURATION)
    district_window = Window.partitionBy("district").orderBy("started")
    continues_run = is_first_segment & (
        measures == F.lag(measures).over(district_window)
    )
    runs = (
        segments.filter(is_first_segment | F.col("closes") | meets_min_duration)
        .repartition(num_partitions, "district")
        .withColumn("run", run_number(continues_run, district_window))
        .groupBy("district", "run", "measures")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("readings").alias("readings"),
        )
    )
    is_stuck = meets_min_duration & (F.col("readings") >= MIN_STUCK_READINGS)
    return runs.filter(is_stuck).select(
        "district", "started", "ended", "readings", "measures.*"
    )


def temperature_spikes(observations: DataFrame) -> DataFrame:
    """Find readings more than eight degrees above both adjacent polls, or as far below both."""
    event_micros = F.col("at")
    readings = (
        filter_timestamped_readings(observations)
        .groupBy("district", F.unix_micros("timestamp").alias("at"))
        .agg(F.max("temp").alias("temp"))
    )
    with_adjacent = with_adjacent_values(
        readings, ["district"], "at", [DAY], F.struct(event_micros, "temp")
    )
    deltas = [
        F.col("temp").cast("double") - F.col(f"{side}.temp")
        for side in ("before", "after")
    ]
    direction = F.when(F.least(*deltas) > SPIKE_THRESHOLD_DEGREES, "up")
    direction = direction.when(F.greatest(*deltas) < -SPIKE_THRESHOLD_DEGREES, "down")
    return (
        with_adjacent.filter(event_micros - F.col("before.at") <= MAX_POLL_GAP)
        .filter(F.col("after.at") - event_micros <= MAX_POLL_GAP)
        .filter(direction.isNotNull())
        .select(
            "district",
            F.timestamp_micros(event_micros).alias("timestamp"),
            "temp",
            F.col("before.temp").alias("temp_before"),
            F.col("after.temp").alias("temp_after"),
            direction.alias("direction"),
        )
    )
