"""Time series reports on each district's readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    SLOTS_PER_DAY,
    slot_of,
    slot_start,
    time_of_day,
)
from skyledger.operators.readings import slot_temperatures, filter_timestamped_readings
from skyledger.operators.skew import join_lookup


def resample(observations: DataFrame, max_gap: int = 12 * HOUR) -> DataFrame:
    """Resample each district's temperature at every slot start between its first and last reading.

    A value is ``observed``, ``interpolated`` across a gap of at most ``max_gap`` microseconds, or
    ``missing``. Only each slot's first and last readings are needed, so only those are sorted.
    """
    readings = (
        filter_timestamped_readings(observations)
        .groupBy("district", "timestamp")
        .agg(F.avg("temp").alias("temp"))
        .withColumn("at", F.unix_micros("timestamp"))
    )
    slots = readings.groupBy("district", slot_of("timestamp").alias("slot")).agg(
        F.min("at").alias("next_at"),
        F.min_by("temp", "at").alias("next_temp"),
        F.max("at").alias("at"),
        F.max_by("temp", "at").alias("temp"),
    )
    window = Window.partitionBy("district").orderBy("slot")
    previous = F.lag(F.struct("slot", "at", "temp")).over(window)
    # Generate a row for each slot and for any empty slots immediately before it.
    slot_range = F.sequence(F.coalesce(F.col("previous.slot") + 1, "slot"), "slot")
    grid = slots.withColumn("previous", previous).withColumn(
        "slot", F.explode(slot_range)
    )

    instant = slot_start(F.col("slot"))
    is_observed = F.col("next_at") == F.unix_micros(instant)
    gap = F.col("next_at") - F.col("previous.at")
    fraction = (F.unix_micros(instant) - F.col("previous.at")) / gap
    interpolated = (
        F.col("previous.temp")
        + (F.col("next_temp") - F.col("previous.temp")) * fraction
    )
    can_interpolate = gap <= max_gap
    kind = (
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return grid.filter(is_observed | gap.isNotNull()).select(
        "district",
        instant.alias("instant"),
        F.when(is_observed, F.col("next_temp"))
        .when(can_interpolate, interpolated)
        .alias("temp"),
        kind.alias("kind"),
    )


def temperature_anomalies(
    observations: DataFrame, lookback_days: int = 14, z_threshold: float = 3.0
) -> DataFrame:
    """Detect anomalous slot temperatures by z-score against the same time of day on earlier days.

    The baseline needs values on at least half of the previous ``lookback_days``, and a standard
    deviation above 0.1 to rule out stuck sensors.
    """
    baseline_window = (
        Window.partitionBy("district", time_of_day("slot"))
        .orderBy("slot")
        .rangeBetween(-lookback_days * SLOTS_PER_DAY, -1)
    )
    with_baseline = slot_temperatures(observations).withColumns(
        {
            "baseline_days": F.count("temp").over(baseline_window).cast("int"),
            "baseline_mean": F.avg("temp").over(baseline_window),
            "baseline_sd": F.stddev_samp("temp").over(baseline_window),
        }
    )
    has_baseline = (F.col("baseline_days") >= lookback_days / 2) & (
        F.col("baseline_sd") > 0.1
    )
    z_score = F.when(
        has_baseline, (F.col("temp") - F.col("baseline_mean")) / F.col("baseline_sd")
    )
    scored = with_baseline.withColumns(
        {"slot": slot_start(F.col("slot")), "z": z_score}
    )
    return scored.filter(F.abs("z") > z_threshold)


def condition_transitions(observations: DataFrame) -> DataFrame:
    """Compute condition transition counts and shares between a district's consecutive slots."""
    latest_condition = F.min(F.struct(-F.unix_micros("timestamp"), "condition"))[
        "condition"
    ]
    conditions = (
        observations.filter(F.col("timestamp").isNotNull())
        .withColumn("condition", F.trim(F.lower("weather_main")))
        .groupBy(slot_of("timestamp").alias("slot"), "district")
        .agg(latest_condition.alias("condition"))
    )
    window = Window.partitionBy("district").orderBy("slot")
    is_consecutive = F.lead("slot").over(window) == F.col("slot") + 1
    pairs = conditions.select(
        F.col("condition").alias("from_condition"),
        F.when(is_consecutive, F.lead("condition").over(window)).alias("to_condition"),
    )
    counts = (
        pairs.dropna().groupBy(*pairs.columns).agg(F.count("*").alias("transitions"))
    )
    outgoing = counts.groupBy("from_condition").agg(
        F.sum("transitions").alias("outgoing")
    )
    share = (F.col("transitions") / F.col("outgoing")).alias("share")
    return join_lookup(counts, outgoing, ["from_condition"]).select(
        *counts.columns, share
    )
