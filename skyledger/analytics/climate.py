"""Climate statistics per district: daily cycle, wind rose and baseline temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.times import HOUR, SLOT, local_slot_of_day
from skyledger.functions.weather import is_wet, plausible, wind_sector
from skyledger.operators.quantiles import MAX_GROUP_ROWS_PER_TASK, exact_quantiles
from skyledger.operators.readings import daily_temperatures, filter_timestamped_readings
from skyledger.operators.skew import LargeGroups
from skyledger.runtime import cached, stage

_CYCLE_QUANTILES = {"p10_temp": 0.1, "median_temp": 0.5, "p90_temp": 0.9}


def daily_cycle_profile(
    observations: DataFrame,
    zone: str = ZONE,
    group_limit: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Compute temperature mean, quantiles and wet share per district and local three-hour slot."""
    keys = ["district", "local_hour"]
    local_hour = local_slot_of_day("timestamp", zone) * (SLOT // HOUR)
    readings = filter_timestamped_readings(observations).withColumn(
        "local_hour", local_hour
    )
    aggs = [
        F.count("*").alias("readings"),
        F.avg("temp").alias("mean_temp"),
        F.avg(is_wet().cast("int")).alias("wet_share"),
    ]
    large_groups = LargeGroups.find(readings.groupBy(*keys).count(), group_limit)
    profile = exact_quantiles(
        readings, large_groups, "temp", list(_CYCLE_QUANTILES.values()), aggs
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_CYCLE_QUANTILES)
    )
    return profile.select(*keys, "readings", "mean_temp", *quantile_cols, "wet_share")


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute wind frequency and mean and maximum speed per district and compass sector."""
    sector = wind_sector(F.col("wind_speed"), F.col("wind_deg")).alias("sector")
    sector_stats = (
        observations.filter(plausible("wind_speed") & plausible("wind_deg"))
        .groupBy("district", sector)
        .agg(
            F.count("*").alias("readings"),
            F.avg("wind_speed").alias("mean_speed"),
            F.max("wind_speed").alias("max_speed"),
        )
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("district"))
    return sector_stats.select(
        "district",
        "sector",
        "readings",
        share.alias("share"),
        "mean_speed",
        "max_speed",
    )


def district_levels(
    history: DataFrame, sweeps: int = 10, group_limit: int = MAX_GROUP_ROWS_PER_TASK
) -> DataFrame:
    """Estimate each district's temperature ``level`` after removing per-date effects.

    Applies Tukey's median polish to the district-by-date table of daily means. The table is
    partitioned by district once, and each sweep joins only one effect per date back to it.
    """
    spark = history.sparkSession
    daily = (
        daily_temperatures(history)
        .repartition("district")
        .sortWithinPartitions("district")
    )
    with cached(daily) as cached_daily:
        large_groups = LargeGroups.find(
            cached_daily.groupBy("date").count(), group_limit
        )
        adjusted = cached_daily.withColumn("effect", F.lit(0.0))
        level = F.median(F.col("temp") - F.col("effect"))
        for _ in range(sweeps - 1):
            residual = F.col("temp") - level.over(Window.partitionBy("district"))
            residuals = adjusted.select("date", residual.alias("residual"))
            medians = exact_quantiles(residuals, large_groups, "residual", [0.5])
            effects = medians.select("date", F.col("quantiles")[0].alias("effect"))
            adjusted = cached_daily.join(stage(effects, "effects"), "date")
        levels = adjusted.groupBy("district").agg(
            F.count("*").alias("days"),
            F.median("temp").alias("raw_median"),
            level.alias("level"),
        )
        return stage(levels, "levels")
