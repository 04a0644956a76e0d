"""Summaries of the observation history by district, day and week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import SECOND, floor_div, parse_iso, week_start
from skyledger.functions.weather import is_wet, plausible
from skyledger.operators.locations import (
    filter_configured_locations,
    get_valid_locations,
)
from skyledger.operators.readings import (
    filter_dated_readings,
    filter_timestamped_readings,
)
from skyledger.runtime import evaluate_once


def daily_summary(history: DataFrame) -> DataFrame:
    """Compute daily count, temperature range, max dew point and latest timestamp per district."""
    temp, dew_point = (
        F.when(plausible(name), F.col(name)) for name in ("temp", "dew_point")
    )
    dated_rows = history.filter(F.col("date").isNotNull())
    return dated_rows.groupBy("district", "date").agg(
        F.count("*").alias("observations"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.max(dew_point).alias("max_dew_point"),
        F.max("timestamp").alias("last_reading"),
    )


def daylight_summary(history: DataFrame) -> DataFrame:
    """Compute daylight duration and mean day and night temperatures per district and date."""
    sun_times = F.struct(
        *(parse_iso(F.col(c), zone=None).alias(c) for c in ("sunrise", "sunset"))
    )
    sunrise = F.col("sun.sunrise")
    sunset = F.col("sun.sunset")
    readings = filter_timestamped_readings(history).filter(F.col("date").isNotNull())
    readings = readings.withColumn("sun", evaluate_once(sun_times)).filter(
        sunrise < sunset
    )
    is_daytime = (sunrise <= F.col("timestamp")) & (F.col("timestamp") < sunset)
    max_daylight_micros = F.max(F.unix_micros(sunset) - F.unix_micros(sunrise))
    return readings.groupBy("district", "date").agg(
        floor_div(max_daylight_micros, SECOND).alias("day_seconds"),
        F.count_if(is_daytime).alias("day_readings"),
        F.count_if(~is_daytime).alias("night_readings"),
        F.avg(F.when(is_daytime, F.col("temp"))).alias("day_temp"),
        F.avg(F.when(~is_daytime, F.col("temp"))).alias("night_temp"),
    )


def hottest_districts(
    history: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hottest configured districts per date, and when each first peaked."""
    peak = F.max(F.struct("temp", (-F.unix_micros("timestamp")).alias("earliness")))
    peaks = (
        filter_dated_readings(history)
        .groupBy("district", "date")
        .agg(peak.alias("peak"))
    )
    rank_window = Window.partitionBy("date").orderBy(F.desc("max_temp"), "district")
    return (
        filter_configured_locations(peaks, locations, "district")
        .withColumn("max_temp", F.col("peak.temp"))
        .select(
            "date",
            F.row_number().over(rank_window).alias("position"),
            "district",
            "max_temp",
            F.timestamp_micros(-F.col("peak.earliness")).alias("reached_at"),
        )
        .filter(F.col("position") <= top_n)
    )


def heat_spells(
    history: DataFrame, feels_like: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days reaching ``feels_like``, per district."""
    is_hot = (
        F.col("date").isNotNull()
        & plausible("feels_like")
        & (F.col("feels_like") >= feels_like)
    )
    hot_days = (
        history.filter(is_hot)
        .groupBy("district", "date")
        .agg(F.max("feels_like").alias("high"))
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(Window.partitionBy("district").orderBy("date"))
    spells = (
        hot_days.withColumn("spell", F.date_sub("date", row_number))
        .groupBy("district", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.max("high").alias("peak"),
            F.min_by("date", F.struct(-F.col("high"), "date")).alias("peak_date"),
        )
    )
    return spells.filter(F.col("days") >= min_days).drop("spell")


def dashboard_rollup(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up weekly totals per district, per one-degree grid cell and overall, plus a grand total.

    Readings are pre-aggregated by district and week before the location join and the rollup.
    """
    by_week = filter_dated_readings(history).groupBy(
        "district", week_start("date").alias("week")
    )
    weekly_stats = by_week.agg(
        F.count("*").alias("rows"),
        F.count_if(is_wet()).alias("wet"),
        F.min("temp").alias("low"),
        F.sum("temp").alias("total"),
        F.max("temp").alias("high"),
    )
    cell = F.concat_ws(":", F.floor("lat"), F.floor("lon"))
    cells = get_valid_locations(locations).select(
        F.col("name").alias("district"), cell.alias("cell")
    )
    level = F.get(
        F.lit(["district", "cell", "week", "all"]), F.bit_count(F.grouping_id())
    )
    rollup = (
        weekly_stats.join(cells, "district", "left")
        .fillna({"cell": "unplaced"})
        .rollup("week", "cell", "district")
        .agg(
            level.alias("level"),
            F.sum("rows").alias("readings"),
            F.sum("wet").alias("wet_readings"),
            F.count_distinct("district").alias("districts"),
            F.min("low").alias("min_temp"),
            (F.sum("total") / F.sum("rows")).alias("mean_temp"),
            F.max("high").alias("max_temp"),
        )
    )
    return rollup.select("level", *(name for name in rollup.columns if name != "level"))
