"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import climate, daily, maps, sketches, timeline, trailing
from skyledger.operators.grid import locations_to_points
from skyledger.operators.proximity import nearest_neighbours
from skyledger.operators.readings import union_observations
from skyledger.runtime import scratch_folder
from skyledger.sources.tables import read_history, read_table, read_tables, write_table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "locations")


def daily_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics per district.

    Implausible values count as observations but are excluded from the minimums and maximums.
    """
    return daily.daily_summary(read_history(spark, data_dir))


def daylight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daylight duration and day and night temperatures per district and date.

    Splitting at sunrise and sunset instead of fixed hours keeps seasons and longitudes comparable.
    """
    return daily.daylight_summary(read_history(spark, data_dir))


def hottest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest configured districts per day.

    Unconfigured districts are excluded so that a spelling variant cannot rank a district twice.
    """
    return daily.hottest_districts(
        read_history(spark, data_dir), _locations(spark, data_dir)
    )


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days when a district's feels-like temperature reached 35 degrees.

    Sustained heat is more harmful than a brief peak.
    """
    return daily.heat_spells(read_history(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly totals by district, by grid cell and overall.

    Dashboards can drill down through the result without scanning the history.
    """
    return daily.dashboard_rollup(
        read_history(spark, data_dir), _locations(spark, data_dir)
    )


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour temperature range and mean at each reading.

    Unlike a calendar day, a trailing window is comparable at any time of day.
    """
    return trailing.trailing_day_stats(read_history(spark, data_dir))


def resample_three_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each district's temperatures to three-hour intervals.

    Poll times are irregular, but charts and models need evenly spaced values.
    """
    return timeline.resample(read_history(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature anomalies per district and time of day against the previous two weeks.

    The baseline uses only earlier data, so later readings never change an existing result.
    """
    return timeline.temperature_anomalies(read_history(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather condition transitions between consecutive polls.

    The transition probabilities show how persistent each condition is.
    """
    return timeline.condition_transitions(read_history(spark, data_dir))


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's typical temperature and probability of rain by time of day.

    The quantiles provide a normal range to plot current readings against.
    """
    return climate.daily_cycle_profile(read_history(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each district's wind readings by direction.

    Calm readings are counted separately because their direction is undefined.
    """
    return climate.wind_rose(read_history(spark, data_dir))


def district_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's baseline temperature, adjusted for day-to-day weather.

    A simple mean would be biased upward for a district with missing data during a cold week.
    """
    return climate.district_levels(read_history(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours within 50 kilometres.

    These are the fallback candidates when a location fails to report.
    """
    return nearest_neighbours(
        locations_to_points(_locations(spark, data_dir)), count=5, radius_m=50_000
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into contiguous built-up areas.

    One poll or one report row per town is often enough.
    """
    return maps.location_clusters(_locations(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain events across nearby locations and consecutive polls.

    Many wet readings are aggregated into a few events, each with an origin, duration and extent.
    """
    return maps.rain_systems(_locations(spark, data_dir), read_history(spark, data_dir))


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures onto a 0.05-degree grid.

    Grid points with no nearby location are omitted rather than extrapolated.
    """
    return maps.temperature_map(
        _locations(spark, data_dir), read_history(spark, data_dir)
    )


def fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily temperatures for locations that did not report.

    Estimates with a higher ``fill_round`` are less reliable.
    """
    return maps.fill_from_neighbours(
        _locations(spark, data_dir), read_history(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles for each main measure.

    A simultaneous shift in all districts usually indicates a change of unit rather than weather.
    """
    return sketches.measure_quantiles(read_history(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observations and districts per day, per week and overall.

    Distinct counts are not additive across days, so daily sketches are stored and then merged.
    """
    observations = union_observations(
        *read_tables(spark, data_dir, "merged_observations", "raw_observations")
    )
    stored = write_table(
        sketches.daily_sketches(observations), scratch_folder(spark, "sketches")
    )
    return sketches.distinct_counts(stored)


def approx_heavy_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district names that account for about 1% or more of the history.

    In a large deployment, such a name is a catch-all value covering many locations.
    """
    return sketches.heavy_districts(read_history(spark, data_dir))
