"""Data quality check entry points that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.readings import union_observations
from skyledger.quality import (
    census,
    coverage,
    neighbours,
    provider,
    sequences,
    topic,
    values,
)
from skyledger.runtime import scratch_folder
from skyledger.sources.registry import resolve_schemas
from skyledger.sources.tables import read_history, read_table, read_tables


def _responses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "current_responses", "history_responses")


def _read_all_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_observations(
        *read_tables(spark, data_dir, "merged_observations", "raw_observations")
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call, throttling and failure counts per feed.

    Distinguishes outages from quota exhaustion and shows whether retries succeeded.
    """
    return provider.call_health(*_responses(spark, data_dir))


def provider_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each configured location to the name that the provider returns for it.

    Locations that share a name end up as one district unless polls use the configured name.
    """
    return provider.provider_names(read_table(spark, data_dir, "current_responses"))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each location's polls match the historical feed.

    The history combines both feeds, which is only valid if their measurements are comparable.
    """
    return provider.feed_agreement(*_responses(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the provider's response bodies.

    Reveals schema drift (added, removed or retyped fields) before it appears as rejected records.
    """
    return census.profile_json_fields(*_responses(spark, data_dir))


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema versions still being written to each topic.

    Shows when an old version can be retired and reveals producers using unregistered schema IDs.
    """
    return topic.schema_usage(
        *read_tables(spark, data_dir, "topic_messages", "schema_versions")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the message log.

    The consumer skips expired messages without failing, so this check exposes that data loss.
    """
    return topic.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late records arrive on the topic.

    Shows how many past dates a daily merge must rewrite and when a date can be considered final.
    """
    messages, versions = read_tables(
        spark, data_dir, "topic_messages", "schema_versions"
    )
    return topic.arrival_delays(messages, resolve_schemas(versions))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined for implausible values.

    A record with valid types can still contain kelvin temperatures or a sentinel such as -999.
    """
    raw = read_table(spark, data_dir, "raw_observations")
    _, quarantined = values.validate_readings(raw, scratch_folder(spark, "screened"))
    return quarantined.select("district", "timestamp", "violations", "violation_count")


def dew_point_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored dew point with the value recomputed from the formula.

    Polls compute the dew point and backfills pass it through, so the two can drift apart.
    """
    return values.audit_dew_points(read_history(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys across the history and raw tables.

    Exact duplicates only waste space; for conflicting ones, it matters which row the merge keeps.
    """
    return values.find_duplicate_keys(_read_all_observations(spark, data_dir))


def location_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of each location's readings and whether it is cold, stale or fresh.

    A cold location (one with no readings) is often just spelled differently by the provider.
    """
    locations = read_table(spark, data_dir, "locations")
    return coverage.location_freshness(
        locations, _read_all_observations(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a district missed at least one poll.

    Gaps across all districts suggest a poller failure; isolated gaps suggest a source failure.
    """
    return coverage.reporting_gaps(_read_all_observations(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness across the configured locations for each date.

    Shows which dates are complete enough for reporting.
    """
    tables = read_tables(spark, data_dir, "merged_observations", "locations")
    return coverage.daily_completeness(*tables)


def match_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored district name to its configured location name.

    Backfills look up exact names, so a spelling variant causes a cold start for that location.
    """
    tables = read_tables(spark, data_dir, "merged_observations", "locations")
    return coverage.match_district_names(*tables)


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a source kept returning identical measurements.

    A stuck source passes every range check but silently flattens averages.
    """
    return sequences.stuck_readings(read_history(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings that deviate sharply from both the previous and next readings.

    They are plausible in isolation but would produce false daily highs and lows.
    """
    return sequences.temperature_spikes(read_history(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than four degrees from the median of neighbours within ten kilometres.

    Detects systematic bias in a source, which checks on its own time series cannot.
    """
    tables = read_tables(spark, data_dir, "locations", "merged_observations")
    return neighbours.neighbour_check(*tables)
