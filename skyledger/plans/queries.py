"""Batch job entry points that run against the tables in a data directory.

The data directory is never modified. Each job writes to a new directory under
``spark.checkpoint.dir``, and the query returns that output. Provider calls are replayed from
recorded responses.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import floor_to_hour, format_iso
from skyledger.operators import feeds, requests
from skyledger.operators.locations import get_configured_names, get_valid_locations
from skyledger.operators.readings import union_observations
from skyledger.operators.records import parse_event_time, split_rejects
from skyledger.plans import ingest, layout, merge, reconciliation
from skyledger.plans.curation import CuratedHistory
from skyledger.plans.summary import DailySummary
from skyledger.runtime import scratch_folder
from skyledger.schemas import OBSERVATION_KEY_SCHEMA, RECORD_COLUMNS
from skyledger.sources.partitioned import store_history
from skyledger.sources.provider import ArchiveProvider, ReplayProvider
from skyledger.sources.registry import resolve_schemas
from skyledger.sources.tables import (
    read_history,
    read_table,
    read_tables,
    scan_parquet,
    table_path,
)

log = logging.getLogger(__name__)

# Default for ``now``, because recorded responses only match requests made at the recording time.
RECORDING_TIME = datetime.fromisoformat("2024-04-04T03:00:00+07:00")


def _read_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key table. If it is missing, the result is empty and every location cold-starts."""
    return scan_parquet(
        spark, table_path(data_dir, "weather_data"), OBSERVATION_KEY_SCHEMA
    )


def _read_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.high_water_marks(_read_stored_keys(spark, data_dir))


def ingest_current_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each poll up to its first invalid response and return its progress.

    Intended for deployments that prefer failing a partial poll to skipping a location.
    """
    publisher = ingest.Publisher.under(scratch_folder(spark, "ingest-strictly"))
    tables = read_tables(spark, data_dir, "locations", "current_responses")
    polls = ingest.ingest_current_strict(*tables, publisher)
    try:
        ingest.require_success(polls)
    except ingest.PollAbortedError as exc:
        log.warning("%s", exc)
    return polls


def fetch_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request outcome for each location and recorded poll, allowing one retry.

    Helps distinguish request failures from invalid payloads.
    """
    locations, responses = read_tables(
        spark, data_dir, "locations", "current_responses"
    )
    provider = ReplayProvider(responses)
    output_dir = scratch_folder(spark, "current-answers")
    results = ingest.scan_current(locations, provider.polls(), provider, output_dir)
    columns = (
        "name",
        "requested_at",
        "path",
        "answers",
        "response_id",
        "status",
        "fetched_at",
    )
    return results.select(*columns, F.col("status").eqNullSafe(200).alias("ok"))


def fetch_history(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_TIME
) -> DataFrame:
    """Return the outcome of each backfill request without parsing response bodies.

    Shows how many of the backfill's requests received a response.
    """
    locations, responses = read_tables(
        spark, data_dir, "locations", "history_responses"
    )
    high_water_marks = _read_high_water_marks(spark, data_dir)
    output_dir = scratch_folder(spark, "history-answers")
    results = ingest.scan_historical(
        locations, high_water_marks, now, ArchiveProvider(responses), output_dir
    )
    columns = (
        "name",
        "step",
        "requested_at",
        "path",
        "response_id",
        "status",
        "fetched_at",
    )
    return results.select(*columns, F.col("status").eqNullSafe(200).alias("ok"))


def normalize_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both flat and wrapped historical responses into records.

    Without unwrapping, wrapped bodies are rejected even though they contain a complete reading.
    """
    responses = read_table(spark, data_dir, "history_responses")
    accepted, _ = split_rejects(feeds.normalize_historical(responses, unwrap=True))
    return accepted.select("response_id", "wrapped", *RECORD_COLUMNS)


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RECORDING_TIME,
    policy: requests.BackfillPolicy = requests.BackfillPolicy(),
) -> DataFrame:
    """Return the requests that the next backfill would send.

    Useful as a dry run, since provider calls are metered.
    """
    valid_locations = get_valid_locations(read_table(spark, data_dir, "locations"))
    grid = requests.backfill_grid(
        valid_locations, _read_high_water_marks(spark, data_dir), now, policy
    )
    return requests.build_history_requests(grid)


def backfill_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's planned backfill requests for readings that are already stored.

    If the proportion is high, consider ``gap_backfill_plan`` instead.
    """
    plan = backfill_plan(spark, data_dir)
    return requests.count_redundant_requests(plan, _read_stored_keys(spark, data_dir))


def backfill_extend_history(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_TIME
) -> DataFrame:
    """Return the timestamps to request before each location's oldest stored reading.

    The regular backfill only refreshes recent days; this one extends the history backwards.
    """
    locations, history = read_tables(
        spark, data_dir, "locations", "merged_observations"
    )
    return requests.backfill_grid(
        get_configured_names(locations), requests.low_water_marks(history), now
    )


def gap_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's 40 most recent polling slots without a reading.

    Focuses the daily API quota on missing data.
    """
    observations = union_observations(
        *read_tables(spark, data_dir, "merged_observations", "raw_observations")
    )
    return requests.gap_grid(
        get_configured_names(read_table(spark, data_dir, "locations")), observations
    )


def merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows into the history and return the result.

    This is the standard merge: it applies late and revised rows and preserves every existing key.
    """
    output_dir = scratch_folder(spark, "merge")
    history = store_history(read_history(spark, data_dir), f"{output_dir}/history")
    merge.merge_daily(
        table_path(data_dir, "raw_observations"), history, f"{output_dir}/quarantine"
    )
    return history.read()


def merge_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the date partitions present in the raw rows and return the resulting history.

    Use only to reload whole days: a single late row would replace its entire partition.
    """
    history = store_history(
        read_history(spark, data_dir), scratch_folder(spark, "history")
    )
    merge.overwrite_date_partitions(table_path(data_dir, "raw_observations"), history)
    return history.read()


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what merging the raw rows would add or remove for each date.

    Check this before overwriting date partitions, which cannot be undone.
    """
    tables = read_tables(spark, data_dir, "raw_observations", "merged_observations")
    return merge.preview_merge(*tables)


def repartition_by_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/St_Johns"
) -> DataFrame:
    """Repartition the history by local date in ``zone`` and return it with local times.

    Lets readers in that time zone prune partitions by local date, accounting for daylight saving.
    """
    history = read_history(spark, data_dir)
    repartitioned = layout.repartition_history_by_zone(
        history, scratch_folder(spark, "refiled"), zone
    )
    return repartitioned.read().select(
        "district",
        "timestamp",
        "old_date",
        "date",
        format_iso("timestamp", zone).alias("local_text"),
        floor_to_hour("timestamp", zone).alias("hour_start"),
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the history, refresh it with the raw rows and return it.

    The refresh recomputes only affected dates, so its cost scales with new data, not the history.
    """
    history, raw = read_tables(
        spark, data_dir, "merged_observations", "raw_observations"
    )
    summary = DailySummary(spark, scratch_folder(spark, "summary"))
    summary.build(history)
    summary.refresh(history, raw)
    return summary.table.read()


def curate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table, with one plausible reading per configured location and polling slot.

    Downstream models and dashboards need not handle duplicates, name variants or invalid values.
    """
    curated = CuratedHistory(spark, scratch_folder(spark, "curated"))
    tables = read_tables(
        spark, data_dir, "merged_observations", "raw_observations", "locations"
    )
    curated.build(*tables)
    return curated.read().drop("date")


def reconcile_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic observation as ``merged``, ``landed``, ``differs`` or ``missing``.

    Run this within the topic's retention period, while lost messages can still be replayed.
    """
    messages, versions = read_tables(
        spark, data_dir, "topic_messages", "schema_versions"
    )
    tables = read_tables(spark, data_dir, "raw_observations", "merged_observations")
    subject = resolve_schemas(versions)
    replay_dir = scratch_folder(spark, "replay")
    return reconciliation.reconcile_topic(messages, subject, *tables, replay_dir).keys
