"""Queries that run the streaming jobs to completion on the tables in a data directory.

Each job writes its output and checkpoint to a new directory under ``spark.checkpoint.dir``, and the
query returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.ingest import Publisher
from skyledger.runtime import scratch_folder
from skyledger.schemas import RECORD_SCHEMA, RECORD_COLUMNS
from skyledger.sources.batches import append_batch
from skyledger.sources.partitioned import store_history
from skyledger.sources.registry import Subject, resolve_schemas
from skyledger.sources.tables import (
    read_history,
    read_table,
    scan_parquet,
    stream_table,
    table_path,
)
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.alerts import ALERT_SCHEMA, start_record_alerts
from skyledger.streaming.landing import LandingJob
from skyledger.streaming.publishing import publish_feeds
from skyledger.streaming.recovery import RecoveryLedger
from skyledger.streaming.service import Consumer, Folders, build_history
from skyledger.streaming.views import (
    LatestConditions,
    MaterializedView,
    RainEpisodes,
    WindowStats,
)


def _build_schema_lookup(
    spark: SparkSession, data_dir: str
) -> Callable[[str], Subject]:
    """Return a function that resolves a topic's subject from the ``schema_versions`` table."""
    return partial(resolve_schemas, read_table(spark, data_dir, "schema_versions"))


def _retained_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_messages"))


def _build_landing_job(spark: SparkSession, data_dir: str) -> LandingJob:
    folders = Folders.under(scratch_folder(spark, "landing"))
    topic = _retained_topic(data_dir)
    schema_lookup = _build_schema_lookup(spark, data_dir)
    return LandingJob(
        topic, schema_lookup, folders.raw, folders.quarantine, folders.progress
    )


def _response_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, f"{feed}_responses")
        for feed in ("current", "history")
    ]


def _run_view(
    spark: SparkSession, data_dir: str, kind: type[MaterializedView]
) -> DataFrame:
    work_dir = scratch_folder(spark, "view")
    view = kind(spark, f"{work_dir}/table")
    stream = stream_table(spark, data_dir, "raw_observations")
    view.start(stream, f"{work_dir}/progress").awaitTermination()
    return view.read()


def stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and return the raw table.

    Duplicates and late rows are kept so that every downstream table can be rebuilt from it.
    """
    landing_job = _build_landing_job(spark, data_dir)
    landing_job.start(spark).awaitTermination()
    return landing_job.read(spark).select(*RECORD_COLUMNS)


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, dropping exact duplicates, and return the raw table.

    Retries and overlapping backfills produce many duplicates. Revised records are still ingested.
    """
    landing_job = _build_landing_job(spark, data_dir)
    landing_job.start_distinct(spark).awaitTermination()
    return landing_job.read(spark).select(*RECORD_COLUMNS)


def consumer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on a copy of the tables and return the merged history.

    This is one daily cycle of the long-running service: merge pending raw rows, then the topic.
    """
    folders = Folders.under(scratch_folder(spark, "consumer"))
    store_history(read_history(spark, data_dir), folders.history)
    append_batch(
        scan_parquet(spark, table_path(data_dir, "raw_observations"), RECORD_SCHEMA),
        folders.raw,
    )
    topic = _retained_topic(data_dir)
    schema_lookup = _build_schema_lookup(spark, data_dir)
    consumer = Consumer(spark, topic, schema_lookup, folders)
    consumer.serve_once()
    return consumer.history.read()


def feeds_to_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from scratch using only the two feeds' responses.

    Use this to bootstrap a new deployment from an archive, or for disaster recovery.
    """
    work_dir = scratch_folder(spark, "rebuild")
    streams = _response_streams(spark, data_dir)
    return build_history(*streams, Publisher.under(work_dir), Folders.under(work_dir))


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour statistics per district.

    A backfill that arrives days late still updates the affected windows.
    """
    return _run_view(spark, data_dir, WindowStats)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each district.

    This serves current conditions without scanning the history table.
    """
    return _run_view(spark, data_dir, LatestConditions)


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's rain episodes.

    Individual polls are sessionized to show when it rained and for how long.
    """
    return _run_view(spark, data_dir, RainEpisodes)


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that break their district's historical high or low.

    Each indicates either extreme weather or a faulty source, and should be reviewed promptly.
    """
    work_dir = scratch_folder(spark, "alerts")
    stream = stream_table(spark, data_dir, "raw_observations")
    history = read_history(spark, data_dir)
    query = start_record_alerts(
        stream, history, f"{work_dir}/alerts", f"{work_dir}/progress"
    )
    query.awaitTermination()
    return scan_parquet(spark, f"{work_dir}/alerts", ALERT_SCHEMA)


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed poll with its successful retry, if any.

    Polls without a successful retry can only be recovered by a backfill.
    """
    work_dir = scratch_folder(spark, "recovery")
    ledger = RecoveryLedger(spark, f"{work_dir}/calls")
    stream = stream_table(spark, data_dir, "current_responses")
    ledger.start(stream, f"{work_dir}/progress").awaitTermination()
    return ledger.failures().drop("fetched_at")
