"""The consumer service and the end-to-end pipeline from recorded responses to merged history."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields
from datetime import datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampType

from skyledger.defaults import ZONE
from skyledger.plans.ingest import Publisher
from skyledger.runtime import create_lookup_table
from skyledger.schemas import struct_of
from skyledger.sources.batches import append_batch
from skyledger.sources.partitioned import history_table
from skyledger.sources.registry import Subject
from skyledger.sources.tables import scan_parquet
from skyledger.sources.topics import Topic
from skyledger.streaming.landing import LandingJob
from skyledger.streaming.merging import RawMerge
from skyledger.streaming.publishing import publish_feeds

log = logging.getLogger(__name__)

MERGE_TIME = time(4, 0)
MERGE_RETRY_SECONDS = 900
MERGE_FAILURE_SCHEMA = struct_of(failed_at=TimestampType(), error=StringType())
# Each non-empty batch adds a subdirectory to the raw table, so avoid triggering too often.
LANDING_INTERVAL = "30 seconds"


@dataclass(frozen=True)
class Folders:
    """Storage paths for a consumer's tables, quarantined data and checkpoints."""

    raw: str
    history: str
    quarantine: str
    progress: str
    merge_log: str
    merge_failures: str
    retired: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Return the standard directory layout under ``root``."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


class Consumer:
    """Ingests a topic into the raw table and merges the raw rows into the history table."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        schemas: Callable[[str], Subject],
        folders: Folders,
        zone: str = ZONE,
        strict: bool = False,
    ):
        self.spark, self.folders = spark, folders
        self.history = history_table(spark, folders.history)
        self.landing = LandingJob(
            topic,
            schemas,
            folders.raw,
            quarantine_path=f"{folders.quarantine}/messages",
            progress_path=f"{folders.progress}/landing",
            zone=zone,
            strict=strict,
        )
        self.merge = RawMerge(
            folders.raw,
            self.history,
            quarantine_path=f"{folders.quarantine}/rows",
            retired_path=folders.retired,
            log_path=folders.merge_log,
            zone=zone,
        )

    def serve(
        self,
        merge_time: time = MERGE_TIME,
        every: str = LANDING_INTERVAL,
        retry_seconds: int = MERGE_RETRY_SECONDS,
    ) -> None:
        """Ingest the topic until the query terminates, merging at startup and then daily.

        A failed merge is logged and retried after ``retry_seconds`` while ingestion continues.
        """
        merge_succeeded = self.try_merge()
        with self.landing_live(every) as query:
            while not query.awaitTermination(
                seconds_until(merge_time, self.merge.zone)
                if merge_succeeded
                else retry_seconds
            ):
                merge_succeeded = self.try_merge()

    def serve_once(self) -> None:
        """Run one daily cycle of ``serve`` immediately. Errors from the final merge propagate.

        The final merge runs once the messages available at startup have been ingested, even if new
        ones keep arriving.
        """
        self.try_merge()
        self.landing.start(self.spark).awaitTermination()
        with self.landing_live():
            self.merge.merge_new()

    def try_merge(self) -> bool:
        """Merge pending rows and return whether it succeeded. On failure, the rows stay pending."""
        try:
            self.merge.merge_new()
        except Exception as error:
            log.exception("the merge into %s failed", self.history.path)
            self._record_failure(f"{type(error).__name__}: {error}")
            return False
        return True

    def merge_failures(self) -> DataFrame:
        """Return the timestamp and error message of each failed merge."""
        return scan_parquet(
            self.spark, self.folders.merge_failures, MERGE_FAILURE_SCHEMA
        )

    def _record_failure(self, error: str) -> None:
        failure_df = create_lookup_table(
            self.spark, [(datetime.now(timezone.utc), error)], MERGE_FAILURE_SCHEMA
        )
        try:
            append_batch(failure_df, self.folders.merge_failures)
        except Exception:
            log.exception(
                "the failure could not be written to %s", self.folders.merge_failures
            )

    @contextmanager
    def landing_live(self, every: str = LANDING_INTERVAL) -> Iterator[StreamingQuery]:
        """Run the landing query for the duration of the ``with`` block."""
        query = self.landing.start(self.spark, every)
        try:
            yield query
        finally:
            query.stop()


def seconds_until(time_of_day: time, zone: str, now: datetime | None = None) -> int:
    """Return the number of seconds until the next occurrence of ``time_of_day`` in ``zone``."""
    now = (now or datetime.now(timezone.utc)).astimezone(ZoneInfo(zone))
    next_run = datetime.combine(now.date(), time_of_day, now.tzinfo)
    if next_run.timestamp() <= now.timestamp():
        next_run += timedelta(days=1)
    return math.ceil(next_run.timestamp() - now.timestamp())


def build_history(
    current: DataFrame, history: DataFrame, publisher: Publisher, folders: Folders
) -> DataFrame:
    """Publish, ingest and merge both response streams, and return the history table.

    Every step is incremental, so a rerun processes only new responses. Districts use the configured
    names because the provider's names would merge distinct locations.
    """
    topic = publisher.topic
    progress_path = f"{folders.progress}/publishing"
    feed_options = {"configured_name": True, "pass_poles": False}
    publish_feeds(
        current, history, publisher, progress_path, **feed_options
    ).awaitTermination()
    subject = Subject.as_published(topic.name, topic.schema_id)
    consumer = Consumer(
        current.sparkSession, topic, lambda _: subject, folders, publisher.zone
    )
    consumer.landing.start(consumer.spark).awaitTermination()
    consumer.merge.merge_new()
    return consumer.history.read()
