"""Producer jobs: fetch provider responses, validate them and publish them as messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.operators.feeds import (
    select_raw_rejects,
    normalize_current,
    normalize_historical,
)
from skyledger.operators.locations import (
    deduplicate_locations,
    filter_configured_locations,
    get_valid_locations,
)
from skyledger.operators.messages import encode_messages
from skyledger.operators.records import conform_schema, split_rejects
from skyledger.operators.requests import (
    BackfillPolicy,
    backfill_grid,
    build_current_requests,
    build_history_requests,
)
from skyledger.runtime import stage, staged
from skyledger.sources.batches import append_batch
from skyledger.sources.provider import Provider, fetch
from skyledger.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Published and rejected row counts, which sum to the job's input row count."""

    published: int
    rejected: int


class PollAbortedError(RuntimeError):
    """Raised when a strict poll was aborted by an invalid response."""


@dataclass(frozen=True)
class Publisher:
    """Publishes valid records to ``topic`` and writes rejected records to ``rejects_path``."""

    topic: Topic
    rejects_path: str
    zone: str = ZONE

    @classmethod
    def under(cls, base_path: str) -> "Publisher":
        """Create a publisher that writes both messages and rejects under ``base_path``."""
        return cls(FolderTopic(f"{base_path}/messages"), f"{base_path}/rejects")

    def send(
        self, records: DataFrame, headers: Sequence[str], batch: str | None = None
    ) -> None:
        """Publish complete records."""
        messages = encode_messages(records, self.topic.schema_id, self.zone, headers)
        self.topic.publish(messages, batch)

    def publish_responses(
        self, normalized_df: DataFrame, *headers: str, batch: str | None = None
    ) -> PublishReport:
        """Publish normalised responses; store rejects with their original body and a reason."""
        metrics = Observation()
        with staged(_observe_counts(normalized_df, metrics), "responses") as checked_df:
            valid_df, rejected_df = split_rejects(checked_df)
            self.send(valid_df, ("feed", "response_id", *headers), batch)
            return self._finish(metrics, select_raw_rejects(rejected_df), batch)

    def publish_observations(self, observations: DataFrame) -> PublishReport:
        """Publish or replay stored observations; a missing field rejects the entire row."""
        checked_df = conform_schema(observations)
        metrics = Observation()
        self.send(split_rejects(_observe_counts(checked_df, metrics))[0], ())
        return self._finish(metrics, split_rejects(checked_df)[1])

    def _finish(
        self, metrics: Observation, rejected_df: DataFrame, batch: str | None = None
    ) -> PublishReport:
        report = PublishReport(**metrics.get)
        if report.rejected:
            append_batch(rejected_df, self.rejects_path, batch)
        log.info("%s: %d published, %d rejected", self.topic.name, *report)
        return report


def _observe_counts(df: DataFrame, metrics: Observation) -> DataFrame:
    """Attach ``metrics`` to ``df`` so that its first action records the ``PublishReport`` counts."""
    n_published = F.count_if(F.col("reason").isNull())
    n_rejected = F.count("reason")
    return df.observe(
        metrics, n_published.alias("published"), n_rejected.alias("rejected")
    )


def scan_current(
    locations: DataFrame,
    polls: DataFrame,
    provider: Provider,
    responses_path: str,
    retry_pause_seconds: float = 0,
) -> DataFrame:
    """Fetch current conditions for every valid location at each poll, retrying failures once."""
    requests = build_current_requests(get_valid_locations(locations), polls)
    return fetch(
        requests,
        provider,
        responses_path,
        attempts=2,
        pause_seconds=retry_pause_seconds,
    )


def scan_historical(
    locations: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    provider: Provider,
    responses_path: str,
    policy: BackfillPolicy = BackfillPolicy(),
) -> DataFrame:
    """Fetch conditions at each backfill timestamp before a location's watermark, without retries."""
    plan = backfill_grid(deduplicate_locations(locations), watermarks, now, policy)
    return fetch(build_history_requests(plan), provider, responses_path, attempts=1)


def ingest_current(
    locations: DataFrame,
    responses: DataFrame,
    publisher: Publisher,
    *,
    configured_name: bool = False,
) -> PublishReport:
    """Publish every valid current-conditions response for the configured locations."""
    configured_df = filter_configured_locations(responses, locations)
    return publisher.publish_responses(
        normalize_current(configured_df, configured_name=configured_name)
    )


def ingest_current_strict(
    locations: DataFrame,
    responses: DataFrame,
    publisher: Publisher,
    *,
    configured_name: bool = False,
) -> DataFrame:
    """Publish the responses that arrived before each poll's first invalid response.

    Returns one row per poll with its counts and the response that aborted it, if any. The first
    failure is found by an aggregate, so even a poll of every location is never sorted in one task.
    """
    configured_df = filter_configured_locations(responses, locations)
    arrival_key = F.struct("fetched_at", "response_id", "name", "status")
    normalized_df = normalize_current(
        configured_df, configured_name=configured_name, pass_poles=True
    )
    with staged(normalized_df, "polls") as checked_df:
        _, rejected_df = split_rejects(checked_df)
        append_batch(select_raw_rejects(rejected_df), publisher.rejects_path)
        first_failures = stage(
            rejected_df.groupBy("requested_at").agg(F.min(arrival_key).alias("stop")),
            "stops",
        )
        joined_df = checked_df.join(first_failures, "requested_at", "left")
        should_publish = F.col("stop").isNull() | (arrival_key < F.col("stop"))
        publisher.send(joined_df.filter(should_publish), ("feed", "response_id"))
        # Grouping by the join key would prevent Spark from splitting a skewed poll in that join.
        polls = joined_df.groupBy(
            F.unix_micros("requested_at").alias("poll"), "stop"
        ).agg(
            F.count("*").alias("responses"),
            F.count_if(should_publish).alias("published"),
        )
        report = polls.select(
            F.timestamp_micros("poll").alias("requested_at"),
            "responses",
            "published",
            *(
                F.col("stop")[c].alias(f"failed_{c}")
                for c in ("response_id", "name", "status")
            ),
        )
        return stage(report, "polls")


def require_success(polls: DataFrame) -> None:
    """Raise an error naming the location if ``ingest_current_strict`` reported an aborted poll."""
    aborted_df = polls.filter(F.col("published") < F.col("responses"))
    first = aborted_df.orderBy("requested_at").first()
    if first is not None:
        raise PollAbortedError(
            f"{aborted_df.count()} poll(s) stopped; the first at {first.failed_name!r} "
            f"(status {first.failed_status}) after {first.published} of {first.responses} responses"
        )


def ingest_backfill(
    locations: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    provider: Provider,
    responses_path: str,
    publisher: Publisher,
    policy: BackfillPolicy = BackfillPolicy(),
    *,
    unwrap: bool = False,
) -> PublishReport:
    """Plan, fetch and publish a backfill. Failed requests are stored as rejects and skipped.

    With ``unwrap``, response bodies that nest their fields in a ``data`` array are also accepted.
    """
    responses = scan_historical(
        locations, watermarks, now, provider, responses_path, policy
    )
    return publisher.publish_responses(
        normalize_historical(responses, unwrap=unwrap), "step"
    )
