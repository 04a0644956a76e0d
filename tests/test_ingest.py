"""Tests for the producer jobs. The API key and provider responses are synthetic."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from skyledger.operators.requests import (
    BackfillPolicy,
    backfill_grid,
    high_water_marks,
    single_poll_schedule,
)
from skyledger.plans import ingest, queries
from skyledger.schemas import (
    LOCATION_SCHEMA,
    OBSERVATION_KEY_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
)
from skyledger.sources.provider import ArchiveProvider, HttpProvider
from tests.builders import (
    at,
    make_current_body,
    make_history_body,
    observation,
    make_response,
    table,
    write_parquet_file,
)
from tests.compare import collect_sorted_rows

API_KEY = "made-up/key 123"


@pytest.fixture
def publisher(tmp_path) -> ingest.Publisher:
    return ingest.Publisher.under(str(tmp_path))


def make_locations_df(spark, *names):
    rows = (
        {"name": name, "lat": float(n), "lon": 0.0005} for n, name in enumerate(names)
    )
    return table(spark, rows, LOCATION_SCHEMA)


def rejects(spark, publisher, *columns):
    return collect_sorted_rows(spark.read.parquet(publisher.rejects_path), *columns)


def test_responses_for_configured_locations_are_published_or_rejected(spark, publisher):
    rows = [
        make_response(0, make_current_body()),
        make_response(1, "oops"),
        make_response(2, make_current_body(), "Other"),
    ]
    locations = make_locations_df(spark, "Alder", "Alder", None)
    report = ingest.ingest_current(
        locations, table(spark, rows, RESPONSE_SCHEMA), publisher
    )
    assert report == (1, 1)
    assert rejects(spark, publisher, "response_id", "reason", "body") == [
        (1, "bad_json", "oops")
    ]
    [message] = publisher.topic.retained(spark).collect()
    assert (message.topic, message.msg_key, message.msg_value[:5]) == (
        "weather_topic",
        None,
        b"\0\0\0\0\1",
    )


def test_strict_poll_publishes_until_first_failure(spark, publisher):
    calls = [("Alder", 200), ("Birch", 500), ("Alder", 200), ("Birch", None)]
    rows = [
        make_response(n, make_current_body(), *call) for n, call in enumerate(calls, 1)
    ]
    rows.append(make_response(5, make_current_body(), requested_at=at(hours=3)))
    responses = table(spark, rows, RESPONSE_SCHEMA)
    locations = make_locations_df(spark, "Alder", "Birch")
    polls = ingest.ingest_current_strict(locations, responses, publisher)
    assert collect_sorted_rows(polls) == [
        (at(), 4, 1, 2, "Birch", 500),
        (at(hours=3), 1, 1, None, None, None),
    ]
    assert collect_sorted_rows(
        publisher.topic.retained(spark), "headers.response_id"
    ) == [("1",), ("5",)]
    with pytest.raises(ingest.PollAbortedError, match="Birch"):
        ingest.require_success(polls)
    ingest.require_success(polls.filter("responses = 1"))


def test_backfill_grid_steps_back_from_truncated_high_water_mark_or_current_time(spark):
    def local_time(text):
        return datetime.fromisoformat(f"2024-{text}+07:00")

    now = local_time("01-20T10:47")
    watermarks = high_water_marks(
        table(spark, [observation("Warm", now)], OBSERVATION_KEY_SCHEMA)
    )
    grid = backfill_grid(make_locations_df(spark, "Warm", "Cold"), watermarks, now)
    assert grid.count() == 80
    assert collect_sorted_rows(
        grid.filter("step IN (1, 40)"), "name", "step", "anchor", "requested_at"
    ) == [
        ("Cold", 1, local_time("01-15T10:00"), local_time("01-15T07:00")),
        ("Cold", 40, local_time("01-15T10:00"), local_time("01-10T10:00")),
        ("Warm", 1, local_time("01-20T10:00"), local_time("01-20T07:00")),
        ("Warm", 40, local_time("01-20T10:00"), local_time("01-15T10:00")),
    ]
    policy = BackfillPolicy(
        steps=2, step_hours=1, cold_start_days=0, zone="Asia/Kolkata"
    )
    short_grid = backfill_grid(
        make_locations_df(spark, "Cold"), watermarks, now, policy
    )
    assert collect_sorted_rows(short_grid, "requested_at") == [
        (local_time("01-20T08:30"),),
        (local_time("01-20T09:30"),),
    ]


def test_backfill_records_reject_reason_for_each_skipped_request(
    spark, publisher, tmp_path
):
    archive = [
        make_response(1, make_history_body(), requested_at=at(hours=-3)),
        make_response(2, make_history_body(), requested_at=at(hours=-6)),
        make_response(3, make_history_body(), requested_at=at(hours=-6), status=500),
    ]
    report = ingest.ingest_backfill(
        make_locations_df(spark, "Alder"),
        high_water_marks(table(spark, [], OBSERVATION_KEY_SCHEMA)),
        at(days=5),
        ArchiveProvider(table(spark, archive, RESPONSE_SCHEMA)),
        str(tmp_path / "answers"),
        publisher,
        BackfillPolicy(steps=3),
    )
    assert report == (1, 2)
    assert rejects(spark, publisher, "step", "reason") == [
        (2, "bad_status"),
        (3, "no_answer"),
    ]


def test_all_locations_cold_start_without_key_table(spark, tmp_path):
    write_parquet_file(
        tmp_path / "locations.parquet",
        [{"name": "Alder", "lat": 1, "lon": 2}],
        LOCATION_SCHEMA,
    )
    assert (
        collect_sorted_rows(queries.backfill_plan(spark, str(tmp_path)), "cold")
        == [(True,)] * 40
    )


def test_provider_is_called_once_per_attempt_and_api_key_is_never_stored(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_get(url, timeout):
        previous_attempts = sum(path.read_text() == url for path in calls_dir.iterdir())
        (calls_dir / uuid.uuid4().hex).write_text(url)
        if "lat=2.0" in url:
            raise TimeoutError(f"no answer from {url}")
        return (429 if "lat=1.0" in url and not previous_attempts else 200), json.dumps(
            {"echo": url}
        )

    provider = HttpProvider(
        "https://provider.invalid/data/", API_KEY, tasks=2, get=fake_get
    )
    locations = make_locations_df(spark, "Fine", "Throttled", "Down")
    responses = ingest.scan_current(
        locations, single_poll_schedule(spark, at()), provider, f"{tmp_path}/answers"
    )
    outcomes = {row.name: (row.answers, row.status) for row in responses.collect()}
    assert outcomes == {"Fine": (1, 200), "Throttled": (2, 200), "Down": (2, None)}
    stored_text = str(spark.read.parquet(str(tmp_path / "answers")).collect()) + repr(
        provider
    )
    assert "made-up" not in stored_text and "TimeoutError" in stored_text
    urls = sorted(path.read_text() for path in calls_dir.iterdir())
    assert len(urls) == 5
    assert urls[0] == (
        "https://provider.invalid/data/2.5/weather?lat=0.0&lon=0.0005&units=metric"
        "&appid=made-up%2Fkey%20123"
    )


def test_rejects_observations_that_violate_record_schema(spark, publisher):
    df = table(
        spark,
        [observation(), observation(timestamp=None), observation("Huge")],
        RECORD_SCHEMA,
    )
    df = df.withColumn(
        "clouds", F.when(F.col("district") == "Huge", 2**40).otherwise(40)
    )
    assert publisher.publish_observations(df) == (1, 2)
    rejected_rows = rejects(spark, publisher, "district", "fields")
    assert rejected_rows == [("Alder", "timestamp"), ("Huge", "clouds")]


def test_offsets_are_contiguous_across_published_batches(spark, publisher):
    for _ in range(3):
        publisher.publish_observations(
            table(spark, [observation()] * 2, RECORD_SCHEMA).coalesce(1)
        )
    partition_offsets = collect_sorted_rows(
        publisher.topic.retained(spark), "msg_partition", "msg_offset"
    )
    assert partition_offsets == [(0, offset) for offset in range(6)]


def test_strict_poll_does_not_raise_on_dew_point_singularity(spark, publisher):
    bodies = [
        make_current_body(1e20, 100),
        make_current_body(),
        make_current_body(-237.7),
        make_current_body(),
    ]
    responses = table(
        spark,
        (make_response(n, body) for n, body in enumerate(bodies)),
        RESPONSE_SCHEMA,
    )
    polls = ingest.ingest_current_strict(
        make_locations_df(spark, "Alder"), responses, publisher
    )
    assert collect_sorted_rows(polls, "published", "failed_response_id") == [(2, 2)]
