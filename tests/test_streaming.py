"""Streaming tests across micro-batches, restarts and failures. Corrupt messages are synthetic."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.operators.records import keep_latest_versions
from skyledger.plans.ingest import Publisher
from skyledger.schemas import (
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    TABLE_SCHEMAS,
)
from skyledger.sources.files import rename
from skyledger.sources.registry import Subject
from skyledger.sources.tables import (
    read_history,
    scan_parquet,
    stream_parquet,
    table_path,
)
from skyledger.sources.topics import FolderTopic
from skyledger.sql import get_query_sql
from skyledger.streaming import queries, service
from skyledger.streaming.alerts import ALERT_SCHEMA, start_record_alerts
from skyledger.streaming.landing import LandingJob
from skyledger.streaming.recovery import RecoveryLedger
from skyledger.streaming.service import Consumer, Folders, build_history, seconds_until
from skyledger.streaming.views import LatestConditions, RainEpisodes, WindowStats
from tests import builders
from tests.builders import (
    at,
    frame,
    make_message,
    observation,
    make_response,
    table,
    write_parquet_file,
)
from tests.compare import (
    assert_matches_sql,
    list_data_files,
    get_operator_row_counts,
    collect_sorted_rows,
)


@pytest.fixture
def consumer(spark, tmp_path) -> Consumer:
    topic = FolderTopic(str(tmp_path / "messages"))
    return Consumer(spark, topic, Subject.as_published, Folders.under(str(tmp_path)))


def send(tmp_path, first_offset: int, *values: bytes):
    """Write messages to the topic as a single Parquet file and return its path."""
    path = tmp_path / "messages" / f"{first_offset}.parquet"
    write_parquet_file(
        path,
        (make_message(n, value) for n, value in enumerate(values, first_offset)),
        MESSAGE_SCHEMA,
    )
    return path


def remove_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the write and the commit."""
    commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in commit.parent.iterdir():
        if path.name.strip(".").partition(".")[0] == commit.name:
            path.unlink()


def read_quarantined_rows(spark, landing):
    quarantined_df = spark.read.parquet(landing.quarantine_path)
    assert quarantined_df.filter("msg_value IS NULL").isEmpty()
    return collect_sorted_rows(quarantined_df, "msg_offset", "reason")


def test_restarts_and_replays_land_and_quarantine_each_message_once(
    spark, consumer, tmp_path
):
    record = frame(observation())
    send(tmp_path, 0, record, b"junk")
    replace(consumer.landing, run=1).start(spark).awaitTermination()
    remove_last_commit(tmp_path / "progress" / "landing")
    send(tmp_path, 2, record, frame(observation(timestamp="soon")))
    for run in (2, 3):
        replace(consumer.landing, run=run).start(spark).awaitTermination()
    landed_rows = collect_sorted_rows(
        consumer.landing.read(spark), "msg_offset", "timestamp", "run"
    )
    assert landed_rows == [(0, at(), 1), (2, at(), 2), (3, None, 2)]
    assert read_quarantined_rows(spark, consumer.landing) == [(1, "short_frame")]
    assert collect_sorted_rows(
        replace(consumer.landing, run=2).resume_report(spark)
    ) == [(0, 1, 2, 1, 2)]


def test_strict_landing_fails_on_corrupt_message_and_restart_skips_expired_files(
    spark, consumer, tmp_path
):
    expiring_file = send(tmp_path, 0, frame(observation()), b"\x01 bad magic")
    with pytest.raises(
        StreamingQueryException, match="bad_magic at .* partition 0 offset 1"
    ):
        replace(consumer.landing, strict=True).start(spark).awaitTermination()
    assert consumer.landing.read(spark).isEmpty()
    expiring_file.unlink()
    send(tmp_path, 9, frame(observation()))
    consumer.landing.start(spark).awaitTermination()
    assert collect_sorted_rows(consumer.landing.read(spark), "msg_offset") == [(9,)]


def test_landing_refreshes_schemas_and_reprocesses_quarantined_messages(
    spark, consumer, tmp_path
):
    schema_entries = [(1, 1, builders.schema_text(builders.V1_FIELDS))]
    landing = replace(
        consumer.landing, schemas=lambda topic: Subject.of(topic, schema_entries)
    )
    send(tmp_path, 0, frame(observation(), 7))
    query = landing.start(spark, every="100 milliseconds")
    try:
        query.processAllAvailable()
        schema_entries.append((2, 7, builders.schema_text(builders.V2_FIELDS)))
        send(tmp_path / "next", 1, frame(observation(), 7)).rename(
            tmp_path / "messages/1.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_quarantined_rows(spark, landing) == [(0, "unknown_schema")]
    assert collect_sorted_rows(landing.read(spark), "msg_offset") == [(1,)]
    assert [landing.retry_quarantined(spark) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(landing.read(spark), "msg_offset", "district") == [
        (0, "Alder"),
        (1, "Alder"),
    ]
    consumer.merge.merge_new()
    assert landing.retry_quarantined(spark) == 0 and landing.read(spark).isEmpty()


def fail_next_rename_into(patch, folder: str) -> None:
    """Make the next rename into ``folder`` fail to simulate a crash just before it."""

    def failing_rename(spark, source, target):
        if target.startswith(folder):
            patch.undo()
            raise ConnectionError("crashed on purpose")
        rename(spark, source, target)

    patch.setattr("skyledger.sources.files.rename", failing_rename)


def test_batch_staged_before_crash_lands_exactly_once(
    spark, consumer, tmp_path, monkeypatch
):
    send(tmp_path, 0, frame(observation()), frame(observation(), 7))
    fail_next_rename_into(monkeypatch, consumer.folders.raw)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        consumer.landing.start(spark).awaitTermination()
    schema_entries = [
        (n, n, builders.schema_text(builders.FIELDS_BY_SCHEMA_ID[n])) for n in (1, 7)
    ]
    landing = replace(
        consumer.landing, schemas=lambda topic: Subject.of(topic, schema_entries)
    )
    landing.start(spark).awaitTermination()
    fail_next_rename_into(monkeypatch, consumer.folders.raw)
    with pytest.raises(ConnectionError):
        landing.retry_quarantined(spark)
    landing.retry_quarantined(spark)
    assert collect_sorted_rows(landing.read(spark), "msg_offset") == [(0,), (1,)]


def test_replayed_batch_is_skipped_once_archived(spark, consumer, tmp_path):
    send(tmp_path, 0, frame(observation()))
    consumer.serve_once()
    remove_last_commit(tmp_path / "progress" / "landing")
    consumer.landing.start(spark).awaitTermination()
    assert (
        not list((tmp_path / "raw").iterdir()) and consumer.history.read().count() == 1
    )
    assert not (tmp_path / "quarantine").exists()


@pytest.mark.parametrize("folder", ["history", "merge_log", "retired"])
def test_interrupted_merge_recovers_without_loss_or_duplicates(
    spark, consumer, tmp_path, monkeypatch, folder
):
    write_parquet_file(
        tmp_path / "raw/1.parquet",
        [observation(), observation(timestamp=None)],
        RECORD_SCHEMA,
    )
    fail_next_rename_into(monkeypatch, str(tmp_path / folder))
    assert not consumer.try_merge() and consumer.landing.read(spark).count() == 2
    write_parquet_file(
        tmp_path / "raw/2.parquet", [observation(temp=1.0)], RECORD_SCHEMA
    )
    assert consumer.try_merge() and consumer.landing.read(spark).isEmpty()
    assert collect_sorted_rows(consumer.history.read(), "temp") == [(1.0,)]
    assert collect_sorted_rows(consumer.merge.read_log(), "consumed") == [(1,), (1,)]
    assert spark.read.parquet(consumer.merge.quarantine_path).count() == 1


def test_failed_merge_is_retried_without_stopping_landing(
    spark, consumer, tmp_path, monkeypatch
):
    def fake_seconds_until(*_):
        [landing_query] = spark.streams.active
        landing_query.processAllAvailable()
        if consumer.history.exists():
            landing_query.stop()
        return 1

    monkeypatch.setattr(service, "seconds_until", fake_seconds_until)
    send(tmp_path, 0, frame(observation()))
    with monkeypatch.context() as patch:
        fail_next_rename_into(patch, consumer.folders.history)
        consumer.serve(every="100 milliseconds", retry_seconds=1)
    assert collect_sorted_rows(consumer.merge_failures(), "error") == [
        ("ConnectionError: crashed on purpose",)
    ]
    assert consumer.history.read().count() == 1


def test_serve_once_terminates_while_messages_keep_arriving(consumer, tmp_path):
    def send_message_on_schema_lookup(topic: str) -> Subject:
        offset = len(list((tmp_path / "messages").iterdir()))
        assert offset < 5
        new_file = send(tmp_path / "next", offset, frame(observation()))
        new_file.rename(tmp_path / "messages" / new_file.name)
        return Subject.as_published(topic)

    send(tmp_path, 0, frame(observation()))
    consumer.landing = replace(consumer.landing, schemas=send_message_on_schema_lookup)
    consumer.serve_once()
    assert consumer.history.read().count() == 1


def test_landing_deduplicates_across_restarts_and_keeps_revisions(
    spark, consumer, tmp_path
):
    landing: LandingJob = consumer.landing
    send(
        tmp_path,
        0,
        frame(observation(temp=0.0)),
        frame(observation(timestamp=at(days=90))),
        b"",
    )
    landing.start_distinct(spark).awaitTermination()
    remove_last_commit(tmp_path / "progress" / "landing")
    duplicate = observation(timestamp="2024-02-29T17:00:00Z", temp=-0.0)
    send(
        tmp_path,
        3,
        *map(frame, [duplicate, observation(temp=1.0), observation(timestamp="")]),
        b"",
    )
    landing.start_distinct(spark).awaitTermination()
    assert collect_sorted_rows(landing.read(spark), "msg_offset") == [(0,), (1,), (4,)]
    expected_quarantined = [(2, "short_frame"), (5, "no_timestamp"), (6, "short_frame")]
    assert read_quarantined_rows(spark, landing) == expected_quarantined


def test_service_merges_backlog_first_and_restart_is_idempotent(
    spark, consumer, tmp_path
):
    backlog_rows = [observation(), observation(timestamp=None)]
    write_parquet_file(tmp_path / "raw/leftovers.parquet", backlog_rows, RECORD_SCHEMA)
    edge_case_messages = (
        frame(observation(timestamp=text)) for text in ("soon", "9999-12-31T23:59:59Z")
    )
    send(tmp_path, 0, frame(observation(temp=1.0)), *edge_case_messages)
    consumer.serve_once()
    files_before_restart = list_data_files(tmp_path)
    consumer.serve_once()
    assert (
        list_data_files(tmp_path) == files_before_restart and not spark.streams.active
    )
    history_df = consumer.history.read().selectExpr("temp", "string(date)")
    assert collect_sorted_rows(history_df) == [
        (30.0, "+10000-01-01"),
        (1.0, "2024-03-01"),
    ]
    assert consumer.merge.read_log().count() == 3
    assert spark.read.parquet(consumer.merge.quarantine_path).count() == 2


def test_daily_merge_runs_while_stream_is_active(
    spark, consumer, tmp_path, monkeypatch
):
    def fake_seconds_until(*_):
        [landing_query] = spark.streams.active
        landing_query.processAllAvailable()
        if consumer.history.exists():
            landing_query.stop()
        return 1

    monkeypatch.setattr(service, "seconds_until", fake_seconds_until)
    send(tmp_path, 0, frame(observation()))
    consumer.serve(every="100 milliseconds")
    assert consumer.history.read().count() == 1


@pytest.mark.parametrize(
    ("now", "zone", "hours"),
    [
        ("2024-03-01T03:00+07:00", "Asia/Ho_Chi_Minh", 1),
        ("2024-03-01T04:00+07:00", "Asia/Ho_Chi_Minh", 24),
        ("2024-03-09T04:00-05:00", "America/New_York", 23),
    ],
)
def test_seconds_until_next_merge_uses_local_time_zone(now, zone, hours):
    assert seconds_until(time(4), zone, datetime.fromisoformat(now)) == hours * 3600


def test_repeated_rebuild_publishes_and_merges_only_new_responses(spark, tmp_path):
    def rebuild():
        streams = (
            stream_parquet(spark, f"{tmp_path}/{f}", RESPONSE_SCHEMA)
            for f in ("now", "past")
        )
        return build_history(*streams, publisher, Folders.under(str(tmp_path)))

    publisher = Publisher.under(str(tmp_path))
    write_parquet_file(
        tmp_path / "now/1.parquet",
        [make_response(1, builders.make_current_body())],
        RESPONSE_SCHEMA,
    )
    assert collect_sorted_rows(rebuild(), "district") == [("Alder",)]
    remove_last_commit(tmp_path / "progress" / "publishing")
    duplicate_responses = [
        make_response(n, builders.make_history_body(), "Birch") for n in (1, 2)
    ]
    write_parquet_file(
        tmp_path / "past/1.parquet", duplicate_responses, RESPONSE_SCHEMA
    )
    assert collect_sorted_rows(rebuild(), "district") == [("Alder",), ("Birch",)]
    assert publisher.topic.retained(spark).count() == 3


def run_with_restart(spark, data_dir, table_name, folder, start_query) -> None:
    """Stream a table in two parts, with a restart and a replayed batch between them."""
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    for part in range(2):
        write_parquet_file(
            folder / "in" / f"{part}.parquet", rows[part::2], TABLE_SCHEMAS[table_name]
        )
        if part:
            remove_last_commit(folder / "progress")
        stream_df = stream_parquet(spark, str(folder / "in"), TABLE_SCHEMAS[table_name])
        start_query(stream_df, str(folder / "progress")).awaitTermination()


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (WindowStats, queries.stream_window_stats),
        (LatestConditions, queries.stream_latest_conditions),
        (RainEpisodes, queries.stream_rain_sessions),
    ],
)
def test_views_match_sql_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, kind, query
):
    view = kind(spark, str(tmp_path / "view"))
    run_with_restart(spark, awkward_dir, "raw_observations", tmp_path, view.start)
    assert_matches_sql(view.read(), get_query_sql(query), awkward_dir)


def test_recoveries_match_sql_across_batches_and_restarts(spark, awkward_dir, tmp_path):
    ledger = RecoveryLedger(spark, str(tmp_path / "calls"))
    run_with_restart(spark, awkward_dir, "current_responses", tmp_path, ledger.start)
    failures_df = ledger.failures().drop("fetched_at")
    assert_matches_sql(
        failures_df, get_query_sql(queries.stream_failure_recovery), awkward_dir
    )


def test_duplicate_observations_raise_one_alert(spark, tmp_path):
    write_parquet_file(
        tmp_path / "merged_observations.parquet", [observation()], HISTORY_SCHEMA
    )
    rows = [observation(temp=temp) for temp in (31, 31, 31, 31, 30, 29)] + [
        observation("New")
    ]
    write_parquet_file(tmp_path / "raw_observations.parquet", rows, RECORD_SCHEMA)
    alerts_path = str(tmp_path / "alerts")
    history_df = read_history(spark, str(tmp_path))

    def start_query(stream_df, checkpoint_dir):
        return start_record_alerts(stream_df, history_df, alerts_path, checkpoint_dir)

    run_with_restart(spark, tmp_path, "raw_observations", tmp_path, start_query)
    alert_rows = collect_sorted_rows(
        scan_parquet(spark, alerts_path, ALERT_SCHEMA), "kind", "temp", "record_temp"
    )
    assert alert_rows == [("high", 31.0, 30.0), ("low", 29.0, 30.0)]


def ingest_batch(spark, folder, batch_id: int, rows, start_query) -> None:
    """Write one file of observations to the stream's input and run the query to completion."""
    write_parquet_file(folder / "in" / f"{batch_id}.parquet", rows, RECORD_SCHEMA)
    start_query(
        stream_parquet(spark, f"{folder}/in", RECORD_SCHEMA), f"{folder}/progress"
    ).awaitTermination()


@contextmanager
def untouchable(folder):
    """Temporarily corrupt data files under ``folder`` so reads fail, and assert none is rewritten."""
    original_contents = {
        folder / name: (folder / name).read_bytes() for name in list_data_files(folder)
    }
    for path in original_contents:
        path.write_bytes(b"spoiled for the test")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoiled for the test"
        path.write_bytes(content)


def test_small_batch_does_not_read_stored_conditions_and_file_count_stays_bounded(
    spark, tmp_path
):
    view = LatestConditions(spark, str(tmp_path / "view"))
    view.snapshot_every = 2
    ingest_batch(
        spark, tmp_path, 0, [observation(f"d{n}") for n in range(40)], view.start
    )
    with untouchable(tmp_path / "view"):
        ingest_batch(spark, tmp_path, 1, [observation("d1")], view.start)
    for batch_id in range(2, 6):
        ingest_batch(
            spark,
            tmp_path,
            batch_id,
            [observation("d2", at(hours=batch_id))],
            view.start,
        )
    assert view.read().count() == 40 and len(list_data_files(tmp_path / "view")) == 4
    updated_rows = collect_sorted_rows(
        view.read().filter("seen > 1"), "seen", "timestamp"
    )
    assert updated_rows == [(2, at()), (5, at(hours=5))]


def test_view_processes_messages_with_schema_registered_after_startup(spark, tmp_path):
    schema_entries = [
        (n, n, builders.schema_text(builders.FIELDS_BY_SCHEMA_ID[n])) for n in (1, 7)
    ]
    initial_entries = iter([schema_entries[:1]])

    def fetch_schemas(topic: str) -> Subject:
        return Subject.of(topic, next(initial_entries, schema_entries))

    send(tmp_path, 0, frame(observation()), frame(observation("Birch"), 7), b"junk")
    view = LatestConditions(spark, f"{tmp_path}/view")
    view.follow(
        FolderTopic(f"{tmp_path}/messages"), fetch_schemas, f"{tmp_path}/progress"
    )
    assert collect_sorted_rows(view.read(), "district", "seen") == [
        ("Alder", 1),
        ("Birch", 1),
    ]


def test_alerts_for_other_dates_are_not_read_or_rewritten(spark, tmp_path):
    def start_query(stream_df, checkpoint_dir):
        history_df = table(spark, [observation()], HISTORY_SCHEMA)
        return start_record_alerts(
            stream_df, history_df, f"{tmp_path}/alerts", checkpoint_dir
        )

    ingest_batch(spark, tmp_path, 0, [observation(temp=31.0)], start_query)
    with untouchable(tmp_path / "alerts"):
        ingest_batch(
            spark,
            tmp_path,
            1,
            [observation(timestamp=at(days=1), temp=31.0)],
            start_query,
        )
    assert scan_parquet(spark, f"{tmp_path}/alerts", ALERT_SCHEMA).count() == 2


def test_consumer_compares_only_rows_with_conflicting_keys(
    spark, consumer, tmp_path, monkeypatch
):
    compared_row_counts = []

    def spy_keep_latest_versions(stored_df, incoming_df):
        compared_row_counts.append(stored_df.count())
        return keep_latest_versions(stored_df, incoming_df)

    monkeypatch.setattr(
        "skyledger.plans.merge.keep_latest_versions", spy_keep_latest_versions
    )
    unchanged_df = builders.generate_observations(spark, 40_000, 40_000)
    outdated_df = table(
        spark, [observation(temp=50.0), observation("Birch", temp=50.0)], HISTORY_SCHEMA
    )
    consumer.history.overwrite_partitions(unchanged_df.union(outdated_df))
    backlog_rows = [observation(temp=20.0), observation("Birch", temp=20.0)]
    write_parquet_file(
        tmp_path / "raw" / "batch=left" / "part.parquet", backlog_rows, RECORD_SCHEMA
    )
    send(tmp_path, 0, frame(observation(temp=10.0)))
    latest_df = table(spark, [observation(temp=10.0), backlog_rows[1]], HISTORY_SCHEMA)
    for _ in range(2):
        consumer.serve_once()
        assert collect_sorted_rows(consumer.history.read()) == collect_sorted_rows(
            unchanged_df.union(latest_df)
        )
    assert len(compared_row_counts) == 2 and max(compared_row_counts) < 400


def test_merge_log_counts_stored_rows_without_scanning_them(
    spark, consumer, tmp_path, monkeypatch
):
    consumer.history.overwrite_partitions(
        builders.generate_observations(spark, 1_000, 1_000)
    )
    write_parquet_file(
        tmp_path / "raw/1.parquet", [observation("New")] * 2, RECORD_SCHEMA
    )
    dataframe_cls = type(spark.range(0))
    collected_dfs = []
    original_collect = dataframe_cls.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        consumer.merge.merge_new()
    assert collect_sorted_rows(consumer.merge.read_log(), "consumed", "stored") == [
        (2, 1_001)
    ]
    source, rows_read = get_operator_row_counts(collected_dfs[-1])[0]
    assert "history" in source and rows_read == len(
        list_data_files(tmp_path / "history")
    )
