"""Tests for history table merges and maintenance."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from skyledger.operators.records import keep_latest_versions, with_date
from skyledger.plans.layout import (
    compact_files,
    describe_date_partitions,
    repartition_history_by_zone,
)
from skyledger.plans.merge import (
    merge_daily,
    preview_merge,
    overwrite_date_partitions,
    upsert_history,
)
from skyledger.plans.summary import DailySummary
from skyledger.quality.values import validate_readings
from skyledger.runtime import footer_counts
from skyledger.schemas import HISTORY_SCHEMA, RECORD_SCHEMA
from skyledger.sources.files import rename_all
from skyledger.sources.partitioned import PartitionedTable, history_table, store_history
from skyledger.sources.tables import read_history, read_table, scan_parquet
from tests.builders import (
    at,
    generate_observations,
    observation,
    table,
    write_parquet_file,
)
from tests.compare import list_data_files, get_physical_plan, collect_sorted_rows
from tests.test_plans import settings

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def history(spark, tmp_path) -> PartitionedTable:
    """Create a history table with two dates and a null-date row; the second date has a duplicate."""
    rows = [
        observation(),
        *[observation(timestamp=at(days=1))] * 2,
        observation(timestamp=None),
    ]
    return store_history(table(spark, rows, HISTORY_SCHEMA), str(tmp_path / "history"))


def merge(history, tmp_path, batch_name, rows):
    write_parquet_file(tmp_path / batch_name / "part.parquet", rows, RECORD_SCHEMA)
    return merge_daily(
        str(tmp_path / batch_name), history, str(tmp_path / "quarantine")
    )


def test_merges_into_same_partition_preserve_rows_and_unaffected_files(
    history, tmp_path
):
    unaffected_files = {
        k: v
        for k, v in list_data_files(tmp_path / "history").items()
        if str(FIRST) not in k
    }
    merge(history, tmp_path, "night", [observation(timestamp=at(hours=3))])
    rows = [observation(timestamp=at(hours=6)), observation(timestamp=at(days=-10))]
    report = merge(history, tmp_path, "day", rows)
    assert (report.row_count, report.touched_dates) == (2, ["2024-02-20", str(FIRST)])
    actual = collect_sorted_rows(
        history.read().filter(f"date <= '{FIRST}'"), "timestamp"
    )
    assert actual == [(at(days=-10),), (at(),), (at(hours=3),), (at(hours=6),)]
    files = list_data_files(tmp_path / "history")
    assert len(files) == 4 and unaffected_files.items() <= files.items()
    assert not list((tmp_path / "history").glob("_pending*"))


def test_merge_prefers_incoming_rows_and_is_idempotent(spark, history, tmp_path):
    rows = [
        observation(temp=1.0),
        observation(temp=2.0),
        *[observation(timestamp=None)] * 2,
    ]
    for _ in range(2):
        merge(history, tmp_path, "raw", rows)
        actual = collect_sorted_rows(history.read(), "date", "temp")
        assert actual == [(FIRST, 2.0), (SECOND, 30.0), (SECOND, 30.0), (None, 30.0)]
        assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_missing_or_empty_input_is_noop_and_corrupt_input_raises(history, tmp_path):
    files_before = list_data_files(tmp_path)
    raw_dir = tmp_path / "raw"
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in ("missing", "empty"):
        assert merge_daily(str(raw_dir), history, quarantine_dir).row_count == 0
        assert overwrite_date_partitions(str(raw_dir), history).row_count == 0
        raw_dir.mkdir(exist_ok=True)
    assert list_data_files(tmp_path) == files_before
    (raw_dir / "part.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Py4JJavaError):
        merge_daily(str(raw_dir), history, quarantine_dir)


@pytest.mark.parametrize("renames", range(5))
def test_crash_between_renames_causes_no_data_loss(
    history, tmp_path, monkeypatch, renames
):
    remaining_renames = [True] * renames

    def failing_rename_all(spark, moves):
        for move in moves:
            remaining_renames.pop()
            rename_all(spark, [move])

    rows = [observation(timestamp=at(hours=hours)) for hours in (3, 27)]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr("skyledger.sources.files.rename_all", failing_rename_all)
        merge(history, tmp_path, "raw", rows)
    merge(history, tmp_path, "raw", rows)
    assert history.read().count() == 5
    merge(history, tmp_path, "later", [observation(timestamp=at(hours=6))])
    actual = collect_sorted_rows(
        history.read().filter(f"date = '{FIRST}'"), "timestamp"
    )
    assert actual == [(at(),), (at(hours=3),), (at(hours=6),)]


def test_large_partition_is_split_into_files_by_district_range(history, tmp_path):
    names = ["hot"] * 20 + [f"d{n:02}" for n in range(40)]
    rows = [observation(name, at(minutes=n)) for n, name in enumerate(names * 5)]
    merge(replace(history, max_rows_per_file=50), tmp_path, "raw", rows)
    output_files = (tmp_path / "history" / f"date={FIRST}").glob("*.parquet")
    districts_per_file = sorted(
        pq.read_table(path)["district"].to_pylist() for path in output_files
    )
    assert len(districts_per_file) <= 8 and max(map(len, districts_per_file)) <= 50
    assert [name for districts in districts_per_file for name in districts] == sorted(
        ["Alder", *names * 5]
    )


def test_overwrite_replaces_only_affected_partitions(history, tmp_path):
    rows = [observation("New", at(hours=3)), observation("New", None)]
    write_parquet_file(tmp_path / "raw.parquet", rows, RECORD_SCHEMA)
    unaffected_files = {
        k: v
        for k, v in list_data_files(tmp_path / "history").items()
        if str(SECOND) in k
    }
    for _ in range(2):
        overwrite_date_partitions(str(tmp_path / "raw.parquet"), history)
    actual = collect_sorted_rows(history.read(), "date", "district")
    assert actual == [
        (FIRST, "New"),
        (SECOND, "Alder"),
        (SECOND, "Alder"),
        (None, "New"),
    ]
    assert unaffected_files.items() <= list_data_files(tmp_path / "history").items()


def test_compaction_minimizes_file_count_even_with_identical_rows(spark, tmp_path):
    rows = [observation()] * 100 + [observation(timestamp=at(days=1))] * 21
    rows += [observation(timestamp=None)] * 9
    source = replace(history_table(spark, str(tmp_path / "0")), max_rows_per_file=3)
    source.write_as_arranged(table(spark, rows, HISTORY_SCHEMA))
    for attempt in "12":
        target = replace(source, path=str(tmp_path / attempt), max_rows_per_file=10)
        compact_files(source, target)
        partition_stats = collect_sorted_rows(
            describe_date_partitions(target), "date", "files", "row_count"
        )
        assert partition_stats == [(FIRST, 10, 100), (SECOND, 3, 21), (None, 1, 9)]
        output_files = (tmp_path / attempt).rglob("*.parquet")
        assert max(pq.read_metadata(path).num_rows for path in output_files) == 10
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(source.read())
        source = target
    with pytest.raises(ValueError, match="another folder"):
        compact_files(source, source)


def test_summary_refresh_rewrites_only_affected_partitions(spark, history, tmp_path):
    summary = DailySummary(spark, str(tmp_path / "summary"))
    summary.build(history.read())
    unaffected_files = {
        k: v
        for k, v in list_data_files(tmp_path / "summary").items()
        if str(SECOND) in k
    }
    raw_rows = [observation(temp=10.0), observation(timestamp=at(hours=3), temp=20.0)]
    raw_df = table(spark, raw_rows, RECORD_SCHEMA)
    for _ in range(2):
        assert summary.refresh(history.read(), raw_df) == [str(FIRST)]
        summary_rows = collect_sorted_rows(
            summary.table.read(), "date", "readings", "mean_temp", "refreshed"
        )
        assert summary_rows == [(FIRST, 2, 15.0, True), (SECOND, 1, 30.0, False)]
    assert (
        unaffected_files
        and unaffected_files.items() <= list_data_files(tmp_path / "summary").items()
    )


def test_validation_splits_valid_and_quarantined_rows_without_data_loss(
    spark, tmp_path
):
    df = table(
        spark,
        [observation(), observation(timestamp=None, temp=303.0)] * 2,
        RECORD_SCHEMA,
    )
    valid_df, quarantined_df = validate_readings(df, str(tmp_path / "screened"))
    assert (
        collect_sorted_rows(quarantined_df, "violations", "violation_count")
        == [("timestamp,temp", 2)] * 2
    )
    assert collect_sorted_rows(
        valid_df.union(quarantined_df.select(*RECORD_SCHEMA.names))
    ) == collect_sorted_rows(df)


def test_sentinel_timestamp_gets_its_own_partition(spark, history, tmp_path):
    def collect_dates(df):
        return {date_str for (date_str,) in df.selectExpr("string(date)").collect()}

    sentinel_date = "+10000-01-01"
    sentinel_timestamp = datetime.fromisoformat("9999-12-31T23:59:59Z")
    rows = [observation() | {"timestamp": sentinel_timestamp}]
    raw_df = table(spark, rows, RECORD_SCHEMA)
    expected = collect_dates(history.read()) | {sentinel_date}
    assert collect_dates(preview_merge(raw_df, history.read())) == {sentinel_date}
    for _ in range(2):
        assert merge(history, tmp_path, "raw", rows).rows_by_date == {sentinel_date: 1}
    overwrite_date_partitions(str(tmp_path / "raw"), history)
    assert collect_dates(history.read()) == expected and history.read().count() == 5
    repartitioned = repartition_history_by_zone(
        history.read(), str(tmp_path / "refiled"), "Asia/Tokyo"
    )
    assert collect_dates(repartitioned.read()) == expected
    summary = DailySummary(spark, str(tmp_path / "summary"))
    assert summary.refresh(history.read(), raw_df) == [sentinel_date] and collect_dates(
        summary.table.read()
    ) == {sentinel_date}


def test_repartition_by_zone_preserves_all_record_columns(spark, history, tmp_path):
    repartition_history_by_zone(
        history.read(), str(tmp_path / "refiled"), "America/St_Johns"
    )
    output_df = spark.read.parquet(str(tmp_path / "refiled"))
    assert collect_sorted_rows(output_df, *RECORD_SCHEMA.names) == collect_sorted_rows(
        history.read(), *RECORD_SCHEMA.names
    )
    assert (tmp_path / "refiled" / "date=2024-02-29").is_dir()


def test_merge_deduplicates_only_stored_rows_with_possible_key_conflicts(
    spark, tmp_path, monkeypatch
):
    edge_cases = [observation("Twice", temp=temp) for temp in (1.0, 2.0, 2.0)] + [
        observation(temp=50.0)
    ]
    edge_cases += [observation(None, temp=temp) for temp in (3.0, 4.0)]
    edge_cases += [
        observation(name, None, date=FIRST) for name in ("Once", "Twice", "Twice")
    ]
    stored_df = generate_observations(spark, 40_000, 40_000).union(
        table(spark, edge_cases, HISTORY_SCHEMA)
    )
    history = history_table(spark, str(tmp_path / "history"))
    history.overwrite_partitions(stored_df)
    history.append(
        table(
            spark,
            [observation("Small"), observation("Twice", temp=9.0)],
            HISTORY_SCHEMA,
        )
    )
    raw_rows = [
        observation(temp=5.0),
        observation("New"),
        observation("New", at(days=1)),
    ]
    expected = collect_sorted_rows(
        keep_latest_versions(
            history.read(), with_date(table(spark, raw_rows, RECORD_SCHEMA))
        )
    )
    dedup_input_counts = []
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def dedup_spy(stored, incoming):
        dedup_input_counts.append(stored.count())
        return keep_latest_versions(stored, incoming)

    monkeypatch.setattr("skyledger.plans.merge.keep_latest_versions", dedup_spy)
    for _ in range(2):
        merge(history, tmp_path, "raw", raw_rows)
        assert collect_sorted_rows(history.read()) == expected
        assert dedup_input_counts[-1] < 400
        assert len(list_data_files(tmp_path / "history")) == 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


@pytest.mark.parametrize(("tasks", "shuffled"), [(1, False), (8, True)])
def test_store_history_shuffles_only_when_dates_span_many_tasks(
    spark, tmp_path, monkeypatch, tasks, shuffled
):
    original_write = PartitionedTable.write_as_arranged
    plans = []

    def write_spy(history, df):
        plans.append(get_physical_plan(df))
        original_write(history, df)

    monkeypatch.setattr(PartitionedTable, "write_as_arranged", write_spy)
    df = generate_observations(spark, 80_000, 5_000).repartition(tasks, "district")
    assert collect_sorted_rows(
        store_history(df, str(tmp_path)).read()
    ) == collect_sorted_rows(df)
    assert len(list_data_files(tmp_path)) == 2
    assert ["REBALANCE" in plan for plan in plans] == [shuffled]


def test_merge_skips_deduplication_for_unique_keys_in_raw_or_small_files(
    spark, tmp_path, monkeypatch
):
    history = history_table(spark, str(tmp_path / "history"))
    history.overwrite_partitions(generate_observations(spark, 40_000, 40_000))
    small_file_rows = [observation(f"Small {n}") for n in range(1_000)]
    small_file_rows += [
        observation(name, None, date=FIRST) for name in ("Once", "Twice", "Twice")
    ]
    history.append(table(spark, small_file_rows, HISTORY_SCHEMA))
    raw_rows = [observation(f"New {n}", at(days=n % 2)) for n in range(1_000)]
    raw_rows += [observation("Small 0", temp=5.0), observation("New 0", temp=35.0)]
    raw_rows += [observation(None), observation("Untimed", None)]
    expected = collect_sorted_rows(
        keep_latest_versions(
            history.read(), with_date(table(spark, raw_rows, RECORD_SCHEMA))
        )
    )
    dedup_input_counts = []

    def dedup_spy(stored, incoming):
        dedup_input_counts.extend([stored.count(), incoming.count()])
        return keep_latest_versions(stored, incoming)

    monkeypatch.setattr("skyledger.plans.merge.keep_latest_versions", dedup_spy)
    merge(history, tmp_path, "raw", raw_rows)
    assert collect_sorted_rows(history.read()) == expected
    assert len(list_data_files(tmp_path / "history")) == 3
    assert len(dedup_input_counts) == 2 and max(dedup_input_counts) < 50


@pytest.mark.parametrize(("sort_rows", "shuffled"), [(200, False), (199, True)])
def test_store_history_coalesces_instead_of_shuffling_within_sort_limit(
    spark, tmp_path, monkeypatch, sort_rows, shuffled
):
    original_write = PartitionedTable.write_as_arranged
    plans = []

    def write_spy(history, df):
        plans.append(get_physical_plan(df))
        original_write(history, df)

    monkeypatch.setattr(PartitionedTable, "write_as_arranged", write_spy)
    monkeypatch.setattr("skyledger.sources.partitioned.MIN_ROWS_PER_FILE", 100)
    monkeypatch.setattr("skyledger.sources.partitioned.MAX_ROWS_PER_SORT", sort_rows)
    cores = spark.sparkContext.defaultParallelism
    df = generate_observations(spark, 400 * cores, 25 * cores).repartition(
        8 * cores, "district"
    )
    assert collect_sorted_rows(
        store_history(df, str(tmp_path)).read()
    ) == collect_sorted_rows(df)
    assert ["REBALANCE" in plan for plan in plans] == [shuffled]
    assert len(list_data_files(tmp_path)) == (2 if shuffled else 4 * cores)


def test_partition_counts_include_duplicates_and_null_timestamps(spark, history):
    conf_keys = (
        "spark.sql.sources.useV1SourceList",
        "spark.sql.parquet.aggregatePushdown",
    )
    conf_before = [spark.conf.get(key) for key in conf_keys]
    history.append(
        table(
            spark,
            [observation(None), observation(None, None, date=FIRST)],
            HISTORY_SCHEMA,
        )
    )
    counts = history.count_partitions([FIRST, SECOND, None, date(2020, 1, 1)])
    assert counts == {str(FIRST): 3, str(SECOND): 2, None: 1}
    assert history.count_partitions([]) == {}
    assert [spark.conf.get(key) for key in conf_keys] == conf_before


def test_footer_counts_handle_empty_directories_empty_files_and_multiple_row_groups(
    spark, tmp_path
):
    def count_rows() -> int:
        with footer_counts(spark), settings(spark, **{"files.maxPartitionBytes": "4k"}):
            return scan_parquet(spark, str(tmp_path), RECORD_SCHEMA).count()

    assert count_rows() == 0
    df = generate_observations(spark, 1_000, 1_000)
    df.limit(0).write.parquet(str(tmp_path / "empty"))
    assert count_rows() == 0
    pq.write_table(df.toArrow(), tmp_path / "groups.parquet", row_group_size=100)
    assert count_rows() == 1_000


@pytest.mark.parametrize(
    ("copies", "hot_from", "again"),
    [(1, 100, False), (200, 100, True), (8_000, 10_000, True)],
)
def test_stored_files_are_rescanned_only_for_hot_key_or_many_conflicts(
    spark, tmp_path, monkeypatch, copies, hot_from, again
):
    monkeypatch.setattr(
        "skyledger.plans.merge.MIN_ROWS_PER_FILE", hot_from, raising=False
    )
    history = history_table(spark, str(tmp_path / "history"))
    outdated_df = table(spark, [observation(temp=50.0)] * copies, HISTORY_SCHEMA)
    history.overwrite_partitions(
        generate_observations(spark, 40_000, 40_000).union(outdated_df)
    )
    scanned_counts = []

    def dedup_spy(stored, incoming):
        scanned_counts.append(spark.read.parquet(*stored.inputFiles()).count())
        return keep_latest_versions(stored, incoming)

    monkeypatch.setattr("skyledger.plans.merge.keep_latest_versions", dedup_spy)
    merge(history, tmp_path, "raw", [observation(temp=5.0)])
    assert collect_sorted_rows(history.read().filter("district = 'Alder'"), "temp") == [
        (5.0,)
    ]
    assert history.read().count() == 40_001
    assert [count > 400 for count in scanned_counts] == [again]


def test_copy_path_matches_full_deduplication_for_null_keys_duplicates_and_ties(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df = read_table(spark, awkward_dir, "raw_observations")
    results = []
    edge_cases = [
        observation(None),
        observation(None, None, date=FIRST),
        observation(date=SECOND),
    ] * 2
    stored_df = read_history(spark, awkward_dir).union(
        table(spark, edge_cases, HISTORY_SCHEMA)
    )
    raw_df = raw_df.union(
        table(spark, [observation(None), observation(timestamp=None)], RECORD_SCHEMA)
    )
    for min_file_bytes, max_share in ((2**40, 0), (0, 0), (0, 1_000)):
        monkeypatch.setattr("skyledger.plans.merge._MAX_LOSING_SHARE", max_share)
        history = store_history(
            stored_df, str(tmp_path / f"{max_share}% of é+{min_file_bytes}")
        )
        upsert_history(raw_df, replace(history, min_file_bytes=min_file_bytes))
        results.append(sorted(history.read().toJSON().collect()))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize(
    ("district", "temps"), [("Alder", [5.0]), ("Birch", [5.0, 30.0])]
)
def test_staged_rows_are_cleaned_up_after_failed_or_successful_merge(
    history, tmp_path, monkeypatch, district, temps
):
    def failing_append(*_):
        raise OSError("failed on purpose")

    monkeypatch.setattr("skyledger.plans.merge._MAX_LOSING_SHARE", 1)
    history, files_before = replace(history, min_file_bytes=0), list_data_files(
        tmp_path / "history"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(PartitionedTable, "append", failing_append)
        merge(history, tmp_path, "raw", [observation(district, temp=5.0)])
    assert list_data_files(tmp_path / "history") == files_before
    merge(history, tmp_path, "raw", [observation(district, temp=5.0)])
    assert (
        sorted(row.temp for row in history.read_partitions([FIRST]).collect()) == temps
    )
    assert not list((tmp_path / "history").glob("_unfinished*"))
