"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analytics import queries, sketches
from skyledger.sources.tables import table_path


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    history = pd.read_parquet(table_path(data_dir, "merged_observations"))
    actual = {
        row[:2]: row
        for row in queries.approx_measure_quantiles(spark, data_dir).collect()
    }
    for date, rows in history.groupby("date"):
        for measure in sketches.MAIN_MEASURES:
            values = np.sort(rows[measure][np.isfinite(rows[measure])].astype(float))
            row, rank_tolerance = actual.pop((date, measure)), 0.005 * len(values) + 1
            assert row.readings == len(values)
            for fraction, estimate in (
                (0.05, row.p05),
                (0.5, row.p50),
                (0.95, row.p95),
            ):
                ranks = np.flatnonzero(values == estimate) + 1
                assert np.abs(ranks - fraction * len(values)).min() <= rank_tolerance
    assert not actual


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    table_names = ("merged_observations", "raw_observations")
    rows = pd.concat(
        pd.read_parquet(table_path(data_dir, name)) for name in table_names
    )
    rows = rows[["district", "timestamp"]].dropna().reset_index(drop=True)
    local_times = rows.timestamp.dt.tz_convert("Asia/Ho_Chi_Minh")
    week_starts = local_times - pd.to_timedelta(local_times.dt.weekday, "D")
    periods = {
        (level, start): period_rows
        for level, starts in (("day", local_times), ("week", week_starts))
        for start, period_rows in rows.groupby(starts.dt.date)
    }
    periods["all", None] = rows
    for row in queries.approx_distinct_readings(spark, data_dir).collect():
        period_rows = periods.pop((row.level, row.period_start))
        assert row.row_count == len(period_rows)
        assert row.readings == pytest.approx(
            len(period_rows.drop_duplicates()), rel=0.05, abs=2
        )
        assert row.districts == pytest.approx(
            period_rows.district.nunique(), rel=0.05, abs=2
        )
    assert not periods


def test_heavy_districts_meet_frequency_threshold_within_tolerance(spark, data_dir):
    exact_counts = pd.read_parquet(
        table_path(data_dir, "merged_observations")
    ).district.value_counts()
    total = exact_counts.sum()
    actual = queries.approx_heavy_districts(spark, data_dir).collect()
    required, allowed = (
        set(exact_counts[exact_counts >= share * total].index)
        for share in (0.01, 0.005)
    )
    assert required <= {row.district for row in actual} <= allowed
    assert all(
        tuple(row) == (row.district, exact_counts[row.district], total)
        for row in actual
    )


def test_detects_heavy_districts_when_cardinality_exceeds_sketch_capacity(spark):
    total, bucket = 200_000, F.col("id") % 1000
    name = (
        F.when(bucket < 333, "catch-all")
        .when(bucket < 343, "")
        .when(bucket < 347, "too light")
    )
    df = spark.range(total).select(
        name.otherwise(F.col("id").cast("string")).alias("district")
    )
    exact_counts = Counter(df.toArrow()["district"].to_pylist())
    actual = sketches.heavy_districts(df).collect()
    assert {row.district for row in actual} == {"catch-all", ""}
    for row in actual:
        assert row.total_rows == total
        assert row.estimated_rows == pytest.approx(
            exact_counts[row.district], abs=0.002 * total
        )
    assert sketches.heavy_districts(df.where("district = 'nowhere'")).collect() == []
