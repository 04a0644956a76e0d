"""Tests for column expressions against known values and Python reference calculations."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions import geo, times, weather
from skyledger.functions.text import normalise_name
from skyledger.operators.records import to_iso_strings
from tests.builders import at, table


def evaluate_expression(spark, schema_ddl: str, rows, expression) -> list:
    """Evaluate ``expression`` on each of ``rows`` and return the results in input order."""
    schema = StructType.fromDDL(schema_ddl)
    rows = (
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    )
    return (
        table(spark, rows, schema)
        .select(expression.alias("value"))
        .toArrow()[0]
        .to_pylist()
    )


def test_dew_point_known_values_and_undefined_inputs(spark):
    expected = {
        (30.0, 70): 23.91,
        (25.0, 100): 25.0,
        (35.5, 40): 19.8,
        (0.0, 50): -9.17,
        (-10.0, 80): -12.78,
        (30.0, 0): None,
        (30.0, -5): None,
        (-237.7, 50): None,
        (None, 50): None,
    }
    dew_point = weather.dew_point(F.col("temp"), F.col("humidity"))
    actual = evaluate_expression(
        spark, "temp double, humidity int", expected, dew_point
    )
    assert actual == list(expected.values())


def test_wind_sector_boundaries_are_midway_between_compass_points(spark):
    expected = {
        (1.0, 0): "N",
        (1.0, 22): "N",
        (1.0, 23): "NE",
        (0.5, 337): "NW",
        (1.0, 360): "N",
    }
    expected[0.49, 90] = "calm"
    sector = weather.wind_sector(F.col("speed"), F.col("degrees"))
    assert evaluate_expression(
        spark, "speed double, degrees int", expected, sector
    ) == list(expected.values())


@pytest.mark.parametrize(
    "zone", ["Asia/Ho_Chi_Minh", "America/St_Johns", "Asia/Kathmandu", "UTC"]
)
def test_local_times_agree_with_python(spark, zone):
    rng = random.Random(1)
    dst_transitions = [
        datetime(2024, *day, tzinfo=timezone.utc) for day in ((3, 10), (11, 3))
    ]
    timestamps = [
        day + timedelta(minutes=15 * n)
        for day in dst_transitions
        for n in range(-40, 40)
    ]
    timestamps += [
        times.EPOCH + timedelta(seconds=n) for n in (0, -1e-6, 1e-4, 9_999_999_999)
    ]
    timestamps += [
        at(microseconds=rng.randrange(-(10**15), 10**15)) for _ in range(100)
    ]
    conversions = F.struct(
        times.format_iso("t", zone),
        times.local_date("t", zone),
        times.floor_to_hour("t", zone),
    )
    for timestamp, actual in zip(
        timestamps, evaluate_expression(spark, "t timestamp", timestamps, conversions)
    ):
        local = timestamp.astimezone(ZoneInfo(zone))
        past_hour = timedelta(0, 60 * local.minute + local.second, local.microsecond)
        assert list(actual.values()) == [
            local.isoformat(),
            local.date(),
            timestamp - past_hour,
        ]


def test_format_iso_preserves_nulls_and_historical_offset_seconds(spark):
    rows = [None, datetime(1905, 1, 1, tzinfo=timezone.utc)]
    actual = evaluate_expression(
        spark, "t timestamp", rows, times.format_iso("t", "America/St_Johns")
    )
    assert actual == [None, "1904-12-31T20:29:08-03:30:52"]


def test_parse_iso_accepts_only_valid_iso_strings(spark):
    expected = {
        "2024-03-01T00:00:00+07:00": at(),
        "2024-02-29T17:00:00.000001Z": at(microseconds=1),
        "2024-02-29T13:30-03:30": at(),
        "2024-03-01T01:00:00+0800": at(),
        "2024-03-01 00:00:00.5": at(seconds=0.5),
        "2024-03-10T02:30": at(days=9, minutes=150),
        "2024-03-01": at(),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024",
        "12:00:00",
        "2024-02-30T00:00:00Z",
        "2024-03-01\n",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    parsed = evaluate_expression(
        spark, "text string", expected, times.parse_iso(F.col("text"))
    )
    assert parsed == list(expected.values())
    parsed_strict = evaluate_expression(
        spark, "text string", expected, times.parse_iso(F.col("text"), zone=None)
    )
    assert parsed_strict == parsed[:4] + [None] * (len(parsed) - 4)


def test_slots_and_dates_align_to_local_midnight_including_before_epoch(spark):
    rows = [at(microseconds=-1), at(), at(days=-30_000, hours=4)]
    slot_starts = evaluate_expression(
        spark, "t timestamp", rows, times.slot_start(times.slot_of("t"))
    )
    assert slot_starts == [at(hours=-3), at(), at(days=-30_000, hours=3)]
    dates = evaluate_expression(spark, "t timestamp", rows[:2], times.local_date("t"))
    assert dates == [date(2024, 2, 29), date(2024, 3, 1)]


def test_epoch_micros_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no UTC offset"):
        times.epoch_micros(datetime(2024, 1, 1))


def test_to_iso_strings_converts_top_level_and_nested_timestamps(spark):
    timestamp = F.timestamp_seconds(F.lit(1704132000))
    inner = F.struct(timestamp.alias("t"), "id")
    df = spark.range(1).select(timestamp.alias("top"), inner.alias("inner"))
    expected = "2024-01-02T01:00:00+07:00"
    assert to_iso_strings(df).first().asDict(True) == {
        "top": expected,
        "inner": {"t": expected, "id": 0},
    }


def test_coordinates_are_formatted_as_shortest_plain_decimals(spark):
    rng = random.Random(2)
    values = [0.0, 87.0, -180.0, 0.0003, -1e-5, 1.25e-7, 0.001, 0.1 + 0.2]
    values += [2.0**power for power in range(-60, 8)]
    values += [round(rng.uniform(-180, 180), rng.randrange(9)) for _ in range(500)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 3) for _ in range(500)]
    actual = evaluate_expression(
        spark, "degrees double", values, geo.format_coordinate(F.col("degrees"))
    )
    assert actual == [np.format_float_positional(value, trim="0") for value in values]


def test_distance_across_antimeridian_and_pole(spark):
    pairs = [(0, 179.5, 0, -179.5), (89.5, 0, 89.5, 180), (0, 0, 0, 180), (1, 1, 1, 1)]
    start = geo.to_cartesian(F.col("a"), F.col("b"))
    end = geo.to_cartesian(F.col("c"), F.col("d"))
    distance = geo.distance_m(sum((start[axis] - end[axis]) ** 2 for axis in geo.AXES))
    actual = evaluate_expression(
        spark, "a double, b double, c double, d double", pairs, distance
    )
    assert actual == [
        round(math.radians(angle) * 6_371_000) for angle in (1, 1, 180, 0)
    ]


def test_normalise_name_strips_accents_lowercases_and_collapses_whitespace(spark):
    spellings = ["Thủ Đức", "THỦ  đức ", "\tthu duc\n"]
    actual = evaluate_expression(
        spark, "name string", [*spellings, "", None], normalise_name(F.col("name"))
    )
    assert actual == ["thu duc"] * 3 + ["", None]
