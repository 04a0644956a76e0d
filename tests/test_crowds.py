"""Test that spatial reports scale subquadratically with the number of locations in a dense area."""

import random

import numpy as np
import pytest

from skyledger.functions.geo import reach
from skyledger.operators import narrowing, proximity
from skyledger.operators.grid import locations_to_points
from skyledger.quality import neighbours
from skyledger.runtime import create_lookup_table
from skyledger.schemas import LOCATION_SCHEMA, RECORD_SCHEMA
from tests.builders import at, observation, table
from tests.compare import assert_rows_equal, collect_sorted_rows

METRES_PER_DEGREE = 111_195


def make_locations_df(spark, places: int, width_m: float):
    rng = random.Random(places)
    width_deg = width_m / METRES_PER_DEGREE
    rows = [
        (f"p{n}", 10 + rng.uniform(0, width_deg), 20 + rng.uniform(0, width_deg))
        for n in range(places)
    ]
    return create_lookup_table(spark, rows, LOCATION_SCHEMA)


def nearest(spark, places: int):
    proximity.nearest_neighbours(
        locations_to_points(make_locations_df(spark, places, 5)), 5, 50_000
    )


def totals(spark, places: int):
    points = locations_to_points(make_locations_df(spark, places, 6_000))
    proximity.sum_within_radius(
        points, points.selectExpr("x", "y", "z", "1 AS places"), 3_000
    )


def medians(spark, places: int):
    rng = random.Random(0)
    rows = [
        observation(f"p{n}", temp=rng.gauss(30 if n % 10 else 45, 1))
        for n in range(places)
    ]
    neighbours.neighbour_check(
        make_locations_df(spark, places, 30_000), table(spark, rows, RECORD_SCHEMA)
    )


@pytest.mark.parametrize(
    ("report", "places"), [(nearest, 1000), (totals, 1000), (medians, 4000)]
)
def test_joined_row_count_grows_subquadratically(spark, monkeypatch, report, places):
    row_counts = []

    def join_spy(points, nearby, condense, *args):
        def condense_spy(df):
            row_counts[-1] += df.count()
            return condense(df)

        pairs = narrowing.narrowed_pairs(points, nearby, condense_spy, *args)
        row_counts[-1] += nearby.count() + pairs.count()
        return pairs

    for module in (proximity, neighbours):
        monkeypatch.setattr(module, "narrowed_pairs", join_spy)
    for size in (places, 4 * places):
        row_counts.append(0)
        report(spark, size)
    assert row_counts[1] < 3**2 * row_counts[0], row_counts


@pytest.mark.parametrize(
    ("max_pairs", "crowds"), [(narrowing.MAX_PAIRS, False), (100, True)]
)
def test_only_dense_tiles_are_searched_per_time_slot(
    spark, monkeypatch, max_pairs, crowds
):
    rng = random.Random(3)
    locations = make_locations_df(spark, 300, 100_000)
    points = {
        name: np.array(point)
        for name, *point in collect_sorted_rows(locations_to_points(locations))
    }
    rows, expected = [], []
    for hours in (0, 3, 21, 24, 1200):
        temps = {
            name: float(round(rng.gauss(20, 5)))
            for name in points
            if rng.random() < 0.8
        }
        for name, temp in temps.items():
            rows.append(observation(name, at(hours=hours), temp=temp))
            distances = (
                (other, np.linalg.norm(points[name] - points[other])) for other in temps
            )
            nearby_temps = [
                temps[other]
                for other, dist in distances
                if other != name and dist < reach(10_000)
            ]
            if len(nearby_temps) >= 3 and abs(temp - np.median(nearby_temps)) > 4:
                expected.append(
                    (
                        name,
                        at(hours=hours),
                        temp,
                        len(nearby_temps),
                        float(np.median(nearby_temps)),
                    )
                )
    original_search = neighbours.points_near_boxes
    searched_row_counts = []

    def search_spy(boxes, values, *args, **kwargs):
        searched_row_counts.append(values.count())
        return original_search(boxes, values, *args, **kwargs)

    monkeypatch.setattr(neighbours, "points_near_boxes", search_spy)
    outliers = neighbours.neighbour_check(
        locations, table(spark, rows, RECORD_SCHEMA), max_pairs=max_pairs
    )
    assert_rows_equal(collect_sorted_rows(outliers), expected)
    assert bool(searched_row_counts) == crowds and sum(searched_row_counts) < len(rows)
