"""Compare skew-handling operators with brute-force results, using very low size thresholds."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.analytics import climate, maps, queries, trailing
from skyledger.operators import repeats, skew
from skyledger.operators.components import connected_components
from skyledger.operators.grid import locations_to_points
from skyledger.operators.linkage import clique_id, build_clique_edges
from skyledger.operators.proximity import nearest_neighbours, sum_within_radius
from skyledger.operators.quantiles import histogram_quantiles
from skyledger.operators.series import as_of_join, with_adjacent_values
from skyledger.quality.neighbours import neighbour_check
from skyledger.runtime import create_lookup_table
from skyledger.schemas import HISTORY_SCHEMA, LOCATION_SCHEMA, RECORD_SCHEMA
from skyledger.sources.tables import read_history
from skyledger.sql import get_query_sql
from tests.builders import at, observation, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def make_df(spark, rows, schema_ddl: str):
    return create_lookup_table(spark, rows, StructType.fromDDL(schema_ddl))


@pytest.mark.parametrize("widths", [[], [1], [10, 50], [10_000]])
def test_adjacent_values_are_independent_of_bucket_widths(spark, widths):
    rng = random.Random(3)
    series = {
        size: sorted(rng.sample(range(-100, 100), size)) for size in (1, 2, 9, 80)
    }
    df = make_df(
        spark, [(key, t) for key in series for t in series[key]], "key int, t bigint"
    )
    expected = [
        (key, *triple)
        for key, times in series.items()
        for triple in zip(times, [None, *times], [*times[1:], None])
    ]
    assert_rows_equal(
        collect_sorted_rows(with_adjacent_values(df, ["key"], "t", widths, F.col("t"))),
        expected,
    )


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_as_of_join_finds_previous_and_next_rows(spark, width):
    rng = random.Random(4)
    right_rows = [
        (key, t, -t) for key in (0, 1) for t in rng.sample(range(-50, 50), 4 + 40 * key)
    ]
    left_rows = [(rng.randrange(3), rng.randrange(-60, 60)) for _ in range(200)]
    left = make_df(spark, left_rows, "key int, t bigint")
    right = make_df(spark, right_rows, "key int, t bigint, value int")
    joined = as_of_join(left, right, ["key"], "t", width)

    def build_expected_row(key, t):
        before = min(
            (value for k, right_t, value in right_rows if k == key and right_t <= t),
            default=None,
        )
        after = max(
            (value for k, right_t, value in right_rows if k == key and right_t > t),
            default=None,
        )
        return key, t, before, after

    actual = collect_sorted_rows(
        joined.select("key", "t", "before.value", F.col("after.value").alias("next"))
    )
    assert_rows_equal(actual, [build_expected_row(*row) for row in left_rows])


@pytest.mark.parametrize("bin_width", [2**-10, 3.0])
def test_histogram_quantiles_are_exact(spark, bin_width):
    rng = random.Random(5)
    groups = [
        [7.0],
        [1.0, 2.0],
        [5.0] * 50 + [-1.0],
        [rng.gauss(0, 2) for _ in range(500)],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    fractions = [0.0, 0.1, 0.5, 0.9, 1.0]
    values = make_df(spark, rows, "key int, x double")
    actual = dict(
        histogram_quantiles(values, ["key"], "x", fractions, bin_width).collect()
    )
    for key, group in enumerate(groups):
        assert actual[key] == pytest.approx(np.quantile(group, fractions))


@pytest.mark.parametrize(
    ("job", "limit", "query"),
    [
        (climate.daily_cycle_profile, {"group_limit": 10}, queries.daily_cycle_profile),
        (climate.district_levels, {"group_limit": 10}, queries.district_levels),
        (trailing.trailing_day_stats, {"day_limit": 7}, queries.trailing_day_stats),
    ],
)
def test_large_group_code_path_matches_reference_sql(
    spark, awkward_dir, job, limit, query
):
    result = job(read_history(spark, awkward_dir), **limit)
    assert_matches_sql(result, get_query_sql(query), awkward_dir)


@pytest.mark.parametrize(("max_keys", "robust_keys"), [(10, [1, 2]), (1, [0, 1, 2])])
def test_hot_keys_are_broadcast_only_within_key_limit(
    spark, monkeypatch, max_keys, robust_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_keys)
    df = make_df(spark, [(0,), (1,), (1,), (2,), (2,)], "key int")
    groups = skew.LargeGroups.find(df.groupBy("key").count(), limit=1)
    routed = groups.route(
        df,
        lambda regular_df: regular_df.limit(0),
        lambda skewed_df: skewed_df.distinct(),
    )
    assert [key for key, in collect_sorted_rows(routed)] == robust_keys


@pytest.mark.parametrize(("max_words", "most"), [(2**22, 2_400), (1, 20_000)])
def test_duplicate_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(repeats, "MAX_FILTER_WORDS", max_words)
    df = spark.range(20_000).selectExpr("nullif(id % 19000, 0) AS key")
    flagged_df = repeats.flag_candidate_duplicates(
        df, ["key"], repeats.repeated_hashes(df, ["key"])
    )
    actual = collect_sorted_rows(flagged_df)
    candidate_keys = [key or 0 for key, is_candidate in actual if is_candidate]
    assert len(actual) == 20_000 and len(candidate_keys) <= most
    assert sum(key < 1_000 for key in candidate_keys) == 2_000


def test_blocked_cross_join_emits_each_pair_once_without_cartesian_plan(spark):
    grid = skew.blocked_cross_join(spark.range(30), spark.range(7).toDF("other"))
    assert collect_sorted_rows(grid) == list(itertools.product(range(30), range(7)))
    assert "Cartesian" not in get_physical_plan(
        grid
    ) and "NestedLoop" not in get_physical_plan(grid)


def test_connected_components_converges_over_multiple_iterations(spark):
    rng = random.Random(6)
    names = iter(rng.sample([f"n{n}" for n in range(5000)], 5000))
    chain, star, tree = (
        list(itertools.islice(names, size)) for size in (1500, 1000, 300)
    )
    pairs = [[next(names), next(names)] for _ in range(20)]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges += [
        (node, rng.choice(tree[:index])) for index, node in enumerate(tree) if index
    ]
    graph = make_df(spark, edges, "src string, dst string")
    labels = connected_components(graph, edges_per_task=200)
    actual = dict(
        labels.groupBy("component").agg(F.collect_list("node")).collect()
    ).values()
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, [chain, star, tree, *pairs])
    )


@pytest.fixture(scope="module")
def scattered() -> list[tuple[str, float, float]]:
    """Return location clusters of varying density, one on the antimeridian and one at a pole."""
    rng = random.Random(8)
    coordinates = [(10.0, 20.0)] * 12 + [(10.0, 20.3), (50.0, 50.0)]
    coordinates += [
        (10 + rng.gauss(0, 2e-5), 20.02 + rng.gauss(0, 2e-5)) for _ in range(30)
    ]
    coordinates += [
        (rng.gauss(0, 0.02), (rng.gauss(0, 0.02) % 360) - 180) for _ in range(220)
    ]
    coordinates += [
        (-90 + rng.uniform(0, 0.1), rng.uniform(-180, 180)) for _ in range(40)
    ]
    return [(f"p{rng.random()}", lat, lon) for lat, lon in coordinates]


@pytest.fixture(scope="module")
def distances(scattered) -> dict[tuple[str, str], int]:
    def haversine(*degrees):
        lat1, lon1, lat2, lon2 = map(math.radians, degrees)
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return round(
            2
            * 6_371_000
            * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    return {
        (a[0], b[0]): haversine(*a[1:], *b[1:]) for a in scattered for b in scattered
    }


@pytest.mark.parametrize("max_pairs", [None, 1])
def test_sum_within_radius_is_independent_of_splitting(
    spark, scattered, distances, max_pairs
):
    points = locations_to_points(create_lookup_table(spark, scattered, LOCATION_SCHEMA))
    values_df = points.selectExpr(
        "x", "y", "z", "1 AS places", "crc32(name) AS checksum"
    )
    expected = []
    for name, *_ in scattered:
        neighbours = [
            other for other, *_ in scattered if distances[name, other] <= 2500
        ]
        expected.append(
            (
                name,
                len(neighbours),
                sum(zlib.crc32(other.encode()) for other in neighbours),
            )
        )
    totals = sum_within_radius(points, values_df, 2500, max_pairs=max_pairs)
    assert_rows_equal(
        collect_sorted_rows(totals, "name", "places", "checksum"), expected
    )


@pytest.mark.parametrize("max_pairs", [1, 10**9])
def test_nearest_neighbours_in_dense_and_sparse_regions(
    spark, scattered, distances, max_pairs
):
    expected = []
    for name, *_ in scattered:
        candidates = sorted(
            (distances[name, other], other) for other, *_ in scattered if other != name
        )
        neighbours = [
            (other, metres) for metres, other in candidates[:5] if metres <= 50_000
        ]
        expected += [(name, rank, *entry) for rank, entry in enumerate(neighbours, 1)]
    points = locations_to_points(create_lookup_table(spark, scattered, LOCATION_SCHEMA))
    assert_rows_equal(
        collect_sorted_rows(nearest_neighbours(points, 5, 50_000, max_pairs)), expected
    )


@pytest.mark.parametrize("max_comparisons", [1, 4096])
def test_cliques_are_linked_iff_a_point_pair_is_within_radius(
    spark, scattered, distances, max_comparisons
):
    points = locations_to_points(create_lookup_table(spark, scattered, LOCATION_SCHEMA))
    clique_by_name = dict(points.select("name", clique_id(3000)).collect())
    linked_pairs = (
        (clique_by_name[a], clique_by_name[b])
        for (a, b), metres in distances.items()
        if metres <= 3000
    )
    edges = build_clique_edges(points, 3000, max_comparisons=max_comparisons)
    assert collect_sorted_rows(edges) == sorted(
        {(a, b) for a, b in linked_pairs if a < b}
    )
    assert all(
        metres <= 3000
        for (a, b), metres in distances.items()
        if clique_by_name[a] == clique_by_name[b]
    )


@pytest.mark.parametrize("max_pairs", [1, 10**9])
def test_neighbour_medians_are_exact_in_dense_clusters(
    spark, scattered, distances, max_pairs
):
    rng = random.Random(10)
    temps = [
        {name: round(rng.gauss(20, stddev)) for name, *_ in scattered}
        for stddev in (1.5, 6)
    ]
    expected = []
    for slot, temp_by_name in enumerate(temps):
        for name, temp in temp_by_name.items():
            neighbour_temps = [
                t
                for n, t in temp_by_name.items()
                if n != name and distances[name, n] <= 6000
            ]
            if len(neighbour_temps) >= 3 and abs(temp - np.median(neighbour_temps)) > 4:
                expected.append(
                    (
                        name,
                        at(hours=3 * slot),
                        float(temp),
                        len(neighbour_temps),
                        np.median(neighbour_temps),
                    )
                )
    rows = [
        observation(name, at(hours=3 * slot), temp=float(temp))
        for slot, temp_by_name in enumerate(temps)
        for name, temp in temp_by_name.items()
    ]
    locations = create_lookup_table(spark, scattered, LOCATION_SCHEMA)
    outliers_df = neighbour_check(
        locations, table(spark, rows, RECORD_SCHEMA), 6000, max_pairs=max_pairs
    )
    assert_rows_equal(collect_sorted_rows(outliers_df), expected)


def test_neighbour_fill_advances_one_hop_per_round_and_reads_rounds_in_one_scan(spark):
    chain = create_lookup_table(
        spark, [(f"p{n}", 0.02 * n, 0.0) for n in (0, 1, 2, 3, 4, 9)], LOCATION_SCHEMA
    )
    filled = maps.fill_from_neighbours(
        chain, table(spark, [observation("p0")], HISTORY_SCHEMA)
    )
    expected = [(f"p{n}", 30.0, n) for n in range(1, 5)] + [("p9", None, None)]
    assert get_physical_plan(filled).count(") Scan parquet") == 2
    assert collect_sorted_rows(filled, "name", "temp", "fill_round") == expected
