"""Tests that evaluate the models on held-out data and check for look-ahead leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.forecasting import (
    day_ahead,
    groups,
    queries,
    rain,
    temperature,
    visibility,
)
from skyledger.forecasting.outliers import MEASURES, NormalWeather
from skyledger.functions.times import timestamp_literal
from skyledger.schemas import HISTORY_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.tables import read_history
from skyledger.sql import expand_definitions
from tests.builders import at, make_current_body, observation, make_response, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expand_definitions(sql), data_dir).to_pandas()


def get_temperatures_by_slot(data_dir: str) -> dict[tuple[str, int], float]:
    slot_values_pdf = run_sql_to_pandas(
        "-- uses: slot_values\nFROM slot_values", data_dir
    )
    return slot_values_pdf.set_index(["district", "slot_number"]).temp.to_dict()


def slot_number(instant) -> int:
    return int(instant.timestamp() + 7 * 3600) // 10800


def test_autoregression_covers_eligible_slots_and_beats_seasonal_naive(spark, data_dir):
    temps = get_temperatures_by_slot(data_dir)
    holdout_start = max(slot for _, slot in temps) - 55
    eligible_keys = [
        (d, s) for d, s in temps if all((d, s - lag) in temps for lag in (1, 8, 9))
    ]
    train_counts = pd.Series(
        [d for d, s in eligible_keys if s < holdout_start]
    ).value_counts()
    expected = [
        (d, s, temps[d, s])
        for d, s in eligible_keys
        if s >= holdout_start and train_counts.get(d, 0) >= 50
    ]
    forecasts = collect_sorted_rows(queries.forecast_autoregressive(spark, data_dir))
    assert_rows_equal(
        [(d, slot_number(t), actual) for d, t, actual, _ in forecasts], expected
    )
    total_abs_error = sum(
        abs(actual - predicted) for *_, actual, predicted in forecasts
    )
    assert math.isfinite(total_abs_error)
    if len(forecasts) >= 1000:
        assert total_abs_error <= 0.5 * sum(
            abs(actual - temps[d, s - 8]) for d, s, actual in expected
        )


def test_trend_model_matches_least_squares_fit(spark, data_dir):
    temps = pd.Series(get_temperatures_by_slot(data_dir))
    latest_slot = temps.index.levels[1].max()
    forecasts_pdf = queries.forecast_trend_season(spark, data_dir).toArrow().to_pandas()

    def build_design_matrix(slots):
        return np.column_stack([np.eye(8)[slots % 8], slots - latest_slot])

    future_slots = latest_slot + np.arange(1, 41)
    num_modelled = 0
    for district, series in temps.groupby(level=0):
        slots = series.index.get_level_values(1).to_numpy()
        if len(slots) >= 80 and len(set(slots % 8)) == 8:
            weights, [rss], *_ = np.linalg.lstsq(
                build_design_matrix(slots), series.to_numpy()
            )
            gram_inverse = np.linalg.inv(
                build_design_matrix(slots).T @ build_design_matrix(slots)
            )
            leverage = np.einsum(
                "ij,jk,ik->i",
                build_design_matrix(future_slots),
                gram_inverse,
                build_design_matrix(future_slots),
            )
            margin = 1.2816 * np.sqrt(rss / (len(slots) - 9) * (1 + leverage))
            district_pdf = forecasts_pdf[
                forecasts_pdf.district == district
            ].sort_values("horizon")
            assert list(map(slot_number, district_pdf.slot)) == list(future_slots)
            np.testing.assert_allclose(
                district_pdf.predicted, build_design_matrix(future_slots) @ weights
            )
            np.testing.assert_allclose(
                district_pdf.upper_bound - district_pdf.predicted, margin
            )
            np.testing.assert_allclose(
                district_pdf.predicted - district_pdf.lower_bound, margin
            )
            num_modelled += 1
    assert len(forecasts_pdf) == 40 * num_modelled > 0


def test_global_model_covers_every_origin_and_beats_seasonal_naive(spark, data_dir):
    temps = get_temperatures_by_slot(data_dir)
    latest_slot = max(slot for _, slot in temps)
    expected = [
        (district, origin, step + 1, temps.get((district, origin + step)))
        for district in {district for district, _ in temps}
        for origin in range(latest_slot - 55, latest_slot + 1)
        if origin % 8 == 0
        and all((district, origin - lag) in temps for lag in range(1, 17))
        for step in range(8)
    ]
    forecasts = collect_sorted_rows(queries.forecast_sequence_model(spark, data_dir))
    assert_rows_equal(
        [(d, slot_number(t), h, actual) for d, t, h, actual, _ in forecasts], expected
    )
    errors = [
        actual - predicted for *_, actual, predicted in forecasts if actual is not None
    ]
    naive_errors = [
        actual - temps[d, s + h - 9]
        for d, s, h, actual in expected
        if actual is not None
    ]
    if len(errors) >= 1000:
        assert np.linalg.norm(errors) <= 0.8 * np.linalg.norm(naive_errors)


def test_global_model_falls_back_to_seasonal_naive_without_training_data(spark):
    rows = [observation(timestamp=at(hours=3 * n), temp=float(n)) for n in range(17)]
    forecasts_df = day_ahead.backtest_day_ahead(table(spark, rows, HISTORY_SCHEMA))
    forecasts = collect_sorted_rows(forecasts_df, "horizon", "predicted")
    assert forecasts == [(horizon, 7.0 + horizon) for horizon in range(1, 9)]


def test_rain_probabilities_beat_base_rate(spark, data_dir):
    wet_expr = "bool_or(weather_id BETWEEN 200 AND 599) AS wet"
    sql = f"-- uses: readings\nSELECT district, slot_number, {wet_expr} FROM readings GROUP BY ALL"
    labels = (
        run_sql_to_pandas(sql, data_dir)
        .set_index(["district", "slot_number"])
        .wet.to_dict()
    )
    holdout_start = max(slot for _, slot in labels) - 55
    expected = [
        (d, s, wet)
        for (d, s), wet in labels.items()
        if s >= holdout_start and (d, s - 1) in labels
    ]
    forecasts = collect_sorted_rows(queries.rain_probability(spark, data_dir))
    assert_rows_equal(
        [(d, slot_number(t), wet) for d, t, wet, _ in forecasts], expected
    )
    assert all(0 <= probability <= 1 for *_, probability in forecasts)
    base_rate = np.mean(
        [wet for (_, slot), wet in labels.items() if slot < holdout_start]
    )
    if len(forecasts) >= 1000:
        total_squared_error = sum(
            (wet - probability) ** 2 for *_, wet, probability in forecasts
        )
        assert total_squared_error <= 0.8 * sum(
            (wet - base_rate) ** 2 for *_, wet in expected
        )


@pytest.mark.parametrize(
    ("model", "made_at", "outcome"),
    [
        (temperature.autoregressive_forecast, "slot", "actual"),
        (day_ahead.backtest_day_ahead, "origin", "actual"),
        (rain.backtest_rain, "slot", "wet"),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_slots(
    spark, data_root, model, made_at, outcome
):
    history_df = read_history(spark, str(data_root / "sf0.001"))
    baseline_df = model(history_df)
    forecast_times = collect_sorted_rows(baseline_df.select(made_at).distinct())
    cutoff = timestamp_literal(forecast_times[len(forecast_times) // 2][0])
    at_or_after_cutoff = F.col("timestamp") >= cutoff
    perturbations = {
        "temp": F.col("temp") - 9,
        "weather_id": F.lit(200),
        "clouds": F.lit(100),
    }
    perturbed_df = history_df.withColumns(
        {
            name: F.when(at_or_after_cutoff, value).otherwise(F.col(name))
            for name, value in perturbations.items()
        }
    )
    before, after = (
        collect_sorted_rows(result_df.where(F.col(made_at) <= cutoff).drop(outcome))
        for result_df in (baseline_df, model(perturbed_df))
    )
    assert before
    assert_rows_equal(after, before)


def test_visibility_estimates_cover_expected_polls_and_beat_mean_baseline(
    spark, data_dir
):
    polls_sql = r"""-- uses: responses
        SELECT response_id,
            try_cast(regexp_extract(doc -> 'visibility', '^\d+$') AS INT) AS visibility,
            fetched_at + INTERVAL 24 HOUR > (SELECT max(fetched_at) FROM current_responses)
                AS recent
        FROM responses
        WHERE feed = 'current' AND status = 200
            AND regexp_full_match(doc -> '$.weather[0].id', '-?\d+')
    """
    expected_sql = f"SELECT * EXCLUDE (recent) FROM ({expand_definitions(polls_sql)}) WHERE recent OR visibility IS NULL"
    estimates = queries.estimate_missing_visibility(spark, data_dir)
    assert_matches_sql(estimates.drop("estimate"), expected_sql, data_dir)
    train_mean = (
        run_sql_to_pandas(polls_sql, data_dir).query("not recent").visibility.mean()
    )
    estimates = estimates.toArrow().to_pandas()
    assert (estimates.estimate >= 0).all()
    if estimates.visibility.count() >= 200:
        mae = (estimates.visibility - estimates.estimate).abs().mean()
        assert mae <= 0.5 * (estimates.visibility - train_mean).abs().mean()


def test_visibility_falls_back_from_code_to_group_to_all_polls(spark):
    def make_poll(response_id, code, visibility_m):
        body = make_current_body(visibility=visibility_m, weather=[{"id": code}])
        return make_response(response_id, body, fetched_at=at(hours=response_id))

    train_cases = [(500, 1000)] * 3 + [(501, 2000)] * 4 + [(800, 9000)] * 8
    unlabelled_polls = [
        make_poll(100 + n, code, None) for n, code in enumerate([500, 502, 701])
    ]
    responses_df = table(
        spark,
        [make_poll(n, *case) for n, case in enumerate(train_cases)] + unlabelled_polls,
        RESPONSE_SCHEMA,
    )
    estimates = collect_sorted_rows(
        visibility.estimate_visibility(responses_df), "response_id", "estimate"
    )
    assert estimates == [(100, 1000.0), (101, 2000.0), (102, 9000.0)]
    fallback_df = visibility.estimate_visibility(
        table(spark, unlabelled_polls[:1], RESPONSE_SCHEMA)
    )
    assert fallback_df.first().estimate == visibility.CLEAR_VISIBILITY_M


def test_climate_group_inertia_is_no_worse_than_quartile_split(spark, data_dir):
    sql = "-- uses: readings\nSELECT *, slot_number % 8 AS phase FROM readings"
    readings_pdf = (
        run_sql_to_pandas(sql, data_dir)
        .query("-90 <= temp <= 60")
        .astype({"temp": float})
    )
    profiles_pdf = readings_pdf.pivot_table("temp", "district", "phase").dropna()
    clusters_pdf = (
        queries.climate_groups(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("district")
    )
    clusters_pdf = clusters_pdf.sort_values(["mean_temp", "district"])
    assert sorted(clusters_pdf.index) == sorted(profiles_pdf.index) and set(
        clusters_pdf.cluster
    ) == {0, 1, 2, 3}
    points = profiles_pdf.loc[clusters_pdf.index].to_numpy()
    np.testing.assert_allclose(clusters_pdf.mean_temp, points.mean(axis=1))

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert compute_inertia(
        points[clusters_pdf.cluster == n] for n in range(4)
    ) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize(
    "temps", [[20.0] * 20 + [21.0, 22.0, 50.0], [20.0] * 5 + [21.0], []]
)
def test_assigns_one_cluster_per_distinct_profile(spark, temps):
    rows = [
        observation(f"d{n}", at(hours=3 * slot), temp=temp)
        for n, temp in enumerate(temps)
        for slot in range(8)
    ]
    assignments = set(
        collect_sorted_rows(
            groups.climate_groups(table(spark, rows, HISTORY_SCHEMA)),
            "mean_temp",
            "cluster",
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(temps))
    )


def test_outlier_scores_detect_multivariate_anomalies(spark):
    rng = np.random.default_rng(9)
    inlier_rows = [
        observation(
            temp=30 + 4 * temp_z_score,
            humidity=round(60 - 10 * temp_z_score + rng.normal()),
        )
        for temp_z_score in rng.normal(size=500)
    ]
    model = NormalWeather.fit(
        table(spark, [*inlier_rows, observation(temp=303.0)], HISTORY_SCHEMA)
    )
    measures_pdf = pd.DataFrame(inlier_rows)[list(MEASURES)]
    np.testing.assert_allclose(model.covariance, measures_pdf.cov(ddof=0), atol=1e-3)
    raw_rows = [
        observation("hot and dry", temp=36.0, humidity=45),
        observation("hot and humid", temp=36.0, humidity=75),
        observation("no pressure", temp=30.0, humidity=60, pressure=math.nan),
    ]
    scored_rows = sorted(model.score(table(spark, raw_rows, HISTORY_SCHEMA)).collect())
    assert [row.unusual for row in scored_rows] == [False, True, True]
    assert scored_rows[2].leading_measure == "pressure" and math.isfinite(
        scored_rows[2].score
    )


def test_outlier_rate_is_low_and_out_of_range_temperatures_are_flagged(
    spark, sample_dir
):
    scored_pdf = queries.unusual_weather_scores(spark, sample_dir).toArrow().to_pandas()
    assert scored_pdf.unusual.mean() < 0.05
    assert scored_pdf[~scored_pdf.temp.between(-90, 60)].unusual.all()
