"""Temperature forecasts with one model per district.

The models are linear, so fitting only requires sums. These are computed for all districts at once
with aggregate and window functions, which keeps every time series in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.forecasting.holdout import first_test_slot, latest_slot
from skyledger.functions.times import SLOTS_PER_DAY, slot_start, time_of_day
from skyledger.operators.readings import (
    course_days_away,
    daily_slot_profiles,
    slot_temperatures,
    filter_timestamped_readings,
    explode_slots,
)

MIN_AUTOREGRESSION_VALUES = 50
MIN_TREND_VALUES = 80
# The 90th percentile of the standard normal, which gives a two-sided 80% interval.
_INTERVAL_Z_SCORE = 1.2816
_LAGS = {
    "now": 0,
    "last_poll": 1,
    "yesterday": SLOTS_PER_DAY,
    "before_that": SLOTS_PER_DAY + 1,
}


def _with_recent_slots(profiles: DataFrame, days: int) -> DataFrame:
    """Add ``recent``: slot temperatures for the previous ``days`` and the current day, in order."""
    return profiles.withColumn(
        "recent", F.concat(*map(course_days_away, range(-days, 0)), "temps")
    )


def _lagged_value(lag: int) -> Column:
    """Return the value exactly ``lag`` slots before an exploded row, or null if it is missing."""
    return F.element_at("recent", F.col("phase") - SLOTS_PER_DAY - lag)


def backtest_baselines(observations: DataFrame) -> DataFrame:
    """Compute per-district MAE and RMSE for three naive forecasts on the slots they all cover."""
    daily_lags = [_lagged_value(days * SLOTS_PER_DAY) for days in (1, 2, 3)]
    forecasts = {
        "last_poll": _lagged_value(1),
        "yesterday": daily_lags[0],
        "three_day_mean": sum(daily_lags) / len(daily_lags),
    }
    errors = {
        method: forecast - F.col("temp") for method, forecast in forecasts.items()
    }
    metrics = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("scored"),
            F.avg(F.abs(method)).alias("mae"),
            F.sqrt(F.avg(F.col(method) * F.col(method))).alias("rmse"),
        )
        for method in errors
    ]
    slots_df = explode_slots(
        _with_recent_slots(daily_slot_profiles(observations), days=3)
    )
    errors_df = slots_df.withColumns(errors).dropna(subset=list(errors))
    metrics_df = errors_df.groupBy("district").agg(F.array(*metrics).alias("scores"))
    return metrics_df.select("district", F.inline("scores"))


def _deseasonalise(observations: DataFrame) -> DataFrame:
    """Subtract the district's daily seasonality from each of ``_LAGS``, dropping incomplete rows.

    Seasonal means are computed from the slots before the test week, which are flagged as ``known``.
    """
    district_window = Window.partitionBy("district")
    test_start = first_test_slot(filter_timestamped_readings(observations))
    profiles = _with_recent_slots(daily_slot_profiles(observations), days=2).withColumn(
        "test_start", test_start
    )
    slots_until_test = F.col("test_start") - F.col("day") * SLOTS_PER_DAY
    seasonal_means = (
        F.avg(F.when(slots_until_test > phase, F.col("temps")[phase])).over(
            district_window
        )
        for phase in range(SLOTS_PER_DAY)
    )

    def get_seasonal_level(lag: int) -> Column:
        """Return the seasonal mean at ``lag``, or yesterday's value for an unseen time of day."""
        level = F.col("cycle")[time_of_day(F.col("phase") - lag)]
        return F.coalesce(level, _lagged_value(SLOTS_PER_DAY + lag % SLOTS_PER_DAY))

    deviations = {
        name: _lagged_value(lag) - get_seasonal_level(lag)
        for name, lag in _LAGS.items()
    }
    return (
        explode_slots(profiles.withColumn("cycle", F.array(*seasonal_means)))
        .withColumns({**deviations, "known": F.col("slot") < F.col("test_start")})
        .select(
            "district",
            "slot",
            "temp",
            "known",
            get_seasonal_level(0).alias("usual"),
            *deviations
        )
        .dropna()
    )


def autoregressive_forecast(observations: DataFrame) -> DataFrame:
    """Forecast the test week one slot ahead, using a seasonal autoregression per district.

    The model is the district's mean daily cycle plus deviations ``d`` that follow
    ``(1 - aB)(1 - bB^8) d = noise``, where ``B`` is the one-slot backshift operator. ``a`` and then
    ``b`` are fitted by least squares on the values before the test week.
    """
    district_window = Window.partitionBy("district")

    def fit_slope(y: Column, x: Column) -> Column:
        """Fit least squares through the origin. The ridge term of 1 gives a flat series slope 0."""
        x = F.when(F.col("known"), x)
        return F.sum(x * y).over(district_window) / (
            F.sum(x * x).over(district_window) + 1
        )

    current, lag_1, seasonal_lag, seasonal_lag_plus_1 = map(F.col, _LAGS)
    ar_term = F.col("a") * lag_1
    seasonal_residual = seasonal_lag - F.col("a") * seasonal_lag_plus_1
    fitted = (
        _deseasonalise(observations)
        .withColumns(
            {
                "a": fit_slope(current, lag_1),
                "examples": F.count_if("known").over(district_window),
            }
        )
        .withColumn("b", fit_slope(current - ar_term, seasonal_residual))
    )
    return fitted.filter(
        ~F.col("known") & (F.col("examples") >= MIN_AUTOREGRESSION_VALUES)
    ).select(
        "district",
        slot_start(F.col("slot")).alias("slot"),
        F.col("temp").alias("actual"),
        (F.col("usual") + ar_term + F.col("b") * seasonal_residual).alias("predicted"),
    )


def trend_season_forecast(observations: DataFrame, days: int = 5) -> DataFrame:
    """Forecast the next ``days`` for each district from a linear trend with daily seasonality.

    Each time of day has its own intercept, so the least-squares slope is the pooled slope within
    those eight groups. The bounds are the 80% prediction interval, assuming normal errors.
    """
    slot, temp = F.col("slot"), F.col("temp")
    phase_stats = slot_temperatures(observations).groupBy(
        "district", time_of_day(slot).alias("phase")
    )
    phase_stats = phase_stats.agg(
        F.count("*").alias("n"),
        F.avg(slot).alias("mean_slot"),
        F.avg(temp).alias("mean_temp"),
        F.regr_sxx(temp, slot).alias("sxx"),
        F.regr_sxy(temp, slot).alias("sxy"),
        F.regr_syy(temp, slot).alias("syy"),
    )
    district_window = Window.partitionBy("district")
    pooled_stats = phase_stats.withColumns(
        {
            "phases": F.count("*").over(district_window),
            "values": F.sum("n").over(district_window),
            **{
                name: F.sum(name).over(district_window)
                for name in ("sxx", "sxy", "syy")
            },
        }
    ).filter((F.col("phases") == SLOTS_PER_DAY) & (F.col("values") >= MIN_TREND_VALUES))

    first_horizon = time_of_day(F.col("phase") - F.col("latest") - 1) + 1
    horizons = F.sequence(
        first_horizon, F.lit(days * SLOTS_PER_DAY), F.lit(SLOTS_PER_DAY)
    )
    future_df = pooled_stats.withColumn(
        "latest", latest_slot(filter_timestamped_readings(observations))
    )
    future_df = future_df.withColumn("horizon", F.explode(horizons))

    target_slot = F.col("latest") + F.col("horizon")
    centred_slot = target_slot - F.col("mean_slot")
    slope = F.col("sxy") / F.col("sxx")
    predicted = F.col("mean_temp") + slope * centred_slot
    residual_sum_squares = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    variance = residual_sum_squares / (F.col("values") - SLOTS_PER_DAY - 1)
    margin = _INTERVAL_Z_SCORE * F.sqrt(
        variance * (1 + 1 / F.col("n") + centred_slot**2 / F.col("sxx"))
    )
    return future_df.select(
        "district",
        F.col("horizon").cast("int").alias("horizon"),
        slot_start(target_slot).alias("slot"),
        predicted.alias("predicted"),
        (predicted - margin).alias("lower_bound"),
        (predicted + margin).alias("upper_bound"),
    )
