"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.forecasting import day_ahead, groups, rain, temperature, visibility
from skyledger.forecasting.outliers import NormalWeather
from skyledger.sources.tables import read_history, read_table


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the naive baselines that every model must outperform.

    All methods are evaluated on the same slots, so their errors are comparable.
    """
    return temperature.backtest_baselines(read_history(spark, data_dir))


def forecast_autoregressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's temperature one poll ahead over the last week.

    That week is held out, so the errors reflect out-of-sample performance.
    """
    return temperature.autoregressive_forecast(read_history(spark, data_dir))


def forecast_trend_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five days for each district, with an 80% prediction interval.

    The model is simple enough to remain stable over a multi-day horizon.
    """
    return temperature.trend_season_forecast(read_history(spark, data_dir))


def forecast_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day of the last week from the previous two days, using one global model.

    Pooling the training data lets districts with a short history benefit from the others.
    """
    return day_ahead.backtest_day_ahead(read_history(spark, data_dir))


def rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of rain at each poll of the last week from the preceding polls.

    That week is held out, so the probabilities can be validated against actual outcomes.
    """
    return rain.backtest_rain(read_history(spark, data_dir))


def estimate_missing_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visibility for recent polls and for polls where it is missing.

    Missing visibility is the most common reason to reject an otherwise complete poll.
    """
    return visibility.estimate_visibility(
        read_table(spark, data_dir, "current_responses")
    )


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign districts to four clusters with similar daily temperature profiles.

    Districts in the same cluster can share a model or a chart.
    """
    return groups.climate_groups(read_history(spark, data_dir))


def unusual_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for every raw observation, using a model fitted on the history.

    Sorting by score prioritises the rows for data quality review.
    """
    model = NormalWeather.fit(read_history(spark, data_dir))
    return model.score(read_table(spark, data_dir, "raw_observations"))
