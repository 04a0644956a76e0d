"""Predict the probability of rain at a district's next poll."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.forecasting.holdout import first_test_slot
from skyledger.functions.times import slot_of, slot_start, time_of_day
from skyledger.functions.weather import is_wet, plausible
from skyledger.runtime import stage

# Features available before a slot, most predictive first. There are 2 * 7 * 3 * 8 * 7 combinations.
FEATURE_COLUMNS = (
    "was_wet",
    "cloud_band",
    "was_wet_earlier",
    "time_of_day",
    "humidity_band",
)
# The sample size at which a feature combination's own rate has the same weight as its prior.
PRIOR_WEIGHT = 30


def _bucketize_percentage(measure: str) -> Column:
    """Bucket the maximum plausible percentage in steps of 20, or return -1 if there is none."""
    return F.coalesce(
        F.floor(F.max(F.when(plausible(measure), F.col(measure))) / 20), F.lit(-1)
    )


def build_rain_examples(observations: DataFrame) -> DataFrame:
    """Build the ``wet`` label and ``FEATURE_COLUMNS`` for each district and slot.

    A slot is dropped if the slot immediately before it has no observations.
    """
    slot_aggregates = (
        observations.filter(F.col("timestamp").isNotNull())
        .groupBy("district", slot_of("timestamp").alias("slot"))
        .agg(
            F.bool_or(is_wet()).alias("wet"),
            _bucketize_percentage("clouds").alias("clouds"),
            _bucketize_percentage("humidity").alias("humidity"),
        )
    )
    district_window = Window.partitionBy("district").orderBy("slot")

    def lag_feature(column: str, offset: int = 1) -> Column:
        is_contiguous = (
            F.lag("slot", offset).over(district_window) == F.col("slot") - offset
        )
        return F.when(
            is_contiguous, F.lag(column, offset).over(district_window).cast("int")
        )

    return slot_aggregates.select(
        "district",
        "slot",
        "wet",
        lag_feature("wet").alias("was_wet"),
        lag_feature("clouds").alias("cloud_band"),
        F.coalesce(lag_feature("wet", 2), F.lit(-1)).alias("was_wet_earlier"),
        time_of_day("slot").alias("time_of_day"),
        lag_feature("humidity").alias("humidity_band"),
    ).filter(F.col("was_wet").isNotNull())


def estimate_rain_probabilities(examples: DataFrame, is_train: Column) -> DataFrame:
    """Estimate the ``probability`` of rain for every feature combination in ``examples``.

    Only rows matching ``is_train`` are counted. Features are added one at a time, and each rate is
    smoothed towards the coarser one, so rare or unseen combinations back off to a broader estimate.
    """
    counts = examples.groupBy(*FEATURE_COLUMNS).agg(
        F.count_if(is_train).alias("seen"),
        F.count_if(is_train & F.col("wet")).alias("rained"),
    )
    rate = F.lit(0.5)
    for depth in range(1, len(FEATURE_COLUMNS) + 1):
        window = Window.partitionBy(*FEATURE_COLUMNS[:depth])
        rain_count = F.sum("rained").over(window)
        total_count = F.sum("seen").over(window)
        rate = (rain_count + PRIOR_WEIGHT * rate) / (total_count + PRIOR_WEIGHT)
    return counts.repartition(FEATURE_COLUMNS[0]).select(
        *FEATURE_COLUMNS, rate.alias("probability")
    )


def backtest_rain(observations: DataFrame) -> DataFrame:
    """Predict the probability of rain for each test-week slot, training on data before that week."""
    is_train = F.col("slot") < first_test_slot(observations)
    examples = stage(
        build_rain_examples(observations).withColumn("known", is_train), "rain-examples"
    )
    # Safe to broadcast: there are only a few thousand possible feature combinations.
    rates = F.broadcast(estimate_rain_probabilities(examples, F.col("known")))
    predictions = examples.filter(~F.col("known")).join(rates, list(FEATURE_COLUMNS))
    return predictions.select(
        "district", slot_start(F.col("slot")).alias("slot"), "wet", "probability"
    )
