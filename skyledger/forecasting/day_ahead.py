"""A global model for all districts that forecasts a full day from the previous two days."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.forecasting.holdout import TEST_SLOTS, latest_slot
from skyledger.forecasting.linear import dot, gram_matrix
from skyledger.functions.times import SLOTS_PER_DAY, slot_start
from skyledger.operators.readings import (
    course_days_away,
    daily_slot_profiles,
    filter_timestamped_readings,
)
from skyledger.runtime import stage

_NUM_INPUTS = 2 * SLOTS_PER_DAY + 1


def day_sequences(observations: DataFrame) -> DataFrame:
    """Build one row per district and midnight slot (``origin``) that follows two complete days.

    ``past`` holds those 16 temperatures and ``future`` the next eight, with nulls for empty slots.
    """
    sequences = daily_slot_profiles(observations).select(
        "district",
        ((F.col("day") + 1) * SLOTS_PER_DAY).alias("origin"),
        F.concat(course_days_away(-1), "temps").alias("past"),
        course_days_away(1).alias("future"),
    )
    return sequences.filter(F.forall("past", lambda temp: temp.isNotNull()))


@dataclass(frozen=True)
class DayAheadModel:
    """Linear model that predicts day-over-day temperature changes from the previous two days.

    Inputs are mean-centred per sequence, so warm and cool districts can share the weights.
    With no training examples, the weights are zero and the forecast repeats the previous day.
    """

    weights: np.ndarray

    @classmethod
    def fit(cls, sequences: DataFrame, reg_param: float = 1.0) -> "DayAheadModel":
        """Fit a ridge regression in one pass over the sequences with a complete ``future``."""
        complete = sequences.filter(F.forall("future", lambda temp: temp.isNotNull()))
        previous_day = F.slice("past", SLOTS_PER_DAY + 1, SLOTS_PER_DAY)
        example = F.concat(
            "inputs", F.zip_with("future", previous_day, lambda new, old: new - old)
        )
        gram = gram_matrix(_with_inputs(complete), example, _NUM_INPUTS + SLOTS_PER_DAY)
        xtx, xty = np.hsplit(gram[:_NUM_INPUTS], [_NUM_INPUTS])
        return cls(np.linalg.solve(xtx + reg_param * np.eye(_NUM_INPUTS), xty))

    def predict(self, sequences: DataFrame) -> DataFrame:
        """Return the actual and predicted values for each sequence and ``horizon`` from 1 to 8."""
        forecasts = (
            F.col("past")[SLOTS_PER_DAY + index] + dot("inputs", weights)
            for index, weights in enumerate(self.weights.T)
        )
        predictions = _with_inputs(sequences).select(
            "*", F.posexplode(F.array(*forecasts)).alias("index", "predicted")
        )
        return predictions.select(
            "district",
            slot_start(F.col("origin")).alias("origin"),
            (F.col("index") + 1).alias("horizon"),
            F.get("future", "index").alias("actual"),
            "predicted",
        )


def _with_inputs(sequences: DataFrame) -> DataFrame:
    """Add ``inputs``: the mean-centred past temperatures and an intercept term."""
    num_slots = 2 * SLOTS_PER_DAY
    means = F.array_repeat(dot("past", [1 / num_slots] * num_slots), num_slots)
    centred = F.zip_with("past", means, lambda temp, mean: temp - mean)
    return sequences.withColumn("inputs", F.array_append(centred, 1.0))


def backtest_day_ahead(observations: DataFrame) -> DataFrame:
    """Fit on the days before the test week, then forecast each day that starts within it."""
    age = latest_slot(filter_timestamped_readings(observations)) - F.col("origin")
    sequences = stage(day_sequences(observations).withColumn("age", age), "sequences")
    model = DayAheadModel.fit(
        sequences.filter(F.col("age") >= TEST_SLOTS + SLOTS_PER_DAY - 1)
    )
    return model.predict(sequences.filter(F.col("age").between(0, TEST_SLOTS - 1)))
