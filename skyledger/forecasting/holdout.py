"""Time-based train/test split shared by the forecasts, holding out the last week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import SLOTS_PER_DAY, slot_of

TEST_SLOTS = 7 * SLOTS_PER_DAY


def latest_slot(readings: DataFrame) -> Column:
    """Return the slot of the latest reading as a scalar subquery."""
    return readings.agg(slot_of(F.max("timestamp"))).scalar()


def first_test_slot(readings: DataFrame) -> Column:
    """Return the first slot of the test week, which ends at the latest reading."""
    return latest_slot(readings) - (TEST_SLOTS - 1)
