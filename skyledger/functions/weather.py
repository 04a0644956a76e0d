"""Meteorological formulas, condition codes and plausible ranges for sensor readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Magnus approximation; the second is in degrees Celsius.
MAGNUS_A = 17.27
MAGNUS_B = 237.7

# Inclusive bounds for each measure, in record field order.
PLAUSIBLE_RANGES = {
    "temp": (-90, 60),
    "feels_like": (-110, 80),
    "pressure": (850, 1100),
    "humidity": (1, 100),
    "clouds": (0, 100),
    "visibility": (0, math.inf),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "dew_point": (-90, 60),
}

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def plausible(measure: str) -> Column:
    """Check whether the ``measure`` column is within its plausible range. False for NaN."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def round_measure(value: Column) -> Column:
    """Round half to even at the reporting precision of two decimal places."""
    return F.bround(value, 2)


def dew_point(temp: Column, humidity: Column) -> Column:
    """Compute the dew point in Celsius from a finite temperature and relative humidity in percent.

    Returns null where the formula is undefined: non-positive humidity or a zero denominator.
    """
    celsius = temp.cast("double")
    gamma = F.try_divide(MAGNUS_A * celsius, MAGNUS_B + celsius) + F.log(
        humidity / 100.0
    )
    return round_measure(F.try_divide(MAGNUS_B * gamma, MAGNUS_A - gamma))


def dew_point_or_limit(temp: Column, humidity: Column) -> Column:
    """Compute ``dew_point``, falling back to ``temp`` when the final division is undefined.

    This only happens for saturated air, whose dew point is its temperature, or unrealistic inputs.
    """
    in_domain = (humidity > 0) & (temp.cast("double") != -MAGNUS_B)
    return F.coalesce(dew_point(temp, humidity), F.when(in_domain, temp))


def is_wet() -> Column:
    """Check whether ``weather_id`` reports thunder (2xx), drizzle (3xx) or rain (5xx)."""
    return F.col("weather_id").between(200, 599)


def is_thunder() -> Column:
    """Check whether ``weather_id`` reports a thunderstorm."""
    return F.col("weather_id").between(200, 299)


def wind_sector(speed: Column, degrees: Column) -> Column:
    """Return the nearest of the eight compass points, or ``calm`` below ``CALM_WIND_THRESHOLD``."""
    sector = F.pmod(F.floor(degrees / 45 + 0.5), F.lit(len(COMPASS_POINTS))).cast("int")
    return F.when(speed < CALM_WIND_THRESHOLD, "calm").otherwise(
        F.get(F.lit(list(COMPASS_POINTS)), sector)
    )
