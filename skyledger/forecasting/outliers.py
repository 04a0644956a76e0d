"""Multivariate outlier detection for weather readings."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.forecasting.linear import dot, gram_matrix
from skyledger.functions.weather import plausible

MEASURES = ("temp", "humidity", "pressure", "wind_speed", "clouds")
# The distance exceeded by 0.1% of normal readings (chi-squared, five degrees of freedom).
OUTLIER_THRESHOLD = 20.515**0.5
# The variance of the last reported digit; prevents division by zero for a constant measure.
_NOISE_FLOOR = 1e-4
# Deviations are clipped to this bound so that NaN and infinite measures get finite scores.
_MAX_DEVIATION = 1e6


@dataclass(frozen=True)
class NormalWeather:
    """The mean vector and covariance matrix of the measures."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, history: DataFrame) -> "NormalWeather":
        """Fit the model in one pass over rows whose measures are all physically plausible."""
        valid_df = history.filter(reduce(and_, map(plausible, MEASURES)))
        vector = F.array(F.lit(1.0), *MEASURES).cast("array<double>")
        gram = gram_matrix(valid_df, vector, len(MEASURES) + 1)
        moments = gram / max(gram[0, 0], 1)
        mean = moments[0, 1:]
        return cls(
            mean,
            moments[1:, 1:] - np.outer(mean, mean) + _NOISE_FLOOR * np.eye(len(mean)),
        )

    def score(self, observations: DataFrame) -> DataFrame:
        """Return each row's Mahalanobis distance from the fitted mean as ``score``.

        The score is high for extreme values and for unlikely combinations of ordinary values, such
        as high temperature in saturated air. ``leading_measure`` names the largest contributor.
        """
        deviations = F.array(
            *(_clipped_deviation(name, mean) for name, mean in zip(MEASURES, self.mean))
        )
        precision = np.linalg.inv(self.covariance)
        contributions = (
            F.col("offsets")[i] * dot("offsets", row) for i, row in enumerate(precision)
        )
        score = F.sqrt(F.greatest(dot("parts", [1] * len(MEASURES)), F.lit(0.0)))
        leading_index = F.array_position("parts", F.array_max("parts")).cast("int")
        return (
            observations.withColumn("offsets", deviations)
            .withColumn("parts", F.array(*contributions))
            .select(
                "district",
                "timestamp",
                *MEASURES,
                score.alias("score"),
                F.element_at(F.lit(list(MEASURES)), leading_index).alias(
                    "leading_measure"
                ),
                (score > OUTLIER_THRESHOLD).alias("unusual"),
            )
        )


def _clipped_deviation(measure: str, mean: float) -> Column:
    return F.greatest(
        F.least(F.col(measure) - float(mean), F.lit(_MAX_DEVIATION)),
        F.lit(-_MAX_DEVIATION),
    )
