"""Linear algebra on columns of low-dimensional vectors, for models shared across districts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Sum the outer products of ``vector``, an array of ``size`` non-null doubles.

    The result is sufficient for a least-squares fit or a covariance matrix. Rows are pre-aggregated
    within each partition, so only ``size * size`` values per partition are shuffled.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += vectors.T @ vectors
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], ["entry", "value"]
        )

    partial_sums = df.select(vector.alias("vector")).mapInArrow(
        aggregate_partition, "entry long, value double"
    )
    gram = np.zeros(size * size)
    for index, value in partial_sums.groupBy("entry").sum("value").collect():
        gram[index] = value
    return gram.reshape(size, size)


def dot(vector_col: str, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights as plain SQL arithmetic."""
    return F.expr(
        " + ".join(f"{vector_col}[{i}] * {float(w)!r}D" for i, w in enumerate(weights))
    )
