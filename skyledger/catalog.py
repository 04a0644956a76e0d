"""Registry of the queries that can be run by name against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import queries as analytics
from skyledger.forecasting import queries as forecasting
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (plans, streaming, quality, analytics, forecasting)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
