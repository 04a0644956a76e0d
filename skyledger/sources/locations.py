"""Reader for a deployment's configured locations, stored as Parquet or JSON."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.locations import parse_location_lists, find_malformed_lists
from skyledger.schemas import LOCATION_SCHEMA


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or a ``.json`` file with an array of ``{name, lat, lon}`` objects."""
    if not path.endswith(".json"):
        return spark.read.schema(LOCATION_SCHEMA).parquet(path)
    raw_df = spark.read.text(path, wholetext=True).toDF("body")
    if not find_malformed_lists(raw_df).isEmpty():
        raise ValueError(f"{path} does not hold a JSON array of locations")
    return parse_location_lists(raw_df).select(*LOCATION_SCHEMA.names)
