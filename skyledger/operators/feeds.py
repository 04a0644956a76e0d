"""Normalise the provider's two response formats into observation records.

Both normalisers keep every response. They add ``feed`` and the 16 record columns, with all three
time columns as timestamps. Only rejected responses retain their ``body`` and get a ``reason``:

* ``no_answer``: the request returned no status;
* ``bad_status``: the status is not 200;
* ``bad_json``: the body is not a single JSON object;
* ``bad_fields``: the columns listed in ``fields`` are missing or have the wrong type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.payloads import (
    EPOCH,
    FLOAT,
    INT,
    STRING,
    Layout,
    extract_payload,
)
from skyledger.functions.weather import dew_point, dew_point_or_limit
from skyledger.operators.records import conform_schema
from skyledger.runtime import union_all
from skyledger.schemas import RECORD_COLUMNS

# Type and JSON path of each record field. Only the first weather condition is used.
PRIMARY_CONDITION_LAYOUT: Layout = {
    "weather_main": (STRING, "weather[0].main"),
    "weather_description": (STRING, "weather[0].description"),
    "weather_id": (INT, "weather[0].id"),
}
CURRENT_BODY_LAYOUT: Layout = {
    "district": (STRING, "name"),
    "sunrise": (EPOCH, "sys.sunrise"),
    "sunset": (EPOCH, "sys.sunset"),
    "temp": (FLOAT, "main.temp"),
    "feels_like": (FLOAT, "main.feels_like"),
    "pressure": (FLOAT, "main.pressure"),
    "humidity": (INT, "main.humidity"),
    "clouds": (INT, "clouds.all"),
    "visibility": (INT, "visibility"),
    "wind_speed": (FLOAT, "wind.speed"),
    "wind_deg": (INT, "wind.deg"),
    **PRIMARY_CONDITION_LAYOUT,
}
HISTORY_BODY_LAYOUT: Layout = {
    "timestamp": (EPOCH, "dt"),
    "sunrise": (EPOCH, "sunrise"),
    "sunset": (EPOCH, "sunset"),
    "temp": (FLOAT, "temp"),
    "feels_like": (FLOAT, "feels_like"),
    "pressure": (FLOAT, "pressure"),
    "humidity": (INT, "humidity"),
    "dew_point": (FLOAT, "dew_point"),
    "clouds": (INT, "clouds"),
    "visibility": (INT, "visibility"),
    "wind_speed": (FLOAT, "wind_speed"),
    "wind_deg": (INT, "wind_deg"),
    **PRIMARY_CONDITION_LAYOUT,
}


def _with_reject_reason(df: DataFrame, feed: str) -> DataFrame:
    response_error = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "bad_status")
        .when(~F.col("well_formed"), "bad_json")
    )
    reason = F.coalesce(response_error, "reason")
    output_columns = {
        "feed": F.lit(feed),
        "reason": reason,
        "fields": F.when(response_error.isNull(), F.col("fields")),
        "body": F.when(reason.isNotNull(), F.col("body")),
    }
    return conform_schema(df).withColumns(output_columns).drop("well_formed")


def normalize_current(
    responses: DataFrame, *, configured_name: bool = False, pass_poles: bool = False
) -> DataFrame:
    """Parse current-conditions responses, timestamp them by fetch time and compute the dew point.

    The provider returns the same name for many locations. ``configured_name`` uses the requested
    name as the district instead, so those locations stay distinct in a merge. Responses without a
    finite dew point are rejected. With ``pass_poles``, the dew point only requires positive
    humidity and a temperature other than -237.7.
    """
    dew_point_fn = dew_point_or_limit if pass_poles else dew_point
    derived_columns = {
        "timestamp": F.col("fetched_at"),
        "dew_point": dew_point_fn(F.col("temp"), F.col("humidity")),
    }
    if configured_name:
        derived_columns["district"] = F.when(
            F.col("district").isNotNull(), F.col("name")
        )
    records = extract_payload(responses, CURRENT_BODY_LAYOUT).withColumns(
        derived_columns
    )
    return _with_reject_reason(records, "current")


def normalize_historical(responses: DataFrame, *, unwrap: bool = False) -> DataFrame:
    """Parse historical responses, using the configured location name and the observation time.

    Some bodies wrap their fields in ``{"data": [{...}]}``. They are rejected unless ``unwrap`` is
    set, which also adds a ``wrapped`` column.
    """
    records = extract_payload(
        responses, HISTORY_BODY_LAYOUT, wrapper="data" if unwrap else None
    )
    return _with_reject_reason(records.withColumn("district", F.col("name")), "history")


def union_feeds(
    current: DataFrame,
    history: DataFrame,
    *,
    configured_name: bool = False,
    pass_poles: bool = False,
) -> DataFrame:
    """Normalise and union both feeds without deduplicating."""
    current_records = normalize_current(
        current, configured_name=configured_name, pass_poles=pass_poles
    )
    return current_records.unionByName(normalize_historical(history))


def tag_feeds(current: DataFrame, history: DataFrame) -> DataFrame:
    """Union the raw responses of both feeds, adding a ``feed`` column to identify the source."""
    feeds = {"current": current, "history": history}
    return union_all(df.withColumn("feed", F.lit(feed)) for feed, df in feeds.items())


def select_raw_rejects(rejected: DataFrame) -> DataFrame:
    """Drop the partially parsed record from rejected responses, keeping the raw body and reason."""
    return rejected.drop(*RECORD_COLUMNS)


def filter_successful(responses: DataFrame) -> DataFrame:
    """Keep responses with status 200, regardless of their body."""
    return responses.filter(F.col("status") == 200)
