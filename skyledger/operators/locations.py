"""Parse, validate and upsert submitted lists into the configured locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.payloads import NUMBER, STRING, get_json_field, with_document
from skyledger.operators.skew import join_lookup


def _is_valid_location() -> Column:
    return F.col("name").isNotNull() & is_valid_coordinate(F.col("lat"), F.col("lon"))


def get_configured_names(locations: DataFrame) -> DataFrame:
    """Return the distinct non-null location names, regardless of coordinate validity."""
    return locations.select("name").filter(F.col("name").isNotNull()).distinct()


def filter_configured_locations(
    df: DataFrame, locations: DataFrame, column: str = "name"
) -> DataFrame:
    """Keep rows whose ``column`` exactly matches a configured location name."""
    return join_lookup(
        df, get_configured_names(locations).toDF(column), [column], "left_semi"
    )


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Return one row per name with its smallest valid ``(lat, lon)``, or nulls if it has none."""
    min_coordinates = F.min(F.when(_is_valid_location(), F.struct("lat", "lon"))).alias(
        "spot"
    )
    named_locations = locations.filter(F.col("name").isNotNull())
    return named_locations.groupBy("name").agg(min_coordinates).select("name", "spot.*")


def get_valid_locations(locations: DataFrame) -> DataFrame:
    """Return deduplicated locations that have a name and valid coordinates."""
    return deduplicate_locations(locations.filter(_is_valid_location()))


def parse_location_lists(location_lists: DataFrame) -> DataFrame:
    """Explode each JSON array ``body`` into one row per entry, keeping the other columns.

    Missing or wrongly typed fields are null. ``usable`` indicates whether the entry can be polled.
    """
    elements = F.try_variant_get("document", "$", "array<variant>")
    passthrough_columns = [name for name in location_lists.columns if name != "body"]
    entries = with_document(location_lists, "[").select(
        *passthrough_columns, F.posexplode(elements).alias("position", "document")
    )
    field_types = {"name": STRING, "lat": NUMBER, "lon": NUMBER}
    fields = {
        name: get_json_field(field_type, name)
        for name, field_type in field_types.items()
    }
    return (
        entries.withColumns(fields)
        .withColumn("usable", _is_valid_location())
        .drop("document")
    )


def find_malformed_lists(location_lists: DataFrame) -> DataFrame:
    """Return the lists whose ``body`` is not a JSON array, with a rejection ``reason``."""
    malformed = with_document(location_lists, "[").filter(F.col("document").isNull())
    reason = F.when(F.col("body").isNull(), "no_body").otherwise("not_a_json_array")
    return malformed.select(*location_lists.columns, reason.alias("reason"))


def upsert_locations(locations: DataFrame, location_lists: DataFrame) -> DataFrame:
    """Upsert the latest valid list entry for each name into ``locations``.

    ``outcome`` is ``added``, ``moved`` or ``unchanged``. Lists never delete a location.
    """
    entry = F.struct("received_at", "list_id", "position", "lat", "lon")
    latest_entries = (
        parse_location_lists(location_lists)
        .filter("usable")
        .groupBy("name")
        .agg(F.max(entry).alias("new"))
    )
    has_moved = (F.col("new.lat") != F.col("lat")) | (F.col("new.lon") != F.col("lon"))
    outcome = (
        F.when(F.col("lat").isNull(), "added")
        .when(has_moved, "moved")
        .otherwise("unchanged")
    )
    return (
        get_valid_locations(locations)
        .join(latest_entries, "name", "full")
        .select(
            "name",
            F.coalesce("new.lat", "lat").alias("lat"),
            F.coalesce("new.lon", "lon").alias("lon"),
            "new.list_id",
            outcome.alias("outcome"),
        )
    )
