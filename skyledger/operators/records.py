"""Schema validation, timestamp conversion and deduplication for observation records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from skyledger.defaults import ZONE
from skyledger.functions.times import format_iso, local_date, parse_iso
from skyledger.runtime import union_all
from skyledger.schemas import (
    HISTORY_SCHEMA,
    RECORD_SCHEMA,
    RECORD_COLUMNS,
    VALUE_COLUMNS,
)

_TIME_COLUMNS = ("timestamp", "sunrise", "sunset")


def conform_schema(df: DataFrame) -> DataFrame:
    """Cast and validate rows against the record schema, in which all 16 fields are required.

    Measures are downcast to their 32-bit types; time columns may be timestamps or strings. Rows
    with null or uncastable fields get the ``reason`` ``bad_fields`` and their names in ``fields``.
    """
    casts = {
        field.name: F.expr(
            f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        )
        for field in RECORD_SCHEMA
        if field.name not in _TIME_COLUMNS
    }
    null_fields_sql = ", ".join(
        f"if(`{name}` IS NULL, '{name}', NULL)" for name in RECORD_COLUMNS
    )
    has_nulls = F.expr(" OR ".join(f"`{name}` IS NULL" for name in RECORD_COLUMNS))
    return df.withColumns(casts).withColumns(
        {
            "reason": F.when(has_nulls, "bad_fields"),
            "fields": F.when(has_nulls, F.expr(f"concat_ws(',', {null_fields_sql})")),
        }
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows (null ``reason``) and rejected rows (all others)."""
    return df.filter(F.col("reason").isNull()), df.filter(F.col("reason").isNotNull())


def to_iso_strings(df: DataFrame, zone: str = ZONE) -> DataFrame:
    """Format every timestamp as an ISO string in ``zone``, including those nested in structs."""

    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampType):
            return format_iso(value, zone)
        if isinstance(data_type, StructType):
            nested_columns = (
                convert(value[f.name], f.dataType).alias(f.name) for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*nested_columns))
        return value

    fields = (
        f for f in df.schema if isinstance(f.dataType, (TimestampType, StructType))
    )
    return df.withColumns({f.name: convert(df[f.name], f.dataType) for f in fields})


def parse_event_time(
    df: DataFrame, zone: str = ZONE, columns: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Parse the ISO strings in ``columns`` as timestamps; unparseable values become null."""
    return df.withColumns({name: parse_iso(F.col(name), zone) for name in columns})


def with_date(df: DataFrame, zone: str = ZONE) -> DataFrame:
    """Add the local ``date`` partition column, even for late or outlying timestamps."""
    return df.withColumn("date", local_date("timestamp", zone))


def filter_missing_timestamp(df: DataFrame) -> DataFrame:
    """Return the rows with a null timestamp, from which no partition date can be derived."""
    return df.filter(F.col("timestamp").isNull())


def filter_by_dates(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Filter to the given date strings. On a partitioned table, other partitions are pruned."""
    return df.filter(
        F.col("date").isin([F.lit(date_str).cast("date") for date_str in dates])
    )


def keep_latest_versions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate by date, district and timestamp, preferring incoming rows over stored ones.

    Ties go to the row with the greatest values, so the result is deterministic across input orders
    and retries. Using an aggregate collapses hot keys before the shuffle. Stored rows without a
    timestamp have no key and are all retained.
    """
    has_timestamp = F.col("timestamp").isNotNull()
    versions = union_all(
        df.select(*HISTORY_SCHEMA.names, F.lit(rank).alias("rank"))
        for rank, df in enumerate([stored_df, incoming_df.filter(has_timestamp)])
    )
    # Null-key rows share the aggregation: exact duplicates are grouped, then restored by explode.
    fallback_key = F.when(~has_timestamp, F.to_json(F.struct(*VALUE_COLUMNS)))
    latest_df = versions.groupBy("timestamp", "district", "date", fallback_key).agg(
        F.max(F.struct("rank", *VALUE_COLUMNS)).alias("winner"),
        F.count("*").alias("copies"),
    )
    copy_indices = F.sequence(
        F.lit(1), F.when(has_timestamp, 1).otherwise(F.col("copies"))
    )
    return latest_df.select("*", "winner.*", F.explode(copy_indices)).select(
        *HISTORY_SCHEMA.names
    )
