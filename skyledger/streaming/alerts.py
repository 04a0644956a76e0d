"""Alerts for readings that break a district's temperature records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, FloatType, StringType

from skyledger.operators.readings import filter_timestamped_readings
from skyledger.operators.records import with_date
from skyledger.runtime import stage, staged
from skyledger.schemas import OBSERVATION_KEY_SCHEMA, struct_of
from skyledger.sources.partitioned import PartitionedTable
from skyledger.streaming.runner import start_foreach_batch

ALERT_SCHEMA = struct_of(
    OBSERVATION_KEY_SCHEMA, temp=FloatType(), kind=StringType(), record_temp=FloatType()
)
_READING_COLUMNS = ["district", "timestamp", "temp"]


def get_temperature_extremes(history: DataFrame) -> DataFrame:
    """Return each district's all-time ``high`` and ``low`` temperatures."""
    by_district = filter_timestamped_readings(history).groupBy("district")
    return by_district.agg(F.max("temp").alias("high"), F.min("temp").alias("low"))


def find_record_breaking_readings(
    observations: DataFrame, extremes_df: DataFrame
) -> DataFrame:
    """Return the distinct readings strictly above their district's high or below its low."""
    above_high = F.col("temp") > F.col("high")
    below_low = F.col("temp") < F.col("low")
    return (
        filter_timestamped_readings(observations)
        .select(*_READING_COLUMNS)
        .join(extremes_df, "district")
        .filter(above_high | below_low)
        .select(
            *_READING_COLUMNS,
            F.when(above_high, "high").otherwise("low").alias("kind"),
            F.when(above_high, F.col("high"))
            .otherwise(F.col("low"))
            .alias("record_temp"),
        )
        # Reusing the join's shuffle for distinct() would stop AQE from splitting a skewed district.
        .hint("rebalance")
        .distinct()
    )


def start_record_alerts(
    stream: DataFrame,
    history: DataFrame,
    alerts_path: str,
    progress_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per record-breaking reading, ignoring duplicate deliveries.

    The extremes are computed from ``history`` once, at startup. Deduplicating against the alerts
    table keeps the query stateless, so its join can use adaptive query execution (AQE). The table
    is partitioned by date, and each batch reads only the partitions that it has alerts for.
    """
    extremes_df = stage(get_temperature_extremes(history), "records")
    alerts_table = PartitionedTable(
        stream.sparkSession, alerts_path, struct_of(ALERT_SCHEMA, date=DateType())
    )

    def append_new_alerts(observations: DataFrame, _batch_name: str) -> None:
        alerts_df = with_date(find_record_breaking_readings(observations, extremes_df))
        with staged(alerts_df, "alerts", alerts_table.spark) as staged_df:
            if dates := alerts_table.partitions_of(staged_df):
                alerts_table.append(
                    staged_df.join(
                        alerts_table.read_partitions(dates),
                        _READING_COLUMNS,
                        "left_anti",
                    )
                )

    return start_foreach_batch(
        stream.select(*_READING_COLUMNS), append_new_alerts, progress_path, every
    )
