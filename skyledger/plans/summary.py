"""Daily temperature summary table, refreshed incrementally for late and revised readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
)

from skyledger.defaults import ZONE
from skyledger.operators.readings import filter_timestamped_readings
from skyledger.operators.records import filter_by_dates, with_date
from skyledger.schemas import struct_of
from skyledger.sources.partitioned import PartitionedTable

DAILY_SUMMARY_SCHEMA = struct_of(
    district=StringType(),
    date=DateType(),
    readings=LongType(),
    min_temp=FloatType(),
    mean_temp=DoubleType(),
    max_temp=FloatType(),
    refreshed=BooleanType(),
)


@dataclass(frozen=True)
class DailySummary:
    """Summary per district and date, stored at ``path``. ``refreshed`` marks dates with raw rows."""

    spark: SparkSession
    path: str
    zone: str = ZONE

    @property
    def table(self) -> PartitionedTable:
        """The partitioned table that stores the summary."""
        return PartitionedTable(self.spark, self.path, DAILY_SUMMARY_SCHEMA)

    def build(self, history: DataFrame) -> None:
        """Build the summary for every date in the history."""
        self.table.overwrite_partitions(
            _summarise(_select_temperatures(history, "stored"), refreshed=False)
        )

    def refresh(self, history: DataFrame, raw: DataFrame) -> list[str]:
        """Recompute and return the dates present in ``raw``. Raw values override stored values."""
        incoming = _select_temperatures(with_date(raw, self.zone), "raw")
        dates = self.table.partitions_of(incoming)
        if dates:
            stored = _select_temperatures(filter_by_dates(history, dates), "stored")
            combined = stored.unionByName(incoming)
            self.table.overwrite_partitions(_summarise(combined, refreshed=True))
        return sorted(dates)


def _select_temperatures(df: DataFrame, origin: str) -> DataFrame:
    readings = filter_timestamped_readings(df).filter(F.col("date").isNotNull())
    return readings.select(
        "date", "district", "timestamp", "temp", F.lit(origin).alias("origin")
    )


def _summarise(temps: DataFrame, refreshed: bool) -> DataFrame:
    raw_temp = F.max(F.when(F.col("origin") == "raw", F.col("temp")))
    readings = temps.groupBy("date", "district", "timestamp").agg(
        F.coalesce(raw_temp, F.max("temp")).alias("temp")
    )
    return readings.groupBy("district", "date").agg(
        F.count("*").alias("readings"),
        F.min("temp").alias("min_temp"),
        F.avg("temp").alias("mean_temp"),
        F.max("temp").alias("max_temp"),
        F.lit(refreshed).alias("refreshed"),
    )
