"""The curated table that models and dashboards read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from skyledger.defaults import ZONE
from skyledger.functions.times import local_date, slot_of, slot_start
from skyledger.functions.weather import PLAUSIBLE_RANGES, plausible
from skyledger.quality.coverage import match_district_names
from skyledger.runtime import stage, union_all
from skyledger.schemas import (
    HISTORY_SCHEMA,
    RECORD_SCHEMA,
    RECORD_COLUMNS,
    VALUE_COLUMNS,
    struct_of,
)
from skyledger.sources import files
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import scan_parquet

CLEAN_SCHEMA = struct_of(
    struct_of(name=StringType(), slot=TimestampType(), candidates=LongType()),
    HISTORY_SCHEMA,
)
REJECTED_SCHEMA = struct_of(RECORD_SCHEMA, reason=StringType())


@dataclass(frozen=True)
class CuratedHistory:
    """One plausible reading per configured location and polling slot, plus the rejected rows.

    Each build is published atomically as a new ``edition=...`` snapshot under ``path``. Readers use
    the latest, so they never see a partial build or stale rows excluded by a changed location list.
    """

    spark: SparkSession
    path: str
    zone: str = ZONE

    def build(self, history: DataFrame, raw: DataFrame, locations: DataFrame) -> None:
        """Write a new snapshot. The rows are deterministic for a given input.

        A row is rejected with the first reason that applies: ``no_name`` if its district has no
        unique location match, ``no_timestamp``, then ``implausible_<measure>``. The valid
        ``candidates`` in a slot are deduplicated by preferring the earliest timestamp, then raw
        over stored rows, then the greatest values.
        """
        combined_df = union_all(
            table.select(*RECORD_COLUMNS, F.lit(rank).alias("rank"))
            for rank, table in enumerate([history, raw])
        )
        name_lookup = stage(
            match_district_names(combined_df, locations).select("district", "name"),
            "names",
        )
        reason = F.coalesce(
            *(
                F.when(F.col(column).isNull(), f"no_{column}")
                for column in ("name", "timestamp")
            ),
            *(
                F.when(~plausible(m).eqNullSafe(True), f"implausible_{m}")
                for m in PLAUSIBLE_RANGES
            ),
        )
        checked_df = combined_df.join(name_lookup, "district", "left").withColumn(
            "reason", reason
        )

        staging_dir = files.WorkFolder(self.spark, self.path, "_unfinished-")
        with staging_dir.discarded_on_error():
            valid_df = checked_df.filter(F.col("reason").isNull())
            self._clean_table(staging_dir.path).append(self._one_per_slot(valid_df))
            rejected_df = checked_df.filter(F.col("reason").isNotNull()).select(
                *REJECTED_SCHEMA.names
            )
            rejected_df.write.parquet(f"{staging_dir.path}/rejects")
        staging_dir.rename(f"{self.path}/edition={files.make_timestamped_name()}")

    def read(self) -> DataFrame:
        """Read the latest clean table, which is partitioned by local ``date``."""
        return self._clean_table(self._newest()).read()

    def rejects(self) -> DataFrame:
        """Read the full rows rejected by the latest build, each with its ``reason``."""
        return scan_parquet(self.spark, f"{self._newest()}/rejects", REJECTED_SCHEMA)

    def _one_per_slot(self, valid_df: DataFrame) -> DataFrame:
        priority = F.struct(
            -F.unix_micros("timestamp"), "rank", "district", *VALUE_COLUMNS
        )
        slots = valid_df.groupBy(
            slot_start(slot_of("timestamp")).alias("slot"), "name"
        ).agg(
            F.count("*").alias("candidates"),
            F.min("timestamp").alias("timestamp"),
            F.max(priority).alias("best"),
        )
        return slots.select("*", "best.*", local_date("slot", self.zone).alias("date"))

    def _clean_table(self, snapshot_path: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{snapshot_path}/clean", CLEAN_SCHEMA, order=("name", "slot")
        )

    def _newest(self) -> str:
        snapshots = files.children(self.spark, self.path, "edition=*")
        return f"{self.path}/{max(snapshots, default='edition=none')}"
