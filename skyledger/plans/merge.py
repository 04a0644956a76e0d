"""Load raw rows into the date-partitioned history table by upsert or partition overwrite."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import MIN_ROWS_PER_FILE, ZONE
from skyledger.operators.records import (
    keep_latest_versions,
    filter_by_dates,
    filter_missing_timestamp,
    with_date,
)
from skyledger.operators.repeats import repeated_hashes, flag_candidate_duplicates
from skyledger.runtime import cached, small_scans, union_all
from skyledger.schemas import KEY_COLUMNS, RECORD_SCHEMA
from skyledger.sources.batches import append_batch
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import scan_parquet

log = logging.getLogger(__name__)

# Writes cost several times as much as reads, so staging duplicates only pays off if there are few.
_MAX_LOSING_SHARE = 1 / 8


@dataclass(frozen=True)
class MergeReport:
    """Raw row counts for a merge: rows per date and rows without a timestamp."""

    rows_by_date: dict[str, int]
    undated_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "MergeReport":
        """Count rows by their ``date`` column."""
        date_counts = df.groupBy("date").count()
        date_counts = date_counts.selectExpr("unix_date(date)", "string(date)", "count")
        by_day = {
            day: (date_str, count) for day, date_str, count in date_counts.collect()
        }
        _, undated_rows = by_day.pop(None, (None, 0))
        return cls(dict(by_day[day] for day in sorted(by_day)), undated_rows)

    @property
    def row_count(self) -> int:
        """The total number of raw rows."""
        return sum(self.rows_by_date.values()) + self.undated_rows

    @property
    def touched_dates(self) -> list[str]:
        """The dates that have raw rows, as ISO strings in chronological order."""
        return list(self.rows_by_date)

    def __str__(self) -> str:
        dates = ", ".join(self.touched_dates) or "none"
        return f"{self.row_count} raw rows, {self.undated_rows} without a timestamp; dates: {dates}"


def upsert_history(
    raw: DataFrame, history: PartitionedTable, zone: str = ZONE
) -> MergeReport:
    """Upsert the raw rows that have a timestamp, reading and rewriting only their date partitions.

    Stored or raw rows with a unique key are always retained, so they can skip deduplication.
    """
    incoming_df = with_date(raw, zone)
    report = MergeReport.of(incoming_df)
    log.info("merging into %s: %s", history.path, report)
    with small_scans(history.spark), ExitStack() as caches:
        candidates_df = incoming_df

        def flag_duplicates(stored_df: DataFrame) -> tuple[DataFrame, bool]:
            nonlocal candidates_df
            inputs = stored_df, incoming_df.dropna(subset="timestamp")
            combined_df = union_all(
                df.withColumn("new", F.lit(df is not stored_df)) for df in inputs
            )
            hashes = caches.enter_context(
                cached(repeated_hashes(combined_df, KEY_COLUMNS))
            )
            count_aggs = F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
            n_hashes, n_conflicting, max_rows_per_hash = hashes.agg(
                F.count("*"), *count_aggs
            ).first()
            flagged_df = flag_candidate_duplicates(
                combined_df, KEY_COLUMNS, hashes, n_hashes
            )
            candidates_df = flagged_df.filter("new AND suspect")
            # Staging a hot key's rows separately would concentrate them in fewer tasks.
            if max_rows_per_hash > MIN_ROWS_PER_FILE:
                return flagged_df, False
            n_stored = sum(history.count_partitions(report.touched_dates).values())
            return flagged_df, n_conflicting - n_hashes <= _MAX_LOSING_SHARE * n_stored

        def deduplicate(stored_df: DataFrame) -> DataFrame:
            return keep_latest_versions(stored_df, candidates_df)

        history.revise(report.touched_dates, deduplicate, flag_duplicates)
    return report


def merge_daily(
    raw_path: str, history: PartitionedTable, quarantine_path: str, zone: str = ZONE
) -> MergeReport:
    """Upsert an entire raw directory into the history and quarantine rows without a timestamp.

    The merge is idempotent, and missing or empty input is a no-op.
    """
    raw = scan_parquet(history.spark, raw_path, RECORD_SCHEMA)
    report = upsert_history(raw, history, zone)
    if report.undated_rows:
        quarantined_df = scan_parquet(history.spark, quarantine_path, RECORD_SCHEMA)
        append_batch(
            filter_missing_timestamp(raw).exceptAll(quarantined_df), quarantine_path
        )
    return report


def overwrite_date_partitions(
    raw_path: str, history: PartitionedTable, zone: str = ZONE
) -> MergeReport:
    """Overwrite every date partition present in the raw data, including the null partition.

    Existing rows in those partitions are deleted, so use this to reload complete days.
    """
    incoming_df = with_date(scan_parquet(history.spark, raw_path, RECORD_SCHEMA), zone)
    report = MergeReport.of(incoming_df)
    log.info("replacing dates of %s: %s", history.path, report)
    if report.row_count:
        history.recover()
        history.overwrite_partitions(incoming_df)
    return report


def preview_merge(raw: DataFrame, stored_df: DataFrame, zone: str = ZONE) -> DataFrame:
    """Count, per affected date, the keys an upsert would insert and an overwrite would delete."""
    has_timestamp = F.col("timestamp").isNotNull()
    incoming_df = with_date(raw.filter(has_timestamp), zone)
    affected_df = filter_by_dates(
        stored_df.filter(has_timestamp), MergeReport.of(incoming_df).touched_dates
    )
    combined_df = union_all(
        df.select("date", *KEY_COLUMNS, F.lit(df is incoming_df).alias("is_raw"))
        for df in (incoming_df, affected_df)
    )
    key_counts = combined_df.groupBy("date", *KEY_COLUMNS).agg(
        F.count_if("is_raw").alias("raw"), F.count_if(~F.col("is_raw")).alias("stored")
    )
    in_raw = F.col("raw") > 0
    in_stored = F.col("stored") > 0
    return key_counts.groupBy("date").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("stored").alias("stored_rows"),
        F.count_if(~in_stored).alias("new_keys"),
        F.count_if(in_raw & in_stored).alias("shared_keys"),
        F.count_if(~in_raw).alias("stored_only_keys"),
    )
