"""Jobs that change the history table's storage layout without changing its rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import floor_div
from skyledger.operators.records import with_date
from skyledger.runtime import stage
from skyledger.schemas import HISTORY_SCHEMA, struct_of
from skyledger.sources.partitioned import PartitionedTable

REPARTITIONED_HISTORY_SCHEMA = struct_of(
    HISTORY_SCHEMA, old_date=HISTORY_SCHEMA["date"].dataType
)


def compact_files(source: PartitionedTable, target: PartitionedTable) -> None:
    """Compact ``source`` into the fewest files per date within the target's per-file row limit.

    Each input file holds one date, so a row's position in its date partition is its index in the
    file plus the row count of the preceding files. That position determines the output file: rows
    are shuffled once, large partitions are written in parallel, and task retries are deterministic.
    """
    if source.path.rstrip("/") == target.path.rstrip("/"):
        raise ValueError(
            "compact into another folder, so that a crash cannot lose rows"
        )
    if not source.exists():
        return
    source.recover()
    df = source.read().select("*", "_metadata.file_path", "_metadata.row_index")
    file_window = Window.partitionBy("date").orderBy("file_path")
    file_offsets = (
        df.groupBy("date", "file_path")
        .count()
        .select(
            "file_path",
            (F.sum("count").over(file_window) - F.col("count")).alias("start"),
        )
    )
    output_file_index = floor_div(
        F.col("start") + F.col("row_index"), target.max_rows_per_file
    )
    # Once staged, the offsets have a known size and can be broadcast to avoid shuffling the rows.
    indexed_df = df.join(stage(file_offsets, "file-starts"), "file_path")
    target.write_as_arranged(indexed_df.repartition("date", output_file_index))


def describe_date_partitions(history: PartitionedTable) -> DataFrame:
    """Return the file, row and district counts and the latest timestamp per date partition."""
    df = history.read().withColumn("file", F.input_file_name())
    partial_stats = df.groupBy("date", "file", "district").agg(
        F.count("*").alias("row_count"), F.max("timestamp").alias("newest")
    )
    return partial_stats.groupBy("date").agg(
        F.count_distinct("file").alias("files"),
        F.sum("row_count").alias("row_count"),
        F.count_distinct("district").alias("districts"),
        F.max("newest").alias("newest"),
    )


def repartition_history_by_zone(
    history: DataFrame, target_path: str, zone: str
) -> PartitionedTable:
    """Write the history to a new directory, partitioned by calendar date in ``zone``.

    Each row's previous partition date is preserved as ``old_date``.
    """
    target = PartitionedTable(
        history.sparkSession, target_path, REPARTITIONED_HISTORY_SCHEMA
    )
    target.overwrite_partitions(
        with_date(history.withColumnRenamed("date", "old_date"), zone)
    )
    return target
