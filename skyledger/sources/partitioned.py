"""Parquet tables with partition-level overwrites. Concurrent writers are not supported."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.defaults import (
    MAX_ROWS_PER_FILE,
    MAX_ROWS_PER_SORT,
    MIN_FILE_BYTES,
    MIN_ROWS_PER_FILE,
)
from skyledger.runtime import footer_counts, small_scans, create_lookup_table, union_all
from skyledger.schemas import HISTORY_SCHEMA, KEY_COLUMNS
from skyledger.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_PREFIX = "_pending-"
_REPLACED_DIR = "_replaced"

RowValidator = Callable[[DataFrame], tuple[DataFrame, bool]]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path``, partitioned by the date or integer ``column`` of ``schema``.

    Rewritten and appended files are sorted by ``order``. Partition values are represented as
    strings because Spark supports a wider date range than Python.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "date"
    order: Sequence[str] = ()
    max_rows_per_file: int = MAX_ROWS_PER_FILE
    min_file_bytes: int = MIN_FILE_BYTES

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        return self._scan([self.path] if self.exists() else [])

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        requested_dirs = {
            f"{self.column}={_NULL_PARTITION if v is None else v}" for v in partitions
        }
        entries = files.children(self.spark, self.path)
        return self._scan(
            [f"{self.path}/{name}" for name in entries if name in requested_dirs]
        )

    def count_partitions(self, partitions: Iterable) -> dict[str | None, int]:
        """Return row counts for the given partitions, reading only Parquet footers."""
        with footer_counts(self.spark):
            counts_df = self.read_partitions(partitions).groupBy(self.column).count()
            return dict(
                counts_df.select(F.col(self.column).cast("string"), "count").collect()
            )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        partitions_df = (
            df.select(self.column).distinct().select(F.col(self.column).cast("string"))
        )
        return [row[0] for row in partitions_df.collect()]

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        Rebalancing produces one file per partition where size allows. Large partitions are split
        across multiple tasks and files.
        """
        self.write_as_arranged(df.hint("rebalance", self.column))

    def write_as_arranged(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without rebalancing it."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame, output_dir: str | None = None) -> None:
        """Append ``df`` as new partition files in the table, or in ``output_dir`` if given."""
        self._add_files(df.hint("rebalance", self.column), output_dir or self.path)

    def revise(
        self,
        partitions: Sequence,
        transform: Callable[[DataFrame], DataFrame],
        flag_candidates: RowValidator | None = None,
    ) -> None:
        """Rewrite the given partitions with ``transform``, which must not leave any of them empty.

        New files are written once to a hidden staging directory, then each partition is swapped in
        by renaming. The next call completes an interrupted swap. Replaced data is not deleted: it
        is retained under ``_replaced`` until the table owner expires it.

        ``flag_candidates`` adds a ``suspect`` column to the existing rows, false only for rows that
        ``transform`` neither modifies nor depends on. These are copied without a shuffle, unless
        their file is under ``min_file_bytes``, in which case they are compacted with the output of
        ``transform``. It also adds ``new``, true for rows it introduces. New non-candidate rows are
        written unchanged; ``transform`` must supply the new candidates itself. It returns the
        flagged rows and whether the candidate set is small. If so, candidates are staged while the
        other rows are copied, which avoids a second scan of the large files.
        """
        self.recover()
        if not partitions:
            return
        staging_dir = files.WorkFolder(self.spark, self.path, "_unfinished-")
        with staging_dir.discarded_on_error():
            existing_df = self.read_partitions(partitions)
            if flag_candidates and self._has_large_file(existing_df):
                self._revise_suspects(
                    existing_df, transform, flag_candidates, staging_dir.path
                )
            else:
                self.append(transform(existing_df), staging_dir.path)
        staging_dir.rename(
            f"{self.path}/{_PENDING_PREFIX}{files.make_timestamped_name()}"
        )
        self._swap(staging_dir.path)
        staging_dir.discard()

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys``, which must determine each row's partition."""
        self.revise(
            self.partitions_of(updates_df),
            lambda df: df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            ),
        )

    def recover(self) -> None:
        """Complete the partition swaps of any rewrite that was fully staged but interrupted."""
        for name in files.children(self.spark, self.path, f"{_PENDING_PREFIX}*"):
            self._swap(f"{self.path}/{name}")

    def _has_large_file(self, df: DataFrame) -> bool:
        sizes = (files.get_file_size(self.spark, uri) for uri in df.inputFiles())
        return any(size >= self.min_file_bytes for size in sizes)

    def _revise_suspects(
        self,
        existing_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        flag_candidates: RowValidator,
        output_dir: str,
    ) -> None:
        """Copy non-candidates from large files to a new ``output_dir``, then append the rest."""
        sized_df = existing_df.withColumn(
            "large", F.col("_metadata.file_size") >= self.min_file_bytes
        )
        flagged_df, has_few_candidates = flag_candidates(sized_df)
        temp_dir = files.WorkFolder(self.spark, self.path, "_unfinished-")
        try:
            if has_few_candidates:
                to_split_df = flagged_df.filter("NOT new AND (large OR suspect)")
                candidates_df = self._copy_and_set_aside(
                    to_split_df, output_dir, temp_dir.path
                )
            else:
                self._add_files(
                    flagged_df.filter("NOT new AND large AND NOT suspect"), output_dir
                )
                candidates_df = flagged_df.filter("NOT new AND suspect").select(
                    *self.schema.names
                )
            to_compact_df = flagged_df.filter("(new OR NOT large) AND NOT suspect")
            self.append(
                union_all([transform(candidates_df), to_compact_df]), output_dir
            )
        finally:
            temp_dir.discard()

    def _copy_and_set_aside(
        self, df: DataFrame, output_dir: str, temp_dir: str
    ) -> DataFrame:
        """Stage and return candidates, copying other rows to ``output_dir`` in the same pass."""
        sorted_df = df.sortWithinPartitions("suspect", self.column, *self.order)
        writer = sorted_df.select("suspect", *self.schema.names).write
        writer = writer.option("maxRecordsPerFile", self.max_rows_per_file)
        writer.partitionBy("suspect", self.column).parquet(temp_dir)
        if files.exists(self.spark, unchanged_dir := f"{temp_dir}/suspect=false"):
            files.rename(self.spark, unchanged_dir, output_dir)
        return replace(self, path=f"{temp_dir}/suspect=true").read()

    def _add_files(self, df: DataFrame, output_dir: str) -> None:
        sorted_df = df.sortWithinPartitions(self.column, *self.order)
        self._writer(sorted_df).mode("append").parquet(output_dir)

    def _swap(self, pending_dir: str) -> None:
        backup_dir = (
            f"{self.path}/{_REPLACED_DIR}/{pending_dir.rpartition(_PENDING_PREFIX)[2]}"
        )
        existing_names = set(files.children(self.spark, self.path))
        moves = []
        for name in files.children(self.spark, pending_dir, f"{self.column}=*"):
            if name in existing_names:
                moves.append((f"{self.path}/{name}", f"{backup_dir}/{name}"))
            moves.append((f"{pending_dir}/{name}", f"{self.path}/{name}"))
        files.rename_all(self.spark, moves)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.select(*self.schema.names).write.partitionBy(self.column)
        return writer.option("maxRecordsPerFile", self.max_rows_per_file)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_lookup_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the observation history table, partitioned by local date.

    Clustering rows by district lets readers skip Parquet pages and aggregate before shuffling.
    """
    return PartitionedTable(spark, path, HISTORY_SCHEMA, order=KEY_COLUMNS)


def store_history(df: DataFrame, path: str) -> PartitionedTable:
    """Write observations that already have a ``date`` column to the history table at ``path``.

    If dates are spread across enough tasks to produce small files, the input is coalesced. It is
    shuffled only if coalescing would leave cores idle or give a task too many rows to sort.
    """
    history = history_table(df.sparkSession, path)
    with small_scans(history.spark):
        file_groups = df.select(F.spark_partition_id().alias("task"), "date").groupBy(
            "task", "date"
        )
        agg_exprs = F.zeroifnull(F.sum("count")), F.count("*"), F.count_distinct("date")
        row_count, file_count, date_count = file_groups.count().agg(*agg_exprs).first()
        rows_per_task = max(date_count, 1) * MIN_ROWS_PER_FILE
        task_count = row_count // rows_per_task
        core_count = history.spark.sparkContext.defaultParallelism
        if row_count >= max(file_count, 1) * MIN_ROWS_PER_FILE:
            history.write_as_arranged(df)
        elif task_count >= core_count and rows_per_task <= MAX_ROWS_PER_SORT:
            history.write_as_arranged(df.coalesce(task_count))
        else:
            history.overwrite_partitions(df)
    return history
