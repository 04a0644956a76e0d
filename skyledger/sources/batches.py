"""Exactly-once batch writes to append-only Parquet directories."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files


def has_batch(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Return whether the batch ``batch_id`` exists under ``path``."""
    return files.exists(spark, f"{path}/batch={batch_id}")


def append_batch(df: DataFrame, path: str, batch_id: str | None = None) -> None:
    """Write ``df`` to a batch subdirectory of ``path``, unless that batch already exists.

    Files are written to a hidden staging directory and committed by an atomic rename, so readers
    never see a partial batch and replays are skipped. ``batch_id`` defaults to a new unique ID.
    """
    spark = df.sparkSession
    batch_id = batch_id or uuid.uuid4().hex
    if has_batch(spark, path, batch_id):
        return
    staging_dir = files.WorkFolder(spark, path, "_unfinished-")
    with staging_dir.discarded_on_error():
        df.write.parquet(staging_dir.path)
    staging_dir.rename(f"{path}/batch={batch_id}")


class Outbox:
    """Delivers batch outputs to multiple directories exactly once, even if consumers remove them.

    A batch is staged under ``path`` and committed by an atomic rename. Its subdirectories are then
    moved to their destinations in ``targets``, and the empty batch directory remains as a commit
    marker. A stream replays only its last batch, so each instance deletes its own previous marker
    after creating the next.
    """

    def __init__(self, spark: SparkSession, path: str, targets: Mapping[str, str]):
        self._spark = spark
        self._path = path
        self._targets = targets
        self._receipt: files.WorkFolder | None = None

    def send(self, batch_id: str, write_fn: Callable[[str], object]) -> None:
        """Write the batch with ``write_fn`` unless it is already committed, then deliver it."""
        if has_batch(self._spark, self._path, batch_id):
            self._deliver(f"batch={batch_id}")
            return
        staging_dir = files.WorkFolder(self._spark, self._path, "draft-")
        with staging_dir.discarded_on_error():
            write_fn(staging_dir.path)
        staging_dir.rename(f"{self._path}/batch={batch_id}")
        self._deliver(f"batch={batch_id}")
        if self._receipt:
            self._receipt.discard()
        self._receipt = staging_dir

    def flush(self) -> None:
        """Deliver any pending outputs of committed batches."""
        for batch_name in files.children(self._spark, self._path, "batch=*"):
            self._deliver(batch_name)

    def _deliver(self, batch_name: str) -> None:
        for subdir, target_dir in self._targets.items():
            if files.exists(
                self._spark, source_dir := f"{self._path}/{batch_name}/{subdir}"
            ):
                files.rename(self._spark, source_dir, f"{target_dir}/{batch_name}")
