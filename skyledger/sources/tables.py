"""Read and write Parquet with explicit schemas, and access tables in a data directory by name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.defaults import MAX_BATCH_BYTES
from skyledger.runtime import create_lookup_table
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources import files


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` recursively. A missing path gives an empty DataFrame; other errors propagate."""
    if not files.exists(spark, path):
        return create_lookup_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
    skip_missing: bool = False,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, starting with existing files."""
    # The file source accepts a single file only when its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    name = re.sub(r"[\\{}\[\],*?]", r"\\\g<0>", name)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        # By default, Spark skips files that are over a week older than the newest file.
        .option("maxFileAge", "36500d")
        .options(ignoreMissingFiles=skip_missing, maxBytesPerTrigger=batch_bytes)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and return a DataFrame over the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(
    df: DataFrame, is_rejected: Column, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows to the ``outcome=accepted`` or ``outcome=rejected`` partition of a new directory.

    Both partitions are written in one pass and one commit, so their union always equals the input.
    Returns the accepted and rejected rows, read back from the written files.
    """
    outcome = F.when(is_rejected, "rejected").otherwise("accepted")
    df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(output_dir)
    accepted_df, rejected_df = (
        scan_parquet(df.sparkSession, f"{output_dir}/outcome={partition}", df.schema)
        for partition in ("accepted", "rejected")
    )
    return accepted_df, rejected_df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table from ``data_dir``."""
    return read_table(spark, data_dir, "merged_observations")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
