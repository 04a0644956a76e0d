"""Spark session setup and utilities for running jobs reliably on a cluster."""

import json
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.files import WorkFolder

_SCAN_BYTES = 16 * 2**20
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(app_name: str) -> SparkSession:
    """Build the session for a CLI job; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def _create_work_folder(spark: SparkSession, label: str) -> WorkFolder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    work_dir = WorkFolder(
        spark, f"{root.rstrip('/')}/skyledger/{sc.applicationId}", f"{label}-"
    )
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(work_dir.discard)
    return work_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit; save results elsewhere."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share."""
    return _create_work_folder(spark, label).path


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in a shared scratch directory and read them back.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate
    size statistics. The files are kept until the enclosing ``scratch_scope``, if any, exits.
    """
    return _write_and_read(
        rows, rows.sparkSession, scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def staged(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Stage ``rows`` until the context exits, optionally reading them back in another session."""
    spark = spark or rows.sparkSession
    staging_dir = _create_work_folder(spark, label)
    try:
        yield _write_and_read(rows, spark, staging_dir.path)
    finally:
        staging_dir.discard()


def _write_and_read(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across actions until the context exits; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input partition size so that tasks can sort without spilling.

    Rows take over ten times as much space in memory as in Parquet.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(conf_key, min(parse_bytes(original_value), _SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def footer_counts(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable aggregate pushdown so that row counts come from Parquet footers.

    Applies to unfiltered counts, total or per partition, on tables loaded and counted inside the
    context. Only Spark's DataSource V2 Parquet reader supports this.
    """
    v1_sources_key = "spark.sql.sources.useV1SourceList"
    v1_sources = [
        name for name in spark.conf.get(v1_sources_key).split(",") if name != "parquet"
    ]
    overrides = {
        v1_sources_key: ",".join(v1_sources),
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    with ExitStack() as stack:
        for conf_key, value in overrides.items():
            stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, value)
        yield


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a lookup table from local rows, using Arrow so that scans need no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row when selected.

    The optimizer inlines a plain alias into every filter that references it, which repeats
    expensive parsing. It never pushes down a predicate on a generator's output.
    """
    return F.explode(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
