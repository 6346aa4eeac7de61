"""Helpers for Spark session setup, materializing intermediate results and running independent jobs concurrently."""

from __future__ import annotations

import contextvars
import functools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Target on-disk input size per task. Sorting those rows takes about twelve times as much memory.
TASK_BYTES = 16 * 1024**2

_SCRATCH_DIR: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_folder", default=None
)

# Settings for sessions created by this library. None of them affect query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One refresh, or one micro-batch across several streams, generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "cellmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def copy_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of this session's SQL configuration."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def tune_for_partitioned_tables(spark: SparkSession) -> None:
    """Tune task sizing for tables with many partitions, without overriding user settings."""
    listing_parallelism = max(16, 2 * spark.sparkContext.defaultParallelism)
    defaults = {
        # A small write can still open hundreds of files, so keep it spread across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Discover partitions with a few tasks per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        # Deduplication sorts a scan task's entire input, so cap its size. A task can still read up to 32 small files.
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(TASK_BYTES // 32),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellmart-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _SCRATCH_DIR.get() or f"{shared_folder(spark)}/cellmart"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    The result survives executor loss, has no lineage, and has a known size, so Spark
    broadcasts it in a join only if it really is small.
    """
    path = work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Write everything materialized inside the block to a scratch directory that is deleted on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_context = contextvars.copy_context()
    scratch_dir = work_folder(spark, "scratch")
    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield functools.partial(outer_context.run, materialize)
    finally:
        _SCRATCH_DIR.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            path, True
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def kept_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse inside the block and unpersist it on exit.

    Partitions that do not fit in memory spill to disk, and lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[str | float | None]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Unlike ``createDataFrame``, this starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` for each item concurrently, so cores stay busy while one job's last tasks finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
