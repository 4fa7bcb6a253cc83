"""Spark session setup, shared scratch storage and utilities for running jobs."""

from __future__ import annotations

import logging
import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.celltide.runFolder"

# Target number of narrow rows, such as cells, per sort or aggregation task.
ROWS_PER_TASK = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed cells and ratings are small but costly to process, so limit partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams run for months, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch overflows the default codegen cache of 100 classes, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream has its own session. A single class loader lets them share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "celltide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver. False for ``local-cluster``, which has executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="celltide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    parent = spark.conf.get(_RUN_FOLDER_SETTING, None) or get_shared_folder(spark)
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def run_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Group the session's scratch paths under one new folder, and log its location."""
    folder = new_scratch_path(spark, label)
    logging.getLogger(__name__).warning(
        "intermediate tables go to %s and stay there", folder
    )
    with temporary_settings(spark, {_RUN_FOLDER_SETTING: folder}):
        yield folder


def resolve_output_folder(
    spark: SparkSession, label: str, output_path: str | None
) -> str:
    """Return ``output_path`` if given, otherwise log and return a new scratch path."""
    if output_path:
        return output_path
    folder = new_scratch_path(spark, label)
    logging.getLogger(__name__).warning(
        "no output path was given: saving to %s", folder
    )
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if folder.split(":")[-1].lstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the checkpoint on exit."""
    spark = rows.sparkSession
    checkpointed_df = materialize(rows)
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_file)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist them on exit."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the ``settings`` that are not already set on the session, and unset them on exit."""
    to_apply = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in to_apply.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in to_apply:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete shuffle files as soon as each action in the block finishes.

    Otherwise they stay on the executors' disks until garbage collection runs on the driver.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {setting: "true"})


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, step: Callable[[], T]) -> Iterator[Callable[[], T]]:
    """Run ``step`` in a background thread and yield a function that awaits its result or error.

    Always waits for the step to finish on exit, even if the block raises.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future.result
    future.result()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle whose rows are CPU-intensive relative to their size.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few
    tasks. In local mode the count is capped, as more than a few tasks per core bring no benefit.
    """
    num_tasks = max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        min(num_tasks, 4 * get_core_count(spark)) if is_local_mode(spark) else num_tasks
    )


def get_task_count_for_rows(spark: SparkSession, rows: int) -> int | None:
    """Return the task count that meets :data:`ROWS_PER_TASK`, or None if one per core suffices."""
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    return num_tasks if num_tasks > get_core_count(spark) else None


def bounded_tasks(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Size the scan and shuffle partitions of the block's actions by the row count ``rows``.

    Spark sizes tasks by compressed bytes, but cells are about 100 times larger in memory.
    """
    if not (num_tasks := get_task_count_for_rows(spark, rows)):
        return temporary_settings(spark, {})
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
    }
    return temporary_settings(spark, settings)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning ``df`` would leave at least half of the cores idle."""
    return 2 * df.rdd.getNumPartitions() <= get_core_count(df.sparkSession)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has few input splits, to parallelise parsing."""
    return df.repartition(get_core_count(df.sparkSession)) if has_few_splits(df) else df


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
