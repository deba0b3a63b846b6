"""Spark session setup and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 3 << 20

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs exceed the default codegen cache size of 100 classes, and streams reuse those classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Results do not depend on them, so any session works."""
    builder = SparkSession.builder.appName("offerlake").config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when its scope or the application ends."""
    folder = TemporaryFolder(
        spark, f"{_get_checkpoint_root(spark)}/offerlake-{label}-{uuid.uuid4().hex}"
    )
    _scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in a block or function. Its results must not read from them."""
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to up to `folders` partitions concurrently, avoiding the sort in a partitioned write."""
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_CONF)
    # Spark falls back to sorting as soon as a task reaches the limit.
    spark.conf.set(_MAX_FILE_WRITERS_CONF, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured.

    A default batch of 10,000 documents is tens of megabytes, and each task holds several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, _TEXT_BATCH_BYTES)


def write_scratch(rows: DataFrame) -> str:
    """Write the rows to a new scratch table and return its path."""
    path = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, mode="append")
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss.

    Writing to Parquet enables column pruning in downstream reads and gives the planner accurate size
    statistics for choosing a join strategy.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


def run_in_parallel(spark: SparkSession, steps: Sequence[Callable[[], Any]]) -> list:
    """Run independent steps concurrently, so straggler tasks in one step don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor of the cluster can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="offerlake-"))
    return spark.sparkContext.getCheckpointDir()
