"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Jobs cut long lineages with `DataFrame.checkpoint()` and keep scratch
    tables there, so it must be storage every executor can reach.  Where none is
    named, a folder under the session's warehouse location is set.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """Files or folders that match a glob, on any storage Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(glob)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


# How many folders of a table a task may write to at once (`written_in_pieces`).
FILE_WRITERS = 32
WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def written_in_pieces(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Have large tables read and written by many tasks: within it, files are read and
    rebalanced rows written in pieces of `size` rather than the session's larger ones,
    so that no core waits for a long last task.  A task writes to several folders at
    once, so its rows need no sorting by folder."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        WRITERS_SETTING: str(FILE_WRITERS),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def writes_folders_at_once(spark: SparkSession) -> bool:
    return int(spark.conf.get(WRITERS_SETTING, "0")) > 0


def concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from threads, so their jobs share the
    cluster instead of queueing; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
