"""Helpers for shared scratch storage, checkpointing, caching and concurrent Spark actions."""

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="salesmart-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}_{uuid.uuid4().hex}"


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new scratch directory and read it back.

    Unlike :func:`materialise`, this gives downstream steps column pruning and accurate size statistics.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def working_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`write_scratch_table` whose tables are deleted when the context exits.

    Any result needed after the ``with`` block must be written elsewhere first.
    """
    scratch_dir = new_scratch_path(spark, label)
    table_ids = itertools.count()
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{scratch_dir}/{next(table_ids)}"
        )
    finally:
        folders.remove(spark, scratch_dir)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks in one don't leave the cluster idle.

    Returns results in submission order. If an action fails, its exception is raised after all have finished.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
