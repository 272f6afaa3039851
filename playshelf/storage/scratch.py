"""Staging of intermediate tables in the cluster's shared folder.

A staged table is materialized once, survives executor loss, and has accurate size statistics. In a
join, Spark broadcasts it only if it is below the broadcast threshold, and shuffles it otherwise.
"""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playshelf.storage.folders import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The library's folder below `spark.checkpoint.dir`, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return Folder(spark, root) / "playshelf"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path for temporary files that are needed only during this run."""
    return (
        _scope.get() or _get_process_scratch_folder(get_shared_folder(spark))
    ) / uuid.uuid4().hex


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a scratch folder and read it back, using the `spark` session if given."""
    spark = spark or df.sparkSession
    path = new_scratch_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that loops don't fill the disk."""
    folder = _new_scratch_path(get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


def _new_scratch_path(shared: Folder) -> Folder:
    return shared / "scratch" / uuid.uuid4().hex


@functools.cache
def _get_process_scratch_folder(shared: Folder) -> Folder:
    """Return a scratch folder kept until process exit, since returned DataFrames may still read its staged tables."""
    folder = _new_scratch_path(shared)
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="playshelf-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
