"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, allows column pruning in downstream steps, and has a
known size, which Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatesight.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scope`, or else the application, ends."""
    path = files.join(get_shared_root(spark), f"gatesight-{label}-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    temp_folders = _scoped_folders.get()
    if temp_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_folders.append((file_system, hadoop_path))
    return path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Also works as a decorator."""
    temp_folders = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, hadoop_path in temp_folders:
            file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, to avoid recomputing it on reuse.

    `rows_per_file` caps the size of each file, so output written by few tasks can be read by many.
    """
    spark = df.sparkSession
    path = create_temp_folder(spark, label)
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**write_options).parquet(path, "append", partition_by)
    return spark.read.schema(df.schema).parquet(path)
