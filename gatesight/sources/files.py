"""File utilities that work on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto `base_path`, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def has_partitions(spark: SparkSession, table_path: str, column: str) -> bool:
    """Return whether a table has any partition folders for `column`."""
    return len(_glob_status(spark, table_path, f"{column}=*")) > 0


def partition_values(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """List a table's partition values for `column`, as they appear in the folder names."""
    statuses = _glob_status(spark, table_path, f"{column}=*")
    return [
        status.getPath().getName().removeprefix(f"{column}=") for status in statuses
    ]


def folders_with(spark: SparkSession, parent: str, marker: str) -> set[str]:
    """Return the names of the immediate subfolders of `parent` that contain the `marker` file."""
    statuses = _glob_status(spark, parent, f"*/{marker}")
    return {status.getPath().getParent().getName() for status in statuses}


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob_status(spark: SparkSession, parent: str, pattern: str):
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(parent))
    file_system, glob = resolve_path(spark, join(escaped_parent, pattern))
    return file_system.globStatus(glob) or ()
