"""Hadoop FileSystem helpers for small metadata operations. Not used for table data."""

from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. The target must not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/_{hadoop_path.getName()}.draft"
    )
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    resolved = (_resolve_path(spark, path) for path in (first_path, second_path))
    first, second = (
        file_system.makeQualified(hadoop_path) for file_system, hadoop_path in resolved
    )
    return first.equals(second)
