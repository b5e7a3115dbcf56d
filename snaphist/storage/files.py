"""Utilities for small files on any Hadoop file system that Spark is configured to use."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises FileExistsError if the path already exists."""
    file_system, target = _resolve(spark, path)
    _, tmp_path = _resolve(
        spark, join(path.rpartition("/")[0], f".draft-{uuid4().hex}")
    )
    stream = file_system.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(tmp_path, target):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raises FileExistsError if the destination already exists."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, new_path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(new_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
