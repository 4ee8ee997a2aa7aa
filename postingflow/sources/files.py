"""Helpers for small files on any Hadoop-compatible file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, absolute URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, target_dir: str, file_name: str, text: str
) -> bool:
    """Atomically create `target_dir` with a single file. Return False if another writer won the race.

    A staging directory is renamed into place because a file rename overwrites its target on some file
    systems. Renaming onto an existing directory either fails or moves the source inside it, so the
    first writer's file is never overwritten.
    """
    fs, target_path = get_filesystem_and_path(spark, target_dir)
    staging_dir = f"{target_dir}.{uuid.uuid4().hex}.draft"
    write_text(spark, f"{staging_dir}/{file_name}", text)
    if not fs.exists(target_path):
        fs.rename(get_filesystem_and_path(spark, staging_dir)[1], target_path)
    return read_text(spark, f"{target_dir}/{file_name}") == text
