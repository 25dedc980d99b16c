"""File utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_completion_time_ms(spark: SparkSession, table_path: str) -> int | None:
    """Return the modification time of a table's ``_SUCCESS`` marker in epoch milliseconds, or None if missing."""
    fs, success_marker = resolve_hadoop_path(spark, f"{table_path}/_SUCCESS")
    return (
        fs.getFileStatus(success_marker).getModificationTime()
        if fs.exists(success_marker)
        else None
    )


def list_hidden_files(
    spark: SparkSession, path: str, glob: str
) -> list[tuple[str, int]]:
    """Return the path and size of matching files that Spark skips because their names start with ``_`` or ``.``.

    Hidden subdirectories hold uncommitted output and are excluded.
    """
    fs, level = resolve_hadoop_path(spark, path)
    level = fs.makeQualified(level)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    root = level.toString()
    statuses = (
        [fs.getFileStatus(level)]
        if level.getName().startswith(("_", ".")) and glob_filter.accept(level)
        else []
    )
    while fs.globStatus(level.suffix("/*")):
        statuses += fs.globStatus(level.suffix("/[_.]*"), glob_filter)
        level = level.suffix("/*")
    hidden_files = [
        (status.getPath().toString(), status.getLen())
        for status in statuses
        if status.isFile()
    ]
    return [
        (uri, size)
        for uri, size in hidden_files
        if not re.search("/[_.][^/]*/", uri.removeprefix(root))
    ]


def resolve_directory(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a directory, or of a file's parent directory, without scheme and host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    directory = (
        status.getPath() if status.isDirectory() else status.getPath().getParent()
    )
    return directory.toUri().getPath().rstrip("/")


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or below ``path``, or None if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    pending_paths = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_paths:
        statuses = fs.listStatusIterator(pending_paths.pop())
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isFile():
                return name
            pending_paths.append(status.getPath())
    return None


def contains_only_part_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory containing only part files, ``_SUCCESS`` or ``_temporary``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{part-*,_SUCCESS,_temporary}"
    )
    return fs.isDirectory(hadoop_path) and len(
        fs.listStatus(hadoop_path, spark_output_filter)
    ) == len(fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a log or a report."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
