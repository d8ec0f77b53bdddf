"""File and directory utilities built on the Hadoop FileSystem API."""

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Location = str | os.PathLike


def resolve_hadoop_path(
    spark: SparkSession, location: Location
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def is_file(spark: SparkSession, location: Location) -> bool:
    """Return whether a location is a single file rather than a directory or glob."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def n_bytes(spark: SparkSession, location: Location) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob."""
    filesystem, path = resolve_hadoop_path(spark, location)
    matches = filesystem.globStatus(path) or ()
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def is_parquet(spark: SparkSession, location: Location) -> bool:
    """Return whether a file, directory or glob is Parquet, based on its first data file's name."""
    filesystem, path = resolve_hadoop_path(spark, location)
    for match in filesystem.globStatus(path) or ():
        listing = filesystem.listFiles(match.getPath(), True)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name.endswith(".parquet")
    return str(location).rstrip("/").endswith(".parquet")
