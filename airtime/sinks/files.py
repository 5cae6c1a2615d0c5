"""Files and folders on any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, place = _located(spark, path)
    return files.exists(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of what the folder at ``path`` holds; none if it doesn't exist."""
    files, place = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself made in this run."""
    files, place = _located(spark, path)
    files.delete(place, True)
