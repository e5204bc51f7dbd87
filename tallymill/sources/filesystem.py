"""File and directory helpers built on the Spark session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """The path with scheme and host. Without a scheme it is on ``fs.defaultFS``, as for Spark."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Return the partition directory name that Spark uses for ``column = value``."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


def strip_scheme_and_authority(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and authority."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory to a destination that must not already exist."""
    filesystem, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if filesystem.exists(destination_path):
        raise FileExistsError(f"{destination} already exists")
    if not filesystem.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def create(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small new file and return its URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as file:
        file.write(content)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it on exit."""
    path = f"{parent}/.staging-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)
