"""Write and read the Parquet tables in a job's output directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.scratch import make_scratch_path
from tallymill.sources import filesystem

T = TypeVar("T")

_CONCURRENT_ACTIONS = 10
# Directory prefix for a bucket that has been written but not yet swapped in.
_STAGING_PREFIX = ".next-"


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(min(max_workers, _CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def fail_if_strict(strict: bool, unreadable_df: DataFrame) -> DataFrame:
    """Pass a list of unreadable input on or, if ``strict``, fail on its first row."""
    if strict and (row := unreadable_df.first()):
        raise ValueError(f"unreadable input: {row.asDict()}")
    return unreadable_df


class Output:
    """Output tables under ``target``, or under a new shared scratch directory if it is unset.

    Writes return the table read back from storage, so downstream steps reuse the published data
    instead of recomputing it.
    """

    def __init__(
        self, spark: SparkSession, target: str | None, job_name: str = "output"
    ):
        self.spark = spark
        self.folder = (
            target.rstrip("/") if target else make_scratch_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name``."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name, df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_partitioned(
        self, name: str, df: DataFrame, column: str, keep_others: bool = False
    ) -> DataFrame:
        """Write a table partitioned by a non-null string column.

        With ``keep_others``, only the partitions in ``df`` are replaced (dynamic overwrite).
        """
        writer = df.write.mode("overwrite").partitionBy(column)
        writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        writer.parquet(self.path(name))
        # Partition directory names do not distinguish an empty string from null.
        return self.read(name, df).fillna({column: ""}).select(*df.columns)

    def overwrite(
        self, name: str, df: DataFrame, column: str, value: str | None
    ) -> None:
        """Overwrite the partition for ``value``, or the whole table if ``value`` is None.

        The partition is overwritten even if ``df`` is empty. Other partitions are unaffected.
        """
        if value is None:
            writer = df.write.partitionBy(column).option(
                "partitionOverwriteMode", "static"
            )
        else:
            writer = df.drop(column).write
        writer.mode("overwrite").parquet(self.path(self._part(name, column, value)))

    def replace(
        self, name: str, df: DataFrame, column: str, value: str | None
    ) -> DataFrame:
        """Call :meth:`overwrite` and return the new rows read back from storage."""
        self.overwrite(name, df, column, value)
        stored_df = self.read(self._part(name, column, value), df)
        return stored_df.fillna({column: value or ""}).select(*df.columns)

    def _part(self, name: str, column: str, value: str | None) -> str:
        if value is None:
            return name
        return f"{name}/{filesystem.get_partition_folder(self.spark, column, value)}"

    @contextmanager
    def create_together(self, name: str) -> Iterator[Output]:
        """Create the subdirectory ``name`` with all of its tables or none of them.

        The block writes to a hidden staging directory, which is published with a single rename.
        An interrupted run leaves only the staging directory behind.
        """
        if filesystem.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} already exists and will not be overwritten"
            )
        staging = Output(self.spark, self.path(f".staging-{uuid.uuid4().hex}"))
        yield staging
        filesystem.rename(self.spark, staging.folder, self.path(name))

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table ``name`` using the schema of ``like``."""
        return self.spark.read.schema(like.schema).parquet(self.path(name))


class BucketedOutput(Output):
    """Output tables with a high-cardinality key and few rows per key, such as small-shop reports.

    Partitioning by key would create many small files. Keys are instead hashed into ``buckets``
    directories, so the file count scales with data size. Replacing one key writes a staged copy of
    its bucket and swaps it in. The old bucket is kept in a hidden directory until it is expired.
    """

    def __init__(
        self, spark: SparkSession, target: str | None, job_name: str, buckets: int
    ):
        super().__init__(spark, target, job_name)
        self.buckets = buckets

    def overwrite(
        self, name: str, df: DataFrame, column: str, value: str | None
    ) -> None:
        if value is None:
            bucketed_df = df.withColumn(
                "bucket", self._bucket(F.col(column), self.buckets)
            )
            super().overwrite(
                name, bucketed_df.hint("rebalance", "bucket"), "bucket", None
            )
            return
        self._finish_swaps(name)
        bucket_paths = filesystem.glob(self.spark, self.path(f"{name}/bucket=*"))
        buckets = (
            int(bucket_paths[0].rpartition("-")[2]) if bucket_paths else self.buckets
        )
        bucket_id = (
            self.spark.range(1).select(self._bucket(F.lit(value), buckets)).first()[0]
        )
        if filesystem.exists(self.spark, self.path(f"{name}/bucket={bucket_id}")):
            existing_df = self.read(f"{name}/bucket={bucket_id}", df)
            df = existing_df.filter(~F.col(column).eqNullSafe(value)).union(df)
        filesystem.make_folder(self.spark, self.path(name))
        with self.create_together(f"{name}/{_STAGING_PREFIX}{bucket_id}") as staging:
            df.hint("rebalance").write.parquet(staging.folder)
        self._finish_swaps(name)

    def replace(
        self, name: str, df: DataFrame, column: str, value: str | None
    ) -> DataFrame:
        self.overwrite(name, df, column, value)
        stored_df = self.read(name, df).select(*df.columns)
        return stored_df if value is None else stored_df.filter(F.col(column) == value)

    @staticmethod
    def _bucket(value: Column, buckets: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(value), buckets).cast("string"), F.lit(f"-of-{buckets}")
        )

    def _finish_swaps(self, name: str) -> None:
        """Swap in fully written staged buckets, including any left by an interrupted run."""
        for staged_path in filesystem.glob(
            self.spark, self.path(f"{name}/{_STAGING_PREFIX}*")
        ):
            bucket_path = self.path(
                f"{name}/bucket={staged_path.rpartition(_STAGING_PREFIX)[2]}"
            )
            backup_path = self.path(f".replaced-{uuid.uuid4().hex}")
            if bucket_exists := filesystem.exists(self.spark, bucket_path):
                filesystem.rename(self.spark, bucket_path, backup_path)
            try:
                filesystem.rename(self.spark, staged_path, bucket_path)
            except BaseException:
                if bucket_exists:
                    filesystem.rename(self.spark, backup_path, bucket_path)
                raise
