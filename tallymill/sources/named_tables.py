"""Register Parquet tables in the Spark session's catalog."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.outputs import run_concurrently


def table_name(*parts: str) -> str:
    """Return the quoted SQL identifier for a namespace or a namespace-qualified table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def require_tables_absent(
    spark: SparkSession, namespace: str, names: Iterable[str]
) -> None:
    for name in names:
        if spark.catalog.tableExists(table_name(namespace, name)):
            raise FileExistsError(
                f"the table {namespace}.{name} exists and will not be replaced"
            )


@contextmanager
def _rollback_on_failure(
    spark: SparkSession, namespace: str, home: str
) -> Iterator[list[str]]:
    """Yield a list for tracking published table names, and drop those tables if the block fails.

    The tables are external, so dropping them does not delete their files.
    """
    location = home.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {table_name(namespace)} LOCATION '{location}'"
    )
    published = []
    try:
        yield published
    except BaseException:
        for name in published:
            spark.sql(f"DROP TABLE {table_name(namespace, name)}")
        raise


def publish(
    spark: SparkSession, namespace: str, home: str, paths: Mapping[str, str]
) -> None:
    """Register each path as an external table, rolling back all registrations on failure.

    The namespace is created at ``home`` if it does not exist.
    """
    with _rollback_on_failure(spark, namespace, home) as published:
        for name, path in paths.items():
            spark.catalog.createTable(table_name(namespace, name), path, "parquet")
            published.append(name)


def publish_bucketed(
    spark: SparkSession,
    namespace: str,
    home: str,
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
    num_buckets: int,
) -> None:
    """Write tables under ``home``, bucketed and sorted by key, and register all or none of them."""

    def write_table(name: str, df: DataFrame, keys: Sequence[str]) -> None:
        # Repartitioning uses the same hash as bucketing, so each bucket is one sorted file.
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(
            table_name(namespace, name), "parquet", path=f"{home}/{name}"
        )
        published.append(name)

    with _rollback_on_failure(spark, namespace, home) as published:
        run_concurrently(
            spark,
            [partial(write_table, name, *table) for name, table in tables.items()],
        )
