"""A versioned, partitioned Parquet table updated by batches of upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.joins import union_all, filter_by_keys
from tallymill.operators.ranking import keep_last
from tallymill.sources import filesystem

# Session config key for a new table's partition count. Defaults to one partition per core.
TABLE_PARTITIONS = "spark.tallymill.tablePartitions"
# Interval, in batches, between full snapshots, which allow earlier batches to be expired.
FULL_EVERY = 64


def hash_partitioning(*keys: str) -> str:
    """Return a hash partitioning expression for keys that have no useful order."""
    return f"xxhash64({', '.join(keys)})"


class KeyedTable:
    """A merge-on-read table in which the latest row for each key is the current one.

    Rows are stored under ``parts=<count>/batch=<version>/part=<n>``. A batch never modifies earlier
    ones and becomes visible once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves
    the table unchanged. A row's ``part`` is the integer expression ``partition_by``, such as the
    month of an order, modulo the partition count. If no key is ever written twice, the table can be
    declared ``insert_only``, so that reads skip the deduplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        insert_only: bool = False,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.keys = keys
        self.insert_only = insert_only
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        configured_partitions = spark.conf.get(
            TABLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
        )
        self.path = min(
            filesystem.glob(spark, f"{path}/parts=*"),
            default=f"{path}/parts={configured_partitions}",
        )
        num_partitions = self.path.rpartition("=")[2]
        self._is_cut = bool(partition_by)
        self._part = f"int(pmod(nvl({partition_by or 0}, 0), {num_partitions})) AS part"

    def versions(self) -> list[int]:
        markers = filesystem.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one just ``before`` a version, with row ``version``.

        ``matching`` filters by key. It must be a stored or cached DataFrame of key columns that
        includes all those used by ``partition_by``. Partitions that none of its keys map to are
        pruned.
        """
        visible_versions = [
            version for version in self.versions() if before is None or version < before
        ]
        snapshot_version = max(
            (version for version in visible_versions if version % FULL_EVERY == 0),
            default=0,
        )
        rows = self._scan(
            scan_versions := [
                version for version in visible_versions if version >= snapshot_version
            ]
        )
        if scan_versions and matching is not None:
            partitions = matching.selectExpr(*self._typed(matching.columns)).selectExpr(
                self._part
            )
            partition_filter = rows.part.isin(
                [part for (part,) in partitions.distinct().collect()]
            )
            rows = filter_by_keys(rows.filter(partition_filter), matching)
        return (
            self._latest(rows.drop("part"), len(scan_versions))
            .filter("NOT deleted")
            .drop("deleted")
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows changed in ``version``, with ``deleted`` true for deleted keys."""
        return self._scan([version]).filter(f"version = {version}").drop("part")

    def commit(self, changes: DataFrame, version: int) -> DataFrame:
        """Commit one row per changed key as ``version`` and return the stored changes.

        A row with ``deleted`` set to true is a tombstone for its key. Committing an existing
        version is a no-op, so retries after a restart are idempotent.
        """
        if version not in self.versions():
            deleted_expr = (
                "deleted" if "deleted" in changes.columns else "false AS deleted"
            )
            cast_exprs = self._typed(self.schema.names)
            rows = changes.selectExpr(
                *cast_exprs, f"{version}L AS version", deleted_expr
            )
            if version and version % FULL_EVERY == 0:
                previous_snapshot = self.read(before=version).selectExpr(
                    "*", "false AS deleted"
                )
                rows = self._latest(union_all(rows, previous_snapshot), batches=2)
            rows = rows.selectExpr("*", self._part)
            # Range partitioning writes a small partition as one file and splits a large one
            # across tasks.
            writer = (
                rows.repartitionByRange("part", *self.keys) if self._is_cut else rows
            ).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.option("partitionOverwriteMode", "static").mode("overwrite")
            writer.parquet(f"{self.path}/batch={version}", partitionBy="part")
        return self.changes(version)

    def _typed(self, names: Sequence[str]) -> list[str]:
        return [
            f"CAST({name} AS {self.schema[name].dataType.simpleString()})"
            for name in names
        ]

    def _latest(self, rows: DataFrame, batches: int) -> DataFrame:
        return (
            rows
            if self.insert_only or batches < 2
            else keep_last(rows, self.keys, ["version"])
        )

    def _scan(self, versions: list[int]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("version", "long")
            .add("deleted", "boolean")
        )
        reader = self.spark.read.schema(storage_schema.add("part", "integer"))
        if not versions:
            return reader.parquet().limit(0)
        batch_paths = (f"{self.path}/batch={version}" for version in versions)
        return reader.option("basePath", self.path).parquet(*batch_paths).drop("batch")
