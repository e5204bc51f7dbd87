"""Storage for intermediate results that must be computed once and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tallymill-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage like ``checkpoint()``, but the copy is compressed, supports column
    pruning, and gives Spark size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
