"""Shared helpers for reading documents, building keys, joining results and batching text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import column_named, with_column_no_pushdown
from tallymill.operators.joins import Lookup
from tallymill.session import limit_arrow_batch_size
from tallymill.sources.tables import spread, table_path


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning across cores if it is a single small file."""
    limit_arrow_batch_size(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if len(df.inputFiles()) == 1 else df


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column_named(text_column), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that sorts documents by id and tolerates null or duplicate ids."""
    digest = F.xxhash64(text_or_empty(text_column))
    return F.struct(column_named(id_column).alias("id"), digest.alias("digest"))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``(doc, text)`` to avoid name collisions with the caller's other columns."""
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("doc"), text_or_empty(text_column).alias("text"))
    return with_column_no_pushdown(texts, "doc", "doc")


def join_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents and add columns derived from the matching row.

    The first column of ``results`` is matched with ``join_key``. ``build_columns`` receives the
    remaining columns as one struct, which is null for unmatched documents. Texts are not shuffled
    if the results are small enough to broadcast, and are shuffled once otherwise.
    """
    key_column, result_column = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "found")
    )
    lookup = Lookup.of(results)
    result_key, *value_columns = results.columns
    packed = lookup.rows.select(
        F.col(result_key).alias(key_column),
        F.struct(*value_columns).alias(result_column),
    )
    joined = Lookup(packed, lookup.fits).join(
        docs.withColumn(key_column, join_key), [key_column], "left"
    )
    return joined.withColumns(build_columns(F.col(result_column))).drop(
        key_column, result_column
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def repartition_per_core(sample: DataFrame) -> DataFrame:
    """Repartition a bounded sample to one partition per core, regardless of corpus size."""
    return sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` to bound a task's working memory."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(texts)]):
        yield texts[start:end]


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
