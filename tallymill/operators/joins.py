"""Joins that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallymill.scratch import materialize
from tallymill.sources.tables import get_scan_size_bytes

# Session config keys and their defaults.
TASK_ROWS_CONF = "spark.tallymill.taskRows"
BROADCAST_BYTES_CONF = "spark.tallymill.broadcastBytes"
_DEFAULT_TASK_ROWS = 1_000_000
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Maximum number of hot groups to list explicitly. Any other group has under 1/10,000 of the rows.
_MAX_LISTED = 10_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16L + 4L * coalesce(octet_length(to_json(`{field.name}`)), 0)"
    return "16L"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _fits_broadcast_expr(df: DataFrame) -> str:
    threshold = _get_broadcast_threshold(df.sparkSession)
    return f"coalesce(sum({' + '.join(map(_field_size_expr, df.schema))}), 0) <= {threshold}"


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` is small enough to broadcast. Runs a job, so materialize or cache it first."""
    return df.selectExpr(_fits_broadcast_expr(df)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached ``df`` if it fits; otherwise it shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, a materialized or cached DataFrame of key columns.

    Also filters on the min/max of integer and date keys, so the scan skips files out of range.
    """
    range_cols = [
        name for name, dtype in keys_df.dtypes if dtype in ("int", "bigint", "date")
    ]
    min_max_exprs = (f"(min({name}), max({name}))" for name in range_cols)
    can_broadcast, *ranges = keys_df.selectExpr(
        _fits_broadcast_expr(keys_df), *min_max_exprs
    ).first()
    for name, (low, high) in zip(range_cols, ranges):
        df = df.filter(F.col(name).between(low, high) | F.isnull(name))
    lookup_df = (
        F.broadcast(keys_df)
        if can_broadcast
        else broadcast_if_small(materialize(keys_df.distinct()))
    )
    return null_safe_join(df, lookup_df, keys_df.columns, "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class HotGroups:
    """The values of ``keys`` that have too many rows for one task. Falsy if there are none.

    Groups are listed by key hash in a simple predicate, which Spark pushes down to the scan.
    A hash collision is harmless: the colliding group is also treated as hot.
    """

    keys: Sequence[str] = ()
    is_listed: str | None = None
    # Whether the list was truncated, omitting the smallest hot groups.
    has_more: bool = False

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        max_listed: int = _MAX_LISTED,
        max_rows: int | None = None,
    ) -> HotGroups:
        """Find hot groups by counting rows in one pre-aggregated pass over the key columns.

        A group is hot if it exceeds ``max_rows``, which defaults to :func:`get_max_task_rows`.
        """
        dtypes = dict(df.dtypes)
        hash_expr = (
            f"xxhash64({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)})"
        )
        counts_df = df.selectExpr(f"{hash_expr} AS code").groupBy("code").count()
        hot_df = counts_df.filter(
            f"count > {max_rows or get_max_task_rows(df.sparkSession)}"
        )
        top_groups = hot_df.orderBy(F.desc("count")).take(max_listed + 1)
        hashes = ", ".join(f"{group.code}L" for group in top_groups[:max_listed])
        return cls(
            keys,
            f"{hash_expr} IN ({hashes})" if hashes else None,
            len(top_groups) > max_listed,
        )

    def __bool__(self) -> bool:
        return self.is_listed is not None

    def inside(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_listed)

    def outside(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {self.is_listed}")


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotGroups | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``fact_df``, whose join keys may be skewed, to ``dim_df``.

    Fact rows with hot keys avoid a shuffle because their few dimension rows are broadcast. If even
    those are too large, they are joined separately so that adaptive execution can split the join.
    Pass ``hot`` when the hot keys are known or can be counted on a cheaper table than ``fact_df``.
    The join can only share a shuffle with an adjacent step when ``nulls_match`` is false.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            null_safe_join(left, right, keys, how)
            if nulls_match
            else left.join(right, list(keys), how)
        )

    hot = HotGroups.find(fact_df, keys) if hot is None else hot
    if not hot:
        return join(fact_df, dim_df)
    dim_df = materialize(dim_df)
    hot_joined_df = join(hot.inside(fact_df), broadcast_if_small(hot.inside(dim_df)))
    return join(hot.outside(fact_df), dim_df).unionByName(hot_joined_df)


@dataclass(frozen=True)
class Lookup:
    """A materialized, size-checked table with few rows per key, for joining to much larger tables.

    Uses a broadcast join if it fits. Otherwise it is shuffled, and hot keys are joined separately.
    """

    rows: DataFrame
    fits: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df``, skipping the size scan if its files far exceed the broadcast limit."""
        materialized_df = materialize(df)
        may_fit = get_scan_size_bytes(materialized_df) <= 4 * _get_broadcast_threshold(
            df.sparkSession
        )
        return cls(materialized_df, may_fit and fits_broadcast(materialized_df))

    @classmethod
    def measured(cls, materialized_df: DataFrame) -> Lookup:
        return cls(materialized_df, fits_broadcast(materialized_df))

    def renamed(self, *names: str) -> Lookup:
        return Lookup(self.rows.toDF(*names), self.fits)

    def join(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.fits:
            return fact_df.join(F.broadcast(self.rows), list(keys), how)
        return skew_join(fact_df, self.rows, keys, how)
