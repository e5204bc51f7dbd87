"""Skew-tolerant window operations on groups of any size.

A window processes each group in a single task. That is the cheapest plan for the many normal-sized
groups, but unusable for a group that holds a third of the table. An analysis is therefore
written once against :class:`Groups`, and :func:`per_group` runs it with plain windows on the
normal groups and with range-partitioned blocks on the hot ones. Both produce the same rows.

A sort order is a list of column names, each optionally followed by ``DESC``. It should be unique
within a group, since tied rows cannot be split across blocks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.moments import merge_moments, compute_moments
from tallymill.operators.columns import column_named, with_sql_columns, alias_exprs
from tallymill.operators.joins import (
    HotGroups,
    fits_broadcast,
    null_safe_join,
    skew_join,
    get_max_task_rows,
)
from tallymill.scratch import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that combine a block's running aggregate with the carry from preceding blocks.
_COMBINE_EXPRS = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}

# Tiles this small hash evenly across tasks while still overlapping by under 1% of their rows.
_FRAMES_PER_TILE = 128


def _over_clause(
    keys: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    order_clause = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in keys)} {order_clause} {frame})"


@dataclass(frozen=True)
class Groups(ABC):
    """Window operations partitioned by ``keys`` and ordered by ``order``. Each adds columns."""

    keys: Sequence[str]
    order: Sequence[str] = ()

    def within(self, *keys: str) -> Groups:
        """Return a copy that is additionally partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))

    def by(self, *order: str) -> Groups:
        """Return a copy with a different sort order."""
        return replace(self, order=order)

    @abstractmethod
    def totals(
        self, rows: DataFrame, source: DataFrame | None = None, **aggregates: str
    ) -> DataFrame:
        """Add whole-group aggregates, each given as a single aggregate function call.

        They are computed over ``source`` if given, which is ``rows`` plus temporary columns. Split
        groups also accept compound aggregates, and a ``source`` with only a subset of the rows.
        """

    @abstractmethod
    def quantiles(
        self, rows: DataFrame, value: str, levels: Mapping[str, float]
    ) -> DataFrame:
        """Add exact, linearly interpolated quantiles of the group's non-null values."""

    @abstractmethod
    def position(self, rows: DataFrame, output_col: str, start: int = 0) -> DataFrame:
        """Add a row number within each group, beginning at ``start``."""

    @abstractmethod
    def running(
        self, rows: DataFrame, output_col: str, agg_func: str, value: str
    ) -> DataFrame:
        """Add the cumulative ``sum`` or ``max`` of ``value``."""

    @abstractmethod
    def moments(
        self, rows: DataFrame, output_col: str, value: str, inclusive: bool = True
    ) -> DataFrame:
        """Add the cumulative moments of ``value``, including the current row if ``inclusive``."""

    @abstractmethod
    def trailing(
        self, rows: DataFrame, place: str, size: int, **aggregates: str
    ) -> DataFrame:
        """Add rolling aggregates over the current row and up to ``size - 1`` preceding rows.

        ``place`` is the zero-based row number column added by :meth:`position`.
        """


class WholeGroups(Groups):
    """Groups that each fit in one task. Chained operations share a single shuffle."""

    def totals(self, rows, source=None, **aggregates):
        window_exprs = {
            name: f"{expr} {_over_clause(self.keys)}"
            for name, expr in aggregates.items()
        }
        if source is None:
            return with_sql_columns(rows, **window_exprs)
        return with_sql_columns(source, **window_exprs).drop(
            *set(source.columns) - set(rows.columns)
        )

    def quantiles(self, rows, value, levels):
        levels_sql = ", ".join(f"{level}D" for level in levels.values())
        rows = self.totals(rows, _quantiles=f"percentile({value}, array({levels_sql}))")
        quantile_exprs = {
            name: f"_quantiles[{index}]" for index, name in enumerate(levels)
        }
        return with_sql_columns(rows, **quantile_exprs).drop("_quantiles")

    def position(self, rows, output_col, start=0):
        return with_sql_columns(
            rows,
            **{
                output_col: f"row_number() {_over_clause(self.keys, self.order)} + {start - 1}L"
            },
        )

    def running(self, rows, output_col, agg_func, value):
        over = _over_clause(self.keys, self.order, _CUMULATIVE_FRAME)
        return with_sql_columns(rows, **{output_col: f"{agg_func}({value}) {over}"})

    def moments(self, rows, output_col, value, inclusive=True):
        over = _over_clause(
            self.keys, self.order, _CUMULATIVE_FRAME if inclusive else _PRECEDING_FRAME
        )
        return with_sql_columns(rows, **{output_col: compute_moments(value, over)})

    def trailing(self, rows, place, size, **aggregates):
        over = _over_clause(
            self.keys, self.order, f"ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW"
        )
        return with_sql_columns(
            rows, **{name: f"{expr} {over}" for name, expr in aggregates.items()}
        )


@dataclass(frozen=True)
class SplitGroups(Groups):
    """Groups of any size. No task processes more than one block of a group.

    Ordered operations range-partition the rows into consecutive blocks, compute a result within
    each block, and adjust it with a one-row summary of the preceding blocks.
    """

    # Number of blocks (range partitions); None lets Spark decide.
    tasks: int | None = None

    def totals(self, rows, source=None, **aggregates):
        summary_df = (
            (rows if source is None else source)
            .groupBy(*self.keys)
            .agg(*alias_exprs(**aggregates))
        )
        return _join_summary(rows, summary_df, self.keys)

    def quantiles(self, rows, value, levels):
        non_null_df = rows.filter(f"{value} IS NOT NULL")
        counts_df = non_null_df.groupBy(*self.keys, value).agg(
            *alias_exprs(_copies="count(*)")
        )
        blocks_df = self.by(value)._blocks(counts_df)
        block_stats_df = with_sql_columns(
            blocks_df.groupBy(*self._block_keys).agg(
                *alias_exprs(_held="sum(_copies)")
            ),
            _before=f"coalesce(sum(_held) {self._earlier_blocks}, 0)",
            _n=f"sum(_held) {_over_clause(self.keys)}",
        )
        # Process only the few blocks that contain a target rank.
        rank_conditions = (
            f"{q}D * (_n - 1) - _before BETWEEN -1 AND _held" for q in levels.values()
        )
        candidates_df = _join_summary(
            blocks_df,
            block_stats_df.filter(" OR ".join(rank_conditions)),
            self._block_keys,
        ).filter("_n > 0")
        candidates_df = self._one_per_task(candidates_df)
        counts_df = self._inside_blocks.running(
            candidates_df, "_through", "sum", "_copies"
        )
        counts_df = with_sql_columns(counts_df, _through="_before + _through")
        quantile_exprs = {}
        for name, level in levels.items():
            rank = f"{level}D * (_n - 1)"
            lower = f"min({value}) FILTER (WHERE _through > floor({rank}))"
            upper = f"min({value}) FILTER (WHERE _through > ceil({rank}))"
            quantile_exprs[name] = (
                f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
            )
        return _join_summary(
            rows,
            counts_df.groupBy(*self.keys).agg(*alias_exprs(**quantile_exprs)),
            self.keys,
        )

    def position(self, rows, output_col, start=0):
        blocks_df = self._blocks(rows)
        block_stats_df = blocks_df.groupBy(*self._block_keys).agg(
            *alias_exprs(_n="count(*)", _first="min(_serial)")
        )
        offsets_df = with_sql_columns(
            block_stats_df,
            _carry=f"coalesce(sum(_n) {self._earlier_blocks}, 0) - _first",
        )
        return self._continued(
            blocks_df, offsets_df, output_col, f"_serial + _carry + {start}"
        )

    def running(self, rows, output_col, agg_func, value):
        blocks_df = self._blocks(rows)
        partials_df = blocks_df.groupBy(*self._block_keys).agg(
            *alias_exprs(_part=f"{agg_func}({value})")
        )
        carry_df = with_sql_columns(
            partials_df, _carry=f"{agg_func}(_part) {self._earlier_blocks}"
        )
        local_df = self._inside_blocks.running(
            self._one_per_task(blocks_df), output_col, agg_func, value
        )
        return self._continued(
            local_df,
            carry_df,
            output_col,
            _COMBINE_EXPRS[agg_func].format("_carry", output_col),
        )

    def moments(self, rows, output_col, value, inclusive=True):
        blocks_df = self._blocks(rows)
        over_preceding = self._earlier_blocks
        partials_df = blocks_df.groupBy(*self._block_keys).agg(
            *alias_exprs(_part=compute_moments(value))
        )
        partials_df = with_sql_columns(
            partials_df,
            _n=f"sum(_part.n) {over_preceding}",
            _mean=f"try_divide(sum(_part.n * _part.mean) {over_preceding}, sum(_part.n) {over_preceding})",
        )
        # Each block contributes its sum of squared deviations plus a mean-shift correction. All
        # terms are non-negative, so the running sum avoids catastrophic cancellation.
        correction = (
            "try_divide(pow(_part.mean - _mean, 2) * _n * _part.n, _n + _part.n)"
        )
        carry_df = with_sql_columns(
            partials_df,
            _carry=f"""named_struct('n', _n, 'mean', _mean,
                'squares', sum(_part.squares + coalesce({correction}, 0)) {over_preceding},
                'low', min(_part.low) {over_preceding}, 'high', max(_part.high) {over_preceding})""",
        )
        local_df = self._inside_blocks.moments(
            self._one_per_task(blocks_df), output_col, value, inclusive
        )
        return self._continued(
            local_df, carry_df, output_col, merge_moments("_carry", output_col)
        )

    def trailing(self, rows, place, size, **aggregates):
        # Split into fixed-size tiles, copying the last rows of each into the next to fill its frames.
        tile_size = max(
            size,
            min(size * _FRAMES_PER_TILE, get_max_task_rows(rows.sparkSession) // 16),
        )
        primary_tile = f"{place} DIV {tile_size}"
        last_tile = f"({place} + {size - 1}) DIV {tile_size}"
        tiled_df = with_sql_columns(
            rows, _tile=f"explode(sequence({primary_tile}, {last_tile}))"
        )
        tile_groups = WholeGroups((*self.keys, "_tile"), [place])
        windowed_df = tile_groups.trailing(
            _repartition_by_keys(tiled_df, tile_groups.keys, self.tasks),
            place,
            size,
            **aggregates,
        )
        return windowed_df.filter(f"_tile = {primary_tile}").drop("_tile")

    @property
    def _block_keys(self) -> tuple[str, ...]:
        return (*self.keys, "_block")

    @property
    def _inside_blocks(self) -> WholeGroups:
        return WholeGroups(self._block_keys, ["_serial"])

    @property
    def _earlier_blocks(self) -> str:
        return _over_clause(self.keys, ["_block"], _PRECEDING_FRAME)

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """Range-partition into sorted blocks, materialized because bounds vary between runs."""
        sort_cols = [
            (
                F.desc(sort_key.removesuffix(" DESC"))
                if sort_key.endswith(" DESC")
                else F.asc(sort_key)
            )
            for sort_key in (*self.keys, *self.order)
        ]
        partition_args = [self.tasks] if self.tasks else []
        sorted_df = rows.repartitionByRange(
            *partition_args, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        return materialize(
            with_sql_columns(
                sorted_df,
                _block="spark_partition_id()",
                _serial="monotonically_increasing_id()",
            )
        )

    def _continued(
        self,
        blocks_df: DataFrame,
        carry_df: DataFrame,
        output_col: str,
        combine_expr: str,
    ):
        joined_df = _join_summary(
            blocks_df, carry_df.select(*self._block_keys, "_carry"), self._block_keys
        )
        return with_sql_columns(joined_df, **{output_col: combine_expr}).drop(
            "_block", "_serial", "_carry"
        )

    def _one_per_task(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition by block id for per-block windows; hashing could put several in one task."""
        num_partitions = self.tasks or int(
            blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return blocks_df.repartitionById(num_partitions, F.col("_block"))


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartition(num_partitions, *map(column_named, keys))
        if num_partitions
        else rows
    )


def _join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    summary_df = materialize(summary_df)
    if fits_broadcast(summary_df):
        return null_safe_join(rows, F.broadcast(summary_df), keys, "left")
    return skew_join(rows, summary_df, keys, nulls_match=True)


Analysis = Callable[[DataFrame, Groups], DataFrame]


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    analysis: Analysis,
    hot: HotGroups | None = None,
    num_partitions: int | None = None,
    num_hot_partitions: int | None = None,
) -> DataFrame:
    """Run ``analysis`` on every group, choosing the execution strategy by group size.

    ``hot`` can be precomputed on a cheaper table and on fewer keys; by default it is computed here.
    ``num_partitions`` is the partition count for the full input, and ``num_hot_partitions`` for
    the hot groups alone; by default Spark chooses both.
    """

    def analyse_whole_groups(df: DataFrame) -> DataFrame:
        return analysis(
            _repartition_by_keys(df, keys, num_partitions), WholeGroups(keys, order)
        )

    hot = HotGroups.find(rows, keys) if hot is None else hot
    if not hot:
        return analyse_whole_groups(rows)
    if hot.has_more:
        return analysis(materialize(rows), SplitGroups(keys, order, num_partitions))
    normal_df = analyse_whole_groups(hot.outside(rows))
    hot_df = analysis(
        materialize(hot.inside(rows)), SplitGroups(keys, order, num_hot_partitions)
    )
    return normal_df.union(hot_df.select(*normal_df.columns))
