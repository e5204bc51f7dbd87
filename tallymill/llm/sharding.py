"""Partition documents into size-balanced shards, clustered by metadata using a k-d tree."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import join_results, let
from tallymill.operators.columns import column_named, with_sql_columns, alias_exprs
from tallymill.operators.ranking import number_rows
from tallymill.scratch import materialize

# Limits the query plan size: the tree has one split per shard and is embedded in the plan.
MAX_SHARDS = 1 << 20

# A row's position on an axis is packed into one integer: its coordinate, then tie-break hash bits.
_PLACE_BITS = 62
_MIN_GRID_BITS = 20
_NO_CUT = {"axis": 0, "cut": 1 << _PLACE_BITS}
_BINS = 4096


def _typed_literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _with_rank(docs: DataFrame, name: str, rank_column: str) -> DataFrame:
    """Add the 1-based dense rank of a string column as ``rank_column``. Nulls get a null rank."""
    values = docs.select(column_named(name).alias("value")).dropna().distinct()
    ranks = number_rows(values, [], ["value"]).select("value", "place")
    return join_results(
        docs, column_named(name), ranks, lambda match: {rank_column: match.place}
    )


def _finite_or_null(docs: DataFrame, name: str) -> Column:
    dtype = dict(docs.dtypes)[name]
    value = column_named(name)
    if dtype.startswith(("date", "timestamp")):
        value = value.cast("timestamp")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _scale_to_grid(
    value: Column, low: float | None, high: float | None, steps: int
) -> Column:
    """Scale a dimension to the common grid, preserving order. Nulls sort first."""
    if low == high:
        return value.isNotNull().cast("bigint")
    return F.coalesce(F.floor((value - low) / (high - low) * steps) + 1, F.lit(0))


def _grid_coordinates(
    docs: DataFrame,
    dimensions: Sequence[str],
    rank_columns: dict[str, str],
    identity: Sequence[str],
) -> tuple[Column, int]:
    """Return per-axis positions and the tie-break bit count. The grid is sized to fit all ranks."""
    values = [
        _finite_or_null(docs, rank_columns.get(name, name)) for name in dimensions
    ]
    ranges = docs.select(
        *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    cardinalities = [
        int(high or 0)
        for name, (_, high) in zip(dimensions, ranges)
        if name in rank_columns
    ]
    grid_bits = max(_MIN_GRID_BITS, max(cardinalities, default=0).bit_length() + 1)
    steps = (1 << grid_bits) - 2
    tie_bits = _PLACE_BITS - grid_bits
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64(*map(column_named, identity)), 64 - tie_bits
    )
    coordinates = (
        _scale_to_grid(value, *bounds, steps) for value, bounds in zip(values, ranges)
    )
    positions = F.array(
        *(F.shiftleft(coordinate, tie_bits) + tiebreaker for coordinate in coordinates)
    )
    return positions, tie_bits


def _route_to_node(positions: Column, levels: list[list[dict]]) -> Column:
    """Return a row's leaf node index. Node n has children 2n and 2n + 1 on the next level."""

    def descend(node: Column, level: Column) -> Column:
        return 2 * node + (F.get(positions, level[node].axis) > level[node].cut).cast(
            "int"
        )

    tree = _typed_literal(levels, "array<array<struct<axis: int, cut: bigint>>>")
    return F.aggregate(tree, F.lit(0), descend)


def _find_quantile_bins(points: DataFrame, searches: list[dict | None]) -> list:
    """For each search, find the histogram bin where the cumulative weight reaches the target."""
    schema = "array<struct<axis: int, low: bigint, high: bigint, need: double>>"
    with_search = points.withColumn(
        "search", _typed_literal(searches, schema)[F.col("node")]
    )
    projected = with_search.selectExpr(
        "node", "weight", "search.*", "places[search.axis] AS place"
    )
    bins = (
        projected.filter("place BETWEEN low AND high")
        .groupBy(
            "node", "need", F.expr(f"(place - low) div ((high - low) div {_BINS} + 1)")
        )
        .agg(*alias_exprs(low="min(place)", high="max(place)", weight="sum(weight)"))
    )
    bins = with_sql_columns(
        bins, need="need + weight - sum(weight) OVER (PARTITION BY node ORDER BY low)"
    )
    return bins.filter("need > 0 AND need <= weight").collect()


def _split_nodes(
    points: DataFrame,
    shard_counts: list[int],
    num_axes: int,
    tie_bits: int,
    tolerance_bytes: float,
) -> list[dict]:
    """Split each node that spans multiple shards at the weighted median of its widest axis."""
    extents = ", ".join(
        f"array(min(places[{a}]), max(places[{a}]))" for a in range(num_axes)
    )
    nodes = points.groupBy("node").agg(
        *alias_exprs(weight="sum(weight)", extents=f"array({extents})")
    )
    splits = [_NO_CUT] * len(shard_counts)
    searches = [None] * len(shard_counts)
    for node, weight, extents in nodes.collect():
        if shard_counts[node] > 1:
            widths = [(high >> tie_bits) - (low >> tie_bits) for low, high in extents]
            axis = widths.index(max(widths))
            target_weight = weight * (shard_counts[node] // 2) / shard_counts[node]
            searches[node] = dict(
                zip(("low", "high"), extents[axis]), axis=axis, need=target_weight
            )
    while any(searches):
        for bin_row in _find_quantile_bins(points, searches):
            if bin_row.low == bin_row.high or bin_row.weight <= tolerance_bytes:
                split_point = (
                    bin_row.high
                    if 2 * bin_row.need >= bin_row.weight
                    else bin_row.low - 1
                )
                splits[bin_row.node] = {
                    "axis": searches[bin_row.node]["axis"],
                    "cut": split_point,
                }
                searches[bin_row.node] = None
            else:
                searches[bin_row.node].update(
                    low=bin_row.low, high=bin_row.high, need=bin_row.need
                )
    return splits


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    target_bytes: int | None = None,
    shards: int | None = None,
    identity: Sequence[str] = ("doc_id",),
    tolerance: float = 0.001,
) -> DataFrame:
    """Add a 0-based ``shard`` column, given either ``target_bytes`` or the number of ``shards``.

    Each tree node is split on the dimension with the widest normalised range, at the median
    weighted by ``size_column``; the quantile is adjusted for odd shard counts. Dimensions may be
    numeric, date/time or string columns. All medians of a level are computed together by refining
    histograms over all rows, down to one row or a ``tolerance`` fraction of a shard. Each pass
    shuffles only histogram bins and collects only one row per node.

    Strings are encoded as their dense rank within the column, computed by a distributed sort. The
    ranks are broadcast if small enough; otherwise a shuffle join is used.

    Ties are broken by a hash of the ``identity`` columns, so a hot source or a group of duplicates
    spans as many shards as needed; rows that also match on those columns stay together. Null, NaN
    and infinite values sort first, and a null or non-positive size counts as 1. Rows larger than a
    shard are not split, which can leave shards empty. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give a positive value for either target_bytes or shards")
    dtypes = dict(docs.dtypes)
    rank_columns = {
        name: f"rank_{uuid.uuid4().hex}"
        for name in dimensions
        if dtypes[name] == "string"
    }
    for name, rank_column in rank_columns.items():
        docs = _with_rank(docs, name, rank_column)
    positions, tie_bits = _grid_coordinates(docs, dimensions, rank_columns, identity)
    weight = F.greatest(column_named(size_column).cast("bigint"), F.lit(1))
    points = materialize(docs.select(positions.alias("places"), weight.alias("weight")))
    total_bytes = points.selectExpr("coalesce(sum(weight), 1)").first()[0]
    shards = shards or math.ceil(total_bytes / target_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than the {MAX_SHARDS} that a tree may have"
        )

    levels, shard_counts, tolerance_bytes = (
        [],
        [shards],
        tolerance * total_bytes / shards,
    )
    while max(shard_counts) > 1:
        routed = points.withColumn(
            "node", F.explode(F.array(_route_to_node(F.col("places"), levels)))
        )
        levels.append(
            _split_nodes(
                routed, shard_counts, len(dimensions), tie_bits, tolerance_bytes
            )
        )
        left_counts = [count // 2 or count for count in shard_counts]
        shard_counts = [
            half
            for count, left in zip(shard_counts, left_counts)
            for half in (left, count - left)
        ]
    shard_offsets = _typed_literal([0, *accumulate(shard_counts)], "array<int>")
    shard = shard_offsets[let(positions, lambda point: _route_to_node(point, levels))]
    return docs.withColumn("shard", shard).drop(*rank_columns.values())


def with_slots(docs: DataFrame, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, the 0-based row index within each shard. No task has to hold a whole shard."""
    without_slot = docs.drop("slot")
    wrapped = without_slot.select(
        "shard",
        F.struct(*map(column_named, order)).alias("rank"),
        F.struct(*map(column_named, without_slot.columns)).alias("doc"),
    )
    return number_rows(wrapped, ["shard"], ["rank"]).selectExpr(
        "doc.*", "place - 1L AS slot"
    )
