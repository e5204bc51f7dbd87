import datetime
import math
import random
import zlib
from collections import defaultdict

import pytest

from tallymill.llm import jobs, sharding
from tallymill.llm.sharding import assign_shards, with_slots
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sample_dir,
    read_sample_rows,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return [shards[shard] for shard in sorted(shards)]


def build_kd_tree_leaves(points, num_leaves, axis_ranges):
    """Return the IDs in each leaf of a sort-based k-d tree over ``(id, weight, x, y)`` points."""
    if num_leaves == 1:
        return [{point[0] for point in points}]
    columns = list(zip(*points))
    axis = max(
        (2, 3), key=lambda a: (max(columns[a]) - min(columns[a])) / axis_ranges[a]
    )
    points = sorted(points, key=lambda point: point[axis])
    target_weight = sum(columns[1]) * (num_leaves // 2) / num_leaves
    split_index = min(
        range(len(points)),
        key=lambda n: abs(sum(p[1] for p in points[:n]) - target_weight),
    )
    left = build_kd_tree_leaves(points[:split_index], num_leaves // 2, axis_ranges)
    return left + build_kd_tree_leaves(
        points[split_index:], num_leaves - num_leaves // 2, axis_ranges
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(3)
    points = [
        (n, rng.randint(100, 9000), rng.random(), rng.gauss(0, 50)) for n in range(400)
    ]
    docs = spark.createDataFrame(points, "doc_id bigint, bytes int, x double, y double")
    target_bytes = math.ceil(sum(point[1] for point in points) / 5)
    sharded_df = assign_shards(
        docs, ["x", "y"], "bytes", target_bytes=target_bytes, tolerance=0
    )
    axis_ranges = [max(column) - min(column) for column in zip(*points)]
    actual = [
        {row.doc_id for row in shard} for shard in group_by_shard(sharded_df.collect())
    ]
    assert actual == build_kd_tree_leaves(points, 5, axis_ranges)


def test_plan_has_forty_balanced_shards_with_contiguous_slots(spark):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows()}
    rows = jobs.shard_plan(spark, sample_dir()).collect()
    assert sorted(row[:4] for row in rows) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes")
        for n, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(40))
    mean_shard_size = sum(row.size for row in rows) / 40
    max_row_size = max(row.size for row in rows)
    for shard in group_by_shard(rows):
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        assert abs(sum(row.size for row in shard) - mean_shard_size) <= max_row_size


def test_rows_with_identical_shard_keys_are_distributed_evenly(spark):
    docs = documents(spark, [(n, "copy") for n in range(300)]).selectExpr(
        "*", "10 AS bytes"
    )
    sharded_df = with_slots(assign_shards(docs, ["text", "bytes"], "bytes", shards=3))
    assert [len(shard) for shard in group_by_shard(sharded_df.collect())] == [
        100,
        100,
        100,
    ]
    assert_extra_columns_preserved(sharded_df)


def test_string_keys_with_common_prefix_preserve_sort_order(spark):
    urls = [None, *(f"https://example.org/{letter}" for letter in "abcdefg")]
    docs = documents(spark, enumerate(urls)).selectExpr(
        "*", "1 AS bytes", "'old' AS shard"
    )
    sharded_df = assign_shards(docs, ["text"], "bytes", shards=2).orderBy("doc_id")
    assert [row.shard for row in sharded_df.collect()] == [0, 0, 0, 0, 1, 1, 1, 1]


def assert_one_shard_per_source(spark):
    # Most of these synthetic sources differ only after a long common prefix.
    sources = [None, "books", *(f"https://example.org/{letter}" for letter in "abcdzé")]
    docs = documents(spark, enumerate(sources * 25)).selectExpr("*", "1 AS bytes")
    sharded_df = assign_shards(docs, ["text"], "bytes", shards=len(sources))
    assert sharded_df.columns == [*docs.columns, "shard"]
    actual = [
        [row.text for row in shard] for shard in group_by_shard(sharded_df.collect())
    ]
    assert actual == [[source] * 25 for source in sources]


def test_string_keys_are_compared_by_full_value(spark):
    assert_one_shard_per_source(spark)


def test_string_keys_exceeding_min_grid_size_and_broadcast_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sharding, "_MIN_GRID_BITS", 2)
    assert_one_shard_per_source(spark)


def test_edge_case_values_and_duplicate_rows_get_unique_slots(spark):
    day = datetime.date(2024, 1, 1)
    rows = [
        (None, None, None, None),
        (1, -5, math.nan, day),
        (2, 10**12, math.inf, None),
    ]
    rows += [(3, 7, 1.5, day.replace(month=2))] * 2
    docs = spark.createDataFrame(
        rows, "doc_id bigint, bytes bigint, x double, day date"
    )
    results = with_slots(assign_shards(docs, ["x", "day"], "bytes", shards=4)).collect()
    assert len({(row.shard, row.slot) for row in results}) == 5
    assert {row.shard for row in results} <= set(range(4))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_slots(assign_shards(docs, ["text"], "doc_id", shards=2)).collect() == []
    assert assign_shards(docs, ["text"], "doc_id", target_bytes=9).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs, ["text"], "doc_id")
