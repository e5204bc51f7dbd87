import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64

from tallymill.llm import bk_trees, jobs
from tallymill.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_hamming_components,
    near_duplicate_groups,
    simhash,
)
from tallymill.scratch import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64(' '.join(s).encode(), seed=42).intdigest():064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bit.count("1") > len(bit)] for bit in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(hashes, radius):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]


def make_hash_clusters(num_clusters, size):
    """Generate distinct hashes by random walks from random centres, flipping a few bits per step."""
    rng = random.Random(9)
    hashes = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(hashes) < size:
        base_hash, flipped_bits = rng.choice(hashes), rng.sample(
            range(64), rng.randint(1, 6)
        )
        hashes.append(base_hash ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(hashes))


def make_dense_cluster():
    """Return all hashes with two of the lowest 24 bits set (pairwise Hamming distance <= 4)."""
    return [1 << high | 1 << low for high in range(24) for low in range(high)]


@pytest.mark.parametrize("radius", [0, 2, 4, 9])
def test_bk_tree_search_returns_exactly_the_hashes_within_radius(radius):
    hashes = np.array(make_hash_clusters(5, 700), np.uint64)
    forest = bk_trees.build_forest((hashes[::2] % 3).astype(int), hashes[::2])
    probes = bk_trees.build_forest((hashes % 4).astype(int), hashes)
    actual = [
        pair
        for batch in bk_trees.search(forest, probes, radius)
        for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count(probes["value"][:, None] ^ forest["value"]) <= radius
    )
    same_bucket = probes["bucket"][:, None] == forest["bucket"]
    assert sorted(actual) == list(zip(*np.nonzero(within_radius & same_bucket)))


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(0, 10**11))
def test_hashes_differing_in_up_to_four_bits_share_a_bucket(bits, num_hashes):
    assert any(
        mask & sum(1 << bit for bit in bits) == 0
        for mask in bucket_masks(4, num_hashes)
    )


@pytest.mark.parametrize("radius", [0, 2, 4, 9])
def test_inner_links_match_exhaustive_search(radius):
    hashes = np.array([*make_hash_clusters(5, 700), *make_dense_cluster()], np.uint64)
    forest = bk_trees.build_forest((hashes % 3).astype(int), hashes)
    expected = bk_trees.spanning_links(forest, forest, radius)
    assert np.array_equal(bk_trees.inner_links(forest, radius), expected)


def assert_components_equal_all_pairs(spark, unsigned_hashes):
    hashes = {value - (value >> 63 << 64): value for value in unsigned_hashes}
    fingerprints_df = materialize(
        spark.createDataFrame([(value,) for value in hashes], "fingerprint bigint")
    )
    rows = find_hamming_components(fingerprints_df, 4, shard_size=24).collect()
    expected = reference_components(hashes, find_close_pairs(hashes, 4))
    assert reference_components(hashes, rows) == expected
    labels = dict(rows)
    assert len(labels) == len(rows)
    assert all(label == labels[expected[node]] for node, label in rows)


def assert_skewed_shards_preserve_edges(spark):
    assert_components_equal_all_pairs(spark, make_hash_clusters(3, 400))


def test_dense_cluster_skips_cross_forest_search(spark, monkeypatch):
    monkeypatch.setattr(bk_trees, "spanning_links", None)
    assert_components_equal_all_pairs(spark, make_dense_cluster())


def test_skewed_shards_preserve_edges(spark):
    assert_skewed_shards_preserve_edges(spark)


def test_skewed_shards_preserve_edges_without_broadcast_joins(spark, as_if_huge):
    assert_skewed_shards_preserve_edges(spark)


def test_job_matches_brute_force_on_sample_data(spark):
    hashes = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in read_sample_rows()
    }
    canonical_ids = reference_components(hashes, find_close_pairs(hashes, 4))
    assert any(hashes[doc] != hashes[canonical_ids[doc]] for doc in hashes)
    assert sorted(
        row[:3] for row in jobs.simhash_groups(spark, sample_dir()).collect()
    ) == sorted(
        (doc, f"{value:016x}", canonical_ids[doc]) for doc, value in hashes.items()
    )


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "É b\x1cC\x0bd",
        "a b c d",
        "a b c d e",
        "x y " * 40_000,
    ]
    results = (
        documents(spark, enumerate(texts)).select(simhash(F.col("text"))).collect()
    )
    assert [row[0] % 2**64 for row in results] == [
        reference_simhash(text) for text in texts
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (3, None),
        (2, ""),
        (9, long_text),
        (8, f"{long_text} more"),
        (None, "alone"),
        (5, generate_text(2, 30)),
    ]
    rows += [
        (5, generate_text(3, 30)),
        (6, "Twice here"),
        (6, "Twice here"),
        (7, "twice  HERE"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert sorted((row[:2] for row in deduped_df.collect()), key=rows.index) == [
        rows[1],
        *rows[3:8],
    ]
    assert_extra_columns_preserved(deduped_df)


def test_grouping_preserves_duplicate_rows(spark):
    groups_df = near_duplicate_groups(
        documents(spark, [(2, "a"), (2, "a"), (1, "A"), (None, None)])
    )
    actual = groups_df.drop("fingerprint").orderBy("doc_id").collect()
    assert actual == [(None, None, 1), (1, 1, 3), (2, 1, 3), (2, 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
