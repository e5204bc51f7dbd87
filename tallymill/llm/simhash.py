"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search in sharded BK-trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm import bk_trees
from tallymill.llm.documents import (
    limit_arrow_batch_size,
    document_key,
    select_keyed_texts,
)
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.components import connected_components
from tallymill.operators.joins import Lookup, broadcast_if_small
from tallymill.scratch import materialize

SEED = 42

# Target number of unrelated fingerprints per bucket.
_BUCKET_SIZE = 64
_MAX_BUCKETS_PER_VALUE = 128
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    The 64 bits are assigned round-robin to blocks, so such a pair differs in at most ``radius``
    blocks (Manku, Jain and Das Sarma, 2007). The block count grows with ``num_fingerprints`` to
    keep buckets small.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints > _BUCKET_SIZE * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_BUCKETS_PER_VALUE
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, num_blocks - radius))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _build_shard_forest(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    forest = bk_trees.build_forest(entries["bucket"].to_numpy(), fingerprints)
    shard_metadata = entries.select(["shard", "part", "parts"])[:1]
    return shard_metadata.append_column("forest", [[forest.tobytes()]])


def _assign_buckets(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per mask, with its ``bucket`` and ``shard``."""
    count = fingerprints.count()
    masks = bucket_masks(radius, count)
    bucket_exprs = ", ".join(
        f"xxhash64(fingerprint & {mask}L, {mask}L)" for mask in masks
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    return with_sql_columns(
        entries, shard=f"pmod(bucket, {2 * count * len(masks) // shard_size + 1}L)"
    )


def _build_forests(entries: DataFrame, shard_size: int) -> DataFrame:
    """Materialize one BK-tree forest per shard, salting oversized shards into multiple parts."""
    part_counts = entries.groupBy("shard").agg(
        *alias_exprs(parts=f"ceil(count(*) / {shard_size})")
    )
    entries = Lookup.of(part_counts.filter("parts > 1")).join(
        entries, ["shard"], "left"
    )
    salt_expr = "pmod(xxhash64(fingerprint, bucket), parts)"
    entries = with_sql_columns(entries.fillna({"parts": 1}), part=salt_expr)
    schema = "shard bigint, part bigint, parts bigint, forest binary"
    return materialize(
        entries.groupBy("shard", "part").applyInArrow(_build_shard_forest, schema)
    )


def _find_edges(
    forests: DataFrame, search_fn: Callable[..., tuple], radius: int
) -> DataFrame:
    """Apply ``search_fn`` to the forests in each row and return the resulting edges ``(a, b)``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                a, b = search_fn(
                    *(np.frombuffer(forest.as_py(), bk_trees.NODE) for forest in row),
                    radius,
                )
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return forests.mapInArrow(search_batches, "a bigint, b bigint")


def _relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    joined = labels.renamed(column, "replacement").join(df, [column], "left")
    return with_sql_columns(
        joined, **{column: f"coalesce(replacement, {column})"}
    ).select(*df.columns)


def _filter_outside_largest_component(entries: DataFrame, labels: Lookup) -> DataFrame:
    """Return the entries that are not in their bucket's largest component."""
    members = materialize(
        _relabel_nodes(with_sql_columns(entries, label="fingerprint"), "label", labels)
    )
    sizes = members.groupBy("bucket", "label").count()
    largest = Lookup.of(
        sizes.groupBy("bucket").agg(*alias_exprs(label="max((count, label)).label"))
    )
    return materialize(
        largest.join(members, ["bucket", "label"], "left_anti").drop("label")
    )


def _join_forests_with_probes(
    forests: DataFrame, probe_forests: DataFrame
) -> DataFrame:
    """Join each ``forest`` to every ``probes`` block in its shard, repartitioned for parallelism."""
    # Small rows can be expensive to process, so stop Spark from coalescing partitions by size.
    num_partitions = int(forests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = Lookup.measured(forests.select("shard", "part"))
    probes = parts.join(
        probe_forests.selectExpr("shard", "part AS block", "forest AS probes"),
        ["shard"],
    )
    forest_lookup = Lookup.measured(forests.drop("parts"))
    partition_keys = (
        ("shard", "part", "block") if forest_lookup.fits else ("shard", "part")
    )
    joined = forest_lookup.join(
        probes.repartition(num_partitions, *partition_keys), ["shard", "part"]
    )
    return joined.select("forest", "probes")


def _merge_components(labels: Lookup, edges: DataFrame) -> DataFrame:
    """Merge components connected by additional edges and return the updated labels."""
    component_edges = _relabel_nodes(
        _relabel_nodes(materialize(edges), "a", labels), "b", labels
    )
    merged_labels = Lookup.measured(connected_components(component_edges))
    return materialize(
        _relabel_nodes(labels.rows, "label", merged_labels)
        .union(merged_labels.rows)
        .distinct()
    )


def find_hamming_components(
    fingerprints: DataFrame, radius: int, shard_size: int = 4096
) -> DataFrame:
    """Return ``node`` and ``label`` for each distinct fingerprint within ``radius`` of another.

    Each forest holds at most about ``shard_size`` nodes and is first searched against itself. This
    connects most of a dense cluster of near-duplicates, even when salted across many forests. Any
    further merge must involve an entry outside its bucket's largest component, so only those
    entries are probed against all forests of an oversized shard. The forests are broadcast if their
    measured size is small enough; otherwise a shuffle join is used.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    entries = _assign_buckets(fingerprints, radius, shard_size)
    forests = _build_forests(entries, shard_size)
    components = connected_components(
        _find_edges(forests.select("forest"), bk_trees.inner_links, radius)
    )
    salted_forests = forests.filter("parts > 1")
    if salted_forests.isEmpty():
        return components

    labels = Lookup.measured(components)
    salted_entries = Lookup.of(salted_forests.select("shard").distinct()).join(
        entries, ["shard"]
    )
    probes = _build_forests(
        _filter_outside_largest_component(salted_entries, labels), shard_size
    )
    return _merge_components(
        labels,
        _find_edges(
            _join_forests_with_probes(salted_forests, probes),
            bk_trees.spanning_links,
            radius,
        ),
    )


def _assign_groups(
    texts: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with its group's lowest key as ``first``."""
    limit_arrow_batch_size(texts.sparkSession)
    hashed_docs = texts.select(
        "doc", simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs)
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        *alias_exprs(first="min(doc)", size="count(*)")
    )
    fingerprints = materialize(fingerprints)
    labels = find_hamming_components(fingerprints, radius, shard_size)
    labelled = fingerprints.join(
        broadcast_if_small(labels), F.expr("fingerprint = node"), "left"
    )
    duplicates = with_sql_columns(
        labelled.filter("size > 1 OR label IS NOT NULL"),
        label="coalesce(label, fingerprint)",
    )
    group_stats = Lookup.of(
        duplicates.groupBy("label").agg(
            *alias_exprs(first="min(first)", size="sum(size)")
        )
    )
    members = group_stats.join(
        duplicates.select("fingerprint", "label"), ["label"]
    ).drop("label")
    grouped = Lookup.of(members).join(hashed_docs, ["fingerprint"], "left")
    return with_sql_columns(
        grouped, first="coalesce(first, doc)", size="coalesce(size, 1)"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the lowest ID in the connected component. The search is exact. Fingerprints
    are deduplicated first, so exact duplicates add no search cost, and texts are never shuffled.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows are
    preserved, empty input produces empty output, and other columns are ignored.
    """
    groups = _assign_groups(
        select_keyed_texts(docs, id_column, text_column),
        shingle_words,
        radius,
        shard_size,
    )
    return groups.selectExpr(
        "doc.id AS doc_id",
        "fingerprint",
        "first.id AS component_id",
        "size AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest ID in each group from :func:`near_duplicate_groups`.

    If that document appears in multiple rows, exactly one is kept. Columns pass through unchanged.
    """
    groups = _assign_groups(
        select_keyed_texts(docs, id_column, text_column),
        shingle_words,
        radius,
        shard_size,
    )
    doc_counts = groups.filter("size > 1").groupBy("doc", "first").count()
    duplicates = doc_counts.filter("doc != first OR count > 1").selectExpr(
        "doc", "doc = first AS repeated"
    )
    duplicates = Lookup.of(duplicates)
    key = document_key(id_column, text_column)
    wrapped = docs.select(key.alias("doc"), F.struct("*").alias("row"))
    canonical_copies = Lookup.measured(duplicates.rows.filter("repeated")).join(
        wrapped, ["doc"]
    )
    deduplicated = canonical_copies.groupBy("doc").agg(
        *alias_exprs(row="min_by(row, to_json(row))")
    )
    return (
        duplicates.join(wrapped, ["doc"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
