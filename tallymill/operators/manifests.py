"""File fingerprints and folder-level manifest digests."""

from __future__ import annotations

import hashlib
import itertools
import posixpath
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymill.functions.digests import hex_product_key, sha3_256
from tallymill.functions.text import file_name, parent_folder
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.groups import Groups, SplitGroups, per_group
from tallymill.operators.joins import HotGroups, union_all
from tallymill.operators.ranking import number_rows
from tallymill.scratch import materialize
from tallymill.sources.files import resolve_filesystem, repartition_by_size
from tallymill.sources.filesystem import qualify_path

CANONICAL_ORDER = ("sort_key", "digest", "file_path")
MANIFEST_SCHEMA = "folder string, file_count bigint, manifest_digest string"

_DIGESTS_PER_RUN = 512


def _build_fingerprints(files: DataFrame, size: Column, digest: Column) -> DataFrame:
    return files.select(
        "file_path",
        parent_folder(F.col("file_path")).alias("folder"),
        size.cast("bigint").alias("size_bytes"),
        digest.alias("digest"),
    ).withColumn("sort_key", hex_product_key(F.col("digest")))


def _null_if_hidden(col_name: str) -> Column:
    return F.when(~file_name(F.col("file_path")).startswith("."), F.col(col_name))


def fingerprint_contents(files: DataFrame) -> DataFrame:
    """Return each file's folder, size, digest and sort key. Hidden files get a null digest."""
    return _build_fingerprints(
        files, F.octet_length("content"), sha3_256(_null_if_hidden("content"))
    )


def fingerprint_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Fingerprint the listed files, streaming them from storage to support any file size."""
    root = qualify_path(listing.sparkSession, folder)

    @F.arrow_udf(StringType())
    def digest_udf(paths: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_filesystem(root)

        def hash_file(path: str) -> str:
            with filesystem.open_input_file(posixpath.join(base_path, path)) as file:
                return hashlib.file_digest(file, "sha3_256").hexdigest()

        return pa.array(
            [path and hash_file(path) for path in paths.to_pylist()], pa.string()
        )

    return _build_fingerprints(
        repartition_by_size(listing),
        F.col("size_bytes"),
        digest_udf(_null_if_hidden("file_path")),
    )


def find_large_folders(files: DataFrame) -> HotGroups:
    """Find folders with enough files to cause skew, using only the file paths."""
    return HotGroups.find(
        files.select(parent_folder(F.col("file_path")).alias("folder")), ["folder"]
    )


def number_in_canonical_order(fingerprints: DataFrame) -> DataFrame:
    """Assign global 1-based row numbers, ordered by sort key, digest and path."""
    return number_rows(
        materialize(fingerprints.select(*CANONICAL_ORDER)), [], CANONICAL_ORDER
    )


def _pack_digest_runs(fingerprints: DataFrame, groups: Groups) -> DataFrame:
    """Pack each folder's digests, in canonical order, into numbered binary chunks (runs)."""
    numbered_df = with_sql_columns(
        groups.position(fingerprints, "place"), run=f"place DIV {_DIGESTS_PER_RUN}"
    )
    pack_expr = (
        "unhex(array_join(sort_array(collect_list(struct(place, digest))).digest, ''))"
    )
    return numbered_df.groupBy("folder", "run").agg(
        *alias_exprs(files="count(digest)", digests=pack_expr)
    )


def _hash_runs(runs: DataFrame, salt: str) -> DataFrame:
    """Hash each folder's digest runs in order, followed by the salt.

    SHA-3 is inherently sequential, so this is the only step that cannot be parallelized within a
    folder. It streams 32 presorted bytes per file and holds one batch in memory at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_manifests() -> Iterator[dict]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for folder, folder_runs in itertools.groupby(rows, itemgetter("folder")):
                hasher, file_count = hashlib.sha3_256(), 0
                for run in folder_runs:
                    hasher.update(run["digests"].hex().encode())
                    file_count += run["files"]
                hasher.update(salt.encode())
                yield {
                    "folder": folder,
                    "file_count": file_count,
                    "manifest_digest": hasher.hexdigest(),
                }

        for rows in itertools.batched(iter_manifests(), 10_000):
            yield pa.RecordBatch.from_pylist(list(rows))

    sorted_runs = runs.repartition("folder").sortWithinPartitions("folder", "run")
    return sorted_runs.mapInArrow(hash_partition, MANIFEST_SCHEMA)


def build_folder_manifests(
    fingerprints: DataFrame, salt: str, hot_folders: HotGroups | None = None
) -> DataFrame:
    """Compute a SHA3-256 per folder over its hex digests in canonical order, then ``salt``."""
    digests_df = fingerprints.select("folder", *CANONICAL_ORDER)
    hot_folders = find_large_folders(digests_df) if hot_folders is None else hot_folders
    digests_df = materialize(digests_df) if hot_folders else digests_df
    return _hash_runs(
        per_group(
            digests_df, ["folder"], CANONICAL_ORDER, _pack_digest_runs, hot_folders
        ),
        salt,
    )


def build_collection_manifest(fingerprints: DataFrame, salt: str) -> DataFrame:
    """Return a single row with the manifest digest and file totals across all folders."""
    materialized_df = materialize(
        fingerprints.selectExpr("'' AS folder", "size_bytes", *CANONICAL_ORDER)
    )
    runs = _pack_digest_runs(
        materialized_df.drop("size_bytes"), SplitGroups(["folder"], CANONICAL_ORDER)
    )
    totals = materialized_df.agg(
        *alias_exprs(different="count(DISTINCT digest)", size="sum(size_bytes)")
    )
    empty_manifest_digest = hashlib.sha3_256(salt.encode()).hexdigest()
    return union_all(_hash_runs(runs, salt), totals).agg(
        *alias_exprs(
            manifest_digest=f"coalesce(max(manifest_digest), '{empty_manifest_digest}')",
            file_count="coalesce(max(file_count), 0)",
            distinct_digests="max(different)",
            total_bytes="coalesce(max(size), 0)",
        )
    )


def compare_trees(
    fingerprints: DataFrame, source_dir: str, mirror_dir: str
) -> DataFrame:
    """Compare two directory trees by relative path, marking files same, changed, missing or extra."""
    path = F.col("file_path")
    is_source = path.startswith(f"{source_dir}/")
    start_pos = F.when(is_source, len(source_dir) + 2).otherwise(len(mirror_dir) + 2)
    digest_pairs = fingerprints.groupBy(
        F.substr(path, start_pos).alias("relative_path")
    ).agg(
        F.max(F.when(is_source, F.col("digest"))).alias("vault_digest"),
        F.max(F.when(~is_source, F.col("digest"))).alias("mirror_digest"),
    )
    status_expr = """CASE WHEN mirror_digest IS NULL THEN 'missing'
        WHEN vault_digest IS NULL THEN 'extra'
        WHEN vault_digest = mirror_digest THEN 'same' ELSE 'changed' END"""
    return with_sql_columns(digest_pairs, status=status_expr)
