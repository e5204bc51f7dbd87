"""Jobs that fingerprint a directory tree.

They read the ``stored_files`` table in ``data_dir`` or, if ``folder`` is set, the files under it.
Hidden files (names starting with a dot) are skipped; empty files are included.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import manifests
from tallymill.sources.files import list_files, filter_hidden_files
from tallymill.sources.tables import read_table, require_one_source

DEFAULT_SALT = "salt"


def _resolve_source(
    spark: SparkSession, data_dir: str | None, folder: str | None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the source files and a function that fingerprints any subset of them."""
    require_one_source(data_dir, folder)
    if folder:
        return list_files(spark, folder), partial(
            manifests.fingerprint_listing, folder=folder
        )
    return read_table(spark, data_dir, "stored_files"), manifests.fingerprint_contents


def file_fingerprints(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Compute each file's size, SHA3-256 digest and exact sort key."""
    files_df, fingerprint = _resolve_source(spark, data_dir, folder)
    return fingerprint(filter_hidden_files(files_df)).drop("folder")


def digest_order(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Number the digests of all files in their canonical order."""
    ordered_df = manifests.number_in_canonical_order(
        file_fingerprints(spark, data_dir, folder)
    )
    return ordered_df.select("file_path", "digest", "place")


def file_manifest(
    spark: SparkSession,
    data_dir: str | None = None,
    folder: str | None = None,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Compute one content digest per folder, independent of file names."""
    files_df, fingerprint = _resolve_source(spark, data_dir, folder)
    return manifests.build_folder_manifests(
        fingerprint(files_df), salt, manifests.find_large_folders(files_df)
    )


def collection_digest(
    spark: SparkSession,
    data_dir: str | None = None,
    folder: str | None = None,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Compute a single digest over all files, along with their count and total size."""
    return manifests.build_collection_manifest(
        file_fingerprints(spark, data_dir, folder), salt
    )


def mirror_verify(
    spark: SparkSession,
    data_dir: str | None = None,
    folder: str | None = None,
    original: str = "vault",
    copy: str = "mirror",
) -> DataFrame:
    """Compare a copied tree with its original and report missing, extra and changed files."""
    if f"{copy}/".startswith(f"{original}/") or f"{original}/".startswith(f"{copy}/"):
        raise ValueError("the original and the copy must not contain each other")
    files_df, fingerprint = _resolve_source(spark, data_dir, folder)
    path_col = F.col("file_path")
    selected_df = filter_hidden_files(files_df).filter(
        path_col.startswith(f"{original}/") | path_col.startswith(f"{copy}/")
    )
    return manifests.compare_trees(fingerprint(selected_df), original, copy)
