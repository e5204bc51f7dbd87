"""Streaming job that builds folder manifests from stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import manifests, upserts
from tallymill.plans.files import DEFAULT_SALT
from tallymill.scratch import cached
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.feed import DEFAULT_BATCHES, Feed


def stream_file_manifest(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Store the ``fingerprints`` of incoming files and update their folders' ``manifests``.

    Each file is hashed once. Manifests are rebuilt from stored fingerprints, for changed folders
    only.
    """
    feed = Feed(
        spark, "stored_files", data_dir, target, folder, batches, arrival="modified_at"
    )
    new_fingerprints = manifests.fingerprint_contents(feed.rows)
    fingerprints_table = upserts.fingerprint_table(
        spark, feed.output.path("fingerprints"), new_fingerprints.schema
    )
    manifests_table = KeyedTable(
        spark, feed.output.path("manifests"), manifests.MANIFEST_SCHEMA, ["folder"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_folders = fingerprints_table.commit(batch_df, batch_id).select("folder")
        with cached(fingerprints_table.read(matching=changed_folders)) as fingerprints:
            manifests_table.commit(
                manifests.build_folder_manifests(fingerprints, salt), batch_id
            )

    feed.for_each_batch(new_fingerprints, process_batch)
    feed.run()
    return manifests_table.read().drop("version")
