"""Pipeline from raw documents to packed training sequences. Part of ``tallymill.llm``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR RESULT_DIR

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
The first stage filters out null or blank texts; later stages would treat them as empty. Every stage
returns empty output for empty input and passes through extra columns. Texts are never truncated;
packing splits them into chunks. Duplicate rows are treated identically until the near-duplicate
stage, which keeps one of them. Ties are always broken by the lowest document id.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import jobs
from tallymill.llm.decontamination import flag_contamination
from tallymill.llm.documents import document_key, read_texts, text_or_empty
from tallymill.llm.line_dedup import dedup_lines, has_content
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallymill.operators.columns import alias_exprs
from tallymill.operators.joins import Lookup
from tallymill.scratch import materialize
from tallymill.session import build_session
from tallymill.sources import filesystem
from tallymill.sources.tables import table_path


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and a ``row`` struct that protects the input columns from being overwritten."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a weakly supervised quality classifier trained on the same documents."""
    return (
        score_quality(_wrap_rows(docs), fit_quality_model(docs))
        .filter("keep")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents that become blank as a result."""
    is_edited = F.size("removed_lines") > 0
    n_chars = F.when(is_edited, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    deduped_df = dedup_lines(_wrap_rows(docs)).filter(
        ~is_edited | has_content(F.col("text"))
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def _find_pre_edit_duplicates(docs: DataFrame, original_docs: DataFrame) -> Lookup:
    """Return the keys of documents that were near-duplicates of an earlier one before line dedup.

    A document matches its original only if exactly one original row has its id and that row
    contains all of its lines.
    """
    groups = near_duplicate_groups(
        original_docs, jobs.SHINGLE_WORDS, jobs.RADIUS
    ).groupBy("doc_id")
    groups = groups.agg(
        *alias_exprs(rows="count(*)", size="max(group_size)", group="min(component_id)")
    )
    # Wrap the group id in an array so that a null id still works as a join key.
    members = groups.filter("rows = 1 AND size > 1").selectExpr(
        "doc_id", "array(group) AS group"
    )
    members = Lookup.of(members)
    line_hashes = F.transform(
        F.split(text_or_empty("text"), "\n"), lambda line: F.xxhash64(line)
    )
    doc_key = document_key("doc_id", "text").alias("doc")
    current_df = members.join(docs.select("doc_id", "text"), ["doc_id"])
    original_df = members.join(original_docs.select("doc_id", "text"), ["doc_id"])
    matched_df = current_df.select(
        "doc_id", "group", doc_key, line_hashes.alias("left")
    ).join(original_df.select("doc_id", line_hashes.alias("had")), "doc_id")
    matched_df = materialize(
        matched_df.filter("size(array_except(left, had)) = 0").select("group", "doc")
    )
    min_keys = Lookup.of(
        matched_df.groupBy("group").agg(*alias_exprs(first="min(doc)"))
    )
    return Lookup.of(
        min_keys.join(matched_df, ["group"]).filter("doc != first").select("doc")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group.

    Line dedup removes the shared lines that identify a near-duplicate, so documents are also
    deduplicated on their original text in the ``documents`` table.
    """
    if filesystem.exists(spark, table_path(sf_dir, "documents")):
        keyed_df = _wrap_rows(docs).withColumn("doc", document_key("doc_id", "text"))
        duplicate_keys = _find_pre_edit_duplicates(docs, read_texts(spark, sf_dir))
        docs = duplicate_keys.join(keyed_df, ["doc"], "left_anti").select("row.*")
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.RADIUS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = flag_contamination(
        _wrap_rows(docs), read_texts(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, result_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(result_dir)
