"""Jobs that run each operator on a directory of tables with production settings.

The input tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from tallymill.llm.decontamination import flag_contamination
from tallymill.llm.documents import read_texts, text_or_empty
from tallymill.llm.language import fit_language_model, predict_language
from tallymill.llm.lexical_search import rank_documents
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.packing import Packer, pack_documents
from tallymill.llm.pii import ENTITY_DETECTORS, TERM, redact_pii
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.secret_scan import KINDS, RANDOM, scan_secrets
from tallymill.llm.sharding import assign_shards, with_slots
from tallymill.llm.simhash import near_duplicate_groups

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 4
RADIUS = 4


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the production tokenizer, loaded from ``TOKENIZER_DIR`` by default.

    ``ids_crc32`` is a checksum of each chunk's ``tokens``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(
        docs, tokenizer_path, END_ID, Packer(SEQUENCE_TOKENS), by_word=True
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return chunks.select(*chunks.columns[:3], checksum, *chunks.columns[3:])


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in cost-balanced sequences of 4096 tokens."""
    return pack_with_checksums(read_texts(spark, data_dir), tokenizer_dir).drop(
        "tokens"
    )


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, source and length.

    A document's size is its text size plus a 16-byte header. Adding a shard requires rebuilding
    the k-d tree, so ``grown_shard`` is null.
    """
    text_bytes = text_or_empty("text").cast("binary")
    doc_stats = read_texts(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    assignments = with_slots(
        assign_shards(doc_stats, ["lang", "source", "size"], "size", shards=shards)
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels from the same corpus."""
    docs = read_texts(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_texts(spark, data_dir).withColumn("held_out", held_out)
    predictions = predict_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and list the matches."""
    benchmark = read_texts(spark, data_dir, "benchmark")
    flagged = flag_contamination(read_texts(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "matches")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, dropping lines within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(read_texts(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "text", "size(removed_lines) AS n_removed", "removed_lines"
    )


def _span_metrics(spans: str, kinds: Iterable[str], inferred_kind: str) -> list[Column]:
    """Build per-kind counts and a digest, both excluding ``inferred_kind``, and list all spans."""

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    counts = [
        F.expr(
            f"bigint(size(filter({spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in kinds
        if kind != inferred_kind
    ]
    digest = F.sha2(
        format_spans(F.filter(spans, lambda span: span.kind != inferred_kind)), 256
    )
    return [
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col(spans)).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, locate and redact each document's PII entities and the terms that could reveal them.

    ``spans`` lists every span as ``kind:start:end``; ``base_sha256`` covers only the entity spans.
    """
    metrics = _span_metrics("pii_spans", ENTITY_DETECTORS, TERM)
    return redact_pii(read_texts(spark, data_dir)).select(
        "doc_id", *metrics, "sanitised_text"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, locate and redact each document's credentials and other statistically random tokens.

    ``spans`` lists every span as ``kind:start:end``; ``base_sha256`` covers only known formats.
    """
    metrics = _span_metrics("secret_spans", KINDS, RANDOM)
    return scan_secrets(read_texts(spark, data_dir)).select(
        "doc_id", *metrics, "redacted_text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, data_dir), SHINGLE_WORDS, RADIUS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors, minimum-cost repair and repaired turns."""
    return repair_conversations(read_texts(spark, data_dir, "conversations"))


def repaired_chat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired conversations with one row per turn, numbered consecutively."""
    return explode_repaired_turns(repaired_conversations(spark, data_dir))


def benchmark_neighbours(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` documents per benchmark item by BM25 over the whole corpus."""
    benchmark = read_texts(spark, data_dir, "benchmark")
    return rank_documents(read_texts(spark, data_dir), benchmark, count)
