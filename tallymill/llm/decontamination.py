"""Detect benchmark items in documents, including variants with different numbers, names or units."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    join_results,
    document_key,
    select_keyed_texts,
    text_or_empty,
)
from tallymill.llm.templates import UNSPACED_SCRIPTS, with_template
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup

# Minimum chunk size, in tokens, when splitting candidate documents to join them with alignments.
_CHUNK_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    Once aligned, the two must match on ``min_tokens`` tokens, or on the whole item if it is
    shorter. Only runs of at least ``window`` tokens count. Tokens match if they are equal ignoring
    case, or are slots of the same type. At least two per window and half overall must be equal.

    Slots are consistent if a value that repeats in the item repeats at the same positions in the
    passage, and vice versa. This must hold for a ``min_consistency`` fraction of the repeats,
    unless the equal tokens alone meet the threshold.

    Documents and items are hashed with a sliding window of stride 1, so a passage is found at any
    offset, provided one of its matching windows has the same words or template as the item.

    A multi-word name, number or unit fills one slot. In scripts written without spaces, each
    character is a token and counts as half a token towards ``min_tokens``.

    An item shorter than one window is indistinguishable from ordinary prose, so it only matches a
    document that contains nothing else.
    """

    window: int = 5
    min_tokens: int = 10
    min_consistency: float = 0.6

    def __post_init__(self):
        if not 1 <= self.window <= self.min_tokens:
            raise ValueError("window must be positive and fit into min_tokens")


def _hash_windows(templates: DataFrame, id_column: str, window: int) -> DataFrame:
    """Emit a hash ``key`` for each window's words and, if it contains slots, for its template.

    A template with fewer than two non-slot words would match any list of names or numbers. Since
    two tokens must be equal, it is hashed with each pair of the window's words instead. ``context``
    is a hash of the window's words and the preceding word, or null for the first window.
    """
    last_start = f"greatest(size(words) - {window}, 0)"
    windows = templates.selectExpr("*", f"explode(sequence(0, {last_start})) AS start")
    word_exprs, template_exprs = (
        [f"get({column}, start + {i})" for i in range(window)]
        for column in ("words", "template")
    )
    slot_count = " + ".join(
        f"int(NOT {word} <=> {slot})" for word, slot in zip(word_exprs, template_exprs)
    )
    word_hashes = {
        f"word_{i}": f"xxhash64({word})" for i, word in enumerate(word_exprs)
    }
    windows = with_sql_columns(windows, slots=slot_count, **word_hashes)
    windows = with_sql_columns(
        windows,
        wording=f"xxhash64({', '.join(word_hashes)})",
        shape=f"if(slots > 0, xxhash64({', '.join(template_exprs)}), 0)",
    )
    pair_hashes = (
        f"xxhash64(shape, {n}, {a}, {b})"
        for n, (a, b) in enumerate(combinations(word_hashes, 2))
    )
    keys = f"""CASE WHEN slots = 0 THEN array(wording)
        WHEN slots <= {window - 2} THEN array(wording, shape)
        ELSE array({", ".join(["wording", *pair_hashes])}) END"""
    context = "if(start > 0, xxhash64(wording, get(words, start - 1)), NULL) AS context"
    return windows.selectExpr(id_column, "start", context, f"explode({keys}) AS key")


def _apply_bloom_filter(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Prefilter windows with a Bloom filter of the index keys (at most 2 ** 21 64-bit words)."""
    word_index = "shiftrightunsigned(key, 43)"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12, 18)
    )
    bloom = (
        with_sql_columns(index, word=word_index)
        .groupBy("word")
        .agg(*alias_exprs(bits=f"bit_or({mask})"))
    )
    probed = with_sql_columns(windows, word=word_index).join(F.broadcast(bloom), "word")
    return probed.filter(f"(bits | {mask}) = bits").drop("word", "bits")


def _build_templates(texts: DataFrame) -> DataFrame:
    return with_sql_columns(with_template(texts), doc="struct(doc AS key, reading)")


def _find_alignments(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find items that share a window with a document's ``reading``, and their start ``offset``.

    Identical windows of an item are grouped into one index row. A hit with equal contexts only
    extends the previous hit and is dropped, so a long run of one repeated token joins with an item
    once per position.
    """
    index = _hash_windows(items, "item", config.window).withColumnRenamed(
        "context", "item_context"
    )
    index = index.groupBy("key", "item", "item_context").agg(
        *alias_exprs(starts="collect_list(start)")
    )
    index = Lookup.of(index)
    windows = _hash_windows(_build_templates(texts), "doc", config.window)
    hits = index.join(
        windows if index.fits else _apply_bloom_filter(index.rows, windows), ["key"]
    )
    offsets = "explode(transform(starts, item_start -> start - item_start)) AS offset"
    first_hits = hits.filter("(context = item_context) IS NOT TRUE")
    return first_hits.selectExpr("doc", "item", offsets).distinct()


def _extract_passages(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each alignment with only the document tokens that its item would span."""
    chunk_size = items.selectExpr(f"greatest(max(item.tokens), {_CHUNK_SIZE})").first()[
        0
    ]
    start = "greatest(offset, 0)"
    alignments = Lookup.of(
        with_sql_columns(
            _find_alignments(texts, items, config),
            stretch=f"int({start} DIV {chunk_size})",
        )
    )
    candidates = Lookup.of(
        alignments.rows.selectExpr("doc.key AS doc").distinct()
    ).join(texts, ["doc"])
    token_columns = ("words", "template")
    # Each chunk also includes the next one, so an item always fits in the chunk where it starts.
    slices = ", ".join(
        f"slice({column}, n * {chunk_size} + 1, {2 * chunk_size}) AS {column}"
        for column in token_columns
    )
    chunk_ids = f"sequence(0, int(size(words) DIV {chunk_size}))"
    chunks = _build_templates(candidates).selectExpr(
        "doc",
        "size(words) AS doc_tokens",
        f"inline(transform({chunk_ids}, n -> struct(n AS stretch, {slices})))",
    )
    return alignments.join(chunks, ["doc", "stretch"]).selectExpr(
        "doc.key AS doc",
        "item",
        f"offset - {start} AS offset",
        "doc_tokens",
        *(
            f"slice({column}, {start} % {chunk_size} + 1, item.tokens) AS {column}"
            for column in token_columns
        ),
    )


def _covered_positions(match_field: str, window: int, min_equal: int) -> str:
    """Build SQL for the positions covered by at least one window of matching token pairs."""
    width = f"least({window}, size(pairs))"
    window_pairs = f"slice(pairs, first + 1, {width})"
    is_match = f"""forall({window_pairs}, pair -> pair.{match_field})
        AND size(filter({window_pairs}, pair -> pair.equal)) >= least({min_equal}, size(pairs))"""
    window_starts = f"filter(sequence(0, size(pairs) - {width}), first -> {is_match})"
    positions = (
        f"transform({window_starts}, first -> sequence(first, first + {width} - 1))"
    )
    return f"array_distinct(flatten({positions}))"


def _score_alignments(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Compare each item with the document tokens at its offset and compute match metrics."""
    doc_word = "get(words, offset + i)"
    pairs = f"""transform(item_words, (word, i) -> struct(
        word AS original, {doc_word} AS found, word <=> {doc_word} AS equal,
        word <=> {doc_word} OR item_template[i] <=> get(template, offset + i) AS alike,
        word != item_template[i] AS is_slot))"""
    passages = with_column_no_pushdown(passages, "pairs", pairs).select(
        "doc", "item", "pairs"
    )
    passages = with_column_no_pushdown(
        passages, "covered", _covered_positions("alike", config.window, 2)
    )
    passages = with_sql_columns(passages, agreed="transform(covered, i -> pairs[i])")
    passages = with_sql_columns(passages, slots="filter(agreed, pair -> pair.is_slot)")
    slot_values = (
        "inline(array(struct(slots.original AS originals, slots.found AS fillers)))"
    )
    passages = passages.selectExpr("*", slot_values)
    # Encode each slot as the first position of its value (Baker, 1993), in both item and passage.
    recurrences = """filter(
        transform(slots, slot -> array(
            array_position(originals, slot.original), array_position(fillers, slot.found))),
        (firsts, i) -> array_min(firsts) <= i)"""
    consistent_count = "size(filter(recurrences, firsts -> firsts[0] = firsts[1]))"
    metrics = f"""struct(
        size(agreed) AS matched_tokens,
        size({_covered_positions("equal", config.window, 0)}) AS verbatim_tokens,
        size(filter(agreed, pair -> NOT pair.equal)) AS changed_slots,
        coalesce(try_divide({consistent_count}, size(recurrences)), 1d) AS slot_consistency)"""
    passages = with_column_no_pushdown(
        with_sql_columns(passages, recurrences=recurrences), "figures", metrics
    )
    return passages.select("doc", "item", "figures.*")


def _find_matches(texts: DataFrame, items: Lookup, config: MatchConfig) -> DataFrame:
    passages = _extract_passages(texts, items.rows, config).distinct()
    passages = items.renamed("item", "item_words", "item_template").join(
        passages, ["item"]
    )
    required_tokens = (
        f"least({config.min_tokens} * item.tokens / item.weight, item.tokens)"
    )
    is_template_match = f"""matched_tokens >= {required_tokens} AND 2 * changed_slots <= matched_tokens
        AND slot_consistency >= {config.min_consistency}"""
    is_distinctive = f"item.tokens >= least({config.window}, doc_tokens)"
    scored = _score_alignments(passages.filter(is_distinctive), config)
    return scored.filter(f"verbatim_tokens >= {required_tokens} OR {is_template_match}")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a ``benchmark`` of ``(item_id, text)``.

    Hashed word and template windows are joined with those of the items. The item side is broadcast
    if its measured size allows; otherwise a Bloom filter prunes the windows before the shuffle.
    Each hit is then verified token by token using ``config``. A match reports ``item_id``,
    ``item_tokens``, ``matched_tokens``, ``changed_slots`` and ``slot_consistency`` for the item's
    best alignment.

    Null or empty texts and items never match. Long texts are searched in full, and runtime scales
    with their length even if they are repetitive. Duplicate rows get the same result, and duplicate
    items are listed once. An empty benchmark flags no documents, and empty input produces empty
    output.
    """
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    item_key = f"""struct(item_id, xxhash64(words, template) AS digest, size(words) AS tokens,
        size(words) - size(filter(words, word -> word RLIKE r'^[{UNSPACED_SCRIPTS}]')) / 2 AS weight)"""
    items = with_template(items).selectExpr(f"{item_key} AS item", "words", "template")
    items = items.filter("size(words) > 0").distinct()
    matches = _find_matches(
        select_keyed_texts(docs, id_column, text_column), Lookup.of(items), config
    )
    match_struct = """struct(item.item_id, item.tokens AS item_tokens, matched_tokens, changed_slots,
        slot_consistency)"""
    best_matches = matches.groupBy("doc", "item.item_id").agg(
        *alias_exprs(match=f"max({match_struct})")
    )
    return join_results(
        docs,
        document_key(id_column, text_column),
        best_matches.groupBy("doc").agg(
            *alias_exprs(matches="sort_array(collect_list(match))")
        ),
        lambda result: {
            "contaminated": result.isNotNull(),
            "matches": F.coalesce(result.matches, F.array()),
        },
    )
