"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). Each
variant's join key also encodes the deletion positions, so all lines sharing a key are within the
maximum edit distance of each other. Each line is then compared only with the earliest line for that
key, which avoids enumerating all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import join_results, document_key, select_keyed_texts, let
from tallymill.operators.columns import column_named, with_sql_columns, alias_exprs
from tallymill.operators.joins import Lookup
from tallymill.scratch import materialize

_BLOCK_STRUCT = "struct({head} AS head, {tail} AS tail, {base} AS base)"
_INSIDE_BLOCK = "substring({0}, block.head + 1, length({0}) - block.head - block.tail)"
_OUTSIDE_BLOCK = "array(left({0}, block.head), right({0}, block.tail))"

# Lines sharing an n-character prefix or suffix also share an n-byte one, and bytes can be sliced
# without a scan. Hashing those bytes therefore finds candidate blocks with no false negatives.
_CONTEXT_HASH = """xxhash64({base}, substring(bytes, 1, {head}),
    substring(bytes, length(bytes) - {tail} + 1))"""
# Seed each variant hash with the full text outside its block, sliced from fixed-width UTF-32.
_WIDE_CONTEXT_HASH = """xxhash64(block, substring(wide, 1, 4 * block.head),
    substring(wide, length(wide) - 4 * block.tail + 1))"""


def _map_blocks_sql(expr_template: str, max_edits: int) -> str:
    """Build SQL that maps ``expr_template`` over the blocks of a line of ``chars`` characters.

    Two lines one edit apart are identical outside one block: they share a prefix of ``head``
    characters and a suffix of ``tail`` characters. Block boundaries are computed from a ``base``
    length, either the line length or one less, with any extra character falling inside the block.
    With more edits, the whole line is a single block.
    """
    if max_edits != 1:
        return f"array({expr_template.format(head=0, tail=0, base=0)})"
    width = "(int(4 * sqrt(base)) + 1)"
    block_expr = expr_template.format(
        head="head", tail=f"greatest(base - head - {width}, 0)", base="base"
    )
    return f"""flatten(transform(array(chars - 1, chars),
        base -> transform(sequence(0, base, {width}), head -> {block_expr})))"""


def _is_eligible_line(line: Column, min_chars: int) -> Column:
    def meets_min_length(text: Column) -> Column:
        return F.length(F.btrim(text, F.lit(" \t\r"))) >= min_chars

    # Trimming scans every character, so check a short prefix first; it nearly always suffices.
    return meets_min_length(F.substring(line, 1, 2 * min_chars)) | meets_min_length(
        line
    )


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with the position of its first occurrence."""
    agg_exprs = alias_exprs(
        place="min(place)", copies="count(*)", contexts="any_value(contexts)"
    )
    return materialize(lines.groupBy("digest").agg(*agg_exprs))


def _find_candidates(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return ``place, line, blocks`` for lines that match another line outside some block."""
    blocks = first_occurrences.selectExpr(
        "place", "posexplode(contexts) AS (block, context)"
    )
    shared_contexts = Lookup.of(
        blocks.groupBy("context").count().filter("count > 1").select("context")
    )
    lines = shared_contexts.join(blocks, ["context"]).groupBy("place")
    lines = lines.agg(*alias_exprs(blocks="collect_list(block)")).select(
        "place.*", "blocks"
    )
    lines_by_doc = lines.groupBy("doc").agg(
        *alias_exprs(wanted="collect_list(struct(line_no, blocks))")
    )
    matched_docs = with_sql_columns(
        Lookup.of(lines_by_doc).join(texts, ["doc"]), lines=r"split(text, '\n')"
    )
    line_expr = "struct(struct(doc, one.line_no) AS place, lines[one.line_no] AS line, one.blocks)"
    return materialize(
        matched_docs.selectExpr(
            f"inline(transform(wanted, one -> {line_expr}))"
        ).distinct()
    )


def _generate_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hashed deletion variants of the candidate blocks as ``place, block, variant``.

    Each edit splits the remainder of the block at some position and either deletes the character
    there or deletes nothing, which represents an insertion in the other line.
    """
    blocks = _map_blocks_sql(_BLOCK_STRUCT, max_edits)
    block_text = _INSIDE_BLOCK.format("line")
    candidate_blocks = (
        f"filter({blocks}, (block, number) -> array_contains(blocks, number))"
    )
    seed_expr = (
        f"struct(block AS block, {_WIDE_CONTEXT_HASH} AS variant, {block_text} AS rest)"
    )
    candidates = with_sql_columns(
        candidates, chars="length(line)", wide="encode(line, 'UTF-32')"
    )
    variants = candidates.selectExpr(
        "place", f"inline(transform({candidate_blocks}, block -> {seed_expr}))"
    )
    for _ in range(max_edits):
        splits = variants.selectExpr(
            "*", "explode(sequence(0, length(rest))) AS position"
        )
        variants = splits.selectExpr("*", "explode(array(0, 1)) AS deleted").selectExpr(
            "place",
            "block",
            "xxhash64(variant, left(rest, position)) AS variant",
            "substring(rest, position + deleted + 1) AS rest",
        )
    return variants.selectExpr("place", "block", "xxhash64(variant, rest) AS variant")


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines verified to be within ``max_edits`` of an earlier line."""
    variants = _generate_variants(candidates, max_edits)
    position_hash = "xxhash64(place)"
    shared_variants = variants.groupBy("variant").agg(
        *alias_exprs(shared=f"min({position_hash}) != max({position_hash})")
    )
    shared_variants = Lookup.of(shared_variants.filter("shared").select("variant"))
    matched = materialize(shared_variants.join(variants, ["variant"]))
    earliest = Lookup.of(
        matched.groupBy("variant").agg(*alias_exprs(earlier="min(place)"))
    )
    pairs = (
        earliest.join(matched, ["variant"])
        .filter("earlier < place")
        .drop("variant")
        .distinct()
    )
    lines = Lookup.measured(candidates.select("place", "line"))
    pairs = lines.renamed("earlier", "original").join(
        lines.join(pairs, ["place"]), ["earlier"]
    )
    # Edit distance takes quadratic time, so skip the common prefix and suffix, which add nothing.
    contexts, block_texts = (
        map(template.format, ("line", "original"))
        for template in (_OUTSIDE_BLOCK, _INSIDE_BLOCK)
    )
    is_near_duplicate = f"{' = '.join(contexts)} AND levenshtein({', '.join(block_texts)}, {max_edits}) >= 0"
    return pairs.filter(is_near_duplicate).select("place")


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_chars: int, min_near_chars: int
) -> DataFrame:
    """Return the ``doc`` and ``line_no`` of every line to remove."""
    is_near_eligible = f"{max_edits} > 0 AND chars >= {min_near_chars}"
    lines = texts.selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, line)")
    lines = lines.filter(_is_eligible_line(F.col("line"), min_chars))
    lines = with_sql_columns(
        lines, chars="length(line)", bytes="binary(line)"
    ).selectExpr(
        "struct(doc, line_no) AS place",
        "struct(xxhash64(line) AS high, xxhash64(1, line) AS low) AS digest",
        f"if({is_near_eligible}, {_map_blocks_sql(_CONTEXT_HASH, max_edits)}, array()) AS contexts",
    )
    lines = materialize(lines)
    first_occurrences = _get_first_occurrences(lines)
    duplicate_digests = Lookup.of(
        first_occurrences.filter("copies > 1").selectExpr("digest", "place AS first")
    )
    duplicates = (
        duplicate_digests.join(lines, ["digest"])
        .filter("first < place")
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(_find_candidates(texts, first_occurrences), max_edits)
        )
    return duplicates.select("place.*")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def has_content(text: Column) -> Column:
    """Return whether the text has at least one non-blank line."""
    return text.rlike(r"[^ \t\r\n]")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    min_near_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines and add their zero-based line numbers as ``removed_lines``.

    A line is removed if it equals any earlier line, ordered by document id and then line number, or
    if both have at least ``min_near_chars`` characters and a Levenshtein distance of at most
    ``max_edits``. This applies even if the earlier line is also removed. Lines shorter than
    ``min_chars`` after trimming are always kept. By default that covers only blank lines; raise
    both minimums for texts such as source code, where ``}`` must repeat and ``x = 1`` is not a
    duplicate of ``x = 2``.

    With one edit, variants are generated only for blocks whose prefix and suffix match another
    line, which misses no matches and scales to lines of any length. With more edits, a line has
    about ``(2 * length) ** max_edits`` variants, which is only practical for short lines.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Duplicate
    rows are treated as one document and get the same result. Empty input produces empty output.
    """
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be positive"
        )
    texts = select_keyed_texts(docs, id_column, text_column)
    duplicates = _find_duplicate_lines(texts, max_edits, min_chars, min_near_chars)
    duplicates_by_doc = duplicates.groupBy("doc").agg(
        *alias_exprs(numbers="sort_array(collect_set(line_no))")
    )
    return join_results(
        docs,
        document_key(id_column, text_column),
        duplicates_by_doc,
        lambda result: {
            text_column: _remove_lines(column_named(text_column), result.numbers),
            "removed_lines": F.coalesce(result.numbers, F.array()),
        },
    )
