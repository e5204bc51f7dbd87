"""Column expressions to find and replace regex matches in text. Offsets are in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.documents import let

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, replacement: string>>"

# Offsets use blockwise prefix sums to stay efficient on texts with many matches.
_BLOCK_SIZE = 256


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def find_spans(
    text: Column, kind: str, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern`` with a non-null ``replacement``."""

    def build_candidate(value: Column, i: Column) -> Column:
        return F.struct(
            i.alias("i"), value.alias("value"), replacement(value).alias("by")
        )

    def select_matches(matches: Column) -> Column:
        return F.filter(
            F.transform(matches, build_candidate), lambda match: match.by.isNotNull()
        )

    def compute_offset_deltas(matches: Column) -> Column:
        """Return each match's end offset relative to the end of the previous match."""
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        return F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

    def resolve_offsets(selected: Column, deltas: Column) -> Column:
        def build_span(match: Column, block_sums: Column) -> Column:
            block_index = F.floor(match.i / _BLOCK_SIZE).cast("int")
            block_offset = match.i % _BLOCK_SIZE
            partial_block = F.slice(
                deltas, block_index * _BLOCK_SIZE + 1, block_offset + 1
            )
            length = F.length(match.value)
            return let(
                _array_sum(
                    F.concat(F.slice(block_sums, 1, block_index), partial_block)
                ),
                lambda end: F.struct(
                    F.lit(kind), end - length, end, match.value, match.by
                ),
            )

        block_starts = F.sequence(F.lit(1), F.size(deltas), F.lit(_BLOCK_SIZE))
        block_sums = F.transform(
            block_starts, lambda start: _array_sum(F.slice(deltas, start, _BLOCK_SIZE))
        )
        return let(
            block_sums,
            lambda sums: F.transform(selected, lambda match: build_span(match, sums)),
        )

    def build_spans(matches: Column, selected: Column) -> Column:
        spans = let(
            compute_offset_deltas(matches),
            lambda deltas: resolve_offsets(selected, deltas),
        )
        return F.when(F.size(selected) > 0, spans.cast(SPANS_SCHEMA)).otherwise(
            empty_spans()
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            select_matches(matches), lambda selected: build_spans(matches, selected)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlaps share the first replacement."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte-order mark, so prepend one to preserve the text's own.
        chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), chunk), "UTF-32")

    def rebuild_text(utf32: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, gaps run from the i-th end to the next start.
        def build_chunk(span: Column, i: Column) -> Column:
            gap = slice_text(utf32, ends[i], span.start)
            return F.when(ends[i] <= span.start, F.concat(gap, span.replacement))

        suffix = slice_text(utf32, F.array_max(ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_chunk), ""), suffix)

    # UTF-32 is fixed-width, so slicing does not need to scan the text from the start.
    sorted_ends = F.sort_array(F.array_append(spans.end, 0))
    replaced = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(sorted_ends, lambda ends: rebuild_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
