"""Read a large YAML sequence of mappings in parallel.

Each task starts at the first line of its block that looks like a top-level entry, and reads up to
the next task's start. Block and folded scalars cannot contain such a line, since they are indented
further. A quoted scalar can: the preceding piece is then incomplete, so it is extended, and the
pieces that it overruns are discarded. Aliases across pieces are resolved with joins.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.functions import yaml_entries
from tallymill.functions.yaml_entries import Entries, Tree
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.joins import Lookup, union_all
from tallymill.scratch import materialize
from tallymill.sources.files import split_into_blocks, map_files

# A row is an entry (record_no), an anchor, or a piece summary (record_count). Entries have either
# ``texts`` or, like anchors, a JSON ``tree``. ``needs`` lists the unresolved aliases.
_ROW_SCHEMA = """piece bigint, record_no bigint, anchor string, texts array<string>, tree string,
    needs array<string>, problem string, record_count bigint, overrun_to bigint"""

_REST_OF_LINE = rb"(?:(?!\xc2\x85|\xe2\x80[\xa8\xa9])[^\r\n])*"
# Matches comments, directives and the start marker before the first entry; captures its indent.
_PREAMBLE = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:(?:(?:%|--- +#| *#)"
    + _REST_OF_LINE
    + rb"|(?:---)? *)\r?\n)*"
    rb"(?=( *)-[ \r\n])"
)
_READ_BYTES = 1 << 16

# An overrun is valid only if its own piece has not been overrun by an earlier one.
_VALID_OVERRUNS_SQL = """aggregate(overruns, slice(overruns, 1, 0), (kept, next) ->
    if(next.piece < try_element_at(kept, -1).overrun_to, kept, array_append(kept, next)))"""


def _find_next_entry(file: io.RawIOBase, indent: bytes, start: int, stop: int) -> int:
    """Return the offset of the first candidate entry at or after ``start``, or ``stop`` if none."""
    entry_pattern = re.compile(rb"\n" + indent + rb"-[ \r\n]")
    for offset in range(start, stop, _READ_BYTES):
        file.seek(offset - 1)
        if match := entry_pattern.search(file.read(_READ_BYTES + len(indent) + 2)):
            return min(offset + match.start(), stop)
    return stop


def _tree_to_row(tree: Tree, is_entry: bool, fields: Sequence[str]) -> dict:
    tree = yaml_entries.prune_nested_sequences(tree)
    unresolved_aliases = sorted(yaml_entries.open_aliases(tree)) or None
    if unresolved_aliases or not is_entry:
        return {"tree": json.dumps(tree), "needs": unresolved_aliases}
    try:
        return {"texts": yaml_entries.record(tree, fields), "tree": None, "needs": None}
    except ValueError as error:
        return {"problem": str(error), "tree": None, "needs": None}


def _parse_block(
    file: io.RawIOBase, block: dict, fields: Sequence[str], piece_bytes: int
) -> Iterator[dict]:
    start = block["start"]
    file_size = block["file_bytes"]
    preamble = _PREAMBLE.match(file.read(_READ_BYTES))

    def find_boundary(offset: int, stop: int = file_size) -> int:
        return _find_next_entry(file, preamble[1], offset, stop) if preamble else stop

    piece_start = start and find_boundary(start, start + block["size_bytes"])
    if piece_start == start + block["size_bytes"]:
        return
    summary = {"piece": piece_start, "record_count": 0}
    end = find_boundary(start + piece_bytes)
    try:
        while True:
            file.seek(piece_start)
            text = (
                (preamble[0] if piece_start else b"") + file.read(end - piece_start)
            ).decode()
            try:
                if not preamble or end > preamble.end():
                    entries = Entries(text, fields)
                    break
            except yaml.MarkedYAMLError as error:
                if end == file_size or error.problem_mark.line < text.count("\n"):
                    raise
            # Doubling the read range keeps the work linear, and it always ends on a piece boundary.
            num_blocks = (end - start) // piece_bytes
            end = summary["overrun_to"] = find_boundary(
                start + 2 * num_blocks * piece_bytes
            )
        if entries.closed and end < file_size:
            raise ValueError("more than one document")
    except (ValueError, RecursionError, yaml.YAMLError) as error:
        yield summary | {"problem": " ".join(str(error).split())}
        return
    for record_no, tree in enumerate(entries.trees):
        yield {
            "piece": piece_start,
            "record_no": record_no,
            **_tree_to_row(tree, True, fields),
        }
    for name, tree in entries.anchors.items():
        yield {
            "piece": piece_start,
            "anchor": name,
            **_tree_to_row(tree, False, fields),
        }
    yield summary | {
        "record_count": len(entries.trees),
        "needs": sorted(entries.foreign),
    }


def _drop_overrun_pieces(df: DataFrame) -> DataFrame:
    overruns_sql = "sort_array(collect_list(struct(piece, overrun_to)))"
    files = (
        df.where("overrun_to IS NOT NULL")
        .groupBy("file_path")
        .agg(*alias_exprs(overruns=overruns_sql))
    )
    overruns = Lookup.of(with_sql_columns(files, overruns=_VALID_OVERRUNS_SQL))
    is_overrun = "exists(overruns, run -> run.piece < piece AND piece < run.overrun_to)"
    joined = overruns.join(df, ["file_path"], "left")
    return joined.where(f"{is_overrun} IS NOT TRUE").drop("overruns", "overrun_to")


def _find_anchor_errors(anchors: DataFrame, summaries: DataFrame) -> DataFrame:
    """Flag files with duplicate anchors or cross-piece aliases that no earlier piece defines."""
    references = summaries.selectExpr(
        "file_path", "explode(needs) AS anchor", "piece AS used_in"
    )
    problem_sql = """CASE WHEN count(piece) > 1 THEN 'repeated anchor ' || anchor
        WHEN count(piece) = 0 OR min(used_in) <= min(piece) THEN 'undefined alias ' || anchor END"""
    occurrences = union_all(anchors.select("file_path", "anchor", "piece"), references)
    errors = occurrences.groupBy("file_path", "anchor").agg(
        *alias_exprs(problem=problem_sql)
    )
    return errors.drop("anchor")


def _substitute_aliases(
    unresolved: DataFrame, anchors: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replace unresolved aliases in entries and anchors with the trees they reference."""
    unresolved = with_sql_columns(
        unresolved, owner="struct(file_path, piece, record_no, anchor)"
    )
    references = unresolved.selectExpr("owner", "file_path", "explode(needs) AS anchor")
    anchor_lookup = Lookup.of(anchors.select("file_path", "anchor", "tree"))
    definitions = anchor_lookup.join(references, ["file_path", "anchor"]).groupBy(
        "owner"
    )
    definitions = definitions.agg(
        *alias_exprs(given="collect_list(struct(anchor, tree))")
    )
    output_schema = unresolved.drop("owner").schema.toNullable()

    def substitute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (rows := batch.to_pylist()):
                trees = {
                    item["anchor"]: json.loads(item["tree"]) for item in row["given"]
                }
                tree = yaml_entries.filled(json.loads(row["tree"]), trees, fields)
                row |= _tree_to_row(tree, row["anchor"] is None, fields)
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(output_schema))

    return materialize(
        unresolved.join(definitions, "owner")
        .drop("owner")
        .mapInArrow(substitute, output_schema)
    )


def _resolve_aliases(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Join until all aliases resolve. Anchors are also substituted, so each join halves a chain."""
    resolved = df.where("needs IS NULL")
    unresolved = df.where("needs IS NOT NULL")
    while not unresolved.isEmpty():
        df = _substitute_aliases(
            unresolved,
            union_all(resolved, unresolved).where("anchor IS NOT NULL"),
            fields,
        )
        resolved = union_all(resolved, df.where("needs IS NULL"))
        unresolved = df.where("needs IS NOT NULL")
    return resolved


def _build_problem_lookup(*dfs: DataFrame) -> Lookup:
    problems = union_all(*(df.select("file_path", "problem") for df in dfs)).dropna()
    return Lookup.of(
        problems.groupBy("file_path").agg(*alias_exprs(problem="min(problem)"))
    )


def parse_yaml_files(
    listing: DataFrame, folder: str, fields: Sequence[str], piece_bytes: int
) -> DataFrame:
    """Parse a listing of non-empty files, adding ``piece``, ``record_no`` and ``texts`` columns.

    ``texts`` holds a record's ``fields`` as raw strings. Records are numbered within their piece,
    and each piece has an extra summary row with its ``record_count`` and the file's ``problem``.
    The records and the presence of a problem are the same as when parsing the whole file. A
    flow-style sequence has no entry lines to split on, so it is read as one piece.
    """
    parse = partial(_parse_block, fields=fields, piece_bytes=piece_bytes)
    parsed = map_files(
        split_into_blocks(listing, piece_bytes), folder, parse, _ROW_SCHEMA
    )
    df = _drop_overrun_pieces(
        materialize(parsed.drop("start", "size_bytes", "file_bytes"))
    )
    summaries = df.where("record_count IS NOT NULL")
    trees = df.where("record_count IS NULL")
    invalid_files = _build_problem_lookup(
        summaries, _find_anchor_errors(trees.where("anchor IS NOT NULL"), summaries)
    )
    trees = _resolve_aliases(
        invalid_files.join(trees, ["file_path"], "left_anti"), fields
    )
    entries = trees.where("record_no IS NOT NULL")
    problems = _build_problem_lookup(invalid_files.rows, entries)
    summaries = problems.join(summaries.drop("problem"), ["file_path"], "left")
    return union_all(entries, summaries).drop("anchor", "tree", "needs")
