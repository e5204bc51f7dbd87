"""Detect structural faults in chat logs and repair them with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user-assistant turn
pairs. Roles are identified by their first letter.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm import edit_lattice
from tallymill.llm.documents import text_or_empty
from tallymill.llm.edit_lattice import DONE, START, EditCosts
from tallymill.operators.columns import column_named, with_sql_columns, alias_exprs
from tallymill.operators.groups import Groups, SplitGroups, WholeGroups
from tallymill.operators.joins import Lookup
from tallymill.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULTS, "illegal", "cost")

PART_BYTES = 8 << 20
# Fixed overhead added to each turn's size, so that a part of empty turns is also bounded.
TURN_BYTES = 512

_KEY = ["conversation"]
_ORDER = ["turn", "role", "text"]
_TRIMMED_TEXT_SQL = r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)"
_TURN_CODES_SQL = """array_join(transform(turns, t ->
    if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?') || nvl(left(t.fault, 1), '-')
), '')"""

_PLAN_SCHEMA = "struct<cost: bigint, audit: string, turns: array<struct<source: int, initial: string>>>"
_TRANSITION_COSTS_SCHEMA = "array<struct<entry: int, leave: int, cost: bigint>>"


def _run_lattice_search(
    search_fn, return_ddl: str, *input_columns: Column | str
) -> Column:
    """Apply an :mod:`edit_lattice` search to each row. The UDF receives codes, never turn text."""
    return_type = DataType.fromDDL(return_ddl)

    @F.arrow_udf(return_type)
    def search_udf(*columns: pa.Array) -> pa.Array:
        results = map(search_fn, *(column.to_pylist() for column in columns))
        return pa.array(list(results), to_arrow_type(return_type))

    return search_udf(*input_columns)


def _diagnose_turns(turns: DataFrame, groups: Groups) -> DataFrame:
    """Add ``position`` and ``fault``, plus ``illegal`` and ``gap`` relative to the prior turn."""
    turns = with_sql_columns(
        groups.position(turns, "position"), digest="unhex(sha2(text, 256))"
    )
    turns = groups.trailing(turns, "position", 2, before="first(struct(turn, role))")
    turns = groups.within("role", "digest").totals(turns, first_seen="min(position)")
    role_pair = "left(before.role, 1) || left(role, 1)"
    return with_sql_columns(
        turns,
        fault=f"""CASE WHEN {_TRIMMED_TEXT_SQL} = '' THEN 'blank' WHEN position > first_seen THEN 'duplicate'
            WHEN right({_TRIMMED_TEXT_SQL}, 1) NOT IN ('.', '!', '?') THEN 'truncated' END""",
        illegal=f"position > 0 AND {role_pair} NOT IN ('su', 'ua', 'au')",
        gap="greatest(bigint(turn) - before.turn - 1, 0)",
    )


def _parts(diagnosed: DataFrame) -> DataFrame:
    aggregations = alias_exprs(
        gaps="sum(gap)",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
        illegal="count_if(illegal)",
        turns="sort_array(collect_list(struct(position, turn, role, text, fault)))",
    )
    return with_sql_columns(
        diagnosed.groupBy(*_KEY, "part").agg(*aggregations), letters=_TURN_CODES_SQL
    )


def _split_with_boundary_states(
    turns: DataFrame, costs: EditCosts, part_bytes: int
) -> DataFrame:
    """Split long conversations into parts and add each part's optimal entry and exit states.

    Each part is searched for every pair of states. Only the resulting transition costs, about a
    dozen per part, are passed to the conversation-level search.
    """
    groups = SplitGroups(_KEY, _ORDER)
    turns = groups.by("position").running(
        _diagnose_turns(turns, groups), "through", "sum", "weight"
    )
    parts = materialize(
        _parts(with_sql_columns(turns, part=f"(through - weight) DIV {part_bytes}"))
    )
    part_codes = parts.select(*_KEY, "part", "letters")
    part_codes = groups.totals(part_codes, last_part="max(part)")
    boundary_flags = alias_exprs(opens="part = 0", closes="part = last_part")
    search_fn = functools.partial(edit_lattice.passages, costs=costs)
    transitions = part_codes.withColumn(
        "ways",
        _run_lattice_search(
            search_fn, _TRANSITION_COSTS_SCHEMA, "letters", *boundary_flags
        ),
    )
    chains = transitions.groupBy(*_KEY).agg(
        *alias_exprs(chain="sort_array(collect_list(struct(part, ways)))")
    )
    best_path = _run_lattice_search(
        edit_lattice.choose_passages, _TRANSITION_COSTS_SCHEMA, "chain.ways"
    ).alias("way")
    boundary_states = chains.select(*_KEY, "chain.part", best_path)
    boundary_states = boundary_states.selectExpr(*_KEY, "inline(arrays_zip(part, way))")
    boundary_states = boundary_states.select(*_KEY, "part", "way.entry", "way.leave")
    return Lookup.of(boundary_states).join(parts, [*_KEY, "part"])


def _apply_edits(parts: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    plan_cache = {}

    def plan_edits_cached(*args):
        # Cache plans: most conversations are short and share a few role and fault patterns.
        if args not in plan_cache:
            if len(plan_cache) >= 50_000 or len(args[0]) > 32:
                return edit_lattice.plan_edits(*args, costs)
            plan_cache[args] = edit_lattice.plan_edits(*args, costs)
        return plan_cache[args]

    source_turn = "get(turns, step.source)"
    repaired_turns = f"""transform(plan.turns, step -> struct(
        {source_turn}.turn AS turn,
        decode(step.initial, 'u', 'user', 'a', 'assistant', {source_turn}.role) AS role,
        nvl({source_turn}.text, '') AS text))"""
    planned = parts.withColumn(
        "plan",
        _run_lattice_search(
            plan_edits_cached, _PLAN_SCHEMA, "letters", "entry", "leave"
        ),
    )
    planned = with_sql_columns(
        planned, whole=str(whole), cost="plan.cost", turns=repaired_turns
    )
    return planned.select(
        "conversation.*", "part", "whole", *METRICS, "plan.audit", "turns"
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair ``(turn, role, text)`` rows, returning one row per conversation and ``part``.

    ``turns`` is the repaired conversation and ``cost`` is the minimum repair cost. ``audit`` lists
    the edits in order by initial: Keep, Rerole, Delete or Insert (an empty, unnumbered turn).
    Cost ties are broken by the lexicographically smallest audit. Input faults are counted as:

    - ``blank``: whitespace-only turns, which are always deleted;
    - ``duplicate``: other turns that repeat an earlier role and text, also always deleted;
    - ``truncated``: remaining turns that do not end in ``.``, ``!`` or ``?``;
    - ``illegal``: adjacent roles other than system-user, user-assistant and assistant-user;
    - ``gaps``: missing turn numbers between the lowest and the highest.

    A conversation produces one ``whole`` row unless it exceeds ``part_bytes``. Larger conversations
    are split across tasks but get identical edits: sum the metrics of their parts, and concatenate
    the audits and turns in ``part`` order.

    Null text is blank, and a null or empty role is invalid. Null turn numbers sort first, and ties
    are ordered by role and text. Null ids form one conversation. Repeated rows are duplicates, long
    texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select(
        F.struct(column_named(id_column)).alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turns = with_sql_columns(
        turns, weight=f"{TURN_BYTES}L + octet_length(role) + octet_length(text)"
    )
    sizes = turns.groupBy(*_KEY).agg(*alias_exprs(weight="sum(weight)"))
    oversized_keys = Lookup.of(sizes.where(f"weight > {int(part_bytes)}").select(*_KEY))
    unsplit_turns = _diagnose_turns(
        oversized_keys.join(turns, _KEY, "left_anti"), WholeGroups(_KEY, _ORDER)
    )
    parts = with_sql_columns(
        _parts(with_sql_columns(unsplit_turns, part="0L")),
        entry=str(START),
        leave=str(DONE),
    )
    repaired = _apply_edits(parts, costs, whole=True)
    if oversized_keys.rows.isEmpty():
        return repaired
    parts = _split_with_boundary_states(
        oversized_keys.join(turns, _KEY, "left_semi"), costs, int(part_bytes)
    )
    return repaired.union(_apply_edits(parts, costs, whole=False))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired conversations into rows of id, ``turn``, ``role`` and ``text``.

    Turns are renumbered consecutively from 0. ``source_turn`` is the original turn number, or null
    for an inserted turn. Empty conversations produce no rows. Split conversations are numbered
    using offsets computed from their part sizes, so the parts are never collected together.
    """
    key = F.struct(column_named(repaired.columns[0])).alias("conversation")
    parts = repaired.select(key, "part", "whole", "turns")
    split_parts = materialize(parts.where("NOT whole"))
    offset_sql = (
        "sum(size(turns)) OVER (PARTITION BY conversation ORDER BY part) - size(turns)"
    )
    offsets = Lookup.of(
        split_parts.select(*_KEY, "part", *alias_exprs(first_no=offset_sql))
    )
    with_offsets = with_sql_columns(parts.where("whole"), first_no="0L")
    with_offsets = with_offsets.unionByName(offsets.join(split_parts, [*_KEY, "part"]))
    return with_offsets.selectExpr(
        *_KEY, "first_no", "posexplode(turns) AS (place, t)"
    ).selectExpr(
        "conversation.*",
        "first_no + place AS turn",
        "t.role",
        "t.text",
        "t.turn AS source_turn",
    )


def compute_repair_digests(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, ``audit`` and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. SHA-256 is sequential, so the parts of a split
    conversation are streamed through it in order and never all held in memory at once.
    """
    id_column = repaired.columns[0]
    key = column_named(id_column)
    lines = "array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"
    parts = with_sql_columns(repaired, lines=lines).drop("turns")
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    unsplit_digests = parts.where("whole").select(key, *METRICS, "audit", digest)
    output_schema = unsplit_digests.schema.toNullable()

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation_id, conversation_parts in itertools.groupby(
            rows, itemgetter(id_column)
        ):
            totals, audits, hasher, separator = (
                dict.fromkeys(METRICS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conversation_parts:
                totals = {metric: totals[metric] + part[metric] for metric in METRICS}
                audits.append(part["audit"])
                if part["lines"]:
                    hasher.update((separator + part["lines"]).encode())
                    separator = "\n"
            merged = {"audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
            row = {id_column: conversation_id, **totals, **merged}
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(output_schema))

    sorted_parts = (
        parts.where("NOT whole").repartition(key).sortWithinPartitions(key, "part")
    )
    return unsplit_digests.union(sorted_parts.mapInArrow(merge_parts, output_schema))
