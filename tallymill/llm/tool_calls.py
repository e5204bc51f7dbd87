"""Convert chat logs with tool calls into validated messages in canonical JSON.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant calls a
tool with ``<tool_call>{"id": .., "name": .., "arguments": {..}, "depends_on": [ids]}</tool_call>``
anywhere in its text, and a turn with the role ``tool`` responds with the text
``{"tool_call_id": .., "content": ..}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.llm.json_schema import let_sql, compile_schema_rules, violations
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.groups import per_group
from tallymill.operators.joins import HotGroups, Lookup, union_all
from tallymill.scratch import materialize

_CALL = "r'<tool_call>((?:[^<]++|<(?!/?tool_call>))*+)</tool_call>'"
_CALL_KEY = ["conversation", "call_id"]

# Recognised fields. Any others are preserved in ``extra``.
_CALL_FIELDS = ("id", "name", "arguments", "depends_on")
_RESULT_FIELDS = ("tool_call_id", "content")


def _topological_order() -> str:
    """Build SQL for the 1-based indices of a turn's ``calls`` in topological order.

    Calls in or downstream of a cycle are omitted. Runs Kahn's algorithm level by level, checking
    only the dependents of the previous level. Visited calls are tracked in a byte string of flags,
    which can be read and updated without a loop.
    """
    dependents = let_sql(
        "if(first = 0, array(), slice(afters, first, size(afters) - from_end - first + 2))",
        first="int(array_position(befores, i))",
        from_end="int(array_position(backwards, i))",
    )
    candidates = (
        f"sort_array(array_distinct(flatten(transform(state.wave, i -> {dependents}))))"
    )
    next_level = f"filter({candidates}, j -> forall(needs[j - 1], i -> substr(flags, i, 1) = X'01'))"
    next_state = let_sql(
        f"struct(state.done || state.wave AS done, flags AS flags, {next_level} AS wave)",
        flags="aggregate(state.wave, state.flags, (marked, i) -> overlay(marked, X'01', i))",
    )
    sorted_indices = f"""aggregate(
        calls,
        struct(slice(afters, 1, 0) AS done, binary(space(size(calls))) AS flags,
            array_compact(transform(needs, (its, j) -> if(size(its) = 0, j + 1, NULL))) AS wave),
        (state, call) -> if(size(state.wave) = 0, state, {next_state}),
        state -> state.done)"""
    return let_sql(
        sorted_indices,
        ids="calls.call_id",
        needs="""transform(calls, call -> array_remove(
            transform(nvl(call.depends_on, array()), id -> int(array_position(ids, id))), 0))""",
        edges="""sort_array(flatten(transform(needs, (its, j) ->
            transform(its, i -> struct(i AS before, j + 1 AS after)))))""",
        befores="edges.before",
        backwards="reverse(befores)",
        afters="edges.after",
    )


def _named_struct(**fields: str) -> str:
    sorted_fields = ", ".join(f"'{name}', {fields[name]}" for name in sorted(fields))
    return f"named_struct({sorted_fields})"


def _canonical_json(**fields: str) -> str:
    """Build SQL for compact JSON with sorted keys and no null fields. Variant keys are presorted."""
    return f"to_json({_named_struct(**fields)})"


def _problem_array(**conditions: str) -> str:
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({checks}))"


def _body_field(name: str, data_type: str = "string") -> str:
    return f"try_variant_get(body, '$.{name}', '{data_type}')"


def _extra_fields_json(known_fields: tuple[str, ...]) -> str:
    extra_fields = f"map_filter(try_cast(body AS map<string, variant>), (key, _) -> key NOT IN {known_fields})"
    return f"nullif(to_json({extra_fields}), '{{}}')"


def _parse_calls(turns: DataFrame) -> DataFrame:
    """Return one row per call, with a ``place`` sort key that orders each turn topologically."""
    # Arguments may be a JSON object or a JSON-encoded string.
    arguments = f"coalesce(try_parse_json({_body_field('arguments')}), {_body_field('arguments', 'variant')})"
    depends_on = _body_field("depends_on", "array<string>")
    is_malformed = f"""{_body_field("id")} IS NULL OR {_body_field("name")} IS NULL
        OR {depends_on} IS NULL AND {_body_field("depends_on")} IS NOT NULL"""
    bodies_expr = "transform(texts, raw -> try_parse_json(raw))"
    parsed_calls_expr = f"""zip_with(texts, {bodies_expr}, (raw, body) -> struct(
        {_body_field("id")} AS call_id,
        {_body_field("name")} AS name,
        coalesce(to_json({arguments}), '{{}}') AS arguments,
        array_compact({depends_on}) AS depends_on,
        {_extra_fields_json(_CALL_FIELDS)} AS extra,
        if({is_malformed}, raw, NULL) AS raw))"""
    call_turns = turns.filter("role = 'assistant' AND contains(text, '<tool_call>')")
    call_turns = with_sql_columns(
        call_turns, texts=f"regexp_extract_all(text, {_CALL})"
    )
    sorted_calls_expr = """transform(array_union(done, transform(calls, (call, i) -> i + 1)), (i, rank) ->
        struct(
            struct(place.turn, place.digest, 2 * rank + 1 AS step) AS place,
            rank >= size(done) AS cyclic,
            filter(calls[i - 1].depends_on, id -> array_position(own, id) = 0) AS from_other_turns,
            calls[i - 1] AS call))"""
    sorted_calls_expr = let_sql(
        sorted_calls_expr,
        calls=parsed_calls_expr,
        own="calls.call_id",
        done=_topological_order(),
    )
    calls = call_turns.selectExpr("conversation", f"inline({sorted_calls_expr})")
    return calls.select("conversation", "place", "cyclic", "from_other_turns", "call.*")


def _parse_results(turns: DataFrame) -> DataFrame:
    """Parse tool results. Those with no ID, or too large to parse, use their raw text as content."""
    results = with_sql_columns(
        turns.filter("role = 'tool'"), body="try_parse_json(text)"
    )
    call_id = _body_field("tool_call_id")
    text_as_json = "btrim(to_json(array(text)), '[]')"
    return results.selectExpr(
        "conversation",
        "place",
        f"if(body IS NULL, get_json_object(text, '$.tool_call_id'), {call_id}) AS call_id",
        f"{call_id} IS NULL AS unparsed",
        f"if({call_id} IS NULL, {text_as_json}, to_json({_body_field('content', 'variant')})) AS content",
        f"if({call_id} IS NULL, NULL, {_extra_fields_json(_RESULT_FIELDS)}) AS extra",
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result for each conversation and call ID."""
    occurrences = union_all(
        calls.selectExpr(*_CALL_KEY, "struct(place, name) AS called"),
        results.selectExpr(*_CALL_KEY, "place AS answered"),
    )
    agg_exprs = alias_exprs(called="min(called)", answered="min(answered)")
    return occurrences.filter("call_id IS NOT NULL").groupBy(*_CALL_KEY).agg(*agg_exprs)


def _find_unmet_dependencies(calls: DataFrame, links: Lookup) -> DataFrame:
    """Find calls that depend on a call not made in the same turn or an earlier one."""
    dependencies = calls.selectExpr(
        "conversation", "place", "explode(from_other_turns) AS call_id"
    )
    is_met = "(called.place.turn, called.place.digest) <= (place.turn, place.digest)"
    unmet = links.join(dependencies, _CALL_KEY, "left").filter(
        f"called IS NULL OR NOT {is_met}"
    )
    return unmet.selectExpr("conversation", "place", "true AS unmet").distinct()


def _call_messages(calls: DataFrame, links: Lookup, tools: Lookup) -> DataFrame:
    unmet = Lookup.of(_find_unmet_dependencies(calls, links))
    calls = unmet.join(
        links.join(calls, _CALL_KEY, "left"), ["conversation", "place"], "left"
    )
    problems = _problem_array(
        malformed_call="raw IS NOT NULL",
        repeated_call_id="called.place != place",
        unanswered_call="answered IS NULL",
        dependency_cycle="cyclic",
        unmet_dependency="unmet",
        unknown_tool="name IS NOT NULL AND rules IS NULL",
    )
    depends_on = "nullif(sort_array(array_distinct(depends_on)), array())"
    payload_fields = {
        "arguments": "arguments",
        "depends_on": depends_on,
        "extra": "parse_json(extra)",
    }
    call_struct = _named_struct(id="call_id", name="name", **payload_fields)
    message = _canonical_json(
        role="'assistant'",
        content="raw",
        tool_calls=f"if(raw IS NULL, array({call_struct}), NULL)",
    )
    calls = with_sql_columns(
        tools.join(calls, ["name"], "left"), arguments="parse_json(arguments)"
    )
    return calls.selectExpr(
        *_CALL_KEY,
        "place",
        "'call' AS kind",
        f"{message} AS message",
        f"{problems} || {violations('arguments', 'rules')} AS problems",
    )


def _result_messages(results: DataFrame, links: Lookup) -> DataFrame:
    problems = _problem_array(
        malformed_result="call_id IS NULL",
        unparsed_result="call_id IS NOT NULL AND unparsed",
        orphan_result="call_id IS NOT NULL AND called IS NULL",
        repeated_result="answered != place",
    )
    sort_key_after_call = (
        "struct(called.place.turn, called.place.digest, called.place.step + 1 AS step)"
    )
    metadata_json = _canonical_json(
        role="'tool'", tool_call_id="call_id", name="called.name"
    )
    # ``content`` and ``extra`` are already JSON and sort first, so prepend them without reparsing.
    json_members = (
        f"""'"content":' || content, '"extra":' || extra, substr({metadata_json}, 2)"""
    )
    message = f"'{{' || concat_ws(',', {json_members})"
    return links.join(results, _CALL_KEY, "left").selectExpr(
        *_CALL_KEY,
        f"if(called IS NOT NULL AND answered = place, {sort_key_after_call}, place) AS place",
        "'result' AS kind",
        f"{message} AS message",
        f"{problems} AS problems",
    )


def _prose_messages(turns: DataFrame) -> DataFrame:
    text_without_calls = (
        f"if(role = 'assistant', regexp_replace(text, {_CALL}, ''), text)"
    )
    prose = with_column_no_pushdown(
        turns.filter("role IS DISTINCT FROM 'tool'"), "rest", text_without_calls
    )
    prose = with_sql_columns(
        prose, content=r"if(rest = text, text, nullif(btrim(rest, ' \t\r\n'), ''))"
    )
    problems = _problem_array(
        missing_role="role IS NULL",
        missing_turn="place.turn IS NULL",
        malformed_call="role = 'assistant' AND contains(content, 'tool_call>')",
    )
    return prose.filter("content IS NOT NULL").selectExpr(
        "conversation",
        "place",
        "'text' AS kind",
        f"{_canonical_json(role='role', content='content')} AS message",
        f"{problems} AS problems",
    )


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message: ``conv_id, position, turn, kind, call_id, message, problems``.

    ``tools`` holds each tool's ``name`` and ``parameters`` JSON Schema; see :mod:`json_schema`.
    Each turn emits its prose, then its calls ordered by ``depends_on`` and otherwise by position
    in the text. Each call is immediately followed by its result, wherever that was logged. Calls
    and results are joined on conversation and call ID. Very long conversations are numbered in
    blocks.

    Invalid records are retained: ``problems`` flags those that are malformed, schema-invalid,
    duplicated, unanswered, orphaned, cyclic or dependent on a later turn. A truncated call stays in
    the prose as a ``malformed_call``. Unknown call or result fields are preserved in ``extra``. A
    result with a string over the JSON parser's 20 million character limit is still linked, but kept
    as text and flagged as an ``unparsed_result``. For duplicate IDs, the first call is linked to
    the first result.

    Null text is treated as empty, null turns sort first, and null conversation IDs form one
    conversation. Ties between turns are broken by content hash. Rows are not deduplicated, other
    columns are ignored, and empty input produces empty output.
    """
    turns = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn, xxhash64(role, text) AS digest, 0 AS step) AS place",
        "role",
        "coalesce(text, '') AS text",
    )
    schemas = tools.groupBy("name").agg(*alias_exprs(parameters="min(parameters)"))
    rules = schemas.select(
        "name", *alias_exprs(rules=compile_schema_rules("parameters"))
    )
    calls = materialize(_parse_calls(turns))
    results = materialize(_parse_results(turns))
    links = Lookup.of(_match_calls_to_results(calls, results))
    messages = union_all(
        _prose_messages(turns),
        _call_messages(calls, links, Lookup.of(rules)),
        _result_messages(results, links),
    )
    numbered_messages = per_group(
        with_sql_columns(messages, conv_id="conversation.conv_id").drop("conversation"),
        ["conv_id"],
        ["place"],
        lambda df, groups: groups.position(df, "position"),
        HotGroups.find(turns.select("conversation.*"), ["conv_id"]),
    )
    return numbered_messages.select(
        "conv_id", "position", "place.turn", "kind", "call_id", "message", "problems"
    )


def build_transcripts(messages: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Aggregate linked messages into ``{"messages":[..]}``, one row per conversation and ``part``.

    Conversations longer than ``max_messages`` are split into parts to bound the row size. A result
    stays in the same part as its call, so a part can exceed the limit by one message.
    """
    part_expr = f"greatest(position - int(kind = 'result'), 0) div {int(max_messages)}"
    by_part = messages.groupBy("conv_id", *alias_exprs(part=part_expr))
    sorted_messages_expr = (
        "array_join(sort_array(collect_list(struct(position, message))).message, ',')"
    )
    return by_part.agg(
        *alias_exprs(
            messages="count(*)",
            tool_calls="count_if(kind = 'call')",
            problems="sort_array(array_distinct(flatten(collect_set(problems))))",
            json=f"""'{{"messages":[' || {sorted_messages_expr} || ']}}'""",
        )
    )
