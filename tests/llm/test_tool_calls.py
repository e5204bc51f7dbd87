"""All chat turns and tools in these tests are synthetic."""

import json
import random

from tallymill.llm.json_schema import compile_schema_rules, violations
from tallymill.llm.tool_calls import link_tool_calls, build_transcripts

STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string"}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "additionalProperties": False,
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA},
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"]},
    },
}


def call(call_id, name="route", **fields):
    return (
        f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields})}</tool_call>"
    )


def result(call_id, content="ok"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def run_link_tool_calls(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df = turns_df.selectExpr("*", "1 AS place", "2 AS call_id", "3 AS message")
    schemas = [("route", json.dumps(ROUTE_SCHEMA))] * 2
    tools_df = spark.createDataFrame(schemas, "name string, parameters string")
    return link_tool_calls(turns_df, tools_df)


def summarise_messages(messages_df):
    sorted_messages = messages_df.orderBy("conv_id", "position").collect()
    return [
        (message.kind, message.call_id, *message.problems)
        for message in sorted_messages
    ]


def collect_violations(spark, pairs):
    df = spark.createDataFrame(pairs, "value string, schema string")
    df = df.selectExpr(
        "parse_json(value) AS value", f"{compile_schema_rules('schema')} AS rules"
    )
    return [row[0] for row in df.selectExpr(violations("value", "rules")).collect()]


def test_schema_violations(spark):
    cases = [
        (
            {
                "stops": [{"city": "A", "x": 1}],
                "seats": 2.0,
                "mode": None,
                "note": None,
            },
            [],
        ),
        ({"seats": "2"}, ["wrong_type:$.seats"]),
        ({"seats": 2.5, "note": True}, ["wrong_type:$.note", "wrong_type:$.seats"]),
        ({"seats": 10}, ["out_of_range:$.seats"]),
        ({"seats": None}, ["wrong_type:$.seats"]),
        ({"mode": "2"}, ["not_in_enum:$.mode"]),
        ({"speed": 1}, ["unexpected:$.speed"]),
        (
            {"stops": [{}, {"city": 5}]},
            ["missing:$.stops[0].city", "wrong_type:$.stops[1].city"],
        ),
        ([], ["wrong_type:$"]),
    ]
    pairs = [(json.dumps(value), json.dumps(ROUTE_SCHEMA)) for value, _ in cases]
    actual = collect_violations(
        spark, [*pairs, (None, "{}"), ("1", None), ("1", "{oops")]
    )
    assert actual == [*(errors for _, errors in cases), [], [], []]


def test_bounds_handle_boundary_values_and_ignore_other_types(spark):
    cases = [
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, [0.5, "0", True], [0, 1]),
        ({"minLength": 2, "maxLength": 3}, ["ab", "😀\n😀", 7, [1]], ["a", "abcd"]),
        ({"minItems": 1, "maxItems": 2}, [[0], [0, 0], "", {}], [[], [0, 0, 0]]),
    ]
    pairs, expected = [], []
    for schema, valid, invalid in cases:
        pairs += [(json.dumps(value), json.dumps(schema)) for value in valid + invalid]
        expected += [[]] * len(valid) + [["out_of_range:$"]] * len(invalid)
    assert collect_violations(spark, pairs) == expected


def test_rules_for_ambiguous_property_names_do_not_collide(spark):
    inner = {"properties": {"b": {"const": 1}}}
    schema = json.dumps(
        {"properties": {"a": inner, "a.b": {"const": 2}, "items": {"const": None}}}
    )
    values = [
        {"a": {"b": 1}, "a.b": 2, "items": None},
        {"a": {"b": 1}, "a.b": 1, "items": [2]},
    ]
    actual = collect_violations(
        spark, [(json.dumps(value), schema) for value in values]
    )
    assert actual == [[], ["not_const:$.a.b", "not_const:$.items"]]


def test_schema_refs_combinators_and_patterns(spark):
    number = {"type": "number"}
    text = {"type": "string", "pattern": "^[A-Z]{3}$"}
    tree = {"properties": {"n": number, "kids": {"items": {"$ref": "#"}}}}
    optional = {"anyOf": [{"$ref": "#/$defs/a~1b%20c"}, {"type": "null"}]}
    stops = {"$defs": {"a/b c": STOP_SCHEMA}, "items": optional, "title": "Stops"}
    nested = {"anyOf": [{"oneOf": [number, {"minimum": 5}]}, {"const": 9}]}
    cases = [
        (text, "EUR", []),
        (text, "euro", ["off_pattern:$"]),
        (
            tree,
            {"kids": [{"kids": [{"n": 1}, {"n": "x"}]}]},
            ["wrong_type:$.kids[0].kids[1].n"],
        ),
        (
            stops,
            [None, {"city": "A"}, {"city": 1}, 2],
            ["fails_anyOf:$[3]", "fails_anyOf:$[2]"],
        ),
        *((nested, value, []) for value in (1, 9, "text")),
        (nested, 7, ["fails_anyOf:$"]),
        ({"allOf": [number, {"not": {"const": 3}}]}, 3, ["fails_not:$"]),
        ({"additionalProperties": number}, {"a": 1, "b": "x"}, ["wrong_type:$.b"]),
        ({"properties": {"a": False, "b": True}}, {"a": 1, "b": 1}, ["wrong_type:$.a"]),
        (
            {"anyOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "null"},
            1,
            ["wrong_type:$"],
        ),
        (
            {"$ref": "other.json", "pattern": "("},
            "x",
            ["unchecked:$ref", "unchecked:pattern"],
        ),
        ({"anyOf": [{"uniqueItems": True}]}, [1, 1], ["unchecked:uniqueItems"]),
    ]
    pairs = [(json.dumps(value), json.dumps(schema)) for schema, value, _ in cases]
    assert collect_violations(spark, pairs) == [errors for *_, errors in cases]


def reference_summary(turns):
    """Yield the expected :func:`summarise_messages` output for one conversation.

    Each turn is either the call ID of a result or a list of (call ID, dependencies) pairs.
    """
    result_ids = [turn for turn in turns if isinstance(turn, str)]
    call_ids = {
        call_id for turn in turns if isinstance(turn, list) for call_id, _ in turn
    }
    seen_calls, seen_results = set(), set()
    for turn in turns:
        if isinstance(turn, str):
            errors = ["orphan_result"] * (turn not in call_ids)
            errors += ["repeated_result"] * (turn in seen_results)
            yield from [("result", turn, *errors)] * bool(errors)
            seen_results.add(turn)
            continue
        pending, resolved, known_ids = dict(turn), [], seen_calls | set(dict(turn))
        while ready := [
            call_id for call_id, deps in pending.items() if not pending.keys() & deps
        ]:
            resolved += [(call_id, pending.pop(call_id)) for call_id in ready]
        for call_id, deps in [*resolved, *pending.items()]:
            errors = {
                "repeated_call_id": call_id in seen_calls,
                "unanswered_call": call_id not in result_ids,
                "dependency_cycle": call_id in pending,
                "unmet_dependency": not known_ids >= set(deps),
            }
            yield "call", call_id, *(
                error for error, applies in errors.items() if applies
            )
            yield from [("result", call_id)] * (
                call_id in result_ids and call_id not in seen_calls
            )
            seen_calls.add(call_id)


def test_random_logs_match_reference_implementation(spark):
    rng = random.Random(4)
    call_ids = list("abcdefghij")

    def generate_turn():
        sampled_ids = rng.sample(call_ids, rng.randint(1, 8))
        calls = [
            (call_id, rng.choices(call_ids, k=rng.choice([0, 1, 1, 2])))
            for call_id in sampled_ids
        ]
        return rng.choice([calls, *rng.choices(call_ids, k=3)])

    def format_turn(turn):
        if isinstance(turn, str):
            return "tool", result(turn)
        return "assistant", "".join(
            call(call_id, depends_on=deps) for call_id, deps in turn
        )

    logs = [[generate_turn() for _ in range(rng.randint(1, 14))] for _ in range(150)]
    rows = [
        (n, i, *format_turn(turn))
        for n, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    assert summarise_messages(run_link_tool_calls(spark, rows)) == [
        row for log in logs for row in reference_summary(log)
    ]


def test_long_dependency_chain_is_sorted_and_keeps_calls_with_results(spark):
    chain = "".join(
        call(f"c{n}", depends_on=[f"c{n - 1}"][:n]) for n in reversed(range(5000))
    )
    rows = [(1, 0, "user", "Go."), (1, 1, "assistant", chain)]
    rows += [(1, 2 + n, "tool", result(f"c{n}", n)) for n in range(5000)]
    parts = (
        build_transcripts(run_link_tool_calls(spark, rows)).orderBy("part").collect()
    )
    assert len(parts) == 10 and not any(part.problems for part in parts)
    chunks = [json.loads(part.json)["messages"] for part in parts]
    assert all(chunk[0]["role"] != "tool" == chunk[-1]["role"] for chunk in chunks)
    contents = [
        message["content"]
        for chunk in chunks
        for message in chunk
        if message["role"] == "tool"
    ]
    assert contents == list(range(5000))


def test_preserves_unknown_fields_and_truncated_calls(spark):
    truncated = 'So: <tool_call>{"id":"z","na'
    malformed = call("x", depends_on="y")
    result_json = json.dumps(
        {"tool_call_id": "y", "output": "the answer", "is_error": True}
    )
    rows = [
        (1, 0, "assistant", call("y", type="function")),
        (1, 1, "tool", result_json),
    ]
    rows += [
        (1, 2, "assistant", truncated),
        (1, 3, "assistant", malformed),
        (1, 4, "tool", '["[x]"]'),
    ]
    actual = run_link_tool_calls(spark, rows).orderBy("position").collect()
    call_message, result_message, *rest = (json.loads(row.message) for row in actual)
    assert call_message["tool_calls"][0]["extra"] == {"type": "function"}
    assert result_message["extra"] == {"is_error": True, "output": "the answer"}
    assert [message["content"] for message in rest] == [
        truncated,
        malformed[11:-12],
        '["[x]"]',
    ]
    expected_errors = [
        [],
        [],
        ["malformed_call"],
        ["malformed_call"],
        ["malformed_result"],
    ]
    assert [row.problems[:1] for row in actual] == expected_errors


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    calls = (
        call("c", depends_on=["b", "a"])
        + call("b", depends_on=["a"])
        + call("a")
        + call("d")
    )
    rows = [(1, 0, "user", "Plan it."), (1, 1, "assistant", f"On it. {calls}")]
    rows += [(1, 2 + n, "tool", result(call_id)) for n, call_id in enumerate("dcba")]
    rows += [
        (1, 6, "assistant", call("e", depends_on=["c"])),
        (1, 7, "tool", result("e")),
    ]
    assert summarise_messages(run_link_tool_calls(spark, rows)) == [
        ("text", None),
        ("text", None),
        *((kind, call_id) for call_id in "adbce" for kind in ("call", "result")),
    ]


def test_transcript_is_canonical_json(spark):
    arguments = '{ "stops": [ {"z": 1.50, "city": "K\\u00f6ln"} ],\n "note": null }'
    rows = [
        (1, 0, "user", 'Say "hi"\n😀'),
        (1, 1, "assistant", call("a", arguments=arguments)),
        (1, 2, "tool", result("a", {"b": [1, None], "a": "x"})),
    ]
    tool_call = {"id": "a", "name": "route", "arguments": json.loads(arguments)}
    messages = [
        {"role": "user", "content": rows[0][3]},
        {"role": "assistant", "tool_calls": [tool_call]},
        dict(
            role="tool",
            tool_call_id="a",
            name="route",
            content={"b": [1, None], "a": "x"},
        ),
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert build_transcripts(run_link_tool_calls(spark, rows)).collect() == [
        (1, 0, 3, 1, [], json.dumps({"messages": messages}, **json_options))
    ]


def test_reports_every_error(spark):
    turns = [
        ("assistant", call("a", depends_on=["b"]) + call("b", depends_on=["a"])),
        ("tool", result("a")),
        ("tool", result("a", "again")),
        ("assistant", call("a", "fly", depends_on=["later"])),
        (
            "assistant",
            call("later", arguments={"seats": 0}) + "<tool_call>{oops</tool_call>",
        ),
        ("tool", result("later")),
        ("tool", "plain words"),
    ]
    rows = [
        *((1, n, *turn) for n, turn in enumerate(turns)),
        (2, 0, "tool", result("b")),
    ]
    assert summarise_messages(run_link_tool_calls(spark, rows)) == [
        ("call", "a", "dependency_cycle"),
        ("result", "a"),
        ("call", "b", "unanswered_call", "dependency_cycle"),
        ("result", "a", "repeated_result"),
        ("call", "a", "repeated_call_id", "unmet_dependency", "unknown_tool"),
        ("call", "later", "out_of_range:$.seats"),
        ("result", "later"),
        ("call", None, "malformed_call", "unanswered_call"),
        ("result", None, "malformed_result"),
        ("result", "b", "orphan_result"),
    ]


def test_handles_null_duplicate_and_oversized_rows(spark):
    long_text = call("a", arguments={"note": "<b>" * 200_000}) + "<tool_call>" * 20_000
    rows = [
        (None, 1, "assistant", long_text),
        (None, 1, "tool", result("a")),
        (None, None, None, None),
    ]
    rows += [(2, 0, "assistant", call("a")), (2, 1, "tool", result("a"))] * 2
    assert summarise_messages(run_link_tool_calls(spark, rows)) == [
        ("text", None, "missing_role", "missing_turn"),
        ("text", None, "malformed_call"),
        *(
            (kind, "a")
            for kind in ("call", "result", "call", "call", "result", "result")
        ),
    ]


def test_turn_exceeding_json_parser_limit_is_not_truncated(spark):
    num_chars = 21_000_000
    turn_exprs = (
        "1L AS conv_id",
        "0L AS turn",
        "'user' AS role",
        f"repeat('a', {num_chars} + id) AS text",
    )
    tools_df = spark.createDataFrame([], "name string, parameters string")
    messages_df = link_tool_calls(spark.range(1).selectExpr(*turn_exprs), tools_df)
    envelope_length = len('{"content":"","role":"user"}')
    assert messages_df.selectExpr("length(message)").collect() == [
        (num_chars + envelope_length,)
    ]


def test_result_exceeding_json_parser_limit_is_linked_and_preserved(spark):
    long_expr = "repeat('a', 21000000 + id)"
    turn_exprs = (
        f"'{call('a')}'",
        f"replace('{result('a', '*')}', '*', {long_expr})",
        long_expr,
    )
    role_expr = "if(id = 0, 'assistant', 'tool') AS role"
    text_expr = f"elt(int(id) + 1, {', '.join(turn_exprs)}) AS text"
    turns_df = spark.range(3).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, text_expr
    )
    tools_df = spark.createDataFrame(
        [("route", "{}")], "name string, parameters string"
    )
    actual_df = link_tool_calls(turns_df, tools_df).selectExpr(
        "position", "call_id", "problems", "length(message) > 21000000"
    )
    assert sorted(actual_df.collect()) == [
        (0, "a", [], False),
        (1, "a", ["unparsed_result"], True),
        (2, None, ["malformed_result"], True),
    ]


def test_large_conversation_is_split_into_parts(spark, as_if_huge):
    rows = [(1, n, "assistant", call(f"c{n}")) for n in range(40)]
    rows += [(1, 99 - n, "tool", result(f"c{n}", n)) for n in range(40)]
    parts = (
        build_transcripts(run_link_tool_calls(spark, rows), max_messages=30)
        .orderBy("part")
        .collect()
    )
    assert [(part.messages, part.problems) for part in parts] == [
        (30, []),
        (30, []),
        (20, []),
    ]
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [message["content"] for message in messages[1::2]] == list(range(40))


def test_empty_input_returns_no_transcripts(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []
