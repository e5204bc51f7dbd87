"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random

import pytest

from tallymill.llm import jobs
from tallymill.llm.conversation_repair import (
    TURN_BYTES,
    repair_conversations,
    compute_repair_digests,
    explode_repaired_turns,
)
from tallymill.llm.edit_lattice import (
    DONE,
    START,
    EditCosts,
    find_shortest_path,
    plan_edits,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, sample_dir, read_sample_rows
from tests.llm.plain_repair import VALID_ROLE_SEQUENCE, build_reports
from tests.support import assert_rows

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
TEXTS = ["Hi.", "Why?", "cut off", "Done! \t\n", "", " \x0b", None, " ", "é。"]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    extra_cols = [
        *CONFLICTING_COLUMNS,
        "conversation",
        "part",
        "position",
        "fault",
        "turns",
        "cost",
    ]
    return turns_df.coalesce(2).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_cols)
    )


def random_rows(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            None if rng.random() < 0.05 else rng.randrange(2 * max_turns),
            rng.choice(ROLES),
            rng.choice(TEXTS) if rng.random() < 0.4 else f"Line {rng.random()}.",
        )
        for conv_id in [None, *range(num_conversations)]
        for _ in range(rng.randint(1, max_turns))
    ]


def enumerate_repairs(turn_codes, costs, initials="", num_inserts=0):
    """Yield the cost and audit of every valid edit script."""
    if not any(
        VALID_ROLE_SEQUENCE.fullmatch(initials + rest) for rest in ("", "a", "ua")
    ):
        return
    if not turn_codes and VALID_ROLE_SEQUENCE.fullmatch(initials):
        yield 0, ""
    edits = [("I", costs.insert, role) for role in "ua" if num_inserts < 2]
    if turn_codes:
        edits.append(("D", costs.delete, ""))
    if turn_codes and turn_codes[1] in "-t":
        penalty = costs.truncated * (turn_codes[1] == "t")
        edits += [
            ("K", penalty, turn_codes[0]),
            *(("R", costs.rerole + penalty, r) for r in "ua"),
        ]
    for edit, edit_cost, role in edits:
        rest, run_length = (
            (turn_codes, num_inserts + 1) if edit == "I" else (turn_codes[2:], 0)
        )
        for cost, audit in enumerate_repairs(rest, costs, initials + role, run_length):
            yield edit_cost + cost, edit + audit


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 3)]
)
def test_plan_edits_finds_minimum_cost_script(costs):
    code_choices = ["s-", "u-", "a-", "?-", "st", "ut", "at", "ub"]
    for num_turns in range(4):
        for codes in map("".join, itertools.product(code_choices, repeat=num_turns)):
            plan = plan_edits(codes, START, DONE, costs)
            assert (plan["cost"], plan["audit"]) == min(
                enumerate_repairs(codes, costs)
            ), codes


def test_shortest_path_breaks_ties_lexicographically():
    def iter_paths(edges, node):
        if node == 9:
            yield 0, []
        for src, label, cost, dst in edges:
            if src == node:
                yield from (
                    (cost + rest, [label, *path])
                    for rest, path in iter_paths(edges, dst)
                )

    for seed in range(500):
        rng = random.Random(seed)
        edges = [
            (
                src,
                label,
                rng.choice([0, 0, 1, 2]),
                rng.randint(src + 1, min(src + 3, 9)),
            )
            for src in range(9)
            for label in rng.sample("abc", rng.randint(0, 3))
        ]
        assert find_shortest_path(edges, 0, 9) == min(
            iter_paths(edges, 0), default=None
        )


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi, how can"),
        (1, 5, "user", "Bye."),
        (1, 6, "assistant", " "),
        (1, 7, "assistant", "Bye."),
        (1, 8, "user", "Wait!"),
    ]
    (repaired,) = repair_conversations(make_turns_df(spark, rows)).collect()
    assert repaired[:-1] == (1, 0, True, 2, 1, 1, 1, 4, 11, "KKDRKDKKI")
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hi, how can"),
        (5, "user", "Bye."),
        (7, "assistant", "Bye."),
        (8, "user", "Wait!"),
        (None, "assistant", ""),
    ]


def test_edge_cases_match_reference(spark):
    rows = random_rows(1, 300, 9) + [
        (-1, 0, "user", "long " * 400_000),
        (-2, None, None, None),
    ]
    assert_rows(
        compute_repair_digests(repair_conversations(make_turns_df(spark, rows))),
        build_reports(rows),
    )


def test_long_conversations_are_split_and_match_reference(spark, as_if_huge):
    rows = random_rows(2, 40, 40) + random_rows(3, 0, 900)
    rows += [(-1, 7, "user", "Again.")] * 50 + [
        (-2, turn, "user", "") for turn in range(30)
    ]
    rows += [(-3, 0, "system", "Rules.")] + [
        (-3, turn, "user", "") for turn in range(1, 30)
    ]
    rows += [(-3, 30, "user", "x" * 20_000), (-3, 31, "assistant", "Yes.")]
    repaired_df = repair_conversations(
        make_turns_df(spark, rows), part_bytes=6 * TURN_BYTES
    ).cache()
    assert_rows(compute_repair_digests(repaired_df), build_reports(rows))
    parts = repaired_df.select("whole", "audit").collect()
    repaired_turns = explode_repaired_turns(repaired_df).orderBy("turn").collect()
    repaired_df.unpersist()
    for conv_id, *_, digest in build_reports(rows):
        turns = [row for row in repaired_turns if row.conv_id == conv_id]
        assert [row.turn for row in turns] == list(range(len(turns)))
        transcript = "\n".join(f"{row.role}:{row.text}" for row in turns)
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest
    assert {part.whole for part in parts} == {True, False}
    assert max(len(part.audit.replace("I", "")) for part in parts) <= 6


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert (
        compute_repair_digests(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
    assert (
        explode_repaired_turns(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_job_matches_reference_and_shuffles_text_once(spark, capsys):
    digests_df = compute_repair_digests(
        jobs.repaired_conversations(spark, sample_dir())
    )
    digests_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(conversation") == 1
    assert_rows(
        digests_df,
        build_reports(row.values() for row in read_sample_rows("conversations")),
    )
