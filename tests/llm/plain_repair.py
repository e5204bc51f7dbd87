"""Plain-Python reference implementation of conversation repair.

Uses dynamic programming over full audit strings, without graph search or splitting into parts.
"""

import hashlib
import itertools
import re

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen = set()
    for _, role, text in turns:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _extend_plans(plans, edits):
    """Extend each plan by one edit and keep the cheapest plan per state.

    A state is the sequence of role initials, with all complete pairs collapsed into one.
    """
    extended = {}
    for initials, (cost, audit, lines) in plans.items():
        for edit, edit_cost, role, text in edits:
            new_initials = initials if role is None else initials + (role[:1] or "?")
            if any(
                VALID_ROLE_SEQUENCE.fullmatch(new_initials + rest)
                for rest in ("", "a", "ua")
            ):
                state = re.sub("^s?(ua)+", "ua", new_initials)
                new_lines = () if role is None else (f"{role}:{text}",)
                plan = (cost + edit_cost, audit + edit, lines + new_lines)
                extended[state] = min(extended.get(state, plan), plan)
    return extended


def find_best_repair(turns):
    """Return ``(cost, audit, lines)`` for the minimum-cost repair.

    Three consecutive inserts are never optimal, because two restore the state.
    """
    inserts = [("I", 2, role, "") for role in ROLES.values()]

    def extend_with_inserts(plans, edits):
        one_insert_plans = _extend_plans(plans, inserts)
        merged = {}
        for base_plans in (
            plans,
            one_insert_plans,
            _extend_plans(one_insert_plans, inserts),
        ):
            for state, plan in _extend_plans(base_plans, edits).items():
                merged[state] = min(merged.get(state, plan), plan)
        return merged

    plans = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, faults(turns)):
        edits = [("D", 3, None, None)]
        if fault in (None, "truncated"):
            edits += [("K", int(bool(fault)), role, text)]
            edits += [
                ("R", 2 + bool(fault), new_role, text) for new_role in ROLES.values()
            ]
        plans = extend_with_inserts(plans, edits)
    plans = extend_with_inserts(plans, [("", 0, None, None)])
    return min(
        plan
        for initials, plan in plans.items()
        if VALID_ROLE_SEQUENCE.fullmatch(initials)
    )


def build_report(turns):
    """Return the metrics, audit and digest for one conversation's ``(turn, role, text)`` rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    turn_faults = list(faults(turns))
    transitions = (a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns))
    cost, audit, lines = find_best_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(turn_faults.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def build_reports(rows):
    conversations = {}
    for conv_id, *turn in rows:
        conversations.setdefault(conv_id, []).append(turn)
    return [(conv_id, *build_report(turns)) for conv_id, turns in conversations.items()]
