"""Shortest-path search over the lattice of edits that make a sequence of turns valid.

A node pairs the number of turns consumed with a state of the grammar
``(system? (user assistant)+)?``. Tasks receive each turn only as a two-letter code: the initial of
its role followed by the initial of its fault.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)

# Maps (state, role initial) to the next state when a turn is kept.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

Node = tuple[int, int]
# (tail, label, cost, head). Labels are unique among a node's outgoing edges.
Edge = tuple[Node, Any, int, Node]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; retaining a truncated turn adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )


class _Frontier:
    """One direction of a bidirectional Dijkstra search, advanced one node at a time."""

    def __init__(self, origin: Node, adjacency: dict[Node, list]):
        self.steps, self.heap = adjacency, [(0, origin)]
        self.settled: dict[Node, int] = {}

    def radius(self) -> float:
        """Return the distance to the nearest unsettled node."""
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else math.inf

    def advance(self, other: _Frontier) -> list[tuple[int, Node, Node]]:
        """Settle the nearest node and return its edges into ``other`` with their path costs."""
        distance, node = heapq.heappop(self.heap)
        self.settled[node], crossing_edges = distance, []
        for _, cost, neighbor in self.steps[node]:
            if neighbor not in self.settled:
                heapq.heappush(self.heap, (distance + cost, neighbor))
            if neighbor in other.settled:
                crossing_edges.append(
                    (distance + cost + other.settled[neighbor], node, neighbor)
                )
        return crossing_edges


def find_shortest_path(
    edges: Iterable[Edge], source: Node, target: Node
) -> tuple[int, list] | None:
    """Return the cost and labels of the shortest path, or None if the target is unreachable.

    Runs bidirectional Dijkstra until the sum of the two radii *strictly* exceeds the best cost. By
    then, every shortest path has an edge crossing between the two searches. Ties go to the
    lexicographically smallest path, chosen label by label to avoid enumerating the paths.
    """
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    for tail, label, cost, head in edges:
        outgoing[tail].append((label, cost, head))
        incoming[head].append((label, cost, tail))
    forward = _Frontier(source, outgoing)
    reverse = _Frontier(target, incoming)
    forward.advance(reverse)
    best_cost, crossings, frontier = math.inf, [], reverse
    while True:
        for total, current, neighbor in frontier.advance(
            forward if frontier is reverse else reverse
        ):
            crossings.append((total, current if frontier is forward else neighbor))
            best_cost = min(best_cost, total)
        forward_radius = forward.radius()
        reverse_radius = reverse.radius()
        if (
            forward_radius + reverse_radius > best_cost
            or forward_radius + reverse_radius == math.inf
        ):
            break
        frontier = forward if forward_radius <= reverse_radius else reverse
    if best_cost == math.inf:
        return None

    # Propagate distances to the target back through the forward halves of the shortest paths.
    cost_to_go = dict(reverse.settled)
    path_nodes = {tail for total, tail in crossings if total == best_cost}
    pending = list(path_nodes)
    while pending:
        source_distance = forward.settled[node := pending.pop()]
        cost_to_go[node] = best_cost - source_distance
        for _, cost, tail in incoming[node]:
            if (
                tail not in path_nodes
                and forward.settled.get(tail) == source_distance - cost
            ):
                path_nodes.add(tail)
                pending.append(tail)
    labels, node = [], source
    while node != target:
        tight_edges = (
            edge
            for edge in outgoing[node]
            if cost_to_go.get(edge[2]) == cost_to_go[node] - edge[1]
        )
        label, _, node = min(tight_edges)
        labels.append(label)
    return best_cost, labels


def _iter_edit_edges(letters: str, costs: EditCosts, closes: bool) -> Iterator[Edge]:
    """Yield lattice edges labelled with the initials of the edit and any role it assigns."""
    num_turns = len(letters) // 2
    for state in STATES:
        expected_role = "a" if state == AFTER_USER else "u"
        next_state = _TRANSITIONS[state, expected_role]
        # Only the final run may insert after its last turn; otherwise the next run handles it.
        for position in range(num_turns + closes):
            yield (position, state), ("I", expected_role), costs.insert, (
                position,
                next_state,
            )
        for position, (role, fault) in enumerate(zip(letters[::2], letters[1::2])):
            node = (position, state)
            penalty = costs.truncated * (fault == "t")
            yield node, ("D", ""), costs.delete, (position + 1, state)
            if fault not in "bd":
                yield node, ("R", expected_role), costs.rerole + penalty, (
                    position + 1,
                    next_state,
                )
                if (state, role) in _TRANSITIONS:
                    yield node, ("K", ""), penalty, (
                        position + 1,
                        _TRANSITIONS[state, role],
                    )
        if closes and state in (START, AFTER_ASSISTANT):
            yield (num_turns, state), ("", ""), 0, (num_turns, DONE)


def plan_edits(
    letters: str, entry_state: int, exit_state: int, costs: EditCosts
) -> dict | None:
    """Return the ``cost``, ``audit`` and output ``turns`` of the best repair between two states.

    Each output turn has a ``source`` index into the input turns, a new role ``initial``, or both.
    """
    target = (len(letters) // 2, exit_state)
    path = find_shortest_path(
        _iter_edit_edges(letters, costs, exit_state == DONE), (0, entry_state), target
    )
    if path is None:
        return None
    (cost, labels), turns, position = path, [], 0
    for edit, initial in labels:
        if edit in ("I", "K", "R"):
            turns.append(
                {"source": None if edit == "I" else position, "initial": initial}
            )
        position += edit != "I"
    return {"cost": cost, "audit": "".join(edit for edit, _ in labels), "turns": turns}


def passages(letters: str, opens: bool, closes: bool, costs: EditCosts) -> list[dict]:
    """Return a run's transition cost for each feasible entry and exit state, sorted by audit."""
    plans = [
        (plan["audit"], entry_state, exit_state, plan["cost"])
        for entry_state in ([START] if opens else STATES)
        for exit_state in ([DONE] if closes else STATES)
        if (plan := plan_edits(letters, entry_state, exit_state, costs))
    ]
    return [
        dict(entry=entry_state, leave=exit_state, cost=cost)
        for _, entry_state, exit_state, cost in sorted(plans)
    ]


def choose_passages(runs: list[list[dict]]) -> list[dict]:
    """Select one transition from each run's :func:`passages` to form the best overall repair.

    No audit of a run is a prefix of another, so comparing the ranks of consecutive runs is
    equivalent to comparing the full audits.
    """
    edges = (
        (
            (position, transition["entry"]),
            rank,
            transition["cost"],
            (position + 1, transition["leave"]),
        )
        for position, transitions in enumerate(runs)
        for rank, transition in enumerate(transitions)
    )
    _, ranks = find_shortest_path(edges, (0, START), (len(runs), DONE))
    return [transitions[rank] for transitions, rank in zip(runs, ranks)]
