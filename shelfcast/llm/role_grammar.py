"""Minimum-cost repair of role sequences using generalised LR (GLR) parsing.

All candidate parses of a conversation advance together on a graph-structured stack (Tomita, 1985),
where each vertex is an LR state on top of a shared parent vertex. A parse forks at every conflict
and every possible delete, role reassignment or insert. Parses that reach the same stack top accept
the same continuations, so only the one with the lowest (cost, audit) is kept. This makes the
running time linear in the number of turns.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# Turn condition codes.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
# Stack top ids for the empty stack and for an accepted parse.
BOTTOM, ACCEPTED = 0, -1

_Rule = tuple[str, tuple[str, ...]]
_State = frozenset[tuple[_Rule, int]]


@dataclass(frozen=True)
class RoleGrammar:
    """A grammar of valid role sequences and the cost of each edit.

    Each rule pairs a nonterminal with its right-hand side, and the first nonterminal is the start
    symbol. Symbols without a rule are terminals (role initials). Rules may be ambiguous, but
    repetition must use left recursion. Only ``assignable`` roles can be inserted or assigned to
    existing turns.
    """

    rules: tuple[tuple[str, str], ...] = (
        ("conversation", ""),
        ("conversation", "dialogue"),
        ("dialogue", "exchange"),
        ("dialogue", "s exchange"),
        ("dialogue", "dialogue exchange"),
        ("exchange", "u a"),
    )
    assignable: tuple[str, ...] = ("user", "assistant")
    rerole_cost: int = 2
    delete_cost: int = 3
    insert_cost: int = 2
    truncated_cost: int = 1

    def __post_init__(self) -> None:
        if (
            self.insert_cost < 1
            or min(self.rerole_cost, self.delete_cost, self.truncated_cost) < 0
        ):
            raise ValueError("inserts must have a cost, and no cost may be negative")
        if len({role[:1] for role in self.assignable} - {""}) < len(self.assignable):
            raise ValueError("assignable roles need initials of their own")


class Transition(NamedTuple):
    """A sequence of edits leading to stack top ``top``, with the initials of the assigned ``roles``.

    ``audit`` is either the string of edit codes or an integer rank with the same sort order.
    """

    cost: int
    audit: str | int
    roles: str
    top: int


# Maps each stack top to the transitions available for a turn or a block of turns.
Step = Mapping[int, Sequence[Transition]]


def find_min_cost_paths(
    entry: int, steps: Iterable[Step]
) -> dict[int, list[Transition]]:
    """Return the lowest (cost, audit) path to each stack top reachable from ``entry`` via ``steps``.

    Audits of the same turns are never prefixes of each other, so each parse only needs to store its
    audit's rank. Comparing two parses therefore takes constant time regardless of their length.
    """
    frontier = {entry: (0, 0, None)}
    for step in steps:
        best_by_top = {}
        for top, (cost, rank, backpointer) in frontier.items():
            for transition in step.get(top, ()):
                weight = (cost + transition.cost, (rank, transition.audit))
                if (
                    transition.top not in best_by_top
                    or weight < best_by_top[transition.top][:2]
                ):
                    best_by_top[transition.top] = (*weight, (transition, backpointer))
        audits = sorted({audit for _, audit, _ in best_by_top.values()})
        frontier = {
            top: (cost, audits.index(audit), backpointer)
            for top, (cost, audit, backpointer) in best_by_top.items()
        }
    return {
        top: _reconstruct_path(backpointer)
        for top, (_, _, backpointer) in frontier.items()
    }


class GraphStructuredStack:
    """All reachable parser stacks for a grammar, stored with shared lower vertices.

    ``shifts`` maps each stack top to its valid ``(role, next_top)`` pairs.
    """

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self._rules = [(lhs, tuple(rhs.split())) for lhs, rhs in rules]
        self._goal: _Rule = ("", (rules[0][0],))
        symbols = {symbol for _, rhs in self._rules for symbol in rhs}
        self.roles = sorted(symbols - {lhs for lhs, _ in rules})
        if any(len(role) > 1 for role in self.roles):
            raise ValueError(
                f"a part without a rule must be a role's initial: {self.roles}"
            )
        self._vertices: list[tuple[_State, int | None]] = [
            (self._closure({(self._goal, 0)}), None)
        ]

        self.shifts: dict[int, list[tuple[str, int]]] = {}
        pending = [BOTTOM]
        while pending:
            if (top := pending.pop()) not in self.shifts:
                self.shifts[top] = list(self._shifted(top))
                pending.extend(next_top for _, next_top in self.shifts[top])

    def accepts(self, top: int) -> bool:
        """Return whether a conversation may end at this stack top."""
        return any(
            (self._goal, 1) in self._vertices[vertex][0]
            for vertex in self._reduced(top)
        )

    def neighbours(self) -> set[str]:
        """Return the pairs of role initials that may be adjacent."""
        all_shifts = {shift for shifts in self.shifts.values() for shift in shifts}
        return {
            role + next_role
            for role, top in all_shifts
            for next_role, _ in self.shifts[top]
        }

    def _shifted(self, top: int) -> Iterator[tuple[str, int]]:
        for vertex in self._reduced(top):
            for role in self.roles:
                if (next_top := self._push(vertex, role)) is not None:
                    yield role, next_top

    def _reduced(self, top: int) -> list[int]:
        """Return ``top`` and every stack top reachable from it by reductions."""
        reachable = [top]
        for vertex in reachable:
            for (lhs, rhs), dot in sorted(self._vertices[vertex][0]):
                if lhs and dot == len(rhs):
                    next_top = self._push(self._path_down(vertex)[dot], lhs)
                    if next_top not in reachable:
                        reachable.append(next_top)
        return reachable

    def _push(self, parent: int, symbol: str) -> int | None:
        items = self._vertices[parent][0]
        kernel = {
            (rule, dot + 1)
            for rule, dot in items
            if rule[1][dot : dot + 1] == (symbol,)
        }
        if not kernel:
            return None
        state = self._closure(kernel)
        if (state, parent) not in self._vertices:
            if any(
                self._vertices[vertex][0] == state for vertex in self._path_down(parent)
            ):
                raise ValueError(
                    "the rules nest without bound; repeat by recursion on the left"
                )
            self._vertices.append((state, parent))
        return self._vertices.index((state, parent))

    def _path_down(self, vertex: int | None) -> list[int]:
        return (
            []
            if vertex is None
            else [vertex, *self._path_down(self._vertices[vertex][1])]
        )

    def _closure(self, items: set[tuple[_Rule, int]]) -> _State:
        next_symbols = {rhs[dot] for (_, rhs), dot in items if dot < len(rhs)}
        expanded = items | {
            (rule, 0) for rule in self._rules if rule[0] in next_symbols
        }
        return frozenset(items) if expanded == items else self._closure(expanded)


class Repairer:
    """Finds minimum-cost edits over a grammar's graph-structured stack."""

    def __init__(self, grammar: RoleGrammar) -> None:
        self.grammar = grammar
        self.stacks = GraphStructuredStack(grammar.rules)
        self._assignable = {role[0] for role in grammar.assignable}
        self._step = cache(self._turn_step)
        self._last_step = {
            top: _select_best_transitions(self._endings(top))
            for top in self.stacks.shifts
        }

    def repairs(
        self, initials: str, conditions: str, entry: int, is_last: bool
    ) -> dict[int, Transition]:
        """Return the minimum-cost edits for a block starting at ``entry``, keyed by exit stack top.

        The last block of a conversation can only end at ``ACCEPTED``.
        """
        steps = [*map(self._step, initials, conditions), *[self._last_step] * is_last]
        return {
            top: Transition(
                sum(transition.cost for transition in path),
                "".join(transition.audit for transition in path),
                "".join(transition.roles for transition in path),
                top,
            )
            for top, path in find_min_cost_paths(entry, steps).items()
        }

    def _turn_step(self, initial: str, condition: str) -> Step:
        return {
            top: _select_best_transitions(self._edits(top, initial, condition))
            for top in self.stacks.shifts
        }

    def _edits(self, entry: int, initial: str, condition: str) -> Iterator[Transition]:
        """Yield every transition that consumes one turn, optionally preceded by inserts."""
        grammar = self.grammar
        for cost, audit, roles, top in self._inserts(entry):
            yield Transition(cost + grammar.delete_cost, audit + DELETE, roles, top)
            if condition in (BLANK, DUPLICATE):
                continue
            cost += grammar.truncated_cost * (condition == TRUNCATED)
            for role, next_top in self.stacks.shifts[top]:
                if role == initial:
                    yield Transition(cost, audit + KEEP, roles, next_top)
                elif role in self._assignable:
                    yield Transition(
                        cost + grammar.rerole_cost,
                        audit + REROLE,
                        roles + role,
                        next_top,
                    )

    def _endings(self, entry: int) -> Iterator[Transition]:
        for transition in self._inserts(entry):
            if self.stacks.accepts(transition.top):
                yield transition._replace(top=ACCEPTED)

    def _inserts(self, entry: int) -> Iterable[Transition]:
        """Return the shortest, possibly empty, insert sequence to each reachable stack top."""
        best_by_top = {}
        queue = [Transition(0, "", "", entry)]
        while queue:
            transition = heapq.heappop(queue)
            if transition.top not in best_by_top:
                best_by_top[transition.top] = transition
                cost = transition.cost + self.grammar.insert_cost
                audit = transition.audit + INSERT
                for role, next_top in self.stacks.shifts[transition.top]:
                    if role in self._assignable:
                        heapq.heappush(
                            queue,
                            Transition(cost, audit, transition.roles + role, next_top),
                        )
        return best_by_top.values()


def _select_best_transitions(transitions: Iterable[Transition]) -> list[Transition]:
    """Keep the lowest (cost, audit) transition to each stack top."""
    return list(
        {
            transition.top: transition
            for transition in sorted(transitions, reverse=True)
        }.values()
    )


def _reconstruct_path(backpointer: tuple | None) -> list[Transition]:
    path = []
    while backpointer:
        transition, backpointer = backpointer
        path.append(transition)
    return path[::-1]
