"""Synthetic test conversations and pure-Python reference implementations of their operators."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "position",
    "depth",
    "node",
    "content",
    "place",
    "block",
    "audit",
    "cost",
    "a.b",
)


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of turns with extra columns that operators must ignore."""
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    turns_df = spark.createDataFrame(table).repartition(3)
    return turns_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_random_turns(
    seed: int, conv_ids: range, max_turns: int, texts: list, roles: list
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, max_turns))
    ]


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicates, gaps and edge-case texts."""
    long_text = "so " * 100_000
    return [
        (-7, 0, "user", "Hi."),
        (1, None, "user", "Hi."),
        (1, None, "assistant", "Hello 😀!"),
        (1, 5, None, None),
        (1, 9, "", ""),
        (2, 0, "user", "Hi."),
        (2, 0, "user", "Hi."),
        (2, 0, "user", "Hi again"),
        (2, 4, "assistant", "Yes? \t\r\n\x0b\x0c"),
        (3, 0, "user", long_text + "a."),
        (4, 0, "user", long_text + "a."),
        (4, 1, "😀", "\x1c"),
        (4, 2, "😀", "No.\xa0"),
        (5, 0, "user", long_text + "b."),
        (6, 0, "us", "erHi."),
        (6, 1, "agent", " \n"),
        (2**62, 0, "user", "Hi."),
        (None, 0, "user", "Hi."),
        (None, None, "system", "Be brief."),
    ]


def group_by_conversation(rows: list[tuple], conv_ids=()) -> dict:
    """Map each conversation ID to its sorted ``(turn, role, text)`` tuples."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
        )
        for conv_id, turns in conversations.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(conversations: dict) -> list[tuple]:
    """Compute the expected report row for each trie node by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turn[1:] for turn in turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def get_subtree(prefix):
        return [
            prefix,
            *(node for child in children[prefix] for node in get_subtree(child)),
        ]

    def get_non_null_ids(prefix):
        return sorted(
            conv_id for conv_id in ids_by_prefix[prefix] if conv_id is not None
        )

    return [
        (
            min(get_non_null_ids(prefix), default=None),
            len(prefix),
            min(get_non_null_ids(prefix[:-1]), default=None) if prefix else None,
            len(ids_by_prefix[prefix]),
            len(children[prefix]),
            sum(not children[node] for node in get_subtree(prefix)),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in get_subtree(prefix)
                if n
            ),
            sha256(
                ",".join(
                    str(c)
                    for c in get_non_null_ids(prefix)
                    if len(conversations[c]) == len(prefix)
                )
            ),
        )
        for prefix in ids_by_prefix
    ]


def reference_violations(turns: list[tuple]) -> list[str | None]:
    violations = []
    for index, (_, role, text) in enumerate(turns):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not stripped:
            violations.append("blank")
        elif (role, text) in [turn[1:] for turn in turns[:index]]:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
    return violations


def reference_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns, by backward dynamic programming."""
    violations = reference_violations(turns)
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def solve(index, prev_role, n_inserted):
        candidates = (
            [(0, "", ())] if index == len(turns) and prev_role in ("", "a") else []
        )

        def add_candidate(cost, edit, new_turns, *next_state):
            if suffix := solve(*next_state):
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], (*new_turns, *suffix[2]))
                )

        expected_role = "assistant" if prev_role == "u" else "user"
        if n_inserted < 3:
            add_candidate(
                2, "I", [(expected_role, "")], index, expected_role[0], n_inserted + 1
            )
        if index < len(turns):
            (_, role, text), penalty = turns[index], violations[index] == "truncated"
            add_candidate(3, "D", [], index + 1, prev_role, 0)
            if violations[index] not in ("blank", "duplicate"):
                add_candidate(
                    2 + penalty,
                    "R",
                    [(expected_role, text)],
                    index + 1,
                    expected_role[0],
                    0,
                )
                if role and role[0] in transitions[prev_role]:
                    add_candidate(
                        0 + penalty, "K", [(role, text)], index + 1, role[0], 0
                    )
        return min(candidates, default=None)

    for index in reversed(range(len(turns))):
        solve(index, "", 0)
    return solve(0, "", 0)


def reference_report(conversations: dict) -> list[tuple]:
    rows = []
    for conv_id, turns in conversations.items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            reference_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        role_pairs = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
        n_invalid_transitions = sum(
            pair not in ("su", "ua", "au") for pair in role_pairs
        )
        cost, edit_script, repaired = reference_repair(turns)
        digest = sha256("\n".join(map(":".join, repaired)))
        rows.append(
            (
                conv_id,
                n_gaps,
                *violation_counts,
                n_invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return rows
