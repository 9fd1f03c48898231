"""Tests that conversation repair finds a minimum-cost edit script. All chat data is synthetic."""

import itertools
import re
from collections import Counter

import pytest

from shelfcast.llm import frames, queries
from shelfcast.llm.repair import repair_conversations
from shelfcast.llm.role_grammar import (
    ACCEPTED,
    BOTTOM,
    Repairer,
    RoleGrammar,
    GraphStructuredStack,
)
from tests.frames import collect_sorted_tuples
from tests.llm.chats import (
    group_by_conversation,
    make_edge_case_turns,
    reference_repair,
    reference_report,
    make_random_turns,
    make_turns_df,
)

# The assistant may call tools before it answers. Ambiguous: an exchange without calls has two parses.
TOOL_CALL_GRAMMAR = (
    ("chat", "exchange"),
    ("chat", "chat exchange"),
    ("exchange", "u a"),
    ("exchange", "u calls a"),
    ("calls", ""),
    ("calls", "calls a t"),
)


def make_invalid_turns():
    texts = [
        "",
        " ",
        None,
        *(f"Text {n}{suffix}" for n in range(12) for suffix in (".", "? ", "")),
    ]
    roles = 3 * ["user", "assistant"] + ["system", "tool", None]
    short_ids = range(100, 300)
    long_ids = range(300, 310)
    rows = make_random_turns(1, short_ids, 7, texts, roles) + make_random_turns(
        2, long_ids, 60, texts, roles
    )
    return make_edge_case_turns() + [
        (c, turn // 2 * 3 if c % 3 else turn, *message) for c, turn, *message in rows
    ]


def brute_force_min_cost(initials, conditions, pattern):
    """Return the minimum (cost, audit) over all turn edits, with up to two inserts per position."""
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for initial, condition in zip(initials, conditions):
        penalty = condition == "t"
        keep_or_relabel = [
            (0 + penalty, "K", initial),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [
            [(3, "D", ""), *([] if condition == "b" else keep_or_relabel)],
            inserts,
        ]
    scripts = (zip(*script) for script in itertools.product(*choices))
    is_valid = re.compile(pattern).fullmatch
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, roles in scripts
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize(
    ("grammar", "pattern"),
    [(RoleGrammar(), "(s?(ua)+)?"), (RoleGrammar(TOOL_CALL_GRAMMAR), "(u(at)*a)+")],
    ids=["alternating", "ambiguous with tools"],
)
def test_parser_finds_minimum_cost_edit_script(grammar, pattern):
    repairer = Repairer(grammar)
    turns = list(itertools.product("suat", "-tb"))
    cases = [case for n in range(3) for case in itertools.product(turns, repeat=n)]
    for case in cases + list(itertools.product(turns, repeat=3))[::61]:
        initials, conditions = ("".join(turn[i] for turn in case) for i in (0, 1))
        repair = repairer.repairs(initials, conditions, BOTTOM, is_last=True)[ACCEPTED]
        assert (repair.cost, repair.audit) == brute_force_min_cost(
            initials, conditions, pattern
        )


def test_report_matches_reference_on_edge_case_and_invalid_rows(spark):
    rows = make_invalid_turns()
    conv_ids_df = spark.createDataFrame([(1,), (77,), (77,)], "conv_id long")
    actual = collect_sorted_tuples(
        queries.repair_report(make_turns_df(spark, rows), conv_ids_df)
    )
    assert Counter(actual) == Counter(
        reference_report(group_by_conversation(rows, [77]))
    )


@pytest.mark.parametrize("block_turns", [1, 5])
def test_small_blocks_and_shuffle_joins_match_reference(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    conversations = group_by_conversation(make_invalid_turns())
    repair = repair_conversations(
        make_turns_df(spark, make_invalid_turns()), block_turns=block_turns
    )
    assert Counter(collect_sorted_tuples(repair.report)) == Counter(
        r[:-1] for r in reference_report(conversations)
    )
    assert Counter(collect_sorted_tuples(repair.turns)) == Counter(
        (conv_id, turn_index, *message)
        for conv_id, turns in conversations.items()
        for turn_index, message in enumerate(reference_repair(turns)[2])
    )


def test_inserts_missing_turn_in_very_long_conversation(spark):
    turns_df = spark.range(30_000).filter("id != 20001")
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = turns_df.selectExpr(
        "0L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    repair = repair_conversations(turns_df)
    assert collect_sorted_tuples(repair.report) == [
        (0, 1, 0, 0, 0, 1, 2, "K" * 20_001 + "I" + "K" * 9_998)
    ]
    assert collect_sorted_tuples(repair.turns.exceptAll(turns_df)) == [
        (0, 20_001, "assistant", "")
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(queries.repair_report(make_turns_df(spark, []))) == []


def test_rejects_unsupported_grammars(spark):
    with pytest.raises(ValueError, match="recursion on the left"):
        GraphStructuredStack([("chat", ""), ("chat", "u a chat")])
    with pytest.raises(ValueError, match="role's initial"):
        GraphStructuredStack([("chat", "user assistant")])
    with pytest.raises(ValueError, match="assignable roles alone"):
        repair_conversations(
            make_turns_df(spark, []), grammar=RoleGrammar((("chat", "s u a"),))
        )
    with pytest.raises(ValueError, match="inserts must have a cost"):
        RoleGrammar(insert_cost=0)
