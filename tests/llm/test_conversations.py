"""Tests for turn ordering and the conversation CLI commands. All chat data is synthetic."""

from collections import Counter

import pytest

from shelfcast.llm.__main__ import main
from shelfcast.llm.conversations import rank_turns, join_turn_texts
from tests.frames import collect_sorted_tuples
from tests.llm.chats import group_by_conversation, make_edge_case_turns, make_turns_df


@pytest.mark.parametrize(
    "local_turns", [1, 3, 1024], ids=["most long", "some long", "none long"]
)
def test_turn_order_is_independent_of_long_conversation_threshold(spark, local_turns):
    turns_df = make_turns_df(spark, make_edge_case_turns())
    ranked_df = join_turn_texts(rank_turns(turns_df, local_turns), turns_df)
    actual = collect_sorted_tuples(
        ranked_df, "conv_id", "position", "n_turns", "turn", "role", "text"
    )
    assert Counter(actual) == Counter(
        (conv_id, position, len(conv_turns), *turn)
        for conv_id, conv_turns in group_by_conversation(make_edge_case_turns()).items()
        for position, turn in enumerate(conv_turns, 1)
    )


def test_cli_repairs_conversations_and_builds_trie(spark, tmp_path):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (2, 7, "user", "Hi.")]
    make_turns_df(spark, rows).write.parquet(f"{tmp_path}/raw/conversations.parquet")
    repaired_path = f"{tmp_path}/conversations.parquet"
    trie_path = f"{tmp_path}/trie.parquet"
    main(["repaired_turns", "--tables", f"{tmp_path}/raw", "--output", repaired_path])
    main(["conversation_trie", "--tables", str(tmp_path), "--output", trie_path])
    assert collect_sorted_tuples(spark.read.parquet(trie_path), "depth", "n_convs") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
