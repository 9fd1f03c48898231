"""Tests that the recursively built trie matches a dict-based reference. All chat data is synthetic."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.prefix_trie import build_prefix_trie
from tests.frames import session_settings, collect_sorted_tuples
from tests.llm.chats import (
    group_by_conversation,
    make_edge_case_turns,
    reference_trie,
    make_random_turns,
    make_turns_df,
)


def make_branching_turns():
    rows = make_edge_case_turns() + make_random_turns(
        1, range(4000, 4200), 9, ["a", "é"], ["user"]
    )
    for length in range(1, 20):
        rows += [(100 + length, turn, "user", "again") for turn in range(length)]
        rows += [(100 + length, 50, "assistant", "bye")] * (length % 3)
    return rows


def find_zero_xor_subset(vectors):
    """Return a bit mask selecting vectors that XOR to 0, found by Gaussian elimination."""
    basis = {}
    for i, vector in enumerate(vectors):
        mask = 1 << i
        while vector.bit_length() in basis:
            basis_vector, basis_mask = basis[vector.bit_length()]
            vector = vector ^ basis_vector
            mask = mask ^ basis_mask
        if not vector:
            return mask
        basis[vector.bit_length()] = vector, mask


def test_edge_cases_and_branches_at_every_depth_match_reference(spark):
    rows = make_branching_turns()
    conv_ids_df = spark.createDataFrame([(1,), (77,), (77,), (78,)], "conv_id long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_sorted_tuples(
            queries.trie_nodes(make_turns_df(spark, rows), conv_ids_df)
        )
    assert Counter(actual) == Counter(
        reference_trie(group_by_conversation(rows, [77, 78]))
    )


@pytest.mark.parametrize("local_height", [1, 4])
def test_conversations_spanning_tasks_match_reference(spark, local_height):
    trie = build_prefix_trie(
        make_turns_df(spark, make_branching_turns()), local_height=local_height
    )
    expected = Counter(
        node[:-1]
        for node in reference_trie(group_by_conversation(make_branching_turns()))
    )
    assert (
        Counter(collect_sorted_tuples(trie.nodes.drop("n_tokens", "node"))) == expected
    )


def test_duplicate_conversations_share_one_path_and_report_saved_tokens(spark):
    turns_df = spark.range(30_000).selectExpr(
        "id div 3 AS conv_id", "id % 3 AS turn", "'user' AS role", "'one two' AS text"
    )
    trie = build_prefix_trie(turns_df, n_tokens=F.size(F.split("text", " ")))
    expected = [(depth, 10_000, 1, 9_999 * 2 * min(4 - depth, 3)) for depth in range(4)]
    assert (
        collect_sorted_tuples(
            trie.nodes, "depth", "n_convs", "n_leaves", "saved_tokens"
        )
        == expected
    )
    end_nodes_df = trie.ends.join(trie.nodes.select("node", "depth"), "node")
    assert collect_sorted_tuples(end_nodes_df, "conv_id", "depth") == [
        (conv_id, 3) for conv_id in range(10_000)
    ]


def test_node_ids_from_one_trie_cannot_forge_a_collision_in_the_next(spark):
    length = 129
    rows = [
        (conv_id, turn, "user", "ab"[conv_id])
        for conv_id in (0, 1)
        for turn in range(length)
    ]
    xor_by_depth = [0] * (length + 1)
    for row in (
        build_prefix_trie(make_turns_df(spark, rows))
        .nodes.filter("depth > 0")
        .collect()
    ):
        xor_by_depth[row.depth] ^= row.node.high % 2**64 << 64 | row.node.low % 2**64
    swap_mask = find_zero_xor_subset(
        parent ^ child for parent, child in pairwise(xor_by_depth)
    )
    rows += [(2, turn, "user", "ab"[swap_mask >> turn & 1]) for turn in range(length)]
    end_nodes_df = build_prefix_trie(make_turns_df(spark, rows)).ends
    assert end_nodes_df.select("node").distinct().count() == 3


def test_all_local_levels_share_one_sort(spark):
    rows = [(1, turn, "user", "again") for turn in range(40)]
    nodes_df = build_prefix_trie(make_turns_df(spark, rows)).nodes
    plan = nodes_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Window [") == 6
        and len(re.findall(r"Sort \[conv_id.*band", plan)) == 1
    )


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = make_turns_df(spark, [])
    assert collect_sorted_tuples(queries.trie_nodes(empty_df)) == []
    actual = collect_sorted_tuples(
        queries.trie_nodes(empty_df, spark.range(2).toDF("conv_id"))
    )
    assert actual == reference_trie({0: [], 1: []})
