"""Tests that shard sizes follow their weights and that tree changes move as few rows as possible."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.sharding import (
    ShardTree,
    assign_shards,
    with_shard_location,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    records,
)

N_ROWS = 30_000


def compute_shard_assignments(spark, tree):
    return (
        with_shard_location(spark.range(N_ROWS), tree, "id")
        .toArrow()["shard"]
        .to_numpy()
    )


def assert_proportional_to_weights(assignments, weights):
    expected = N_ROWS * np.array(weights) / sum(weights)
    assert np.all(np.abs(np.bincount(assignments) - expected) < 4.5 * np.sqrt(expected))


@pytest.mark.parametrize("n_shards", [1, 4, 15, 16, 17, 40, 41])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards):
    before, after = (
        compute_shard_assignments(spark, ShardTree.uniform(n))
        for n in (n_shards, n_shards + 1)
    )
    assert set(after[before != after]) == {n_shards}
    assert_proportional_to_weights(after, [1] * (n_shards + 1))


def test_increasing_weight_moves_rows_only_to_reweighted_subtree(spark):
    weights = [1.0] * 38
    before = compute_shard_assignments(spark, ShardTree(tuple(weights)))
    weights[5] = 4.0
    after = compute_shard_assignments(spark, ShardTree(tuple(weights)))
    assert_proportional_to_weights(after, weights)
    for span, parent_span in ((16, 64), (4, 16), (1, 4)):
        moved = (before // span != after // span) & (
            before // parent_span == after // parent_span
        )
        assert set(after[moved] // span) == {5 // span}


def reference_shard(key, weights):
    """Return the shard for ``key`` using hierarchical weighted rendezvous hashing.

    Each region has four racks of four shards. Positions beyond ``weights`` are padding
    and are never selected.
    """
    padded_weights = [*weights, *[1.0] * (-len(weights) % 16)]
    spans = (16, 4, 1)

    def hash_score(level, node):
        hash_value = 42
        for fmt, value in (("<i", 42), ("<i", level), ("<i", node), ("<q", key)):
            hash_value = xxhash.xxh64_intdigest(struct.pack(fmt, value), hash_value)
        weight = sum(padded_weights[node * spans[level] :][: spans[level]])
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / weight

    def select_shard(level, nodes):
        """Return ``(score_offset, shard)`` for the lowest-scoring real shard under ``nodes``.

        The offset is relative to the minimum score of ``nodes``, including padding.
        """
        candidates = []
        for node in (node for node in nodes if node * spans[level] < len(weights)):
            children = range(4 * node, 4 * node + 4)
            score_offset, shard = (
                select_shard(level + 1, children) if level < 2 else (0.0, node)
            )
            candidates.append((hash_score(level, node) + score_offset, shard))
        best_score, shard = min(candidates)
        return best_score - min(hash_score(level, node) for node in nodes), shard

    return select_shard(0, range(len(padded_weights) // 16))[1]


@pytest.mark.parametrize("n_shards", [32, 40, 41])
def test_assignments_match_reference_implementation(spark, n_shards):
    weights = tuple(1.0 + shard % 3 for shard in range(n_shards))
    expected = [reference_shard(key, weights) for key in range(1500)]
    assert (
        compute_shard_assignments(spark, ShardTree(weights))[:1500].tolist() == expected
    )


def test_column_colliding_with_partition_column_is_preserved_and_usable_as_key(
    spark, tmp_path
):
    df = spark.range(40).selectExpr("id", "IF(id % 2 = 0, 'EU', 'US') AS region")
    write_shards(df, ShardTree.uniform(40), str(tmp_path / "shards"), key="region")
    written_rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(row["input_region"] for row in written_rows) == {"EU": 20, "US": 20}
    assert len({(row["input_region"], row["shard"]) for row in written_rows}) == 2


def test_edge_case_rows_get_contiguous_slots(spark):
    rows = records(
        assign_shards(documents(spark, make_edge_case_rows()), ShardTree.uniform(5))
    )
    assert len(rows) == len(make_edge_case_rows())
    assert_extra_columns_preserved(rows)
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {r[0] for r in make_edge_case_rows()}
    )


def test_output_is_partitioned_by_region_rack_and_shard(spark, tmp_path):
    write_shards(
        spark.range(2000), ShardTree.uniform(18), str(tmp_path / "shards"), key="id"
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(row["id"] for row in records(written_df)) == list(range(2000))
    partitions = {
        (row["region"], row["rack"], row["shard"]) for row in records(written_df)
    }
    assert partitions == {(shard // 16, shard // 4, shard) for shard in range(18)}


def test_empty_input_returns_no_rows_and_empty_tree_raises(spark):
    assert records(assign_shards(documents(spark, []), ShardTree.uniform(3))) == []
    with pytest.raises(ValueError):
        ShardTree.uniform(0)


def test_query_returns_shard_metadata_for_every_document(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    rows = records(
        queries.hash_tree_shards(spark, medium_dir).join(docs_df, "doc_id", "right")
    )
    assert set(Counter(row["shard"] for row in rows)) == set(range(40))
    for row in rows:
        text_bytes = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 40)
