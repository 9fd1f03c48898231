"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.hyperminhash import HyperMinHash, compute_shingle_sets
from shelfcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    split_words,
)


def reference_shingles(text, n_words):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - n_words, 0) + 1)
    return {tuple(words[i : i + n_words]) for i in starts} - {()}


def brute_force_duplicate_groups(rows, n_words):
    shingles = {doc_id: reference_shingles(text, n_words) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def summary(groups_df):
    return {
        r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
        for r in records(groups_df)
    }


def test_skewed_buckets_and_transitive_chains_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(1, 80)
    chain_words = generate_text(2, 400).split()
    unique_words = [f"w{n}" for n in range(11)]
    texts = [
        f"{passage} {generate_text(seed, rng.randint(7, 30))}"
        for seed in range(100, 220)
    ]
    texts += [
        f"{passage} {generate_text(300 + n // 2, 9)} {generate_text(400 + n, 10)}"
        for n in range(80)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{generate_text(3, 150)} copy{n % 40}" for n in range(100)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:9]),
        "Word",
        "word\n",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=2, tile_side=16
    )
    assert summary(groups_df) == brute_force_duplicate_groups(rows, 2)


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert summary(
        queries.near_duplicate_components(spark, small_dir)
    ) == brute_force_duplicate_groups(rows, 2)


def test_deduplication_keeps_one_edge_case_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated = records(drop_near_duplicates(docs_df))
    retained = Counter((row["doc_id"], row["text"]) for row in deduplicated)
    dropped = Counter(row[:2] for row in make_edge_case_rows()) - retained
    assert dropped == Counter(
        [
            (7, generate_text(7, 100)),
            (10, generate_text(10, 120)),
            (None, generate_text(11, 120)),
        ]
    )
    assert len(deduplicated) == len(make_edge_case_rows()) - 3
    assert list(deduplicated[0]) == docs_df.columns
    assert_extra_columns_preserved(deduplicated)


def test_shingle_counts_match_reference():
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a b",
        "A b c d e",
        "a a a a a a a",
    ]
    actual = compute_shingle_sets(pa.array(texts), 5)
    assert list(map(len, actual)) == [
        len(reference_shingles(text, 5)) for text in texts
    ]


@pytest.mark.parametrize("size", [9, 180, 9000])
def test_estimates_are_unbiased_and_similar_sets_share_a_band(size):
    rng = np.random.default_rng(0)
    sketch = HyperMinHash.for_threshold(0.8)
    sizes = np.array([size])
    hash_pools = list(rng.integers(2**64, size=(400, 2 * size), dtype=np.uint64))
    base, similar, disjoint = (
        sketch.registers([pool[i : i + size] for pool in hash_pools])
        for i in (0, size // 9, size)
    )
    estimates = sketch.similarity(base, similar, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() > sketch.lowest_estimate(0.8)
    assert (
        (base == similar).reshape(400, sketch.n_bands, -1).all(axis=2).any(axis=1).all()
    )
    assert sketch.similarity(base, disjoint, sizes, sizes).mean() == pytest.approx(
        0, abs=1.2e-4
    )


def test_small_sets_pass_prefilter_despite_bucket_collisions():
    sketch = HyperMinHash.for_threshold(0.8)
    offset = 1 << 62
    # The first two hashes collide in one bucket, and the next two collide in another.
    hashes = np.uint64(
        [1 << 10, 1 << 20, offset + (1 << 10), offset + (1 << 20), 2 * offset]
    )
    superset = sketch.registers([hashes])
    subset = sketch.registers([hashes[1:]])
    (estimate,) = sketch.similarity(superset, subset, np.array([5]), np.array([4]))
    assert estimate == pytest.approx(2 / 3, abs=1e-3)
    assert (
        sketch.lowest_estimate(0.8, joint_size=9)
        < estimate
        < sketch.lowest_estimate(0.8)
    )


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*itertools.pairwise(path), (50, 51), (51, 50), (60, 60)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 40), 0) | {51: 50}
