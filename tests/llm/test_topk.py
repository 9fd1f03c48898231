"""Tests that histogram-based selection returns the exact top-k matches, even with tied scores."""

import math

import numpy as np
import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.topk import quantize, top_k
from tests.compare import assert_rows_equal, run_sql


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "'extra' AS score", "'extra' AS query")


def reference_top_k(query_rows, corpus_rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = [row for row in corpus_rows if row[0] != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_ties_duplicates_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.integers(-9, 10, (600, 3)).tolist()
    rows = [
        (7 * n - 900, [9, 9, 9] if n % 3 else random_vectors[n]) for n in range(600)
    ]
    rows += [(5000, []), (5001, [9]), (5002, [-9, -9, -9, 4]), (5002, [-9, -9, -9, 4])]
    query_rows = rows[:9] + rows[-4:-1]
    invalid_rows = [(None, [99, 99, 99]), (6000, None), (6001, [99, None, 99])]
    corpus_df = make_vectors_df(spark, rows + invalid_rows)
    result_df = top_k(
        make_vectors_df(spark, query_rows * 2 + invalid_rows),
        corpus_df,
        n_bins=32,
        block_values=24,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        query_rows, rows, 10
    )


def test_fewer_than_k_candidates_are_all_returned_with_exact_large_scores(spark):
    rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 2]),
        (2, [2**30 + 1, 3]),
        (3, [-(2**30), 0]),
    ]
    result_df = top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows))
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(rows, rows, 10)


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    empty_df = make_vectors_df(spark, [])
    overflow_df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    assert (
        top_k(empty_df, overflow_df).count()
        == top_k(overflow_df, empty_df).count()
        == 0
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_k(overflow_df, overflow_df)


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, None),
        (2, [None]),
        (3, [math.nan]),
        (4, [-math.inf]),
    ]
    result_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert list(map(tuple, result_df.collect())) == [(0, [512, -1])]


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.TOP_INNER_PRODUCTS_SQL)
    assert_rows_equal(queries.exact_top_k(spark, medium_dir), expected)
