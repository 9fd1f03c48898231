"""Tests for the join strategies and the Bloom filter that lets most unmatched rows skip the shuffle."""

from collections import Counter

import pytest

from shelfcast.llm import frames

LIMIT_OVERRIDES = {
    "broadcast": {},
    "filter": {"BROADCAST_ROWS": -1},
    "crowded filter": {"BROADCAST_ROWS": -1, "FILTER_WORDS": 2},
    "shuffle": {"BROADCAST_ROWS": -1, "FILTER_KEYS": -1},
}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limits", LIMIT_OVERRIDES.values(), ids=LIMIT_OVERRIDES)
def test_join_details_matches_plain_join(spark, monkeypatch, limits, how):
    for name, value in limits.items():
        monkeypatch.setattr(frames, name, value)
    skewed_key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id END AS key"
    df = spark.range(600).selectExpr(
        "id % 2 AS _word", skewed_key_expr, "'own' AS _bits"
    )
    details_df = spark.range(0, 700, 7).selectExpr(
        "nullif(id, 14) AS key", "-id AS detail"
    )
    actual_df = frames.join_details(df, details_df, "key", how)
    expected_df = df.join(details_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_details_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 50_000)
    for n_chars, is_broadcast in ((100, True), (1000, False)):
        details_df = spark.range(100).selectExpr(
            "id", f"array(struct(repeat('x', {n_chars}))) AS a"
        )
        plan = (
            frames.join_details(spark.range(500), details_df, "id")
            ._jdf.queryExecution()
            .analyzed()
        )
        assert ("_key_hash" not in plan.toString()) == is_broadcast


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 256)
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(50_000), spark.range(1000), "id"
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert 50_000 - unmatched_df.count() == candidates_df.count() < 1000 + 0.02 * 49_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(10), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)
