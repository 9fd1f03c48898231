"""Tests that source mixes meet their targets, stay proportional and are independent of row order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_hash
from shelfcast.llm import queries
from shelfcast.llm.mixing import plan_mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    records,
    split_words,
)


def make_equal_length_documents(**counts):
    sources = [
        None if name == "null" else name for name, n in counts.items() for _ in range(n)
    ]
    return [(n, "word " * 10, "en", source) for n, source in enumerate(sources)]


def test_unused_budget_of_exhausted_sources_is_redistributed(spark):
    """Sources B, a, c and null have weights 3, 1, 2 and 3 and share 9000 words; B and c are exhausted."""
    docs_df = documents(spark, make_equal_length_documents(B=20, a=210, c=70, null=300))
    usage = records(queries.plan_default_mix(docs_df).usage())
    words_by_source = Counter()
    for row in usage:
        words_by_source[row["source"]] += row["taken"]
    targets = {"B": 400, "a": 1800, "c": 1400, None: 5400}
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert words_by_source == targets
    assert {row["n_copies"] for row in usage if row["source"] == "a"} == {0, 1}

    repartitioned_usage = records(
        queries.plan_default_mix(docs_df.repartition(5, "source")).usage()
    )
    assert sorted(map(str, repartitioned_usage)) == sorted(map(str, usage))


def test_every_prefix_has_target_proportions(spark):
    docs_df = documents(
        spark, make_equal_length_documents(a=200, b=200, unlisted=50, zero=50)
    )
    weights_df = spark.createDataFrame(
        [("a", 0.75), ("b", 0.25), ("zero", 0.0)], ["source", "weight"]
    )
    mixed = records(
        plan_mix(docs_df, weights_df, budget_share=0.4).documents("position")
    )
    mixed.sort(key=lambda row: row["position"])
    assert [row["position"] for row in mixed] == list(range(10, 2001, 10))
    for n in range(4, 201, 4):
        assert Counter(row["source"] for row in mixed[:n]) == {
            "a": 0.75 * n,
            "b": 0.25 * n,
        }
    doc_ids = [row["doc_id"] for row in mixed if row["source"] == "a"]
    assert doc_ids != sorted(doc_ids)


def test_variable_length_documents_follow_weighted_fair_queuing_order(spark):
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    sources = ["a", "b", "b", "b", "c", "c", None, None]
    rows = [
        (n, "w " * (n * n % 97 + 400 * (n == 9)), "en", sources[n % 8])
        for n in range(300)
    ]
    mix = queries.plan_default_mix(documents(spark, rows))
    entries_df = mix.sizes.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit([1, 2]))
    )
    shuffled = records(
        entries_df.withColumn("lot", keyed_hash(["row_key", "epoch"], 42, "mix"))
    )
    shuffled.sort(key=lambda entry: (entry["epoch"], entry["lot"]))

    queues = {
        source: [e for e in shuffled if e["source"] == source] for source in weights
    }
    words_served, expected = Counter(), []
    while True:
        heads = [queue[0] for queue in queues.values() if queue]
        finish_times = [
            (words_served[e["source"]] + e["size"]) / weights[e["source"]]
            for e in heads
        ]
        *_, entry = min((time, e["lot"], e) for time, e in zip(finish_times, heads))
        words_served[entry["source"]] += queues[entry["source"]].pop(0)["size"]
        if words_served.total() > 1.5 * sum(len(split_words(row[1])) for row in rows):
            break
        expected.append((words_served.total(), entry["doc_id"]))
    assert (
        sorted((row["at"], row["doc_id"]) for row in records(mix.documents("at")))
        == expected
    )
    copy_counts = Counter(doc_id for _, doc_id in expected)
    assert all(
        row["taken"] == copy_counts[row["doc_id"]] * row["size"]
        for row in records(mix.usage())
    )


def test_edge_case_row_counts_match_reported_usage(spark):
    docs_df = documents(spark, make_edge_case_rows())
    mix = queries.plan_default_mix(docs_df)
    usage = records(mix.usage())
    mixed = records(mix.documents())
    expected_sizes = Counter(
        (row[0], len(split_words(row[1]))) for row in make_edge_case_rows()
    )
    assert Counter((row["doc_id"], row["size"]) for row in usage) == expected_sizes
    assert all(row["taken"] <= 2 * row["size"] for row in usage)
    assert sum(row["taken"] for row in usage) <= 1.5 * sum(row["size"] for row in usage)
    expected = Counter(
        (r["doc_id"], r["size"]) for r in usage for _ in range(r["n_copies"])
    )
    assert (
        Counter((row["doc_id"], len(split_words(row["text"]))) for row in mixed)
        == expected
    )
    assert list(mixed[0]) == docs_df.columns
    assert_extra_columns_preserved(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_usage(spark, rows):
    usage = records(queries.plan_default_mix(documents(spark, rows)).usage())
    assert [(row["target"], row["taken"]) for row in usage] == [(0.0, 0)] * len(rows)
