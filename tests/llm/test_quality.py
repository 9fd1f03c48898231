"""Tests that quality counts match a reference implementation and each rule flags its target text."""

import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.__main__ import main
from shelfcast.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_on_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n \n<x>",
        "a b a b a b c",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    actual = records(assess_quality(documents(spark, rows)))
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert not row["kept"] or row["n_words"] >= 50


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 200_000
    trigram_hash = F.hash(
        *((F.col("id") + offset).cast("string") for offset in range(3))
    )
    assert (
        spark.range(n_words - 2).select(trigram_hash).distinct().count() < n_words - 2
    )
    text = " ".join(map(str, range(n_words)))
    actual_df = assess_quality(documents(spark, [(0, text), (1, f"{text} 7 8 9 10")]))
    assert dict(actual_df.select("doc_id", "n_repeat_words").collect()) == {0: 0, 1: 8}


def test_each_rule_flags_only_its_target_text(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    cases = {
        "clean": generate_text(0, 50),
        "too_short": generate_text(0, 49),
        "repeated_phrases": " ".join([generate_text(1, 40)] * 2),
        "word_length": " ".join(
            w if len(w) < 4 else w * 4 for w in generate_text(2, 90).split()
        ),
        "symbols": generate_text(3, 80) + " " + "#" * 9,
        "few_stop_words": " ".join(
            word for word in generate_text(4, 120).split() if len(word) > 3
        ),
        "capitals": " ".join(
            w.upper() if len(w) > 3 else w for w in generate_text(5, 90).split()
        ),
        "repeated_lines": "\nmenu\nhome\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\r\n".join(lines),
    }
    docs_df = documents(
        spark, [(n, text, name) for n, (name, text) in enumerate(cases.items())]
    )
    actual = {
        row["lang"]: row["broken_rules"] for row in records(assess_quality(docs_df))
    }
    assert actual == {name: [] if name == "clean" else [name] for name in cases}
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row["lang"] for row in records(filtered_df)] == ["clean"]
    assert (
        filter_by_quality(docs_df, [QualityRule("long", "n_words", high=49)])
        .first()
        .lang
        == "too_short"
    )


def test_empty_input_returns_no_rows(spark):
    assert records(assess_quality(documents(spark, []))) == []


def test_query_agrees_with_labels_without_python_udfs_or_shuffles(spark, medium_dir):
    quality_df = queries.quality_rules(spark, medium_dir)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)
    labelled = records(
        quality_df.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
    )
    assert all(
        row["kept"] for row in labelled if row["quality"] and not row["base_failed"]
    )
    low_quality_kept = [row["kept"] for row in labelled if not row["quality"]]
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)


def test_base_rules_reject_exactly_short_and_repetitive_texts(spark, tmp_path):
    words = [f"w{n}" for n in range(100)]
    boundary_cases = ((49, 0), (50, 0), (75, 25), (74, 25))
    texts = [
        " ".join(words[:n] + words[:n_repeated]) for n, n_repeated in boundary_cases
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = records(queries.quality_rules(spark, str(tmp_path)))
    counts = [(row[0], reference_counts(row[1])) for row in rows]
    expected = [
        (n, c["n_words"] < 50 or 2 * c["n_repeat_words"] > c["n_words"])
        for n, c in counts
    ]
    assert [failed for _, failed in expected[-4:]] == [True, False, False, True]
    assert Counter((row["doc_id"], row["base_failed"]) for row in actual) == Counter(
        expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_cli_writes_quality_results(spark, small_dir, tmp_path, capsys):
    main(
        [
            "quality_rules",
            "--tables",
            small_dir,
            "--output",
            str(tmp_path / "out.parquet"),
        ]
    )
    n_documents = queries.read_table(spark, small_dir, "documents").count()
    assert capsys.readouterr().out == f'{{"n_rows": {n_documents}}}\n'
