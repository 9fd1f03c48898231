"""Tests that every corpus pipeline stage is reflected in the final token ids."""

import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import bpe, frames, queries
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    make_documents_table,
    split_words,
)


def test_all_stages_apply_with_broadcast_disabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    # The password is a dummy value for this test.
    rows = make_edge_case_rows() + [
        (100, generate_text(100, 200) + " password=Xk29fhQp7", "en", "s0"),
        (101, generate_text(100, 200) + " again", "en", "s0"),
        (102, generate_text(102, 200).replace(" ", " | "), "en", "s0"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = records(bpe.decode(result_df, queries.load_vocabulary(spark)))

    copy_counts = Counter((row["doc_id"], row["decoded"].decode()) for row in actual)
    assert {doc_id for doc_id, _ in copy_counts} == {
        None,
        6,
        7,
        8,
        9,
        *range(11, 22),
        100,
    }
    assert (
        copy_counts[100, generate_text(100, 200) + " [SECRET]"]
        == max(copy_counts.values())
        == 2
    )
    assert all(row["n_chars"] == len(row["decoded"].decode()) for row in actual)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual)
    actual.sort(key=lambda row: row["mix_position"])
    word_counts = (len(split_words(row["decoded"].decode())) for row in actual)
    assert [row["mix_position"] for row in actual] == list(accumulate(word_counts))
    assert_extra_columns_preserved(actual)


def test_quality_filter_keeps_other_language_with_custom_stop_words(spark, tmp_path):
    words = generate_text(1, 90, "ка ло ми ну ра со те".split()).split()
    text = " и ".join(word for word in words if not word.isascii())
    docs_df = documents(spark, [(1, text)])
    assert corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path)).count() == 0
    assert (
        corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path), ["и"]).count()
        == 1
    )


def test_redaction_preserves_unfiltered_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    actual = records(corpus_pipeline.redact_secrets(spark, docs_df, str(tmp_path)))
    assert Counter((r["doc_id"], r["text"]) for r in actual) == Counter(
        r[:2] for r in make_edge_case_rows()
    )
    assert list(actual[0]) == docs_df.columns
    assert_extra_columns_preserved(actual)


def test_mixing_samples_only_edge_case_rows_with_words(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    actual = records(corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)))
    max_counts = Counter(
        row[:2] for row in 2 * make_edge_case_rows() if split_words(row[1])
    )
    assert (
        Counter()
        < Counter((row["doc_id"], row["text"]) for row in actual)
        <= max_counts
    )
    assert list(actual[0]) == [*docs_df.columns, "mix_position"]
    assert_extra_columns_preserved(actual)


def test_only_null_and_empty_texts_encode_to_zero_tokens(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    actual = records(corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)))
    expected = Counter((row[0], bool(row[1])) for row in make_edge_case_rows())
    assert Counter((row["doc_id"], row["n_tokens"] > 0) for row in actual) == expected
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("extra", ["note", "decoded", "Decoded"])
def test_token_ids_decode_to_original_text(spark, tmp_path, extra):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(extra, F.lit("kept"))
    actual = records(corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)))
    expected = [
        (r[0], hashlib.sha256((r[1] or "").encode()).hexdigest())
        for r in make_edge_case_rows()
    ]
    assert Counter((row["doc_id"], row["decoded_sha256"]) for row in actual) == Counter(
        expected
    )
    assert list(actual[0]) == [
        *docs_df.drop("text").columns,
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert all(row[extra] == "kept" for row in actual)


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    added_columns = ["mix_position", "token_ids", "n_tokens", "decoded_sha256"]
    assert result_df.columns == ["doc_id", "lang", "source", "n_chars", *added_columns]
    assert result_df.count() == 0
