"""Tests that suffix arrays and repeated-substring removal match brute-force results."""

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries, repeats
from shelfcast.llm import suffix_array as sorting
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.suffix_array import permuted_common_prefixes, build_suffix_array
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
)

SYMBOL_LIST_STRATEGY = st.lists(
    st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=60
)


def reference_remove_repeats(texts, window_size):
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(d[i : i + window_size]) for i in range(len(d) - window_size + 1)]
        for d in encoded
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    results = []
    for data, hashes in zip(encoded, hashes_by_text):
        is_removed = np.zeros(len(data), bool)
        for i, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                is_removed[i : i + window_size] = True
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append((spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes()))
    return results


def assert_matches_reference(actual, window_size):
    spans = [
        [[span["start"], span["stop"]] for span in row["removed"]] for row in actual
    ]
    expected = reference_remove_repeats([row["text"] for row in actual], window_size)
    assert list(zip(spans, (row["kept_bytes"] for row in actual))) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(SYMBOL_LIST_STRATEGY, st.integers(1, 6), SYMBOL_LIST_STRATEGY)
def test_suffix_and_lcp_arrays_match_naive_sort(period, n_periods, tail):
    text = period * n_periods + tail
    suffixes = build_suffix_array(np.array(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert permuted_common_prefixes(np.array(text), suffixes)[suffixes].tolist() == [
        0,
        *lcp,
    ]


def test_edge_cases_and_skewed_anchors_match_brute_force(spark):
    passage = generate_text(50, 200)
    other = generate_text(51, 200)
    texts = [
        f"{generate_text(n, 30)} {passage[: 380 + 3 * n]} {generate_text(9 * n, 30)}"
        for n in range(30, 60)
    ]
    texts += [
        f"x{other[:400]}x",
        f"y{other[:400]}y",
        f"x{other[500:899]}x",
        f"y{other[500:899]}y",
    ]
    texts += [
        f"á{other[900:1299]}á",
        f"é{other[900:1299]}é",
        "a" * 400,
        "b" * 401,
        "cd" * 40_000,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    rows += 2 * [
        (200, f"{generate_text(200, 8)} {passage}"),
        (None, f"{generate_text(201, 8)} {passage}"),
    ]
    actual = records(
        remove_repeats(documents(spark, rows), shard_bytes=5000, max_variants=4)
    )
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    assert_matches_reference(actual, 400)


def test_duplicate_rows_lose_all_text_when_anchors_are_skewed(spark):
    passage = generate_text(5000, 200)[:1000]
    texts = [generate_text(n, 30)[:100] + passage for n in range(3000)]
    duplicate_rows = [(n if n % 2 else None, text) for n, text in enumerate(texts[:40])]
    rows = 2 * duplicate_rows + list(enumerate(texts[40:], 40))
    actual = records(remove_repeats(documents(spark, rows)))
    assert len(actual) == len(rows)
    assert sum(row["kept_bytes"] == b"" for row in actual) == 2 * len(duplicate_rows)
    assert_matches_reference(actual, 400)


def test_removes_nothing_without_a_suffix_array_match(spark, monkeypatch):
    rows = [(n, generate_text(1, 200)) for n in range(4)] + 2 * [
        (9, generate_text(2, 200))
    ]
    monkeypatch.setattr(
        repeats, "permuted_common_prefixes", lambda _, suffixes: np.zeros_like(suffixes)
    )
    assert [
        row["removed"] for row in records(remove_repeats(documents(spark, rows)))
    ] == [[]] * 6


def test_induced_sort_handles_long_byte_runs_in_few_steps(monkeypatch):
    calls, original_append = [], sorting._append
    monkeypatch.setattr(
        sorting, "_append", lambda *args: calls.append(original_append(*args))
    )
    text = np.repeat([1, 0, 1, 2, 1], [2000, 1, 3000, 1500, 700])
    expected = sorted(
        range(len(text)), key=lambda i: text[i:].astype(np.uint8).tobytes()
    )
    assert build_suffix_array(text).tolist() == expected
    assert len(calls) < 100


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeats(documents(spark, []), min_bytes=5)) == []


def test_query_matches_brute_force(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    actual = records(
        queries.repeated_strings(spark, small_dir).join(docs_df, "doc_id", "right")
    )
    for row, (spans, kept_bytes) in zip(
        actual, reference_remove_repeats([row["text"] for row in actual], 400)
    ):
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(kept_bytes),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
