"""Tests that the SQL BPE tokenizer matches tiktoken and round-trips text."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import bpe, queries
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    records,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def concat_to_list(arrays):
    return pa.concat_arrays(arrays).to_pylist()


def make_tiktoken_encoder(vocabulary):
    ranks = {row["bytes"]: row["token"] for row in vocabulary.tokens.to_pylist()}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_vocabulary(spark)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, expected):
    rows = make_edge_case_rows() + [(100, "It's  <|endoftext|>\n\n we'll   12345 ")]
    actual = records(
        bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    )
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row["token_ids"] == expected(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab t's1 \n\t.é語😀 \x1c\x85", max_size=40), min_size=1, max_size=20
    )
)
def test_random_texts_match_tiktoken(codec, expected, texts):
    assert concat_to_list(codec.encode(pa.array(texts))) == list(map(expected, texts))


def test_pretokenization_matches_tiktoken_across_unicode_versions(codec, expected):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer_chars = [
        char for char in regex.findall(r"[\p{L}\p{N}]", all_chars) if not char.isalnum()
    ]
    texts = [f"a{char}'s 1{char}'ll" for char in [*newer_chars, *all_chars[::997]]]
    assert concat_to_list(codec.encode(pa.array(texts))) == list(map(expected, texts))


def test_null_and_empty_texts_encode_to_no_tokens(codec):
    assert concat_to_list(codec.encode(pa.array([None, ""]))) == [[], []]


def test_very_long_words_match_tiktoken(codec, expected):
    letters = "".join(random.Random(0).choices("abcdeinrst", k=5000))
    texts = ["a" * 20_001, "x" + "=" * 5000, " " * 3000 + "a", "7" + "0" * 3001]
    texts += ["語本" * 900, letters]
    assert concat_to_list(codec.encode(pa.array(texts))) == list(map(expected, texts))


def test_long_words_are_batched_into_few_recursive_queries(
    codec, expected, monkeypatch
):
    rng = random.Random(0)
    calls = []
    original_contract = codec._contract
    monkeypatch.setattr(
        codec, "_contract", lambda batch: calls.append(1) or original_contract(batch)
    )
    texts = ["".join(rng.choices("acgt", k=300)) for _ in range(2000)]
    assert concat_to_list(codec.encode(pa.array(texts))) == list(map(expected, texts))
    assert len(calls) < 10


@pytest.mark.parametrize("seed", range(3))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    vocabulary = bpe.Vocabulary.from_ranks(
        BYTE_VOCABULARY | {t: n for n, t in enumerate(tokens, 256)}
    )
    texts = ["".join(rng.choices("ab", k=n)) for n in [*range(1, 40), 257, 700]] + [
        "ab" * 300
    ]
    actual = concat_to_list(bpe.Codec(vocabulary).encode(pa.array(texts)))
    assert actual == list(map(make_tiktoken_encoder(vocabulary), texts))


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    assert concat_to_list(codec.decode(pa.array([None, []], pa.list_(pa.int32())))) == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        concat_to_list(codec.decode(pa.array([[1, 99_999]], pa.list_(pa.int32()))))
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert records(bpe.encode_and_decode(documents(spark, []), vocabulary)) == []


def test_byte_bpe_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, expected):
    docs_df = queries.read_table(spark, small_dir, "documents")
    for row in records(
        queries.byte_bpe(spark, small_dir).join(docs_df, "doc_id", "right")
    ):
        ids = expected(row["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()
