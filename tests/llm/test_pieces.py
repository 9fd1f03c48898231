"""Tests that the backtracking encoder and the decoder match the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfcast.llm import pieces, queries
from shelfcast.llm.piece_model import PieceModel
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    records,
)

ID_LIST_TYPE = pa.list_(pa.int32())
# Appending a normaliser protobuf message to a model file overrides the fields set in that message.
WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"
SQUEEZING_SPACES = b"\x1a\x02\x20\x01"


def concat_to_list(arrays):
    return pa.concat_arrays(arrays).to_pylist()


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel.from_bytes(content)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.Codec(model)


def test_edge_case_round_trip_matches_sentencepiece(spark, model, library):
    rows = make_edge_case_rows() + [(100, "<s> a▁b ▁ <0x41> <unk></s>  12345 ")]
    actual = records(pieces.decode(pieces.encode(documents(spark, rows), model), model))
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row["token_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["token_ids"])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab the  ▁\n\t.=é語😀\0�", max_size=60) | st.text(), min_size=1)
)
def test_encoding_arbitrary_texts_matches_sentencepiece(codec, library, texts):
    assert concat_to_list(codec.encode(pa.array(texts))) == list(
        map(library.encode, texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.sampled_from([1, 35, 28_705])), min_size=1
    )
)
@example([[197, 1, 131], [197, 131], [1], []])
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, id_lists):
    expected = [library.decode(ids) if ids else "" for ids in id_lists]
    assert concat_to_list(codec.decode(pa.array(id_lists, ID_LIST_TYPE))) == expected


def test_concatenated_pieces_character_runs_and_long_words_match_sentencepiece(
    model, codec, library
):
    rng, vocab = random.Random(0), list(model.ids)
    texts = vocab + [
        "".join(rng.choices(vocab, k=6)).replace(" ", "") for _ in range(3000)
    ]
    texts += [f"x{char * n}y" for char in " =-.*0a" for n in range(70)]
    texts += [
        "a" * 100_001,
        " " * 5000,
        "".join(rng.choices("acgt", k=50_000)),
        "語本" * 900,
    ]
    assert concat_to_list(codec.encode(pa.array(texts))) == library.encode(texts)


def test_invalid_utf8_replacement_matches_sentencepiece(codec, library):
    # Deliberately corrupted UTF-8.
    invalid_utf8 = [b"a\xe2\x82 b", b"\xff\x80z \xed\xa0\x80"]
    texts = pa.array(invalid_utf8).view(pa.string())
    assert concat_to_list(codec.encode(texts)) == list(
        map(library.encode, invalid_utf8)
    )


@pytest.mark.parametrize("seed", range(20))
def test_splitter_matches_bpe_merges_with_unordered_and_tied_scores(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))): rng.randrange(6)
        for _ in range(25)
    }
    splitter = pieces.WordSplitter(scores)
    for length in range(60):
        tokens = rng.choices("aaabbbc", k=length)
        word = "".join(tokens)
        while merges := [
            (-scores[tokens[i] + tokens[i + 1]], i)
            for i in range(len(tokens) - 1)
            if tokens[i] + tokens[i + 1] in scores
        ]:
            _, i = min(merges)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        assert splitter.split(word) == tokens


def test_supports_model_without_leading_space(content):
    model_proto = content + WITHOUT_LEADING_SPACE
    library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = ["one two", " one", "", "  "]
    actual = concat_to_list(
        pieces.Codec(PieceModel.from_bytes(model_proto)).round_trip(pa.array(texts))
    )
    assert actual == [
        {"token_ids": library.encode(text), "decoded": text} for text in texts
    ]


def test_rejects_lossy_models_and_unknown_ids(content, codec):
    with pytest.raises(ValueError, match="drops repeated spaces"):
        PieceModel.from_bytes(content + SQUEEZING_SPACES)
    assert concat_to_list(codec.decode(pa.array([None, []], ID_LIST_TYPE))) == ["", ""]
    for unknown_id in (32_000, -1, None):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            concat_to_list(codec.decode(pa.array([[300, unknown_id]], ID_LIST_TYPE)))


def test_empty_input_returns_no_rows(spark, model):
    assert records(pieces.encode_and_decode(documents(spark, []), model)) == []


def test_query_hashes_token_ids_and_decoded_texts(spark, small_dir, library):
    docs_df = queries.read_table(spark, small_dir, "documents")
    for row in records(
        queries.sentence_pieces(spark, small_dir).join(docs_df, "doc_id", "right")
    ):
        ids = library.encode(row["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )
