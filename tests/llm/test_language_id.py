"""Tests for language identification on held-out texts and for codeword error correction."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language_id import codewords, fit_language_model, identify_language
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
)

# Nine synthetic languages, each sampling its syllables from a shared pool.
SYLLABLE_POOL = ["".join(pair) for pair in itertools.product("bdklmnrstжλ", "aeiouä")]
SYLLABLES_BY_LANGUAGE = {
    f"l{n}": random.Random(n).sample(SYLLABLE_POOL, 15) for n in range(9)
}


def make_labelled_documents(seeds):
    pairs = itertools.product(seeds, SYLLABLES_BY_LANGUAGE)
    return [
        (n, generate_text(seed, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, (seed, lang) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "none"),
        (None, "123", "digits"),
        (None, "words", None),
    ]
    return fit_language_model(
        documents(spark, make_labelled_documents(range(30)) + invalid_rows),
        max_rows=180,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    actual = records(
        identify_language(
            documents(spark, make_labelled_documents(range(30, 40))), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and not row["ambiguous"] for row in actual
    )


def reference_probabilities(text, model):
    """Return sorted (probability, language) pairs using naive n-gram counting and per-bit decoding."""
    words = re.sub(rb"[!-@\[-`{-~]", b" ", text.lower().encode()).split()
    data = b" " + b" ".join(words) + b" "
    counts = Counter()
    for start in range(len(data)):
        ngram_hash = 0
        for byte in data[start : start + 4]:
            ngram_hash = (ngram_hash + byte) * 0x9E3779B9 % 2**32
            counts[ngram_hash >> 20] += 1
    terms = (
        math.sqrt(n / counts.total()) * model.weights[bucket]
        for bucket, n in counts.items()
    )
    margins = model.biases + sum(terms)
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * m))
            for weight, bit, m in zip(bit_weights, codeword, margins)
        )
        for bit_weights, codeword in zip(model.trust, model.codewords)
    ]
    scores = [math.exp(-2 * loss) for loss in losses]
    return sorted(
        (score / sum(scores), lang) for score, lang in zip(scores, model.languages)
    )


def test_predictions_match_reference(spark, model):
    texts = [
        f"{generate_text(n, n % 9 + 1, SYLLABLE_POOL).title()}, 12 {generate_text(n, n % 4)}!"
        for n in range(300)
    ]
    actual = records(
        identify_language(documents(spark, list(enumerate(texts))).coalesce(1), model)
    )
    for row in actual:
        *_, (second_prob, _), (top_prob, lang) = reference_probabilities(
            row["text"], model
        )
        assert (row["lang_pred"], row["ambiguous"]) == (
            lang,
            top_prob - second_prob < 0.5,
        )
        assert row["score"] == pytest.approx(top_prob, abs=1e-4)
    assert {row["ambiguous"] for row in actual} == {False, True}


def test_decode_corrects_bit_errors_and_scores_ties_similarly(model):
    margins = 3 * model.codewords[4]
    margins[:5] *= -1
    assert model.decode(margins).argmax() == 4
    tie_probs = model.decode(3 * (model.codewords[1] + model.codewords[2]))
    assert tie_probs[1] == pytest.approx(tie_probs[2], abs=0.2)


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 33, 100])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codebook = codewords(n_languages)
    assert min((a != b).mean() for a, b in itertools.combinations(codebook, 2)) >= 0.5


def test_edge_case_rows_get_a_language_iff_they_contain_a_letter(spark, model):
    rows = make_edge_case_rows() + [(100, "12 + 34 😀"), (101, "語")]
    actual = records(identify_language(documents(spark, rows), model))
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert (row["lang_pred"] in SYLLABLES_BY_LANGUAGE) == any(
            map(str.isalpha, row["text"] or "")
        )
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "ja", "de")], ("de", 1.0))]
)
def test_model_with_zero_or_one_language_still_predicts(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    [actual] = records(identify_language(documents(spark, [(1, "some text")]), model))
    assert (actual["lang_pred"], actual["score"]) == expected
    assert records(identify_language(documents(spark, []), model)) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    actual = records(
        queries.predicted_languages(spark, medium_dir).join(docs_df, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in actual if row["held_out"]]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in actual
    )
    assert 0.2 < len(is_correct) / len(actual) < 0.3
    assert np.mean(is_correct) > 0.97
