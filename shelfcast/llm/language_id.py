"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier on hashed
byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest
codeword, weighting each classifier by its training accuracy on that language. This makes the
prediction robust to a few bit errors.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_uniform
from shelfcast.llm.batches import flatten_bytes, sliced_udf
from shelfcast.llm.frames import with_struct_fields

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_MAX_NGRAM_LENGTH = 4
# The odd integer nearest to 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B9)
_EXCERPT_WORDS = 12
_MIN_CODEWORD_BITS = 32
# Maximum number of texts per feature matrix during inference.
_MATRIX_ROWS = 256
# Oversampling margin, so that even a quota of one is met with high probability.
_SPARE_ROWS = 30


@dataclass(frozen=True)
class LanguageModel:
    """A -1/+1 codeword and decoding weights per language, plus a linear classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Return, for each text, each classifier's log-odds that its bit is 1."""
        hash_bits = len(self.weights).bit_length() - 1
        features = np.array([compute_ngram_features(text, hash_bits) for text in texts])
        # Unlike matmul, einsum rounds identically regardless of how texts are batched.
        return np.einsum("tf,bf->tb", features, self.weights.T.copy()) + self.biases

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword.

        Any two codewords differ in about half their bits, so twice the difference of their losses
        is the mean log-odds of the classifiers that distinguish them.
        """
        loss = (
            self.trust * np.logaddexp(0, -self.codewords * margins[..., None, :])
        ).sum(axis=-1)
        likelihood = np.exp(2 * (loss.min(axis=-1, keepdims=True) - loss))
        return likelihood / likelihood.sum(axis=-1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 2000,
    hash_bits: int = 12,
    n_steps: int = 100,
    seed: int = 42,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` rows for ``n_steps`` iterations.

    Rows are sampled by hash, with an equal quota per language. Rows with a null ``lang`` or no
    letters are ignored, and duplicates count once. Each row yields two training examples, its full
    text and a short excerpt, each with ``2 ** hash_bits`` features.
    """
    valid_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER.pattern))
    )
    n_texts = F.approx_count_distinct("text")
    lang_counts = dict(
        valid_df.groupBy("lang").agg(n_texts).limit(max_rows + 1).collect()
    )
    if len(lang_counts) > max_rows:
        raise ValueError("max_rows must allow one row per language")
    languages = tuple(sorted(lang_counts))
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codebook, codebook, np.zeros((1 << hash_bits, 0)), np.zeros(0)
        )

    def featurize(texts: pa.Array) -> pa.Array:
        pairs = ([text, _sample_excerpt(text)] for text in texts.to_pylist())
        rows = (
            np.float16([compute_ngram_features(text, hash_bits) for text in pair])
            for pair in pairs
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    sample_df = _sample_per_language(
        valid_df, lang_counts, max_rows // len(languages), seed
    )
    sample_df = sample_df.select(
        "lang", "lot", sliced_udf(featurize, "binary")("text").alias("profiles")
    )
    train_table = sample_df.toArrow().sort_by(
        [("lang", "ascending"), ("lot", "ascending")]
    )
    feature_bytes, _ = flatten_bytes(train_table["profiles"].combine_chunks())
    features = (
        feature_bytes.view(np.float16).reshape(-1, 1 << hash_bits).astype(np.float32)
    )
    labels = np.repeat(
        [languages.index(lang) for lang in train_table["lang"].to_pylist()], 2
    )

    weights, biases = _fit_logistic(features, codebook[labels], n_steps)
    is_correct = (features @ weights + biases) * codebook[labels] > 0
    n_correct = np.array(
        [is_correct[labels == label].sum(axis=0) + 1 for label in range(len(languages))]
    )
    return LanguageModel(
        languages,
        codebook,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
        biases,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_margin``. Ties
    are broken by language name. Predictions use the full text and no other column, so duplicate
    rows get the same result. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Empty input yields empty output, and an input column
    that conflicts with an output column is renamed to ``input_<name>``.
    """
    lang_codes = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        valid_indices = [
            i for i, text in enumerate(texts) if text and _LETTER.search(text)
        ]
        probs = np.zeros((len(texts), len(lang_codes)))
        for indices in batched(valid_indices if model.languages else [], _MATRIX_ROWS):
            probs[indices, 1:] = model.decode(
                model.margins([texts[i] for i in indices])
            )
        top_two = np.sort(probs)[:, -2:]
        is_ambiguous = (np.ptp(top_two, axis=1) < min_margin) | (top_two[:, -1] == 0)
        predictions = (
            lang_codes.take(probs.argmax(axis=1)),
            top_two[:, -1],
            is_ambiguous,
        )
        return pa.StructArray.from_arrays(
            predictions, ["lang_pred", "score", "ambiguous"]
        )

    predict_udf = sliced_udf(
        predict_batch, "struct<lang_pred: string, score: double, ambiguous: boolean>"
    )
    return with_struct_fields(docs, predict_udf("text"))


def codewords(n_languages: int) -> np.ndarray:
    """Build one -1/+1 codeword per language; any two differ in at least half their bits.

    Uses an exhaustive code (every binary split) for a small number of languages, and rows of a
    Hadamard matrix otherwise.
    """
    row_indices = np.arange(n_languages)[:, None]
    if 2 ** (n_languages - 1) <= _MIN_CODEWORD_BITS:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> row_indices
    else:
        length = max(_MIN_CODEWORD_BITS, 1 << (n_languages - 1).bit_length())
        bits = np.bitwise_count(np.arange(1, length) & row_indices)
    codebook = 1 - 2 * (bits & 1).astype(np.float32)
    return codebook[:, np.abs(codebook.sum(axis=0)) < n_languages]


def compute_ngram_features(text: str, hash_bits: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams (a unit vector)."""
    words = text.lower().encode().translate(_TO_SPACES).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(1 << hash_bits, np.float32)
    ngram_hashes = np.zeros(len(data) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + data[offset:]) * _GOLDEN_RATIO_32
        counts += np.bincount(ngram_hashes >> (32 - hash_bits), minlength=len(counts))
    return np.sqrt(counts / counts.sum())


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], quota: int, seed: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, taking those with the lowest hashes.

    Rows are downsampled to about twice the quota before the shuffle, so that no single task has to
    process all rows of a language.
    """
    n_rows = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        df.withColumn("lot", keyed_uniform(["text"], seed, "language"))
        .filter(F.col("lot") * n_rows <= 2 * quota + _SPARE_ROWS)
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= quota)
    )


def _sample_excerpt(text: str) -> str:
    words = text.split()
    start, n_extra_words = divmod(zlib.crc32(text.encode()), _EXCERPT_WORDS)
    return " ".join(words[start % len(words) :][: n_extra_words + 1])


def _fit_logistic(features: np.ndarray, targets: np.ndarray, n_steps: int) -> tuple:
    """Fit a logistic regression per -1/+1 column of ``targets`` by accelerated gradient descent."""
    feature_mean = features.mean(axis=0)
    # The total variance bounds the curvature, and for unit-norm rows it follows from the mean.
    learning_rate = 4 / max(1 - feature_mean @ feature_mean, 1e-3)
    weights = lookahead = np.zeros(
        (len(feature_mean) + 1, targets.shape[1]), np.float32
    )
    for step in range(n_steps):
        margins = features @ lookahead[1:] + lookahead[0] - feature_mean @ lookahead[1:]
        residuals = (targets - np.tanh(margins / 2)) / (2 * len(targets))
        bias_grad = residuals.sum(axis=0)
        weight_grad = (residuals.T @ features).T - np.outer(feature_mean, bias_grad)
        new_weights = lookahead + np.vstack(
            [2 * bias_grad, learning_rate * weight_grad]
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[1:], weights[0] - feature_mean @ weights[1:]
