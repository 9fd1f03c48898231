"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and ``+/_-``, or any other single visible character. Features
cover the token's shape and spelling, the surrounding words and punctuation, and the file type.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import build_binary_array, flatten_bytes, lengths_to_offsets

N_FEATURE_VALUES = 1024
# Keywords that precede a secret or a harmless identifier, and well-known key prefixes.
CUE_PATTERNS = (
    r"^PRIVATE$",
    r"(?i)(passw(or)?d|passphrase|pwd|(^|[_-])pass)$",
    r"(?i)(secret|token|credentials?|auth|(^|api|access|[_-])key)$",
    r"(?i)^(bearer|basic)$",
    r"(?i)^(is|was|to)$",
    r"(?i)(^|[_-])(id|uuid|version|order|name|host|path|model|checksum)$",
    r"^//",
    r"^(AKIA|ASIA|AIza|eyJ|gh[pousr]_|glpat-|xox[abprs]-|[sr]k[_-]|npm_).{8}",
    r"^-----",
)

_LOWER, _UPPER, _DIGIT, _SIGN, _FOREIGN, _NOT_HEX, _MARK = (
    1 << bit for bit in range(7)
)
_LENGTH_BINS = (2, 4, 6, 9, 13, 20, 32)
_CLASS_SWITCH_BINS = (0.01, 0.2, 0.35, 0.5)
_DIGIT_RUN_BINS = (1, 2, 3, 5)
_VOWEL_RATIO_BINS = (0.15, 0.25, 0.33)
# A text counts as a settings file if at least this fraction of its tokens are "=" or ":".
_SETTINGS_RATIO = 0.1
# Punctuation is encoded by its ASCII code; cue codes start after the ASCII range.
_FIRST_CUE = _PRIVATE = 128
_PASSWORD, _KEY, _SCHEME, _COPULA, _, _URL = range(_FIRST_CUE + 1, _FIRST_CUE + 7)
_PADDING_VALUE = N_FEATURE_VALUES - 1


def _build_byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for characters, flags in (
        (string.punctuation, _MARK),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
        ("+/_-", _SIGN),
    ):
        classes[list(characters.encode())] = flags
    classes[128:] = _FOREIGN
    return classes


_BYTE_CLASSES = _build_byte_classes()
_IS_VOWEL = np.isin(np.arange(256), list(b"aeiouAEIOU"))


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges in the concatenated texts; ``counts`` is the number of tokens per text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray
    words: pa.DictionaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a batch of texts. A null text produces no tokens."""
        data, offsets = flatten_bytes(texts)
        classes = _BYTE_CLASSES.take(data)
        is_visible = classes > 0
        is_word_byte = is_visible & (classes != _MARK)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_visible)
        stops = np.flatnonzero(is_boundary[1:] & is_visible) + 1
        words = build_binary_array(
            data[is_visible], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        return cls(
            data,
            offsets,
            starts,
            stops,
            np.diff(np.searchsorted(starts, offsets)),
            words,
        )

    def locate(self, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convert byte ranges to a text index and start and stop code point offsets in that text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_idx = np.searchsorted(self.text_offsets, starts, side="right") - 1
        text_starts, starts, stops = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (self.text_offsets[text_idx], starts, stops)
        )
        return text_idx, starts - text_starts, stops - text_starts

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature template, with a value below ``N_FEATURE_VALUES`` per token."""
        vocab_idx = self.words.indices.to_numpy().astype(np.intp)
        code, shape, switch_rate, spelling = (
            f[vocab_idx] for f in _extract_token_features(self.words.dictionary)
        )
        token_offsets = lengths_to_offsets(self.counts)

        def shift(values: np.ndarray, step: int) -> np.ndarray:
            shifted = np.roll(values, -step)
            pad_idx = (
                token_offsets[:, None] + np.arange(min(0, -step), max(0, -step))
            ).reshape(-1)
            shifted[pad_idx[(pad_idx >= 0) & (pad_idx < len(shifted))]] = _PADDING_VALUE
            return shifted

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), token_offsets))

        is_adjacent = self.starts == np.roll(self.stops, 1)
        is_adjacent[token_offsets[:-1][self.counts > 0]] = False
        code_with_spacing = code * 2 + is_adjacent
        assignment_ratio = count_per_text(
            (code == ord("=")) | (code == ord(":"))
        ) / np.maximum(self.counts, 1)
        is_settings = assignment_ratio >= _SETTINGS_RATIO
        has_key_block = count_per_text(code == _PRIVATE) > 0
        file_type = is_settings * 2 + has_key_block

        yield from (
            shape,
            shift(shape, -1),
            shift(shape, 1),
            switch_rate,
            code_with_spacing,
        )
        yield from (shift(code_with_spacing, step) for step in (-4, -3, -2, -1, 1))
        yield switch_rate * 4 + np.repeat(file_type, self.counts)
        yield spelling
        yield spelling * 5 + _find_preceding_cues(
            *(shift(code, -step) for step in (1, 2, 3, 4))
        )


def _find_preceding_cues(*prev_codes: np.ndarray) -> np.ndarray:
    """Return the type of cue that introduces each token as its value, or 0 if there is none.

    ``prev_codes`` holds the codes of the four preceding tokens, nearest first.
    """
    cue_types = np.zeros(len(prev_codes[0]), np.intp)
    candidate_idx = np.flatnonzero(prev_codes[0])
    prev1, prev2, prev3, prev4 = (codes[candidate_idx] for codes in prev_codes)
    is_quoted = np.isin(prev1, list(b"'\""))
    separator, key, before_key = np.where(
        is_quoted, [prev2, prev3, prev4], [prev1, prev2, prev3]
    )
    key = np.where(np.isin(key, list(b"'\"")), before_key, key)
    key[~np.isin(separator, [*b"=:", _COPULA])] = 0
    conditions = [key == _PASSWORD, key == _KEY, key == _URL, separator == _SCHEME]
    cue_types[candidate_idx] = np.select(conditions, range(1, len(conditions) + 1))
    return cue_types


def _extract_token_features(vocab: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the punctuation or cue code, shape, class switch rate and spelling per distinct token.

    The spelling feature separates random strings from names: they have more digit runs and fewer
    vowels.
    """
    data, offsets = flatten_bytes(vocab)
    classes = _BYTE_CLASSES.take(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    class_flags = np.bitwise_or.reduceat(classes, starts).astype(np.intp)
    length_bin = np.digitize(lengths, _LENGTH_BINS)
    cum_switches = np.cumsum(np.diff(classes | _NOT_HEX, prepend=0) != 0)
    switch_rate = (cum_switches[offsets[1:] - 1] - cum_switches[starts]) / lengths

    code = np.where(class_flags == _MARK, data[starts], 0).astype(np.intp)
    match_idx = np.flatnonzero(
        _match_regex(vocab, "|".join(f"({cue})" for cue in CUE_PATTERNS))
    )
    for i, cue in enumerate(CUE_PATTERNS):
        code[match_idx[_match_regex(vocab.take(match_idx), cue)]] = _FIRST_CUE + i
    n_length_bins = len(_LENGTH_BINS) + 1
    switch_bin = np.digitize(switch_rate, _CLASS_SWITCH_BINS)
    is_digit = classes == _DIGIT
    is_digit_run_start = is_digit & np.diff(is_digit, prepend=False)
    is_digit_run_start[starts] = is_digit[starts]
    n_digit_runs, n_digits, n_vowels = (
        np.add.reduceat(mask, starts, dtype=np.intp)
        for mask in (is_digit_run_start, is_digit, _IS_VOWEL.take(data))
    )
    vowel_bin = np.digitize(
        n_vowels / np.maximum(lengths - n_digits, 1), _VOWEL_RATIO_BINS
    )
    spelling = (
        np.digitize(n_digit_runs, _DIGIT_RUN_BINS) * (len(_VOWEL_RATIO_BINS) + 1)
        + vowel_bin
    )
    return code, *(
        feature * n_length_bins + length_bin
        for feature in (class_flags, switch_bin, spelling)
    )


def _match_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
