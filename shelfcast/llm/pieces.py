"""SentencePiece encoding by backtracking (van Antwerpen and Neubeck, 2024), and decoding.

A BPE model repeatedly merges the highest-scoring adjacent pair until no merge applies. A sequence
of pieces is the result of that process if and only if every adjacent pair is compatible, meaning
that merging its characters yields the same two pieces. Each word is therefore scanned left to
right, taking the longest piece that is compatible with the previous one. Dead-end positions are
marked in a bitfield and never revisited, which keeps the runtime linear in the word length.

Each task deduplicates the words in a slice of texts and encodes them once. No shuffle is needed.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    gather_and_concat_lists,
    release_memory,
    iter_slices,
)
from shelfcast.llm.frames import rename_conflicting_columns, with_struct_fields
from shelfcast.llm.piece_model import SPACE_MARKER, PieceModel

# Batch sizes: bytes of text to deduplicate and encode together, and token ids to decode together.
_ENCODE_BYTES, _DECODE_IDS = 8 << 20, 1 << 19
# Bytes of distinct words to convert to Python objects at a time.
_WORD_BYTES = 1 << 18
_PAIR_CACHE_SIZE = 1 << 18
_ID_LIST_TYPE = pa.list_(pa.int32())
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, without BOS or EOS tokens.

    Null or empty texts produce no ids, and there is no limit on text or word length. When scores
    tie, the leftmost pair merges first. Only ``text`` is read, duplicate rows get the same ids, and
    empty input gives empty output. An existing ``token_ids`` is renamed to ``input_token_ids``.
    """
    token_ids = _apply_codec_udf(model, Codec.encode, "text", "array<int>")
    return rename_conflicting_columns(docs, "token_ids").withColumn(
        "token_ids", token_ids
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, renaming an existing one to ``input_decoded``.

    A null list decodes to an empty string and control tokens produce no output. Each invalid UTF-8
    byte becomes U+FFFD, and an out-of-vocabulary id raises an error. The round trip is lossless,
    except that space markers in the original text become spaces.
    """
    decoded = _apply_codec_udf(model, Codec.decode, "token_ids", "string")
    return rename_conflicting_columns(rows, "decoded").withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker, to audit a tokenized corpus."""
    schema = "struct<token_ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs, _apply_codec_udf(model, Codec.round_trip, "text", schema)
    )


def _apply_codec_udf(
    model: PieceModel, method: Callable, column: str, result_type: str
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(model)
            yield from method(codec, batch)
            release_memory()

    return F.arrow_udf(apply, result_type)(column)


class WordSplitter:
    """Splits words into the pieces that BPE merging by ``scores`` would produce."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for piece in scores:
            self._automaton.add_word(piece, piece)
            prefix = piece[:-1]
            while len(prefix) > 1 and prefix not in scores:
                prefix = prefix[:-1]
            self._next_shorter[piece] = prefix
        self._automaton.make_automaton()
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, word: str) -> list[str]:
        """Split a word into pieces; an out-of-vocabulary character becomes its own piece."""
        longest_match = [*word, ""]
        for last_index, piece in self._automaton.iter(word):
            longest_match[last_index + 1 - len(piece)] = piece

        dead_ends = bytearray(len(word) // 8 + 1)
        stack, pos, piece = [""], 0, longest_match[0]
        while pos < len(word):
            if not piece:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(piece)
            end = pos + len(piece)
            if not dead_ends[end >> 3] & 1 << (end & 7) and self._is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                pos, piece = end, longest_match[end]
            else:
                piece = self._next_shorter.get(piece, "")
        return stack[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether merging the characters of two adjacent pieces yields the same two pieces."""
        get_score = self._scores.get
        parts = [*left, *right]
        pair_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            if index > 0:
                pair_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -math.inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    parts[index] + parts[index + 1], -math.inf
                )
        return parts == ([left, right] if left else [right])


class Codec:
    """Per-task encoder and decoder that processes its input in bounded slices."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._splitter = WordSplitter(model.scores)
        self._has_phrases = any(" " in piece.lstrip(" ") for piece in model.ids)
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        initial_surfaces = list(model.surfaces)
        if model.leading_space:
            for token_id in model.ids.values():
                initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(
                    b" "
                )
        self._surfaces_and_openings = pa.array(
            [*model.surfaces, *initial_surfaces], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode each text as a list of token ids."""
        for batch in iter_slices(texts, _ENCODE_BYTES):
            words, word_offsets = self._words(batch)
            word_batches = iter_slices(words.dictionary, _WORD_BYTES)
            id_lists = pa.chunked_array(
                map(self._encode_words, word_batches), _ID_LIST_TYPE
            )
            yield gather_and_concat_lists(
                id_lists.combine_chunks(), words.indices, word_offsets
            )

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode each list of token ids to text."""
        return map(self._join, iter_slices(id_lists, _DECODE_IDS))

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text together with their decoded text."""
        for id_lists in self.encode(texts):
            for ids in iter_slices(id_lists, _DECODE_IDS):
                yield pa.StructArray.from_arrays(
                    [ids, self._join(ids)], ["token_ids", "decoded"]
                )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries no piece can span; return the words and each text's word offset."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
        if self._model.leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._has_phrases:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_binary_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        piece_ids = self._model.ids
        byte_ids = self._model.byte_ids
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for piece in self._splitter.split(_decode_utf8(word)):
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                else:
                    ids.extend(byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _join(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = np.array(id_lists.flatten().fill_null(-1), np.int64)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError("some token ids are null or not in the vocabulary")
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_visible = self._is_visible[ids]
        visible_indices = np.flatnonzero(is_visible)
        control_indices = np.flatnonzero(~is_visible)
        first_visible = np.unique(np.searchsorted(visible_indices, row_offsets))[:-1]
        ids[visible_indices[first_visible]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces_and_openings.take(ids))
        # A character cannot span a control token, so decode the segments between them separately.
        splits = np.union1d(row_offsets, control_indices)
        segments = build_binary_array(data, byte_offsets[splits])
        try:
            texts = segments.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(map(_decode_utf8, segments.to_pylist()), pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(splits, row_offsets), texts), ""
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
