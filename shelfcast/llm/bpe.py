"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019), run as SQL inside each task.

Each task pre-tokenizes its texts into words and passes the distinct words to an embedded DuckDB
database. A recursive query merges each word's leftmost lowest-ranked pair until no merge applies.
Decoding is an ordered aggregation of token bytes. Neither step requires a shuffle.
"""

import base64
import itertools
from collections.abc import Callable, Generator, Iterator
from contextlib import closing
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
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
from shelfcast.sources import files

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Text bytes per encode batch (words are deduplicated per batch), and tokens per decode batch.
_ENCODE_BATCH_BYTES = 16 << 20
_DECODE_BATCH_TOKENS = 250_000
# Bytes per pre-tokenization batch, and bytes of distinct words per recursive query.
_SPLIT_BATCH_BYTES = 100_000
_QUERY_BATCH_BYTES = 400_000
_WORD_LIST_TYPE = pa.list_(pa.string())
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
# Merging is quadratic in word length, so long words are encoded in overlapping windows.
_WINDOW, _OVERLAP = 256, 64

# Each row is a token spanning bytes `start` to `stop` of its word, with a reference to its left
# neighbour. A word with no mergeable pair is emitted once more as `done` and exits the recursion.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, left_start, left_token, done) AS (
    SELECT word, start, start + 1, token, start - 1, left_token, false FROM word_bytes
    UNION ALL
    SELECT
        t.word,
        t.start,
        CASE WHEN t.stop = best.start THEN t.start + best.length ELSE t.stop END,
        CASE WHEN t.stop = best.start THEN best.token ELSE t.token END,
        CASE WHEN t.left_start = best.start THEN t.start - best.length ELSE t.left_start END,
        CASE WHEN t.left_start = best.start THEN best.token ELSE t.left_token END,
        best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (pick >> 32)::INTEGER AS token, (pick & 4294967295)::INTEGER AS start, length
        FROM (
            SELECT word, min(priority + start) AS pick, arg_min(length, priority) AS length
            FROM tokens JOIN merges USING (left_token, token)
            WHERE NOT done
            GROUP BY word
        )
    ) best USING (word)
    WHERE NOT t.done AND t.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

# Every split of a token into two tokens is a merge rule, prioritized by the merged token's rank.
CREATE_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token AS left_token, tail.token, cuts.token::BIGINT << 32 AS priority, length
FROM (
    SELECT token, bytes, octet_length(bytes)::INTEGER AS length, unnest(range(1, length)) AS cut
    FROM vocabulary
) cuts
JOIN vocabulary head ON head.bytes = cuts.bytes[:cut]
JOIN vocabulary tail ON tail.bytes = cuts.bytes[cut + 1:]
"""

CONCAT_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``token`` ranks and their ``bytes``, plus the pre-tokenization pattern.

    The pattern must end a word wherever a space follows a visible character, as all common
    patterns do.
    """

    tokens: pa.Table
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must cover all 256 single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens = pa.array(ranks.values(), pa.int32())
        return cls(pa.table({"token": tokens, "bytes": pa.array(list(ranks))}), pattern)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in files.read_text(spark, path).splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(data): int(rank) for data, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without special tokens.

    Null or empty text yields an empty array. Texts and words may have any length. Among pairs of
    equal rank, the leftmost is merged first. Only ``text`` is read, duplicate rows get the same
    IDs, and empty input yields empty output. An existing ``token_ids`` column is renamed to
    ``input_token_ids``.
    """
    ids = _apply_codec_udf(vocabulary, Codec.encode, "text", "array<int>")
    return rename_conflicting_columns(docs, "token_ids").withColumn("token_ids", ids)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array yields empty bytes, and an unknown ID raises an error. An existing ``decoded``
    column is renamed to ``input_decoded``.
    """
    decoded = _apply_codec_udf(vocabulary, Codec.decode, "token_ids", "binary")
    return rename_conflicting_columns(rows, "decoded").withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker to audit a tokenized corpus."""
    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return with_struct_fields(
        docs, _apply_codec_udf(vocabulary, Codec.round_trip, "text", return_type)
    )


def _apply_codec_udf(
    vocabulary: Vocabulary, method: Callable, column: str, return_type: str
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            part
            for batch in batches
            for part in iter_slices(batch, _ENCODE_BATCH_BYTES)
        )
        if (first_slice := next(slices, None)) is not None:
            with closing(Codec(vocabulary)) as codec:
                for part in itertools.chain([first_slice], slices):
                    yield from method(codec, part)
                    release_memory()

    return F.arrow_udf(apply, return_type)(column)


class Codec:
    """A per-task BPE codec backed by in-process DuckDB vocabulary and merge tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = regex.compile(vocabulary.pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._tokens = vocabulary.tokens
        self._byte_tokens = self._look_up(
            pa.array([bytes([b]) for b in range(256)])
        ).to_numpy()
        ranks = self._tokens["token"].to_numpy()
        self._lengths = np.zeros(ranks.max() + 1, np.int64)
        self._lengths[ranks] = pc.binary_length(self._tokens["bytes"]).to_numpy()
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.register("ranks", self._tokens)
        self._db.execute(
            "CREATE TABLE vocabulary AS SELECT *, hex(bytes) AS digits FROM ranks"
        )
        self._db.execute(CREATE_MERGE_TABLE_SQL)

    def close(self) -> None:
        """Close the database connection."""
        self._db.close()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token IDs of each text, one slice at a time."""
        chunk_arrays, slice_offsets = zip(*map(_split_into_chunks, iter_slices(texts)))
        chunks = pa.chunked_array(chunk_arrays).dictionary_encode().combine_chunks()
        del chunk_arrays
        chunk_token_ids = self._encode_chunks(chunks.dictionary)
        start = 0
        for offsets in slice_offsets:
            yield gather_and_concat_lists(
                chunk_token_ids, chunks.indices.slice(start, offsets[-1]), offsets
            )
            start += offsets[-1]

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Yield the decoded bytes of each list of token IDs, one slice at a time."""
        return map(self._join, iter_slices(id_lists, _DECODE_BATCH_TOKENS))

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token IDs of each text together with the bytes they decode to."""
        for ids in self.encode(texts):
            decoded = pa.concat_arrays(self.decode(ids))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        release_memory()
        word_batches = map(self._split, iter_slices(chunks, _SPLIT_BATCH_BYTES))
        word_lists = pa.chunked_array(word_batches, _WORD_LIST_TYPE).combine_chunks()
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        release_memory()
        return gather_and_concat_lists(
            self._encode_words(words.dictionary), words.indices, word_lists.offsets
        )

    def _split(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        substitutes = _get_unassigned_char_substitutes("".join(strings))

        def split_masked(string: str) -> list[str]:
            matches = self._pattern.finditer(string.translate(substitutes))
            return [string[match.start() : match.end()] for match in matches]

        split_fn = split_masked if substitutes else self._pattern.findall
        return pa.array(list(map(split_fn, strings)), _WORD_LIST_TYPE)

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._tokens["bytes"])
        return self._tokens["token"].take(indices).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. Words already in the vocabulary bypass the merge rules."""
        vocab_ids = self._look_up(words)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~in_vocab & (pc.binary_length(words).to_numpy() > _WINDOW)
        is_short = ~in_vocab & ~is_long
        id_arrays = [
            pa.ListArray.from_arrays(
                np.arange(in_vocab.sum() + 1), vocab_ids.drop_null()
            ),
            *map(
                self._contract, iter_slices(words.filter(is_short), _QUERY_BATCH_BYTES)
            ),
            *map(
                self._contract_long,
                iter_slices(words.filter(is_long), _QUERY_BATCH_BYTES),
            ),
        ]
        original_indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (in_vocab, is_short, is_long)]
        )
        return pa.concat_arrays(id_arrays).take(np.argsort(original_indices))

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts = (np.arange(len(word_indices)) - offsets[word_indices]).astype(np.int32)
        tokens = self._byte_tokens[data]
        left_tokens = np.where(starts > 0, np.roll(tokens, 1), np.int32(-1))
        rows = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "left_token": left_tokens,
            }
        )
        merged = (
            self._db.register("word_bytes", rows).execute(MERGE_PAIRS_SQL).fetchnumpy()
        )
        counts = np.bincount(merged["word"], minlength=len(words))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), merged["token"])

    def _contract_long(self, words: pa.Array) -> pa.Array:
        """Encode long words in lockstep so their windows are batched into shared queries."""
        window_cache: dict[bytes, list[int]] = {}
        generators = {
            i: self._splice(word, window_cache)
            for i, word in enumerate(words.to_pylist())
        }
        id_lists = [None] * len(words)
        while generators:
            pending_windows = set()
            for i, generator in list(generators.items()):
                try:
                    pending_windows.update(next(generator))
                except StopIteration as exc:
                    id_lists[i] = exc.value
                    del generators[i]
            for batch in iter_slices(
                pa.array(pending_windows, pa.binary()), _QUERY_BATCH_BYTES
            ):
                window_cache.update(
                    zip(batch.to_pylist(), self._contract(batch).to_pylist())
                )
        return pa.array(id_lists, pa.list_(pa.int32()))

    def _splice(
        self, word: bytes, window_cache: dict
    ) -> Generator[list[bytes], None, list[int]]:
        """Stitch overlapping windows at shared tokens, yielding windows for the caller to cache.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding
        of its own bytes, so the result is exact. A window with no shared token is re-encoded
        from the start of progressively earlier tokens.
        """
        window_starts = range(0, len(word) - _OVERLAP, _WINDOW - _OVERLAP)
        yield [
            word[window_start : window_start + _WINDOW]
            for window_start in window_starts
        ]
        tokens: list[tuple[int, int]] = []
        for window_start in window_starts:
            start, lookback = window_start, 1
            while True:
                if (window := word[start : window_start + _WINDOW]) not in window_cache:
                    yield [window]
                ids = window_cache[window]
                window_tokens = list(
                    zip((start + lengths_to_offsets(self._lengths[ids])).tolist(), ids)
                )
                tail = tokens[-max(lookback, _OVERLAP) :]
                if start == 0:
                    tokens = window_tokens
                    break
                if shared_token := min(set(tail) & set(window_tokens), default=None):
                    tokens[tail.index(shared_token) - len(tail) :] = window_tokens[
                        window_tokens.index(shared_token) :
                    ]
                    break
                lookback = min(2 * lookback, len(tokens))
                start = tokens[-lookback][0]
        return [token for _, token in tokens]

    def _join(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        text_indices = np.arange(len(id_lists), dtype=np.int32)
        parent_indices = np.repeat(
            text_indices, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        positions = np.arange(len(ids), dtype=np.int32)
        rows = pa.table({"text": parent_indices, "position": positions, "token": ids})
        decoded = (
            self._db.register("text_tokens", rows)
            .sql(CONCAT_TOKENS_SQL)
            .to_arrow_table()
        )
        if decoded["n_known"].to_numpy().sum() != len(ids):
            raise ValueError("some token ids are null or not in the vocabulary")
        ordered_bytes = decoded["bytes"].take(
            pc.index_in(text_indices, decoded["text"])
        )
        return ordered_bytes.combine_chunks().cast(pa.binary()).fill_null(b"")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space follows visible ASCII; return the chunks and per-text offsets.

    Most chunks are duplicates, so the much slower regex only needs to run on the distinct ones.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _get_unassigned_char_substitutes(text: str) -> dict[int, str]:
    """Map letters and digits in ``text`` that are unassigned in Unicode 16.0 to a placeholder.

    The ``regex`` module follows a newer Unicode version than tiktoken, which treats unknown
    characters as symbols. Arrow uses the same Unicode version as tiktoken, 16.0.
    """
    alnum_chars = pa.array(_LETTER_OR_DIGIT.findall("".join(set(text))), pa.string())
    unassigned = alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars)))
    return dict.fromkeys(map(ord, unassigned.to_pylist()), "\N{REPLACEMENT CHARACTER}")
