"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import lengths_to_offsets, mix_bits

# 16-bit register layout: a borrowed flag, a 5-bit leading-zero count and the mantissa.
MANTISSA_BITS = 10
_BORROWED_FLAG = 1 << 15
_VALUE_BITS = 32


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct ``n_words``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words yields a single shingle, and a text with no words yields an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad between texts so that a short text's only shingle does not span the next text.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * n_words] = vocab_hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(n_words):
        shingles = mix_bits(shingles + padded[shift : shift + len(shingles)])
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + n])
        for start, n in zip(offsets, n_shingles)
    ]


@dataclass(frozen=True)
class HyperMinHash:
    """Sketch configuration with ``n_bands`` LSH bands of ``band_size`` registers each.

    With the defaults, the false negative rate at a Jaccard similarity of 0.8 is about 3e-6.
    """

    n_bands: int = 42
    band_size: int = 6

    @property
    def n_registers(self) -> int:
        """The number of buckets that a set's hashes are partitioned into."""
        return self.n_bands * self.band_size

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float = 1e-5) -> "HyperMinHash":
        """Choose the widest bands that satisfy ``miss_rate`` within the default sketch size."""
        n_registers = cls().n_registers
        configs = (
            cls(n_registers // band_size, band_size)
            for band_size in range(n_registers, 1, -1)
        )
        return next(
            (c for c in configs if c.miss_rate(threshold) <= miss_rate),
            cls(n_registers, 1),
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in no band."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def lowest_estimate(
        self, similarity: float, joint_size: np.ndarray | float = math.inf
    ) -> np.ndarray | float:
        """Return a lower bound for the estimate, five standard errors below ``similarity``.

        ``joint_size`` is the sum of the two set sizes. Estimates for small sets are coarsely
        quantized, so the bound allows an extra half step of tolerance.
        """
        variance = max(similarity * (1 - similarity), 0.01) / self.n_registers
        return similarity - 5 * math.sqrt(variance) - 1 / joint_size

    def registers(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Encode the minimum hash per set and bucket as a leading-zero count and a mantissa.

        Sketches are densified (Shrivastava, 2017): each empty bucket borrows from the first
        non-empty bucket in its own pseudorandom probe order. This keeps small sets from colliding
        on bands of empty buckets.
        """
        hashes = np.concatenate(shingle_sets)
        set_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        buckets = ((hashes >> _VALUE_BITS) * self.n_registers >> _VALUE_BITS).astype(
            np.int64
        )
        min_hashes = np.full((len(shingle_sets), self.n_registers), np.inf)
        values = (hashes.astype(np.uint32) | 1).astype(np.float64)
        np.minimum.at(
            min_hashes.reshape(-1), set_indices * self.n_registers + buckets, values
        )

        is_filled = np.isfinite(min_hashes)
        fraction, exponent = np.frexp(np.where(is_filled, min_hashes, 1))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers = ((_VALUE_BITS - exponent) << MANTISSA_BITS | mantissa).astype(
            np.uint16
        )

        empty_rows, empty_cols = np.nonzero(
            ~is_filled & is_filled.any(axis=1, keepdims=True)
        )
        probe_keys = mix_bits(
            mix_bits(np.arange(1, self.n_registers**2 + 1, dtype=np.uint64))
        )
        for source_cols in probe_keys.reshape(self.n_registers, -1).argsort(axis=0):
            found = is_filled[empty_rows, source_cols[empty_cols]]
            targets = empty_rows[found], empty_cols[found]
            registers[targets] = (
                registers[targets[0], source_cols[targets[1]]] | _BORROWED_FLAG
            )
            empty_rows = empty_rows[~found]
            empty_cols = empty_cols[~found]
        return registers

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of sketch pairs, correcting for random collisions.

        A bucket's minimum is approximately exponentially distributed, with a rate equal to the
        set's size per bucket, and a register's quantization interval has a fixed relative width.
        Together these give the probability that two unrelated minima fall in the same interval.
        """
        is_left_filled = left < _BORROWED_FLAG
        n_equal = np.count_nonzero(is_left_filled & (left == right), axis=1)
        n_filled = np.count_nonzero(is_left_filled | (right < _BORROWED_FLAG), axis=1)
        load = (left_size + right_size) / self.n_registers
        size_balance = left_size * right_size / (left_size + right_size) ** 2
        interval_width = 2.0**-MANTISSA_BITS / (2 * math.log(2))
        n_collisions = (
            self.n_registers
            * interval_width
            * size_balance
            * (1 - np.exp(-load) * (1 + load))
        )
        return (n_equal - n_collisions) / (n_filled - n_collisions)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
