"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 2 << 20
# The odd number nearest to 2 ** 64 over the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges of at most ``limit`` in size; a larger item stands alone."""
    ends = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        )
        yield start, stop
        start = stop


def iter_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Cut texts or lists into runs of whole values with about ``limit`` bytes or items each."""
    length = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    for start, stop in iter_bounded_ranges(
        length(values).fill_null(0).to_numpy(), limit
    ):
        yield values.slice(start, stop - start)


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to slices, which bounds its working memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, limit))
            release_memory()

    return F.arrow_udf(apply, result_type)


def release_memory() -> None:
    """Hand freed memory back to the system, since a worker lives on beside the executor's JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values back to back, and the values' offsets; a null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_and_concat_lists(
    lists: pa.Array, uses: pa.Array, borders: pa.Array | np.ndarray
) -> pa.Array:
    """Look up the list of each use, and join the lists between neighbouring borders."""
    used = lists.take(uses)
    return pa.ListArray.from_arrays(used.offsets.take(borders), used.values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit unsigned integers in place; different values stay different."""
    values ^= values >> 32
    values *= _GOLDEN_RATIO_64
    values ^= values >> 29
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs, in order, that half-open spans cover."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gap = starts[1:] > reach[:-1]
    return starts[np.append(True, gap)], reach[np.append(gap, True)]
