"""Conversions between Arrow array columns and NumPy matrices on the executors."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the (shift, multiplier) pairs (Steele et al., 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays without nulls to a float64 matrix with one row per array."""
    values = list_array.flatten()
    lengths = np.diff(list_array.offsets.to_numpy())
    width = lengths.max(initial=0)
    if list_array.null_count or values.null_count or (lengths != width).any():
        raise ValueError("model inputs must be arrays of one length without nulls")
    return values.to_numpy().astype(float, copy=False).reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one array of doubles per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def normal_matrix(seeds: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` deterministic standard normal values for each 64-bit seed."""
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, width + 1, dtype=np.uint64) * _INCREMENT
    )
    for shift, multiplier in _MIXING_STEPS:
        bits = (bits ^ bits >> shift) * multiplier
    u1, u2 = ((half + 0.5) / 2**32 for half in (bits >> 32, bits & 2**32 - 1))
    return np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
