"""Deterministic pseudo-random numbers derived from a seed and a row's key columns.

``rand`` and ``randn`` depend on partitioning, so a task retry or a different cluster size can change
their values. Hashing the keys avoids this. ``salt`` identifies a random stream; different salts
produce independent streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def keyed_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit integer. Sorting by it gives a reproducible random order."""
    return F.expr(_hash_sql(keys, seed, salt))


def keyed_uniform(keys: Sequence[str], seed: int, salt: str = "uniform") -> Column:
    """Return a uniform value in the open interval (0, 1)."""
    return F.expr(_uniform_sql(_hash_sql(keys, seed, salt)))


def portable_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Like ``keyed_uniform``, but uses MD5 on the stringified keys so any engine can reproduce it."""
    key_sql = f"concat_ws(':', {int(seed)}, {salt!r}, {', '.join(keys)})"
    hash_sql = f"bigint(conv(left(md5({key_sql}), {_FRACTION_BITS // 4}), 16, 10))"
    return F.expr(f"({hash_sql} + 0.5D) / {2**_FRACTION_BITS}D")


def keyed_normal(keys: Sequence[str], seed: int, salt: str = "normal") -> Column:
    """Return a standard normal value."""
    radius_hash, angle_hash = (
        _hash_sql(keys, seed, f"{salt}_{part}") for part in ("radius", "angle")
    )
    return F.expr(_box_muller_sql(radius_hash, angle_hash))


def normal_vector(seed_col: str, length: int) -> Column:
    """Return an array of independent standard normal values seeded by a ``keyed_hash`` column."""
    normal_sql = _box_muller_sql(
        f"xxhash64({seed_col}, i)", f"xxhash64({seed_col}, -i)"
    )
    return F.expr(f"transform(sequence(1, {int(length)}), i -> {normal_sql})")


def _hash_sql(keys: Sequence[str], seed: int, salt: str) -> str:
    return f"xxhash64({int(seed)}L, {salt!r}, {', '.join(keys)})"


def _uniform_sql(hash_sql: str) -> str:
    return f"((shiftrightunsigned({hash_sql}, {64 - _FRACTION_BITS}) + 0.5D) / {2**_FRACTION_BITS}D)"


def _box_muller_sql(radius_hash: str, angle_hash: str) -> str:
    return f"sqrt(-2 * ln({_uniform_sql(radius_hash)})) * cos(2 * pi() * {_uniform_sql(angle_hash)})"
