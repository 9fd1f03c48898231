"""Join helpers for data with skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a derived ``dimension`` with one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A dimension that was just grouped or joined by the key would reuse its partitioning,
    which disables skew handling. Adding the key's hash to the join keys forces that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    facts, dimension = (
        df.withColumn("_key_hash", key_hash) for df in (facts, dimension)
    )
    return facts.join(dimension, ["_key_hash", *join_keys], how).drop("_key_hash")


def join_in_place(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` already partitioned by a non-skewed join key, shuffling only ``dimension``.

    Forces a sort-merge join, so neither side is broadcast regardless of its file size.
    """
    return facts.join(
        dimension.hint("merge"), [on] if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow ``df`` and hint a broadcast join up to ``max_rows``, else a sort-merge join.

    Spark's own estimate is based on file size, and panel rows compress about 100x.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")
