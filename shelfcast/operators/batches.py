"""Assign examples to fixed-size batches for export to a trainer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_hash
from shelfcast.operators.ranking import with_position
from shelfcast.operators.splits import validate_splits
from shelfcast.settings import BATCH_SIZE, PRODUCT_DATE_KEYS, SEED

# Quick runs use a small batch size and keep these fractions of each split's batches.
QUICK_BATCH_SIZE = 32
QUICK_LIMITS = {"train": 0.2, "val": 0.5, "test": 0.0}


def batch_id(batch_size: int) -> Column:
    """Return the 0-based batch index for the 1-based ``position`` column."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")
    return F.expr(f"(position - 1) div {int(batch_size)}")


def assign_batches(
    examples: DataFrame,
    batch_size: int = BATCH_SIZE,
    limits: Mapping[str, int | float] | None = None,
    seed: int = SEED,
    keys: Sequence[str] = PRODUCT_DATE_KEYS,
) -> DataFrame:
    """Add ``position`` and ``batch_id`` within each split, keeping a partial last batch.

    Train examples are shuffled by ``seed``; validation and test examples stay in key order.
    A split listed in ``limits`` keeps only its first batches: an ``int`` is a batch count, and a
    ``float`` is a fraction of the split's batches, rounded down.
    """
    limits = limits or {}
    validate_splits(*limits)
    batch_id_col = batch_id(batch_size)
    limit_filters = [
        f"(split != '{split}' OR batch_id < {_batch_limit_sql(limit, batch_size)})"
        for split, limit in limits.items()
    ]
    with_sort_key = examples.withColumn(
        "_deal", F.when(F.expr("split = 'train'"), _shuffle_key("0", keys, seed))
    )
    batched = with_position(with_sort_key, ["split"], ["_deal", *keys]).withColumn(
        "batch_id", batch_id_col
    )
    return batched.filter(" AND ".join(limit_filters) or "true").drop(
        "_deal", "group_size"
    )


def shuffle_batches(
    examples: DataFrame,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    keys: Sequence[str] = PRODUCT_DATE_KEYS,
) -> DataFrame:
    """Repeat the examples for each 0-based ``epoch``, reshuffling and batching them per epoch."""
    if epochs < 1:
        raise ValueError(f"epochs must be at least 1, got {epochs}")
    batch_id_col = batch_id(batch_size)
    repeated = examples.selectExpr(
        f"explode(sequence(0, {int(epochs) - 1})) AS epoch", "*"
    )
    with_sort_key = repeated.withColumn("_deal", _shuffle_key("epoch", keys, seed))
    numbered = with_position(with_sort_key, ["epoch"], ["_deal", *keys])
    return numbered.withColumn("batch_id", batch_id_col).drop("_deal", "group_size")


def _shuffle_key(epoch_sql: str, keys: Sequence[str], seed: int) -> Column:
    return keyed_hash([epoch_sql, *keys], seed, "shuffle")


def _batch_limit_sql(limit: int | float, batch_size: int) -> str:
    if isinstance(limit, int) and limit >= 0:
        return str(int(limit))
    if isinstance(limit, float) and 0 <= limit <= 1:
        return f"floor(((group_size + {batch_size - 1}) div {batch_size}) * {float(limit)!r}D)"
    raise ValueError(
        f"a limit is a number of batches or a share from 0.0 to 1.0, got {limit!r}"
    )
