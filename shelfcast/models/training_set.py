"""Distributed aggregation over the train and validation examples, summed on the executors."""

import logging
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_hash
from shelfcast.models.matrices import to_matrix
from shelfcast.operators.splits import select_split
from shelfcast.runtime import get_shuffle_partitions
from shelfcast.settings import EXAMPLE_ARRAY_COLS, ROWS_PER_SHARD, WindowSpec

logger = logging.getLogger(__name__)

Sums = dict[str, np.ndarray]

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 64
# Beyond one task per core, startup overhead outweighs the work for tasks with fewer rows than this.
_MIN_TASK_ROWS = 2**16
_CODEC = "lz4"
_BLOCK_COLUMNS = (
    "shard bigint, n_train bigint, n_val bigint, checksum bigint, matrix binary"
)


class Block(NamedTuple):
    """Input and target matrices with one row per example."""

    inputs: np.ndarray
    targets: np.ndarray

    def batches(self, size: int, rng: np.random.Generator) -> Iterator["Block"]:
        """Yield all rows in shuffled mini-batches, including the final partial batch."""
        order = rng.permutation(len(self.inputs))
        for start in range(0, len(order), size):
            indices = order[start : start + size]
            yield Block(self.inputs[indices], self.targets[indices])


class TrainingSet:
    """Train and validation examples, cached for the duration of a ``with`` block.

    Test examples are dropped here to prevent leakage. If ``shard_seed`` is set, rows are
    hash-partitioned by key into shards of about ``rows_per_shard`` rows, as required for gradient
    descent. Shard contents and row order are independent of the session configuration.

    The cache stores compressed matrices, which avoid row conversion on each pass and compress well
    because windows overlap. Lineage is preserved, so lost partitions are recomputed.
    """

    def __init__(
        self,
        examples: DataFrame,
        inputs: Sequence[str],
        spec: WindowSpec,
        shard_seed: int | None = None,
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> None:
        self.spark = examples.sparkSession
        self.n_inputs = sum(spec.widths[name] for name in inputs)
        self.horizon = spec.forecast_horizon
        self.spec = spec
        self.shard_seed = shard_seed
        self.rows_per_shard = rows_per_shard
        keys = [name for name in examples.columns if name not in EXAMPLE_ARRAY_COLS]
        rows = select_split(examples, "train", "val").select(
            F.expr("split = 'train' AS is_train"),
            F.concat(*inputs, "target_sales").alias("numbers"),
            *(
                []
                if shard_seed is None
                else [keyed_hash(keys, shard_seed, "shard").alias("lot")]
            ),
        )
        rows = rows.selectExpr("*", "hash(is_train, numbers) div 1024 AS digest")
        width = self.n_inputs + self.horizon
        if shard_seed is None:
            blocks = _pack_batches(rows, width)
        else:
            blocks = _pack_shards(rows, width, rows_per_shard)
        self._blocks = owned(blocks)

    def __enter__(self) -> "TrainingSet":
        blocks = self._blocks.persist().selectExpr("*", "spark_partition_id() AS part")
        totals = blocks.selectExpr(
            "sum(n_train)", "sum(n_val)", "sum(checksum)", "max(part) + 1"
        )
        self.n_train, self.n_val, self.checksum, self._n_partitions = (
            total or 0 for total in totals.first()
        )
        if not self.n_train:
            logger.warning("There are no train examples, so the model stays untrained")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(
        self, summarize: Callable[[Block, Block], Sums], fan_in: int = FAN_IN
    ) -> Sums:
        """Sum ``summarize(train, val)`` over all rows in a single Spark job.

        ``summarize`` is called once per shard or, if unsharded, per batch of a few thousand rows.
        """
        return self.total_by_shard(
            lambda train, val, shard: summarize(train, val), fan_in
        )

    def total_by_shard(
        self, summarize: Callable[[Block, Block, int], Sums], fan_in: int = FAN_IN
    ) -> Sums:
        """Like ``total``, but also pass the shard ID to ``summarize``."""
        partition_fn = partial(
            _summarize_partition, summarize, self.n_inputs, self.horizon
        )
        blocks = self._blocks
        n_partitions = self._n_partitions
        if self.shard_seed is None:
            n_tasks_by_size = math.ceil((self.n_train + self.n_val) / _MIN_TASK_ROWS)
            n_partitions = min(
                n_partitions,
                max(n_tasks_by_size, self.spark.sparkContext.defaultParallelism),
            )
            blocks = blocks.coalesce(max(n_partitions, 1))
        total = fetch_total(
            blocks.mapInArrow(partition_fn, "sums binary"), n_partitions, fan_in
        )
        empty_block = Block(np.empty((0, self.n_inputs)), np.empty((0, self.horizon)))
        return total or summarize(empty_block, empty_block, 0)


class ExampleCounts(NamedTuple):
    """Example counts and checksum for training runs that do not need a ``TrainingSet``."""

    spark: SparkSession
    n_train: int
    n_val: int
    checksum: int


def count_examples(examples: DataFrame, inputs: Sequence[str]) -> ExampleCounts:
    """Count the train and validation examples and checksum their inputs and targets."""
    totals = select_split(examples, "train", "val").selectExpr(
        "count_if(split = 'train')",
        "count_if(split = 'val')",
        f"coalesce(sum(hash(split, {', '.join(inputs)}, target_sales) div 1024), 0)",
    )
    return ExampleCounts(examples.sparkSession, *totals.first())


def owned(rows: DataFrame) -> DataFrame:
    """Add a unique literal column so that the DataFrame gets its own cache entry.

    Spark shares one cache entry between identical plans, so the first fit to finish would
    otherwise unpersist it for the others.
    """
    return rows.selectExpr("*", f"'{uuid.uuid4()}' AS owner")


def sum_partition(parts: Iterable[Sums]) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial sums and serialize them to a ``sums`` column for ``fetch_total``."""
    return _serialize_sums(_merge_sums(parts))


def fetch_total(sums: DataFrame, n_partitions: int, fan_in: int = FAN_IN) -> Sums:
    """Tree-reduce partial sums on the executors until at most ``fan_in`` remain, then collect."""
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        sums = sums.repartition(n_partitions).mapInArrow(
            _merge_partition, "sums binary"
        )
    return _merge_sums(pickle.loads(row.sums) for row in sums.collect())


def seeded_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    """Create a random number generator determined only by ``seed`` and ``stream_ids``."""
    return np.random.default_rng([seed % 2**64, *stream_ids])


def average_shards(
    weights: np.ndarray, weighted_delta_sum: np.ndarray, n_rows: int
) -> np.ndarray:
    """Average the shards' weights, given the sum of each shard's update times its row count.

    Rounding to single precision masks differences caused by summation order, which later epochs
    would otherwise amplify.
    """
    return (
        (weights + weighted_delta_sum / max(n_rows, 1)).astype(np.float32).astype(float)
    )


def safe_mean(total: float, count: float) -> float | None:
    """Return ``total / count``, or None if ``count`` is zero."""
    return float(total / count) if count else None


def error_sums(predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the sums of absolute and squared errors, with one column per forecast day."""
    errors = predictions - targets
    return np.stack([np.abs(errors).sum(0), np.square(errors).sum(0)])


def pooled_errors(
    sums: np.ndarray, n_rows: int, prefix: str
) -> dict[str, float | None]:
    """Compute MAE and RMSE from ``error_sums`` over ``n_rows`` examples."""
    mae, mse = (safe_mean(per_day.mean(), n_rows) for per_day in sums)
    return {f"{prefix}_mae": mae, f"{prefix}_rmse": mse and math.sqrt(mse)}


def _pack_batches(rows: DataFrame, width: int) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: (_pack_block(b, width, 0) for b in batches), _BLOCK_COLUMNS
    )


def _pack_shards(rows: DataFrame, width: int, rows_per_shard: int) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_batch = pa.concat_batches(shard.sort_by("lot").to_batches())
        return pa.table(_pack_block(sorted_batch, width, shard["shard"][0].as_py()))

    n_shards = max(1, math.ceil(rows.count() / rows_per_shard))
    sharded_df = rows.withColumn("shard", F.pmod("lot", F.lit(n_shards)).cast("int"))
    sharded_df = sharded_df.repartitionById(
        min(n_shards, get_shuffle_partitions(rows.sparkSession)), "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _BLOCK_COLUMNS)


def _pack_block(rows: pa.RecordBatch, width: int, shard: int) -> pa.RecordBatch:
    """Pack rows into a block: one compressed matrix with the training rows first."""
    is_train = rows["is_train"].to_numpy(zero_copy_only=False)
    matrix = to_matrix(rows["numbers"])[np.argsort(~is_train, kind="stable")]
    if matrix.shape[1] != width or not np.isfinite(matrix).all():
        raise ValueError(f"every example must give {width} finite values")
    block = {
        "shard": shard,
        "n_train": is_train.sum(),
        "n_val": (~is_train).sum(),
        "checksum": rows["digest"].to_numpy().sum(),
        "matrix": pa.compress(matrix, _CODEC, asbytes=True),
    }
    return pa.RecordBatch.from_pylist([block])


def _summarize_partition(
    summarize: Callable[[Block, Block, int], Sums],
    n_inputs: int,
    horizon: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarize_block(block: dict) -> Sums:
        shape = (block["n_train"] + block["n_val"], n_inputs + horizon)
        n_bytes = math.prod(shape) * np.dtype(float).itemsize
        matrix = np.frombuffer(pa.decompress(block["matrix"], n_bytes, _CODEC)).reshape(
            shape
        )
        train, val = (
            np.hsplit(rows, [n_inputs]) for rows in np.split(matrix, [block["n_train"]])
        )
        return summarize(Block(*train), Block(*val), block["shard"])

    return _serialize_sums(
        _merge_sums(
            summarize_block(block) for batch in batches for block in batch.to_pylist()
        )
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_sums(
        _merge_sums(
            pickle.loads(sums.as_py()) for batch in batches for sums in batch["sums"]
        )
    )


def _merge_sums(parts: Iterable[Sums]) -> Sums:
    total: Sums = {}
    for part in parts:
        total = {name: total.get(name, 0) + value for name, value in part.items()}
    return total


def _serialize_sums(sums: Sums) -> Iterator[pa.RecordBatch]:
    if sums:
        yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(sums)]})
