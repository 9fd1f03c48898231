"""Exact top-k search by inner product, with distributed histogram selection.

Queries are broadcast in blocks of bounded size, so the corpus is never shuffled. In each pass,
every task scores all its vectors and builds a per-query histogram over the range known to contain
the kth best score. The merged histograms narrow that range to one bin. If many candidates tie at
the kth score, further passes narrow the id range in the same way. A final pass emits only the
candidates that meet the cutoff.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.runtime import map_concurrently, materialize, create_temp_dir
from shelfcast.sources import files

RESULT_COLUMNS = "query_id long, rank int, vec_id long, score long"
# Maximum number of candidates tied at the cutoff to leave for the final sort.
_MAX_SORTED_TIES = 64
# Number of scores a task holds in memory at a time.
_TILE_SIZE = 1 << 20

# Per-query bounds on the kth candidate: its score and id lie in these inclusive ranges, and
# `needed` is its rank among the candidates within them.
_CUTOFF_DTYPE = np.dtype(
    [(name, np.int64) for name in ("low", "high", "first_id", "last_id", "needed")]
    + [("settled", bool)]
)


def quantize(
    df: DataFrame, scale: int = 1024, vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``, so scores are exact integers.

    Vectors that are null or contain a null or non-finite component are dropped.
    """

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    quantized = F.transform(
        vector_col, lambda value: F.floor(value.cast("double") * scale)
    )
    return df.filter(F.forall(vector_col, is_finite)).select(
        "vec_id", quantized.alias("vector")
    )


def top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    n_bins: int = 2048,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a
    null id, vector or component are dropped. A query never matches its own id, and ties are broken
    by the smaller id. Shorter vectors, including empty ones, are zero-padded. Duplicate corpus rows
    are ranked separately, while queries are deduplicated. The result is empty if either input is.
    Raises ``ValueError`` if the vectors are so large that a score could exceed 62 bits.

    Each query block has about ``block_values`` components, which bounds the broadcast size. Blocks
    are written to separate partitions so each is read once, and a few are searched concurrently.
    """
    if k < 1 or n_bins < 2:
        raise ValueError("k must be at least 1 and n_bins at least 2")
    spark = corpus_df.sparkSession
    corpus_df = materialize(_filter_valid_vectors(corpus_df), "vectors")
    queries_df = materialize(_filter_valid_vectors(queries_df).distinct(), "queries")
    query_stats = _compute_vector_stats(queries_df)
    corpus_stats = _compute_vector_stats(corpus_df)
    if not query_stats.n_rows or not corpus_stats.n_rows:
        return spark.createDataFrame([], RESULT_COLUMNS)
    score_bound = math.ceil(query_stats.norm * corpus_stats.norm * (1 + 1e-9))
    if score_bound >= 2**62:
        raise ValueError("these vectors' inner products do not fit into 64 bits")

    temp_dir = create_temp_dir(spark, "nearest")
    blocks_dir = files.join(temp_dir, "queries")
    results_dir = files.join(temp_dir, "rows")
    n_blocks = math.ceil(query_stats.n_rows * max(query_stats.width, 1) / block_values)
    blocked_df = queries_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), n_blocks)
    )
    blocked_df.hint("rebalance", "block").write.partitionBy("block").parquet(blocks_dir)

    def search_block(partition: files.FileInfo) -> None:
        table = (
            spark.read.schema(queries_df.schema)
            .parquet(files.escape_glob(partition.path))
            .toArrow()
        )
        # Matrix multiplication is much faster on doubles than integers, and exact below 2 ** 53.
        matrix = _to_matrix(
            table["vector"],
            query_stats.width,
            np.float64 if score_bound < 2**53 else np.int64,
        )
        query_block = spark.sparkContext.broadcast((table["vec_id"].to_numpy(), matrix))
        cutoffs = np.empty(len(table), _CUTOFF_DTYPE)
        cutoffs[:] = (
            -score_bound,
            score_bound,
            corpus_stats.first_id,
            corpus_stats.last_id,
            k,
            False,
        )
        while not cutoffs["settled"].all():
            cutoffs = _refine_cutoffs(corpus_df, query_block, cutoffs, n_bins)
        partition_name = partition.path.rpartition("/")[2]
        _select_top_k(corpus_df, query_block, cutoffs, k).write.parquet(
            files.join(results_dir, partition_name)
        )
        query_block.destroy()

    map_concurrently(spark, search_block, files.glob(spark, blocks_dir, "block=*"))
    return (
        spark.read.schema(RESULT_COLUMNS)
        .parquet(files.escape_glob(results_dir))
        .drop("block")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _compute_vector_stats(df: DataFrame):
    return df.selectExpr(
        "count(*) AS n_rows",
        "max(size(vector)) AS width",
        "max(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))) AS norm",
        "min(vec_id) AS first_id",
        "max(vec_id) AS last_id",
    ).first()


def _refine_cutoffs(
    corpus_df: DataFrame, query_block: Broadcast, cutoffs: np.ndarray, n_bins: int
) -> np.ndarray:
    """Run one histogram pass, narrowing each unsettled query's range to its kth candidate's bin."""
    active_queries = np.flatnonzero(~cutoffs["settled"])
    bin_by_id = cutoffs["low"] == cutoffs["high"]
    extent = np.where(
        bin_by_id,
        cutoffs["last_id"] - cutoffs["first_id"],
        cutoffs["high"] - cutoffs["low"],
    )
    bin_width = extent.view(np.uint64) // np.uint64(n_bins) + np.uint64(1)

    def build_histograms(tiles: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        bin_keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        low = cutoffs["low"].copy()
        for ids, scores, eligible in tiles:
            eligible &= scores >= low[active_queries, None]
            eligible &= scores <= cutoffs["high"][active_queries, None]
            row_idx, col_idx = np.nonzero(eligible)
            query_idx = active_queries[row_idx]
            vec_id = ids[col_idx]
            score = scores[row_idx, col_idx]
            first_id = cutoffs["first_id"][query_idx]
            last_id = cutoffs["last_id"][query_idx]
            offset = np.where(
                bin_by_id[query_idx],
                vec_id - first_id,
                cutoffs["high"][query_idx] - score,
            )
            new_keys = query_idx * n_bins + (
                offset.view(np.uint64) // bin_width[query_idx]
            ).astype(np.int64)
            new_keys = new_keys[(vec_id >= first_id) & (vec_id <= last_id)]
            bin_keys, counts = _update_histogram(bin_keys, counts, new_keys)

            # Prune bins ranked after this task's kth candidate; they cannot contain the global one.
            bin_query = bin_keys // n_bins
            cum_counts = np.cumsum(counts) - counts
            remaining = cutoffs["needed"][bin_query] - (
                cum_counts - cum_counts[np.searchsorted(bin_query, bin_query)]
            )
            is_kth_bin = (remaining > 0) & (remaining <= counts) & ~bin_by_id[bin_query]
            kth_query = bin_query[is_kth_bin]
            n_top_bins = bin_keys[is_kth_bin] % n_bins + 1
            min_score = (
                cutoffs["high"][kth_query]
                - n_top_bins * bin_width[kth_query].astype(np.int64)
                + 1
            )
            low[kth_query] = np.maximum(low[kth_query], min_score)
            bin_keys = bin_keys[remaining > 0]
            counts = counts[remaining > 0]
        query_idx, bins = np.divmod(bin_keys, n_bins)
        needed = cutoffs["needed"][query_idx]
        yield pa.record_batch(
            {"query": query_idx, "needed": needed, "bin": bins, "n": counts}
        )

    bin_window = Window.partitionBy("query").orderBy("bin")
    kth_bins_df = (
        _score_tiles(
            corpus_df,
            query_block,
            active_queries,
            build_histograms,
            "query long, needed long, bin long, n long",
        )
        .groupBy("query", "needed", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "missing", F.col("needed") - F.sum("n").over(bin_window) + F.col("n")
        )
        .filter("missing BETWEEN 1 AND n")
        .select("query", "bin", "n", "missing")
    )
    # A query with fewer than k candidates has no kth bin, so it settles and keeps all of them.
    refined = cutoffs.copy()
    refined["settled"] = True
    for query_idx, bin_idx, n_in_bin, remaining in kth_bins_df.collect():
        low, high, first_id, last_id, _, _ = cutoffs[query_idx].item()
        step = int(bin_width[query_idx])
        if bin_by_id[query_idx]:
            first_id += bin_idx * step
            last_id = min(last_id, first_id + step - 1)
        else:
            high -= bin_idx * step
            low = max(low, high - step + 1)
        has_few_ties = low == high and (
            n_in_bin <= _MAX_SORTED_TIES or first_id == last_id
        )
        refined[query_idx] = (
            low,
            high,
            first_id,
            last_id,
            remaining,
            has_few_ties or n_in_bin == remaining,
        )
    return refined


def _select_top_k(
    corpus_df: DataFrame, query_block: Broadcast, cutoffs: np.ndarray, k: int
) -> DataFrame:
    """Rank the few candidates that meet each query's cutoff and return the top ``k``."""

    def filter_candidates(tiles: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        low, high, last_id = (
            cutoffs[name][:, None] for name in ("low", "high", "last_id")
        )
        for ids, scores, eligible in tiles:
            meets_cutoff = (scores > high) | ((scores >= low) & (ids <= last_id))
            query_idx, col_idx = np.nonzero(eligible & meets_cutoff)
            arrays = [
                query_idx,
                query_block.value[0][query_idx],
                ids[col_idx],
                scores[query_idx, col_idx],
            ]
            yield pa.record_batch(arrays, ["query", "query_id", "vec_id", "score"])

    schema = "query long, query_id long, vec_id long, score long"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        _score_tiles(
            corpus_df, query_block, np.arange(len(cutoffs)), filter_candidates, schema
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _score_tiles(
    corpus_df: DataFrame,
    query_block: Broadcast,
    query_idx: np.ndarray,
    reduce_fn: Callable,
    schema: str,
) -> DataFrame:
    """Score each corpus partition against the selected queries and pass its tiles to ``reduce_fn``.

    A tile holds candidate ids, a query-by-candidate score matrix and a mask excluding self-matches.
    """

    def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        query_ids, matrix = (array[query_idx] for array in query_block.value)
        tile_rows = max(1, _TILE_SIZE // max(1, *matrix.shape))
        for batch in batches:
            for start in range(0, len(batch), tile_rows):
                chunk = batch.slice(start, tile_rows)
                ids = chunk["vec_id"].to_numpy()
                scores = (
                    matrix
                    @ _to_matrix(chunk["vector"], matrix.shape[1], matrix.dtype).T
                )
                yield ids, scores.astype(np.int64), query_ids[:, None] != ids

    return corpus_df.mapInArrow(lambda batches: reduce_fn(iter_tiles(batches)), schema)


def _update_histogram(
    bin_keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple:
    """Add the occurrences in ``new_keys`` to a sparse histogram with sorted bin keys."""
    unique_keys, new_counts = np.unique(new_keys, return_counts=True)
    bin_keys, inverse = np.unique(np.append(bin_keys, unique_keys), return_inverse=True)
    return bin_keys, np.bincount(inverse, np.append(counts, new_counts)).astype(
        np.int64
    )


def _to_matrix(vectors: pa.Array, width: int, dtype) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width`` components.

    Truncation does not affect scores, since the extra components would be multiplied by zero.
    """
    vectors = pc.list_slice(vectors, 0, max(width, 1))
    matrix = np.zeros((len(vectors), max(width, 1)), dtype)
    has_value = (
        np.arange(matrix.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
