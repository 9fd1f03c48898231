"""Gradient-boosted trees trained on histograms that Spark aggregates over blocks of binned rows.

``GBTRegressor.fit`` caches several JVM objects per row, and once these spill to disk it rereads
them for every level of every tree. Here each row is cached once, as one byte per feature plus its
label, and each level is one job that transfers only histograms, regardless of the number of fits.
Rows are not subsampled, and each result is the ``GBTRegressionModel`` its regressor would produce.
"""

import math
import pickle
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.training_set import Sums, sum_partition, fetch_total, owned

# Approximate sample size for computing quantile split thresholds, as in Spark ML.
_THRESHOLD_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 2**17
# Maximum cached partitions per task before more than one task per core is scheduled.
_PARTITIONS_PER_TASK = 32
_MOST_LEVELS, _MOST_BINS = 10, 256
_EPSILON = np.finfo(float).eps
_SUPPORTED_PARAMS = {
    *(
        "lossType",
        "maxIter",
        "maxDepth",
        "maxBins",
        "stepSize",
        "minInstancesPerNode",
        "seed",
    ),
    *(
        "validationTol",
        "validationIndicatorCol",
        "featuresCol",
        "labelCol",
        "predictionCol",
    ),
}


@dataclass
class _Node:
    """A tree node holding the count, sum and sum of squares of its targets.

    Leaves are indexed from left to right, and a node spans ``width`` indices starting at ``first``.
    """

    first: int
    width: int
    totals: np.ndarray | None = None
    feature: int = 0
    last_left_bin: int = 0
    gain: float = 0.0
    children: tuple["_Node", ...] = ()

    @property
    def value(self) -> float:
        return float(self.totals[1] / self.totals[0])

    def leaf_values(self) -> np.ndarray:
        if not self.children:
            return np.full(self.width, self.value)
        return np.concatenate([child.leaf_values() for child in self.children])


class _Forest:
    """Trees with one value per leaf index, laid out for vectorized traversal of row blocks.

    The rows at a node are stored as a bitset. Each distinct split is evaluated once for all trees,
    and each level takes a constant number of array operations regardless of its node count.
    """

    def __init__(self, trees: Sequence[tuple[_Node, np.ndarray]]) -> None:
        self._splits, self._trees = {}, []
        for root, values in trees:
            levels, nodes = [], [root]
            while any(node.children for node in nodes):
                levels.append(np.array([self._split_number(node) for node in nodes]))
                nodes = [
                    (node.children or (node, node))[side]
                    for side in (0, 1)
                    for node in nodes
                ]
            self._trees.append((levels, values[:: root.width >> len(levels)].copy()))

    def __len__(self) -> int:
        return len(self._trees)

    def values(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf value of every row, one array per tree."""
        goes_right = np.array(
            [np.packbits(bins[feature] > cutoff) for feature, cutoff in self._splits]
        )
        for levels, values in self._trees:
            leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(values) - 1))
            row_masks = np.empty((len(values), math.ceil(len(leaf_ids) / 8)), np.uint8)
            row_masks[0] = 0xFF
            for splits in levels:
                left = row_masks[: len(splits)]
                right = row_masks[len(splits) : 2 * len(splits)]
                left ^= np.bitwise_and(left, goes_right[splits], out=right)
                leaf_ids += leaf_ids
                leaf_ids += np.unpackbits(
                    np.bitwise_or.reduce(right), count=len(leaf_ids)
                )
            yield values.take(leaf_ids, mode="wrap")

    def _split_number(self, node: _Node) -> int:
        # A leaf above the deepest level gets a dummy split that routes all rows left.
        split = (
            (node.feature, node.last_left_bin) if node.children else (0, _MOST_BINS - 1)
        )
        return self._splits.setdefault(split, len(self._splits))


class _LevelRequest:
    """One fit's request to a data pass: histograms for the given ``nodes`` of its current tree."""

    def __init__(
        self, regressor: GBTRegressor, trees: list, root: _Node, nodes: list
    ) -> None:
        self._is_absolute = regressor.getLossType().lower() == "absolute"
        self._is_root = not root.children
        self._n_nodes = len(nodes)
        leaf_to_node = np.full(root.width, -1, np.int16)
        leaf_to_node[[node.first for node in nodes]] = range(len(nodes))
        self._growing = _Forest([(root, leaf_to_node)])
        self._grown = _Forest(
            [(tree, tree.leaf_values() * weight) for tree, weight in trees]
        )

    def histograms(
        self, bins: np.ndarray, labels: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return a training block's target count, sum and sum of squares by node, feature, bin."""
        (node_ids,) = self._growing.values(bins)
        if not self._is_root:
            row_ids = np.flatnonzero(node_ids >= 0)
            node_ids, bins, labels = (
                x.take(row_ids, -1, mode="wrap") for x in (node_ids, bins, labels)
            )
        out = np.zeros((self._n_nodes, len(bins), n_bins, 3))
        residuals = self._residuals(bins, labels)
        if self._is_absolute and self._grown:
            _fill_sign_histograms(out, node_ids, bins, residuals >= 0)
        else:
            _fill_histograms(
                out,
                node_ids.astype(int),
                bins,
                2 * residuals if self._grown else residuals,
            )
        return out

    def error(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a validation block's row count and total loss. Only root requests need these."""
        if not self._is_root:
            return np.zeros(2)
        losses = np.abs(self._residuals(bins, labels)) ** (
            1 if self._is_absolute else 2
        )
        return np.array([len(losses), losses.sum()])

    def _residuals(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        predictions = np.zeros(len(labels))
        for values in self._grown.values(bins):
            predictions += values
        return labels - predictions


def can_boost(regressor: Estimator) -> bool:
    """Return whether ``BinnedRows`` supports the estimator: unweighted GBT without subsampling."""
    if type(regressor) is not GBTRegressor:
        return False
    set_params = {param.name for param in regressor.params if regressor.isSet(param)}
    within_limits = (
        0 < regressor.getMaxDepth() <= _MOST_LEVELS
        and regressor.getMaxBins() <= _MOST_BINS
    )
    return (
        within_limits and set_params <= _SUPPORTED_PARAMS and regressor.getMaxIter() > 0
    )


class BinnedRows:
    """Rows with ``features`` encoded as bin indices, cached for the duration of a ``with`` block.

    ``rows`` must contain the feature columns, the ``label`` column and an ``is_val`` flag, which is
    false for the ``n_train`` training rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        n_train: int,
        label: str,
        max_bins: int,
        seed: int,
    ) -> None:
        self._spark = rows.sparkSession
        self._n_bins = max(min(max_bins, n_train), 2)
        self._n_blocks = math.ceil(n_train / _BLOCK_ROWS)
        feature_exprs = [f"double({name}) AS {name}" for name in features]
        fraction = min(max(max_bins**2, _THRESHOLD_SAMPLE_ROWS) / n_train, 1.0)
        sample = _sample_threshold_rows(
            rows.filter("NOT is_val").selectExpr(*feature_exprs), fraction, seed
        )
        self._thresholds = [
            _thresholds(sample[name].to_numpy(), fraction * n_train, self._n_bins)
            for name in features
        ]
        pack_blocks = partial(
            _pack_binned_blocks, dict(zip(features, self._thresholds))
        )
        labelled_df = rows.selectExpr("is_val", f"{label} AS label", *feature_exprs)
        self._blocks = owned(
            labelled_df.mapInArrow(pack_blocks, "is_val boolean, rows binary")
        )

    def __enter__(self) -> "BinnedRows":
        partition_ids_df = self._blocks.persist().selectExpr(
            "spark_partition_id() AS part"
        )
        self._n_partitions = partition_ids_df.selectExpr("max(part) + 1").first()[0]
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def boost(
        self, regressors: Mapping[int, GBTRegressor]
    ) -> Iterator[tuple[int, GBTRegressionModel]]:
        """Fit regressors in shared data passes, yielding ``(index, model)`` as each completes."""
        fits = {index: self._fit(regressor) for index, regressor in regressors.items()}
        sums_by_fit = dict.fromkeys(fits)
        while sums_by_fit:
            requests = {}
            for index, sums in sums_by_fit.items():
                try:
                    requests[index] = fits[index].send(sums)
                except StopIteration as stop:
                    yield index, stop.value
            sums_by_fit = self._pass(requests) if requests else {}

    def _fit(
        self, regressor: GBTRegressor
    ) -> Generator[_LevelRequest, Sums, GBTRegressionModel]:
        """Boost with early stopping on validation error, yielding a request for each tree level."""
        # Have the JVM validate the params; it rejects out-of-range values.
        regressor._transfer_params_to_java()
        trees, best_error, best_n_trees = [], np.inf, 1
        while True:
            root = _Node(0, 2 ** regressor.getMaxDepth())
            sums = yield _LevelRequest(regressor, trees, root, [root])
            n_val, total_error = sums["val"]
            if not n_val:
                best_n_trees = len(trees)
            elif trees:
                error = total_error / n_val
                if best_error - error < regressor.getValidationTol() * max(error, 0.01):
                    break
                if error < best_error:
                    best_error, best_n_trees = error, len(trees)
            if len(trees) == regressor.getMaxIter():
                break
            yield from self._grow(regressor, trees, root, sums["histograms"][0])
            trees.append((root, regressor.getStepSize() if trees else 1.0))
        return _to_spark_model(
            self._spark, regressor, trees[:best_n_trees], self._thresholds
        )

    def _grow(
        self,
        regressor: GBTRegressor,
        trees: list,
        root: _Node,
        root_histogram: np.ndarray,
    ) -> Generator[_LevelRequest, Sums, None]:
        """Grow a tree level by level, deriving each larger child by histogram subtraction."""
        root.totals, level = root_histogram[0].sum(axis=0), [(root, root_histogram)]
        while True:
            for node, histogram in level:
                _split(node, histogram, regressor.getMinInstancesPerNode())
            parents = [
                (node, hist) for node, hist in level if node.children and node.width > 2
            ]
            if not parents:
                return
            siblings = [
                sorted(node.children, key=lambda n: n.totals[0]) for node, _ in parents
            ]
            sums = yield _LevelRequest(
                regressor, trees, root, [small for small, _ in siblings]
            )
            level = []
            for (_, parent_hist), (small, large), hist in zip(
                parents, siblings, sums["histograms"]
            ):
                level += [(small, hist), (large, parent_hist - hist)]
            level = [
                (node, hist)
                for node, hist in level
                if abs(_variance(node.totals)) >= _EPSILON
            ]

    def _pass(self, levels: Mapping[int, _LevelRequest]) -> dict[int, Sums]:
        """Compute the sums for all level requests in one job, deduplicating identical requests."""
        serialized = {index: pickle.dumps(request) for index, request in levels.items()}
        distinct = list(dict.fromkeys(serialized.values()))
        task = partial(
            _summarize_partition, list(map(pickle.loads, distinct)), self._n_bins
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        n_waves = math.ceil(self._n_partitions / (n_cores * _PARTITIONS_PER_TASK))
        n_tasks = min(self._n_partitions, n_waves * n_cores, self._n_blocks)
        sums = fetch_total(
            self._blocks.coalesce(n_tasks).mapInArrow(task, "sums binary"), n_tasks
        )
        return {
            index: {
                name: sums[f"{name} {distinct.index(payload)}"]
                for name in ("histograms", "val")
            }
            for index, payload in serialized.items()
        }


def _sample_threshold_rows(rows: DataFrame, fraction: float, seed: int) -> pa.Table:
    """Sample the same rows that Spark ML would use to compute split thresholds for this seed."""
    if fraction < 1:
        spark = rows.sparkSession
        # Use the JVM RDD sampler, because ``DataFrame.sample`` selects different rows.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    return rows.toArrow()


def _thresholds(sample: np.ndarray, n_expected: float, n_bins: int) -> np.ndarray:
    """Return midpoints between sampled values that form up to ``n_bins`` bins of similar size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = n_expected - counts.sum()
    if n_zeros > 100 * _EPSILON * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(1.0 * counts, zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    cum_counts = counts.cumsum().tolist()
    target = n_expected / n_bins
    for midpoint, count, next_count in zip(midpoints, cum_counts, cum_counts[1:]):
        if abs(count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += n_expected / n_bins
    return np.array(thresholds)


def _pack_binned_blocks(
    thresholds: Mapping[str, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into training and validation blocks, each a feature-major bin matrix and labels."""

    def serialize_blocks(chunks: list[tuple]) -> Iterator[pa.RecordBatch]:
        is_val, bins, labels = map(np.hstack, zip(*chunks))
        if (labels.astype(np.float32) == labels).all():
            labels = labels.astype(np.float32)
        for split in np.unique(is_val).tolist():
            block = bins.compress(is_val == split, axis=1), labels[is_val == split]
            yield pa.RecordBatch.from_pylist(
                [{"is_val": split, "rows": pickle.dumps(block)}]
            )

    chunks, n_rows = [], 0
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if any(np.isnan(values).any() for values in columns.values()):
            raise ValueError("features and labels must be numbers, not null or NaN")
        bins = np.zeros((len(thresholds), batch.num_rows), np.uint8)
        for feature_bins, (name, edges) in zip(bins, thresholds.items()):
            feature_bins[:] = np.searchsorted(edges, columns[name])
        chunks.append((columns["is_val"], bins, columns["label"].copy()))
        if (n_rows := n_rows + batch.num_rows) >= _BLOCK_ROWS:
            yield from serialize_blocks(chunks)
            chunks, n_rows = [], 0
    if chunks:
        yield from serialize_blocks(chunks)


def _summarize_partition(
    levels: Sequence[_LevelRequest], n_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each request's training histograms and validation loss over one partition."""

    def summarize_block(is_val: pa.Scalar, rows: pa.Scalar) -> Sums:
        block = pickle.loads(rows.as_buffer())
        is_train = not is_val.as_py()
        sums = {}
        for index, request in enumerate(levels):
            sums[f"histograms {index}"] = (
                request.histograms(*block, n_bins) if is_train else 0
            )
            sums[f"val {index}"] = np.zeros(2) if is_train else request.error(*block)
        return sums

    blocks = (
        block for batch in batches for block in zip(batch["is_val"], batch["rows"])
    )
    return sum_partition(summarize_block(*block) for block in blocks)


def _fill_histograms(
    out: np.ndarray, node_ids: np.ndarray, bins: np.ndarray, values: np.ndarray
) -> None:
    """Fill ``out`` with the count, sum and sum of squares of values by node, feature and bin."""
    n_nodes, _, n_bins, _ = out.shape
    offsets = node_ids * n_bins
    powers = (None, values, values * values)
    for feature, feature_bins in enumerate(bins):
        cell_ids = offsets + feature_bins
        for power, weights in enumerate(powers):
            sums = np.bincount(cell_ids, weights, n_nodes * n_bins)
            out[:, feature, :, power] = sums.reshape(n_nodes, n_bins)


def _fill_sign_histograms(
    out: np.ndarray, node_ids: np.ndarray, bins: np.ndarray, is_positive: np.ndarray
) -> None:
    """Fill ``out`` for targets of 1 and -1, deriving all three statistics from counts per sign.

    When rows far outnumber histogram cells, features are counted in pairs using a joint histogram.
    """
    n_nodes, _, n_bins, _ = out.shape
    n_joint_cells = 2 * n_nodes * n_bins**2
    dtype = np.min_scalar_type(n_joint_cells)
    offsets = (is_positive.astype(dtype) * n_nodes + node_ids.astype(dtype)) * n_bins
    counts = []
    if 2 * n_joint_cells <= len(node_ids):
        for first, second in zip(bins[::2], bins[1::2]):
            joint = np.bincount(
                (offsets + first) * n_bins + second, minlength=n_joint_cells
            )
            counts += [
                joint.reshape(-1, n_bins, n_bins).sum(axis).ravel() for axis in (2, 1)
            ]
    for feature_bins in bins[len(counts) :]:
        counts.append(
            np.bincount(offsets + feature_bins, minlength=2 * n_nodes * n_bins)
        )
    n_neg, n_pos = np.reshape(counts, (len(bins), 2, n_nodes, n_bins)).transpose(
        1, 2, 0, 3
    )
    out[:] = np.stack([n_pos + n_neg, n_pos - n_neg, n_pos + n_neg], axis=-1)


def _variance(totals: np.ndarray) -> np.ndarray:
    count, total, sum_squares = np.moveaxis(totals, -1, 0)
    return (sum_squares - total * total / np.maximum(count, 1)) / np.maximum(count, 1)


def _split(node: _Node, histogram: np.ndarray, min_instances: int) -> None:
    """Apply the split with the largest variance reduction, if positive. Ties go to the first."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _variance(node.totals)
    for side in (left, right):
        gains = gains - side[..., 0] / node.totals[0] * _variance(side)
    gains[np.minimum(left[..., 0], right[..., 0]) < min_instances] = 0
    best_split = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best_split] > 0:
        (node.feature, node.last_left_bin), node.gain = best_split, float(
            gains[best_split]
        )
        child_width = node.width // 2
        node.children = (
            _Node(node.first, child_width, left[best_split].copy()),
            _Node(node.first + child_width, child_width, right[best_split].copy()),
        )


def _to_spark_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: list,
    thresholds: list[np.ndarray],
) -> GBTRegressionModel:
    """Convert the trees to a native Spark ML model that any Spark app can save, load and apply."""
    package = spark._jvm.org.apache.spark
    java_array = GBTRegressor._new_java_array
    leaf_cls, internal_cls, split_cls = (
        getattr(package.ml.tree, name)
        for name in ("LeafNode", "InternalNode", "ContinuousSplit")
    )
    variance_cls = package.mllib.tree.impurity.VarianceCalculator
    java_double = spark._jvm.double
    tree_cls = package.ml.regression.DecisionTreeRegressionModel
    n_features = len(thresholds)

    def to_java_node(node: _Node) -> object:
        stats = variance_cls(
            java_array(node.totals.tolist(), java_double), int(node.totals[0])
        )
        node_args = node.value, float(_variance(node.totals))
        if not node.children:
            return leaf_cls(*node_args, stats)
        split = split_cls(
            node.feature, float(thresholds[node.feature][node.last_left_bin])
        )
        return internal_cls(
            *node_args, node.gain, *map(to_java_node, node.children), split, stats
        )

    java_trees = [
        tree_cls(regressor.uid, to_java_node(root), n_features) for root, _ in trees
    ]
    model_args = java_array(java_trees, tree_cls), java_array(
        [weight for _, weight in trees], java_double
    )
    java_model = package.ml.regression.GBTRegressionModel(
        regressor.uid, *model_args, n_features
    )
    return regressor._copyValues(GBTRegressionModel(java_model))
