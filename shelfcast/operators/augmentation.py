"""Augment the real train split with synthetic examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_hash
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    EXAMPLE_ARRAY_COLS,
    SEED,
    SYNTHETIC_RATIO,
)
from shelfcast.sources.synthetic import StoredSamples

# Each histogram pass splits the remaining hash range into 2**12 buckets.
_BITS_PER_PASS = 12


def synthetic_quota(n_real: int, ratio: float) -> int:
    """Return the number of synthetic examples to use for ``ratio``, rounded down."""
    if ratio < 0:
        raise ValueError(f"the synthetic ratio must not be negative, got {ratio}")
    return int(n_real * ratio)


def sample_synthetic(samples: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    Keeps the rows with the ``n`` smallest seeded hashes of ``sample_id``. Hashing a single 64-bit
    value is one-to-one, so there are no ties. The threshold is computed from the hashes alone, so
    the full rows are filtered without a shuffle. For a given seed, a smaller sample is a subset of
    every larger one.
    """
    if n <= 0:
        return samples.limit(0)
    sample_hash = keyed_hash(["bigint(sample_id)"], seed, "sample")
    hashes = samples.select(sample_hash.alias("value")).persist()
    try:
        threshold = find_nth_smallest(hashes, n)
    finally:
        hashes.unpersist()
    return samples if threshold is None else samples.filter(sample_hash <= threshold)


def find_nth_smallest(
    values: DataFrame, n: int, bits_per_pass: int = _BITS_PER_PASS
) -> int | None:
    """Return the ``n``-th smallest 64-bit integer in ``value``, or None if there are fewer rows.

    Uses radix selection: each pass collects a histogram of the next leading bits and keeps only
    the bucket containing the result. Once few values remain, a final pass groups by full value.
    """
    shift = 64
    while shift > 0:
        shift = max(shift - bits_per_pass, 0)
        prefix = F.shiftright("value", shift)
        for bucket, count in sorted(values.groupBy(prefix).count().collect()):
            if n <= count:
                break
            n -= count
        else:
            return None
        values = values.filter(prefix == bucket)
        if count <= 2**bits_per_pass:
            shift = min(shift, bits_per_pass)
    return bucket


def union_with_origin(real: DataFrame, synthetic: DataFrame | None) -> DataFrame:
    """Union real and synthetic examples, adding ``origin``; synthetic rows go to the train split."""
    tagged_real = real.selectExpr(
        "'real' AS origin",
        "bigint(NULL) AS sample_id",
        *PRODUCT_DATE_KEYS,
        "split",
        *EXAMPLE_ARRAY_COLS,
    )
    if synthetic is None:
        return tagged_real
    return tagged_real.unionByName(
        synthetic.selectExpr(
            "'synthetic' AS origin",
            "sample_id",
            *PRODUCT_DATE_KEYS,
            "'train' AS split",
            *EXAMPLE_ARRAY_COLS,
        )
    )


def augment(
    real: DataFrame,
    synthetic: DataFrame | None,
    ratio: float = SYNTHETIC_RATIO,
    seed: int = SEED,
    n_train: int | None = None,
) -> DataFrame:
    """Return all ``real`` examples plus up to ``ratio`` synthetic ones per real train example.

    The validation and test splits contain only real examples. Pass ``n_train`` to skip counting
    the real train examples.
    """
    if synthetic is None:
        return union_with_origin(real, None)
    if n_train is None:
        n_train = real.filter("split = 'train'").count()
    return union_with_origin(
        real, sample_synthetic(synthetic, synthetic_quota(n_train, ratio), seed)
    )


def augmentation_profile(
    n_real: int, samples: StoredSamples, ratio: float = SYNTHETIC_RATIO
) -> DataFrame:
    """Return one row counting the samples that are stored, usable and would be used in training."""
    counts = samples.rows.agg(
        F.expr(f"{n_real}L AS n_real"),
        F.expr("count(*) AS n_stored"),
        F.count_if(samples.is_usable()).alias("n_usable"),
    )
    usage = counts.selectExpr(
        "*", f"least(n_usable, {synthetic_quota(n_real, ratio)}L) AS n_used"
    )
    return usage.selectExpr(
        "*",
        "n_real + n_used AS n_total",
        "try_divide(n_usable, n_real) AS available_ratio",
        "try_divide(n_used, n_real) AS used_ratio",
    )
