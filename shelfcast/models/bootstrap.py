"""Sample weeks with a conditional block bootstrap (Efron, 1979; Künsch, 1989), all in the JVM.

Examples are stratified by sales level, presence of reviews and first weekday. Each stratum has a
mean week and a bounded pool of full residual weeks, and a draw is the mean plus one sampled
residual. This preserves the zeros and the day-to-day dependence of real sales. It also means that
every draw is a real week of some product, so the output is not anonymised.

The decimal digits of a stratum ID encode its sales level, review flag and weekday, with 0 as a
wildcard. A stratum with too few examples falls back to the next coarser one, and finally to
stratum 0.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, array_over
from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.functions.noise import portable_uniform
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.runtime import materialize, create_summary_df, with_large_expressions
from shelfcast.settings import PRODUCT_DATE_KEYS, SEED, WindowSpec

# Rounding a stratum ID down to a multiple of each divisor gives its hierarchy, finest to coarsest.
_STRATUM_DIVISORS = (1, 10, 100, 100_000)
_MAX_LEVELS = 999
# Margin added to twice the pool size when downsampling, so that even the smallest pool fills.
_SPARE_ROWS = 64
# Broadcast threshold for the pools; this many weeks in total take tens of megabytes.
_BROADCAST_WEEKS = 250_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Stratification and pool settings for the bootstrap generator.

    Scaled sales are bucketed into ``n_levels`` levels. A stratum with at least ``min_examples``
    training examples gets a pool of up to ``pool_size`` of their weeks.
    """

    pool_size: int = 512
    n_levels: int = 16
    min_examples: int = 20

    def __post_init__(self) -> None:
        if (
            min(self.pool_size, self.min_examples) < 1
            or not 1 <= self.n_levels <= _MAX_LEVELS
        ):
            raise ValueError(
                f"settings must be positive, with at most {_MAX_LEVELS} levels"
            )


@dataclass(frozen=True)
class ResidualPools:
    """A fitted bootstrap model whose size is bounded by its settings, regardless of input size.

    ``weeks`` has one row per ``stratum`` and zero-based ``slot``, with a ``residual`` week and the
    stratum's ``n_examples`` and ``mean_week``.
    """

    weeks: DataFrame
    spec: WindowSpec
    settings: BootstrapSettings

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        spec: WindowSpec,
        settings: BootstrapSettings,
        seed: int = SEED,
    ) -> "ResidualPools":
        """Compute stratum means from all ``train`` examples and sample a residual pool for each.

        A pool keeps the examples with the lowest random keys. Each stratum is downsampled to about
        twice the pool size before the shuffle, so a skewed stratum, such as that of inactive
        products, sends no more rows to its task than any other.
        """
        horizon = spec.forecast_horizon
        stratum = F.explode(_stratum_hierarchy("_cell")).alias("stratum")
        stratified = _with_stratum(train, spec, settings.n_levels)
        sums = array_over("sum(target_sales[{i}])", horizon).alias("sums")
        strata = (
            stratified.groupBy("_cell")
            .agg(F.count("*").alias("n"), sums)
            .select(stratum, "n", "sums")
            .groupBy("stratum")
            .agg(
                F.sum("n").alias("n_examples"),
                array_over("sum(sums[{i}]) / sum(n)", horizon).alias("mean_week"),
            )
            .filter(f"n_examples >= {settings.min_examples} OR stratum = 0")
        )
        sample_window = Window.partitionBy("stratum").orderBy("lot", "target_sales")
        residual = array_over("target_sales[{i}] - mean_week[{i}]", horizon).alias(
            "residual"
        )
        weeks = (
            stratified.withColumn(
                "lot", portable_uniform(PRODUCT_DATE_KEYS, seed, "pool")
            )
            .select(stratum, "lot", "target_sales")
            .join(broadcast_if_small(materialize(strata, "strata")), "stratum")
            .filter(f"lot * n_examples <= {2 * settings.pool_size + _SPARE_ROWS}")
            .withColumn("rank", F.row_number().over(sample_window))
            .filter(f"rank <= {settings.pool_size}")
            .select(
                "stratum",
                F.expr("rank - 1 AS slot"),
                "n_examples",
                "mean_week",
                residual,
            )
        )
        return cls(materialize(weeks, "pools"), spec, settings)

    def draw(self, examples: DataFrame, draws: int, seed: int) -> DataFrame:
        """Return ``draws`` rows per example, with a one-based ``draw`` and a ``generated`` week.

        Generated weeks are all zeros if the pools are empty. Pools too large to broadcast are
        joined on stratum and slot, which spreads a skewed stratum across partitions.
        """
        horizon = self.spec.forecast_horizon
        week = array_over("mean_week[{i}] + residual[{i}]", horizon)
        pools = self.weeks.select("stratum", "slot", week).toDF(
            "_stratum", "_slot", "_week"
        )
        uniform = portable_uniform([*PRODUCT_DATE_KEYS, "draw"], seed, "draw")
        return (
            _with_stratum(examples, self.spec, self.settings.n_levels)
            .join(broadcast_if_small(self._routes()), "_cell", "left")
            .selectExpr("*", f"explode(sequence(1, {int(draws)})) AS draw")
            .withColumn("_slot", F.floor(uniform * F.col("_pool_size")).cast("int"))
            .join(
                broadcast_if_small(pools, _BROADCAST_WEEKS),
                ["_stratum", "_slot"],
                "left",
            )
            .withColumn("generated", array_over("greatest(_week[{i}], 0D)", horizon))
            .select(*examples.columns, "draw", "generated")
        )

    def _routes(self) -> DataFrame:
        """Build a lookup table from every possible cell to its finest stratum that has a pool."""
        pool_sizes = dict(self.weeks.groupBy("stratum").count().collect())
        lookup_rows = []
        combinations = product(
            range(1, self.settings.n_levels + 1), (1, 2), range(DAYS_PER_WEEK + 1)
        )
        for cell in (
            100 * level + 10 * reviews + weekday
            for level, reviews, weekday in combinations
        ):
            stratum = max(
                pool_sizes.keys()
                & {cell - cell % divisor for divisor in _STRATUM_DIVISORS},
                default=0,
            )
            lookup_rows.append(
                {
                    "_cell": cell,
                    "_stratum": stratum,
                    "_pool_size": pool_sizes.get(stratum),
                }
            )
        ddl = "_cell int, _stratum int, _pool_size bigint"
        return create_summary_df(self.weeks.sparkSession, lookup_rows, ddl)


def _with_stratum(examples: DataFrame, spec: WindowSpec, n_levels: int) -> DataFrame:
    """Add each example's finest stratum as ``_cell``. Levels narrow near 0, where most series lie."""
    # The epsilon puts a mean that falls exactly on a bucket boundary in the upper bucket.
    mean = F.least(array_mean("sales_history", spec.history_window) + 1e-9, F.lit(1.0))
    level = F.ceil(F.sqrt(F.greatest(mean, F.lit(1e-9))) * n_levels)
    reviews = F.expr("IF(review_features[1] > 0, 2, 1)")
    weekday = F.expr(f"array_position(temporal_features, 1D) % {DAYS_PER_WEEK + 1}")
    cell = (100 * level + 10 * reviews + weekday).cast("int")
    return with_large_expressions(examples, {"_cell": cell})


def _stratum_hierarchy(cell_col: str) -> Column:
    return F.array_distinct(
        F.array(
            *(
                F.col(cell_col) - F.col(cell_col) % divisor
                for divisor in _STRATUM_DIVISORS
            )
        )
    )
