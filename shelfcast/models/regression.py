"""Forecasting with any Spark ML regressor, such as gradient-boosted trees.

Regressors have a single output, so each example is exploded into one row per forecast day and one
model is trained on all days. Its features are summary statistics of the history and past sales on
the same weekday, so trees do not need thirty splits to approximate a mean.

The fitted ``PipelineModel`` contains only built-in stages, so any Spark application can load it.
It computes ``forecast`` from ``sales_history`` and a 1-based ``step`` without a Python worker.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.functions.noise import keyed_hash
from shelfcast.models.boosting import BinnedRows, can_boost
from shelfcast.models.training_set import count_examples, owned
from shelfcast.operators.splits import select_split
from shelfcast.runtime import map_concurrently, add_codegen_boundary
from shelfcast.settings import PRODUCT_DATE_KEYS, DEFAULT_WINDOW, SEED, WindowSpec

logger = logging.getLogger(__name__)

ParamMap = dict[Param, object]

# Daily decay factor of the exponentially weighted mean.
_DECAY = 0.88
_EXAMPLES_PER_TASK = 2**17
# Labels are quantized to multiples of 1 / _LABEL_GRID so that their sums are order-independent.
_LABEL_GRID = 2**14
# The JVM does not JIT-compile very large methods, so longer histories use loops, not unrolling.
_MAX_SPELLED_OUT_DAYS = 32


class DayRows:
    """Train and validation examples with one row per forecast day, cached in a ``with`` block.

    Test examples are dropped here to prevent leakage. Tree learners sample each partition to find
    split thresholds, so rows are partitioned and sorted by a hash. This makes the fit independent
    of input order and session configuration.
    """

    def __init__(self, examples: DataFrame, spec: WindowSpec) -> None:
        self.counts = count_examples(examples, ["sales_history"])
        self._stages = _build_feature_stages(spec.history_window)
        n_train = self.counts.n_train
        n_tasks = math.ceil(
            max(math.sqrt(n_train) / 64, n_train / _EXAMPLES_PER_TASK, 1)
        )
        hashed_df = select_split(examples, "train", "val").select(
            keyed_hash(examples.columns, SEED, "deal").alias("lot"),
            F.expr("split = 'val' AS is_val"),
            "sales_history",
            "target_sales",
        )
        self._n_days = n_train * spec.forecast_horizon
        self._dealt = hashed_df.repartition(n_tasks, "lot").sortWithinPartitions("lot")

    def __enter__(self) -> "DayRows":
        self._days = _explode_forecast_steps(self._dealt, self._stages).selectExpr(
            "is_val",
            "features",
            *self._stages[-1].getInputCols(),
            f"rint(sales * {_LABEL_GRID}) / {_LABEL_GRID} AS sales",
            f"rint(sqrt(greatest(sales, 0)) * {_LABEL_GRID}) / {_LABEL_GRID} AS root",
        )
        # The cache is lazy and is only materialized if a regressor reads it.
        self._rows = owned(
            self._days.select("is_val", "features", "sales", "root")
        ).persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def fit(
        self,
        regressor: Estimator,
        grid: Sequence[ParamMap] = ({},),
        on_fitted: Callable[[int, PipelineModel], None] | None = None,
    ) -> list[PipelineModel]:
        """Fit one pipeline per param map in ``grid``, concurrently and on all training rows.

        Validation rows are only passed to regressors that support early stopping. With absolute
        loss, the label is the square root of sales: the transform preserves the median, and the
        fixed-size updates become finest near zero, where most daily values lie. Unseeded regressors
        use the library's ``SEED``, since Spark's default seed varies between processes.

        ``on_fitted`` is called with the grid index and the pipeline as soon as each fit completes.
        """
        if not self.counts.n_train:
            logger.warning("There are no train examples, so the model stays untrained")
            return [
                PipelineModel(
                    [*self._stages, _make_column_transformer({"forecast": "0D"})]
                )
                for _ in grid
            ]
        use_early_stopping = (
            regressor.hasParam("validationIndicatorCol") and self.counts.n_val > 0
        )
        fit_df = self._rows if use_early_stopping else self._rows.filter("NOT is_val")

        def with_column_params(params: ParamMap) -> ParamMap:
            values = {
                param.name: v for param, v in regressor.extractParamMap(params).items()
            }
            label_col = "root" if values.get("lossType") == "absolute" else "sales"
            columns = {
                "featuresCol": "features",
                "labelCol": label_col,
                "predictionCol": "fitted",
            }
            if use_early_stopping:
                columns["validationIndicatorCol"] = "is_val"
            return params | {
                regressor.getParam(name): value for name, value in columns.items()
            }

        def record_model(index: int, model: Transformer) -> None:
            pipelines[index] = self._pipeline(model)
            if on_fitted:
                on_fitted(index, pipelines[index])

        is_unseeded = regressor.hasParam("seed") and not regressor.isSet("seed")
        seed_params = {regressor.getParam("seed"): SEED} if is_unseeded else {}
        regressors = [
            regressor.copy(seed_params | with_column_params(params)) for params in grid
        ]
        data_args = (self._days, self._stages[-1].getInputCols(), self._n_days)
        pipelines = {}
        binnings = {
            i: _get_binning_params(reg)
            for i, reg in enumerate(regressors)
            if can_boost(reg)
        }
        for binning_params in dict.fromkeys(binnings.values()):
            group = {
                i: regressors[i] for i in binnings if binnings[i] == binning_params
            }
            with BinnedRows(*data_args, *binning_params) as binned:
                for index, model in binned.boost(group):
                    record_model(index, model)
        remaining = [index for index in range(len(grid)) if index not in binnings]
        map_concurrently(
            fit_df.sparkSession,
            lambda i: record_model(i, regressors[i].fit(fit_df)),
            remaining,
        )
        return [pipelines[index] for index in range(len(grid))]

    def _pipeline(self, model: Transformer) -> PipelineModel:
        power = 2 if model.getOrDefault("labelCol") == "root" else 1
        clamp = _make_column_transformer(
            {"forecast": f"pow(greatest(fitted, 0), {power})"}
        )
        return PipelineModel([*self._stages, model, clamp])


def build_forecast_features(
    examples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Return the features and ``sales`` label as plain columns, one row per example and ``step``.

    No feature depends on the target, and no shuffle is required.
    """
    stages = _build_feature_stages(spec.history_window)
    return _explode_forecast_steps(examples, stages).select(
        *PRODUCT_DATE_KEYS, "split", *stages[-1].getInputCols(), "sales"
    )


def forecast_with_pipeline(
    examples: DataFrame,
    pipeline: PipelineModel,
    horizon: int,
    output: str = "prediction",
) -> DataFrame:
    """Add a forecast array to each example, scoring each day as a column to avoid a shuffle."""
    history_stage, step_stage, assembler, *model_stages = pipeline.stages
    df = _summarize_histories(
        examples.select(F.struct("*").alias("example"), "sales_history"), history_stage
    )
    day_cols = [f"day_{step}" for step in range(1, horizon + 1)]
    features = _assemble_vector(assembler)
    for step, day_col in enumerate(day_cols, 1):
        step_df = step_stage.transform(df.withColumn("step", F.lit(step)))
        scored_df = PipelineModel(model_stages).transform(
            step_df.withColumn("features", features)
        )
        df = add_codegen_boundary(
            scored_df.selectExpr(*df.columns, f"forecast AS {day_col}")
        )
    # Block predicate pushdown, which would inline every feature many times into a filter on the
    # forecast. Spark does not push filters past an operator it considers nondeterministic.
    df = df.selectExpr(
        "example", *day_cols, "explode(array(spark_partition_id())) AS _"
    )
    return df.select(
        F.col("example").withField(output, F.array(day_cols)).alias("e")
    ).select("e.*")


def _get_binning_params(regressor: Estimator) -> tuple[str, int, int]:
    """Return the params that must match for boosting runs to share their binned rows."""
    return regressor.getLabelCol(), regressor.getMaxBins(), regressor.getSeed()


def _assemble_vector(assembler: VectorAssembler) -> Column:
    """Build the same vector as ``assembler`` without its slow per-value type checks."""
    values = ", ".join(
        f"coalesce({name}, double('nan'))" for name in assembler.getInputCols()
    )
    error_expr = "raise_error('features must be numbers, not null or NaN')"
    return array_to_vector(
        F.expr(f"IF(isnan(greatest({values})), {error_expr}, array({values}))")
    )


def _summarize_histories(examples: DataFrame, history_stage: Transformer) -> DataFrame:
    return add_codegen_boundary(history_stage.transform(add_codegen_boundary(examples)))


def _explode_forecast_steps(
    examples: DataFrame, stages: list[Transformer]
) -> DataFrame:
    history_stage, *step_stages = stages
    summary_df = _summarize_histories(examples, history_stage)
    exploded_df = summary_df.selectExpr("*", "posexplode(target_sales) AS (pos, sales)")
    return PipelineModel(step_stages).transform(
        exploded_df.selectExpr("*", "pos + 1 AS step")
    )


def _build_feature_stages(window: int) -> list[Transformer]:
    """Build the stages for history features, per-``step`` features and vector assembly.

    Spark evaluates lambda functions without codegen and boxes values to sort nullable arrays.
    Expressions over short histories are therefore unrolled, in the same evaluation order as a loop.
    """
    should_unroll = window <= _MAX_SPELLED_OUT_DAYS
    day_cols = [f"_day_{i}" for i in range(window)]

    def tail_sql(n_days: int) -> str:
        return f"slice(sales_history, -{n_days}, {n_days})"

    def aggregate_sql(n_days: int, template: str) -> str:
        if should_unroll:
            return reduce(f"({template})".format, day_cols[-n_days:], "0D")
        return f"aggregate({tail_sql(n_days)}, 0D, (total, x) -> {template.format('total', 'x')})"

    def mean_sql(n_days: int) -> str:
        return f"{aggregate_sql(n_days, '{} + {}')} / {n_days}"

    def sorted_sql(n_days: int) -> str:
        values = ", ".join(
            f"coalesce({day_col}, double('-inf'))" for day_col in day_cols[-n_days:]
        )
        return (
            f"sort_array(array({values}))"
            if should_unroll
            else f"sort_array({tail_sql(n_days)})"
        )

    period = min(DAYS_PER_WEEK, window)
    fortnight = min(2 * DAYS_PER_WEEK, window)
    decayed_sum = aggregate_sql(window, f"{_DECAY}D * {{}} + {{}}")
    history_features = {
        "level": mean_sql(window),
        "fortnight": mean_sql(fortnight),
        "week": mean_sql(period),
        "smoothed": f"{decayed_sum} * {(1 - _DECAY) / (1 - _DECAY**window)!r}D",
        "last_day": f"{tail_sql(1)}[0]",
        "day_before": f"{tail_sql(min(2, window))}[0]",
        "selling_days": "size(array_remove(sales_history, 0D))",
        "recent_median": f"{sorted_sql(fortnight)}[{fortnight // 2}]",
    }
    week_starts = range(window - period, -1, -period)
    same_weekday = [
        f"sales_history[{start} + (step - 1) % {period}]" for start in week_starts
    ]
    weekday_mean = f"({' + '.join(same_weekday)}) / {len(week_starts)}"
    step_features = {
        **{
            f"quartile_{n}": f"ranked[{min(n * window // 4, window - 1)}]"
            for n in (1, 2, 3, 4)
        },
        "trend": "week - level",
        "last_week": same_weekday[0],
        "weekday_level": weekday_mean,
        "seasonal": f"smoothed * (1 + coalesce(try_divide({weekday_mean}, level), 1)) / 2",
    }
    assembler = VectorAssembler(
        inputCols=["step", *history_features, *step_features], outputCol="features"
    )
    day_exprs = {
        day_col: f"get(sales_history, {i})"
        for i, day_col in enumerate(day_cols)
        if should_unroll
    }
    history_stage = _make_column_transformer(
        {**history_features, "ranked": sorted_sql(window)}, day_exprs
    )
    return [history_stage, _make_column_transformer(step_features), assembler]


def _make_column_transformer(
    columns: dict[str, str], temp_columns: dict[str, str] | None = None
) -> Transformer:
    """Build a stage that adds ``columns``, which may reference ``temp_columns`` that it drops."""

    def to_select_list(exprs: dict[str, str]) -> str:
        return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())

    passthrough, source = "*", "__THIS__"
    if temp_columns:
        passthrough = f"* EXCEPT ({', '.join(temp_columns)})"
        source = f"(SELECT *, {to_select_list(temp_columns)} FROM __THIS__)"
    return SQLTransformer(
        statement=f"SELECT {passthrough}, {to_select_list(columns)} FROM {source}"
    )
