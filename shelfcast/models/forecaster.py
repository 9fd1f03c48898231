"""Global forecasting model, shared by all products, that uses only sales history as input."""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.epochs import Metrics, EpochResult, EarlyStopping, TrainingRun
from shelfcast.models.least_absolute import run_least_absolute_epoch
from shelfcast.models.linear import Moments, linear_network
from shelfcast.models.network import DenseNetwork
from shelfcast.models.regression import DayRows, forecast_with_pipeline
from shelfcast.models.scoring import score_with_model
from shelfcast.models.store import (
    MODEL_FILE,
    resolve_artifact_path,
    load_document,
    save_document,
    save_artifact,
)
from shelfcast.models.training_set import (
    Block,
    Sums,
    TrainingSet,
    error_sums,
    pooled_errors,
)
from shelfcast.operators.evaluation import error_metrics
from shelfcast.operators.splits import select_split
from shelfcast.settings import DEFAULT_WINDOW, SEED, WindowSpec
from shelfcast.sources import files

KIND = "forecaster"
METHODS = ("linear", "ridge", "trees")
TREE_LOSSES = ("absolute", "squared")
_MIN_INSTANCES_PER_LEAF = 30
# IRLS converges steadily, so by default stop as soon as the loss plateaus.
PLATEAU_STOPPING = EarlyStopping(patience=1, min_gain=0.005)


@dataclass(frozen=True)
class ForecasterSettings:
    """Fitting method and hyperparameters for a forecaster.

    'linear' minimises the absolute error in a few passes. It predicts the median, which is 0 for
    products with intermittent demand. 'ridge' minimises the squared error with L2 regularisation
    of strength ``penalty`` in one pass, and predicts the mean.

    'trees' is non-linear. It fits up to ``n_trees`` gradient-boosted trees of ``max_depth`` with
    learning rate ``step_size`` and an 'absolute' or 'squared' ``tree_loss``, stopping early when
    the validation error no longer improves.
    """

    method: str = "linear"
    penalty: float = 1e-3
    seed: int = SEED
    n_trees: int = 20
    max_depth: int = 5
    step_size: float = 0.05
    tree_loss: str = "absolute"

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"unknown forecaster method {self.method!r}; expected {METHODS}"
            )
        if self.penalty < 0:
            raise ValueError("penalty must not be negative")
        if min(self.n_trees, self.max_depth) < 1 or not 0 < self.step_size <= 1:
            raise ValueError(
                "n_trees and max_depth must be at least 1, and step_size in (0, 1]"
            )
        if self.tree_loss not in TREE_LOSSES:
            raise ValueError(
                f"unknown tree_loss {self.tree_loss!r}; expected {TREE_LOSSES}"
            )


class Forecaster:
    """A fitted forecaster with the window spec and settings used to train it.

    Wraps either a linear ``network`` or a Spark ML ``pipeline``.
    """

    def __init__(self, document: dict, pipeline: PipelineModel | None = None) -> None:
        self.document = document
        self.spec = WindowSpec(**document["window"])
        self.settings = document["settings"]
        self.pipeline = pipeline
        self.network = None if pipeline else DenseNetwork(**document["network"])

    @classmethod
    def from_pipeline(
        cls, model: PipelineModel, spec: WindowSpec, settings: dict
    ) -> "Forecaster":
        """Create a forecaster from a pipeline fitted by ``DayRows``."""
        return cls(_header(spec, settings), model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a forecaster from a model file, a checkpoint or its folder."""
        document = load_document(spark, path, KIND)
        return cls(document, _load_pipeline(spark, path, document))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its settings to ``folder``."""
        document = dict(self.document)
        if self.pipeline:
            artifact_name = document.get("pipeline")
            document["pipeline"] = save_artifact(
                spark, folder, self.pipeline.save, artifact_name
            )
        save_document(spark, files.join(folder, MODEL_FILE), document)

    def predict(self, examples: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a non-negative forecast to every example."""
        horizon = self.spec.forecast_horizon
        if self.pipeline:
            return forecast_with_pipeline(examples, self.pipeline, horizon, output_col)
        return score_with_model(examples, self.network, horizon, output_col)


def build_gbt_regressor(settings: ForecasterSettings) -> GBTRegressor:
    """Build the gradient-boosted tree regressor for the 'trees' method."""
    return GBTRegressor(
        lossType=settings.tree_loss,
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        minInstancesPerNode=_MIN_INSTANCES_PER_LEAF,
        validationTol=0.0,
        seed=settings.seed,
    )


def fit_forecaster(
    examples: DataFrame,
    folder: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    settings: ForecasterSettings = ForecasterSettings(),
    stopping: EarlyStopping | None = None,
    label: str = "",
) -> tuple[Forecaster, TrainingRun]:
    """Fit on the training split and save the model with the lowest validation MAE to ``folder``.

    Falls back to training MAE if there are no validation examples. An interrupted fit with the same
    ``label`` resumes from its last checkpoint. Ridge and tree fits count as a single epoch.
    """
    if settings.method == "trees":
        return _fit_trees(examples, folder, spec, settings, label)
    header = _header(spec, asdict(settings))
    with TrainingSet(examples, ["sales_history"], spec) as data:

        def run_epoch(weights: np.ndarray, epoch: int) -> EpochResult:
            result = run_least_absolute_epoch(data, weights, epoch)
            return replace(result, scores=_rename_loss_metrics(result.scores))

        run = TrainingRun(folder, header, data, label)
        if settings.method == "ridge":
            document = run.train_once(lambda: _fit_ridge(data, settings.penalty))
        else:
            document = run.train(
                run_epoch, np.empty(0), _to_document, stopping or PLATEAU_STOPPING
            )
    forecaster = Forecaster(document)
    forecaster.save(examples.sparkSession, folder)
    return forecaster, run


def _header(spec: WindowSpec, settings: dict) -> dict:
    return {"kind": KIND, "window": asdict(spec), "settings": settings}


def _load_pipeline(
    spark: SparkSession, path: str, document: dict
) -> PipelineModel | None:
    name = document.get("pipeline")
    return (
        PipelineModel.load(resolve_artifact_path(spark, path, name)) if name else None
    )


def _fit_trees(
    examples: DataFrame,
    folder: str,
    spec: WindowSpec,
    settings: ForecasterSettings,
    label: str,
) -> tuple[Forecaster, TrainingRun]:
    spark, horizon = examples.sparkSession, spec.forecast_horizon
    day_rows, pipeline = DayRows(examples, spec), None

    def fit_and_validate() -> tuple[dict, Metrics]:
        nonlocal pipeline
        with day_rows:
            (pipeline,) = day_rows.fit(build_gbt_regressor(settings))
        scored_df = forecast_with_pipeline(
            select_split(examples, "train", "val"), pipeline, horizon
        )
        metrics = dict.fromkeys(("train_mae", "train_rmse", "val_mae", "val_rmse"))
        for row in error_metrics(
            scored_df, ["split"], ["mae", "rmse"], horizon
        ).collect():
            metrics |= {f"{row.split}_mae": row.mae, f"{row.split}_rmse": row.rmse}
        return {
            "pipeline": save_artifact(spark, folder, pipeline.save)
        }, _rename_loss_metrics(metrics)

    run = TrainingRun(folder, _header(spec, asdict(settings)), day_rows.counts, label)
    document = run.train_once(fit_and_validate)
    forecaster = Forecaster(
        document, pipeline or _load_pipeline(spark, folder, document)
    )
    forecaster.save(spark, folder)
    return forecaster, run


def _fit_ridge(data: TrainingSet, penalty: float) -> tuple[dict, Metrics]:
    coefficients = Moments(data).ridge(penalty)
    model = linear_network(coefficients)

    def compute_error_sums(train: Block, val: Block) -> Sums:
        splits = {"train": train, "val": val}
        return {
            name: error_sums(model(rows.inputs), rows.targets)
            for name, rows in splits.items()
        }

    sums = data.total(compute_error_sums)
    metrics = {
        **pooled_errors(sums["train"], data.n_train, "train"),
        **pooled_errors(sums["val"], data.n_val, "val"),
    }
    return _to_document(coefficients), _rename_loss_metrics(metrics)


def _to_document(coefficients: np.ndarray) -> dict:
    return {"network": linear_network(coefficients).to_document()}


def _rename_loss_metrics(metrics: Metrics) -> Metrics:
    """Add ``train_loss`` and ``val_loss``, the names that run logs use for MAE."""
    return {
        **metrics,
        **{f"{split}_loss": metrics.get(f"{split}_mae") for split in ("train", "val")},
    }
