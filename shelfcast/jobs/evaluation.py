"""Evaluate saved models and user-supplied checkpoints on a stored panel."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.layout import OutputLayout
from shelfcast.jobs.panels import load_examples
from shelfcast.models import forecaster, generator
from shelfcast.models.checkpoints import Loader, score_checkpoint
from shelfcast.models.epochs import stable_id
from shelfcast.models.store import load_document
from shelfcast.operators.evaluation import error_metrics
from shelfcast.operators.examples import ExampleSet
from shelfcast.runtime import materialize
from shelfcast.settings import CONDITION_ARRAY_COLS, PRODUCT_DATE_KEYS, SEED
from shelfcast.sources import files
from shelfcast.sources.parquet import write_parquet
from shelfcast.sources.schemas import MODEL_OUTPUTS

logger = logging.getLogger(__name__)

_GROUP_COLUMNS = ["model_kind", "split"]


@dataclass(frozen=True)
class EvaluationResult:
    """A model's ``predictions`` per example and its six error ``metrics`` per split."""

    predictions: DataFrame
    metrics: DataFrame

    def detailed(self) -> DataFrame:
        """Join each prediction to its split's metrics, which are broadcast (at most three rows)."""
        joined = self.predictions.join(F.broadcast(self.metrics), _GROUP_COLUMNS)
        return joined.select(
            *self.predictions.columns, *self.metrics.drop(*_GROUP_COLUMNS).columns
        )


@dataclass(frozen=True)
class ScoredCheckpoints:
    """Two stored tables with one row per checkpoint and example, plus each checkpoint's run ID.

    ``scores`` holds the full model output in double precision. ``outputs`` is the model outputs
    table read by the error and critic reports.
    """

    scores: DataFrame
    outputs: DataFrame
    run_ids: dict[str, int]


def evaluate_saved_model(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    splits: Sequence[str] = ("test",),
    seed: int = SEED,
) -> EvaluationResult:
    """Evaluate a forecaster's predictions, or one generator sample, on the examples in ``splits``.

    The model kind and window spec are read from the model files, so no training data is needed.
    """
    document = load_document(spark, model_path, forecaster.KIND, generator.KIND)
    is_forecaster = document["kind"] == forecaster.KIND
    model_class = forecaster.Forecaster if is_forecaster else generator.Generator
    model = model_class.load(spark, model_path)
    examples = load_examples(spark, panel_path, model.spec).table(*splits)
    if is_forecaster:
        scored = model.predict(examples)
    else:
        scored = model.draw(examples, seed=seed).withColumnRenamed(
            "generated", "prediction"
        )
    kind_col = F.lit(document["kind"]).alias("model_kind")
    predictions = scored.select(
        kind_col, *PRODUCT_DATE_KEYS, "split", "target_sales", "prediction"
    )
    stored = materialize(predictions, "predictions")
    return EvaluationResult(
        stored,
        error_metrics(stored, _GROUP_COLUMNS, horizon=model.spec.forecast_horizon),
    )


def score_checkpoints(
    examples: ExampleSet,
    checkpoints: Mapping[str, str],
    loader: Loader,
    output_dir: str,
    splits: Sequence[str] = ("val", "test"),
    seed: int = SEED,
) -> ScoredCheckpoints:
    """Score the examples in ``splits`` with each checkpoint in a name-to-path mapping.

    See ``models.checkpoints`` for the ``loader`` interface. All checkpoint files must exist before
    scoring starts.
    """
    if not checkpoints:
        raise ValueError("no checkpoint is given")
    for name, path in checkpoints.items():
        files.require_exists(examples.spark, path, f"the checkpoint {name!r}")
    layout = OutputLayout(output_dir)
    run_ids = {name: stable_id(name) for name in checkpoints}

    def score(name: str) -> DataFrame:
        run_cols = F.lit(name).alias("checkpoint"), F.lit(run_ids[name]).alias("run_id")
        input_df = examples.table(*splits).select(*run_cols, "*")
        return score_checkpoint(
            input_df, checkpoints[name], loader, examples.spec, seed
        )

    scored = reduce(DataFrame.union, map(score, checkpoints)).drop(
        *CONDITION_ARRAY_COLS
    )
    scores = write_parquet(scored, layout.table("checkpoint_scores"))
    outputs = scores.withColumn("prediction", F.coalesce("forecast", "generated"))
    outputs = outputs.withColumn("output_id", F.xxhash64("run_id", *PRODUCT_DATE_KEYS))
    stored = write_parquet(
        MODEL_OUTPUTS.conform(outputs), layout.table(MODEL_OUTPUTS.name)
    )
    logger.info("Stored the outputs of the runs %s in %s", run_ids, output_dir)
    return ScoredCheckpoints(scores, stored, run_ids)
