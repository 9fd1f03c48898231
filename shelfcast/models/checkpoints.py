"""Forecast, sample and score with user-supplied checkpoints, which are loaded only on the workers.

A ``loader`` takes the local path of a checkpoint and returns a model that operates on NumPy
matrices with one row per example:

- a forecaster is called as ``model(histories)``;
- a generator has ``noise_dim`` and ``generator(noise, conditions)``, and may have
  ``critic(weeks, conditions)``.

Tasks serialize the loader rather than the model. Each Python worker calls it once and caches the
model across batches and tasks, so the model may hold devices, locks or open files, and does not
need to fit in driver memory.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfcast.functions.arrays import condition_vector
from shelfcast.functions.noise import keyed_hash
from shelfcast.models.matrices import normal_matrix
from shelfcast.models.scoring import to_sample_rows, explode_draws
from shelfcast.runtime import create_temp_dir
from shelfcast.settings import PRODUCT_DATE_KEYS, DEFAULT_WINDOW, SEED, WindowSpec
from shelfcast.sources import files

Loader = Callable[[str], object]

INFERENCE_BATCH_SIZE = 2048
_ARRAYS = ("forecast", "noise", "generated")
_SCORES = ("real_score", "fake_score")


@dataclass(frozen=True)
class Checkpoint:
    """A user-supplied model in the file or folder ``path``, which jobs accept as a saved model.

    ``spec`` is the window it was trained for, and it is called with up to ``batch_size`` examples.
    A job fails if the model is the wrong kind (forecaster or generator) or its output has an
    unexpected shape.
    """

    path: str
    loader: Loader
    spec: WindowSpec = DEFAULT_WINDOW
    batch_size: int = INFERENCE_BATCH_SIZE

    def predict(self, examples: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the model's forecast to every row. Only the ``sales_history`` column is required."""
        input_widths = [self.spec.history_window]
        forecast_udf = _make_model_udf(
            examples.sparkSession,
            self,
            _compute_forecasts,
            input_widths,
            "array<double>",
        )
        return examples.withColumn(output, forecast_udf("sales_history"))

    def draw(self, examples: DataFrame, draws: int = 1, seed: int = SEED) -> DataFrame:
        """Return ``draws`` rows per example, with a one-based ``draw`` and a ``generated`` week.

        Each example is sent to Python once, and the independent noise for each draw stays in the
        Python worker. A week depends only on the seed, the example and the draw number. The first
        draw matches the output of ``score_checkpoint``.
        """
        if draws < 1:
            raise ValueError(f"draws must be at least 1, got {draws}")
        batch_fn = partial(_weeks, draws)
        input_widths = [None, self.spec.condition_width]
        generate_udf = _make_model_udf(
            examples.sparkSession, self, batch_fn, input_widths, "array<double>"
        )
        weeks = generate_udf(
            keyed_hash(PRODUCT_DATE_KEYS, seed, "noise"), condition_vector()
        )
        return explode_draws(examples, weeks, draws, self.spec.forecast_horizon)

    def synthesize(
        self, examples: DataFrame, draws: int, seed: int = SEED
    ) -> DataFrame:
        """Return sample file rows: each example's keys and conditions with generated target weeks."""
        return to_sample_rows(self.draw(examples, draws, seed))


def score_checkpoint(
    examples: DataFrame,
    path: str,
    loader: Loader,
    spec: WindowSpec = DEFAULT_WINDOW,
    seed: int = SEED,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> DataFrame:
    """Add the outputs of the model in the file or folder ``path`` to every example.

    A forecaster populates ``forecast``. A generator populates ``noise`` (standard normal) and the
    week ``generated`` from it. Its critic, if any, populates ``real_score`` for the target week and
    ``fake_score`` for the generated week. The remaining output columns are null. The noise depends
    only on the seed and the example's keys. The job fails if a model output has an unexpected shape.
    """
    checkpoint = Checkpoint(path, loader, spec, batch_size)
    input_widths = [None, spec.condition_width, spec.forecast_horizon]
    output_ddl = ", ".join(f"{name} array<double>" for name in (*_ARRAYS, "scores"))
    score_udf = _make_model_udf(
        examples.sparkSession, checkpoint, _outputs, input_widths, output_ddl
    )
    outputs = score_udf(
        keyed_hash(PRODUCT_DATE_KEYS, seed, "noise"), condition_vector(), "target_sales"
    )
    columns = {
        name: f"IF(size(_outputs.{name}) > 0, _outputs.{name}, NULL)"
        for name in _ARRAYS
    }
    columns |= {
        name: f"get(_outputs.scores, {index})" for index, name in enumerate(_SCORES)
    }
    scored = examples.withColumn("_outputs", outputs)
    return scored.withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    ).drop("_outputs")


def _make_model_udf(
    spark: SparkSession,
    model: Checkpoint,
    batch_fn: Callable,
    input_widths: list[int | None],
    output_ddl: str,
) -> Callable[..., Column]:
    """Wrap ``batch_fn(loaded_model, spec, *inputs)`` in a UDF. Scalar inputs have width ``None``."""
    get_local_path = _stage_checkpoint(spark, model.path)
    loader = model.loader
    spec = model.spec
    return predict_batch_udf(
        lambda: partial(batch_fn, loader(get_local_path()), spec),
        return_type=DataType.fromDDL(output_ddl),
        batch_size=model.batch_size,
        input_tensor_shapes=[width and [width] for width in input_widths],
    )


def _stage_checkpoint(spark: SparkSession, path: str) -> Callable[[], str]:
    """Copy a checkpoint to shared storage and return a function that resolves its path on a worker.

    The copy ensures that retried tasks load the same model even if training overwrites the original.
    """
    files.require_exists(spark, path, "the checkpoint")
    staging_dir = create_temp_dir(spark, "checkpoint")
    name = os.path.basename(str(path).rstrip("/"))
    files.copy(spark, path, files.join(staging_dir, name))
    uri = urlparse(files.get_qualified_uri(spark, staging_dir))
    if uri.scheme == "file":
        return partial(os.path.join, unquote(uri.path), name)
    spark.sparkContext.addFile(uri.geturl(), recursive=True)
    return partial(SparkFiles.get, os.path.join(os.path.basename(staging_dir), name))


def _outputs(
    model: object,
    spec: WindowSpec,
    row_seeds: np.ndarray,
    conditions: np.ndarray,
    real: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the outputs for one batch. Those the model does not produce are zero-width arrays."""
    n_rows, horizon = real.shape
    outputs = dict.fromkeys((*_ARRAYS, "scores"), np.empty((n_rows, 0)))
    if not hasattr(model, "generator"):
        return outputs | {
            "forecast": _compute_forecasts(
                model, spec, conditions[:, : spec.history_window]
            )
        }
    noise = normal_matrix(np.ascontiguousarray(row_seeds), model.noise_dim)
    generated = _call_model(model.generator, horizon, noise, conditions)
    if (critic := getattr(model, "critic", None)) is not None:
        scores = [
            _call_model(critic, 1, weeks, conditions) for weeks in (real, generated)
        ]
        outputs["scores"] = np.hstack(scores)
    return outputs | {"noise": noise, "generated": generated}


def _compute_forecasts(
    model: object, spec: WindowSpec, histories: np.ndarray
) -> np.ndarray:
    if hasattr(model, "generator"):
        raise ValueError("the checkpoint holds a generator, not a forecaster")
    return _call_model(model, spec.forecast_horizon, histories)


def _weeks(
    draws: int,
    model: object,
    spec: WindowSpec,
    row_seeds: np.ndarray,
    conditions: np.ndarray,
) -> np.ndarray:
    """Generate ``draws`` weeks per example, concatenated into one row per example."""
    if not hasattr(model, "generator"):
        raise ValueError("the checkpoint holds no generator")
    noise = np.hsplit(
        normal_matrix(np.ascontiguousarray(row_seeds), draws * model.noise_dim), draws
    )
    generate = partial(_call_model, model.generator, spec.forecast_horizon)
    return np.hstack([generate(draw_noise, conditions) for draw_noise in noise])


def _call_model(part: Callable, width: int, *inputs: np.ndarray) -> np.ndarray:
    n_rows = len(inputs[0])
    values = np.array(part(*map(np.copy, inputs)), dtype=float)
    if values.shape != (n_rows, width) and (width, *values.shape) != (1, n_rows):
        raise ValueError(
            f"the model returned shape {values.shape}, expected {(n_rows, width)}"
        )
    return values.reshape(n_rows, width)
