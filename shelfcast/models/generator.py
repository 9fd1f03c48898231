"""Generative models that sample the next week's sales from an example's conditioning features."""

from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import condition_vector
from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.functions.noise import keyed_hash
from shelfcast.models.adversarial import (
    AdversarialSettings,
    Adversaries,
    adversarial_pass,
    validation_pass,
)
from shelfcast.models.bootstrap import BootstrapSettings, ResidualPools
from shelfcast.models.distribution import SalesDistribution, fit_distribution
from shelfcast.models.epochs import Metrics, EarlyStopping, TrainingRun
from shelfcast.models.matrices import normal_matrix, to_list_array, to_matrix
from shelfcast.models.network import DenseNetwork
from shelfcast.models.scoring import (
    to_packed_sample_rows,
    to_sample_rows,
    explode_draws,
)
from shelfcast.models.store import (
    MODEL_FILE,
    resolve_artifact_path,
    load_document,
    save_document,
    save_artifact,
)
from shelfcast.models.training_set import TrainingSet, count_examples, seeded_rng
from shelfcast.operators.splits import select_split
from shelfcast.settings import (
    CONDITION_ARRAY_COLS,
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    DRAWS_PER_EXAMPLE,
    SEED,
    WindowSpec,
)
from shelfcast.sources import files
from shelfcast.sources.synthetic import PER_DRAW, PER_EXAMPLE

KIND = "generator"
ADVERSARIAL_STOPPING = EarlyStopping(max_epochs=10)


class Generator:
    """A fitted generator: a ``SalesDistribution``, ``ResidualPools`` or an adversarial network.

    Adversarial networks also have a ``critic``, for use with ``scoring.score_with_critic``.
    """

    def __init__(self, document: dict, pools: DataFrame | None = None) -> None:
        self.document = document
        self.spec = WindowSpec(**document["window"])
        self.critic = (
            DenseNetwork(**document["critic"]) if "critic" in document else None
        )
        if pools is not None:
            self.model = ResidualPools(
                pools, self.spec, BootstrapSettings(**document["bootstrap"])
            )
        elif "distribution" in document:
            self.model = SalesDistribution(document["distribution"])
            self.noise_dim = self.model.noise_dim
        else:
            self.model = DenseNetwork(**document["network"])
            self.noise_dim = document["settings"]["noise_dim"]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Generator":
        """Load the given model file or checkpoint, or the latest one in a folder."""
        document = load_document(spark, path, KIND)
        return cls(document, _load_pools(spark, path, document))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its settings to ``folder``."""
        document = dict(self.document)
        if isinstance(self.model, ResidualPools):
            write_fn = self.model.weeks.write.parquet
            document["pools"] = save_artifact(
                spark, folder, write_fn, document.get("pools")
            )
        save_document(spark, files.join(folder, MODEL_FILE), document)

    def draw(self, examples: DataFrame, draws: int = 1, seed: int = SEED) -> DataFrame:
        """Return one row per example and 1-based ``draw``, with an independent ``generated`` week.

        The model processes each example once and generates all of its draws together. Each sample
        is deterministic given the seed, the example and the draw number.
        """
        _check_draws(draws)
        if isinstance(self.model, ResidualPools):
            return self.model.draw(examples, draws, seed)
        return explode_draws(
            examples, self._weeks(draws, seed), draws, self.spec.forecast_horizon
        )

    def synthesize(
        self,
        examples: DataFrame,
        draws: int = DRAWS_PER_EXAMPLE,
        seed: int = SEED,
        layout: str = PER_DRAW,
    ) -> DataFrame:
        """Build sample file rows with each example's keys, conditions and sampled target weeks.

        Residual pools sample via a join, so they return one row per draw regardless of ``layout``.
        """
        _check_draws(draws)
        if layout not in (PER_DRAW, PER_EXAMPLE):
            raise ValueError(
                f"unknown layout {layout!r}; expected {(PER_DRAW, PER_EXAMPLE)}"
            )
        if layout == PER_DRAW or isinstance(self.model, ResidualPools):
            return to_sample_rows(self.draw(examples, draws, seed))
        samples_col = self._weeks(draws, seed)
        return to_packed_sample_rows(
            examples, samples_col, draws, self.spec.forecast_horizon
        )

    def _weeks(self, draws: int, seed: int) -> Column:
        """Return a column with each example's sampled weeks concatenated into one flat array."""
        model, noise_dim = self.model, self.noise_dim

        def sample_weeks(row_seeds: pa.Array, conditions: pa.Array) -> pa.Array:
            noise = normal_matrix(row_seeds.to_numpy(), draws * noise_dim)
            noise, features = np.stack(np.hsplit(noise, draws)), to_matrix(conditions)
            if isinstance(model, SalesDistribution):
                return to_list_array(np.hstack(model(noise, features)))
            return to_list_array(
                np.hstack([model(draw_noise, features) for draw_noise in noise])
            )

        input_cols = keyed_hash(PRODUCT_DATE_KEYS, seed, "noise"), condition_vector()
        return F.arrow_udf(sample_weeks, "array<double>")(*input_cols)


def fit_generator(
    examples: DataFrame,
    folder: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    seed: int = SEED,
    adversarial: AdversarialSettings | None = None,
    stopping: EarlyStopping | None = None,
    label: str = "",
) -> tuple[Generator, TrainingRun]:
    """Fit a generator on the training split, log its validation error and save it to ``folder``.

    Fits a ``SalesDistribution`` by default, which needs no tuning or iterative training. If
    ``adversarial`` settings are given, trains a network with ``fit_adversarial`` instead.
    """
    if adversarial:
        stopping = stopping or ADVERSARIAL_STOPPING
        rows_per_shard = adversarial.rows_per_shard
        with TrainingSet(
            examples, CONDITION_ARRAY_COLS, spec, seed, rows_per_shard
        ) as data:
            return fit_adversarial(data, folder, adversarial, stopping, label)
    with TrainingSet(examples, CONDITION_ARRAY_COLS, spec) as data:
        header = _header(spec, seed=seed)

        def fit_and_validate() -> tuple[dict, Metrics]:
            model = {"distribution": fit_distribution(data)}
            return model, _compute_validation_metrics(
                Generator({**header, **model}), examples, seed
            )

        run = TrainingRun(folder, header, data, label)
        return (
            _save_generator(run.train_once(fit_and_validate), data.spark, folder),
            run,
        )


def fit_bootstrap(
    examples: DataFrame,
    folder: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    seed: int = SEED,
    settings: BootstrapSettings = BootstrapSettings(),
    label: str = "",
) -> tuple[Generator, TrainingRun]:
    """Build residual pools from the training split, log the validation error and save the pools."""
    spark = examples.sparkSession
    header = _header(spec, seed=seed, **asdict(settings))

    def fit_and_validate() -> tuple[dict, Metrics]:
        pools = ResidualPools.fit(
            select_split(examples, "train"), spec, settings, seed
        ).weeks
        artifact_name = save_artifact(spark, folder, pools.write.parquet)
        model = {"bootstrap": asdict(settings), "pools": artifact_name}
        return model, _compute_validation_metrics(
            Generator({**header, **model}, pools), examples, seed
        )

    run = TrainingRun(
        folder, header, count_examples(examples, CONDITION_ARRAY_COLS), label
    )
    return _save_generator(run.train_once(fit_and_validate), spark, folder), run


def fit_adversarial(
    shards: TrainingSet,
    folder: str,
    settings: AdversarialSettings,
    stopping: EarlyStopping,
    label: str = "",
) -> tuple[Generator, TrainingRun]:
    """Train a generator against a critic on sharded examples until ``stopping`` triggers.

    Saves the model from the epoch with the lowest validation loss. An interrupted fit resumes from
    its last checkpoint. The same shards can be reused across fits.
    """
    spec, seed = shards.spec, shards.shard_seed
    if shards.rows_per_shard != settings.rows_per_shard:
        raise ValueError("the examples were dealt for another rows_per_shard")

    def serialize_weights(weights: np.ndarray) -> dict:
        gan = Adversaries(spec, settings, seeded_rng(seed), weights)
        return {
            "network": gan.generator.to_document(),
            "critic": gan.critic.to_document(),
        }

    header = _header(spec, seed=seed, **asdict(settings))
    run = TrainingRun(folder, header, shards, label, settings.batch_size)
    initial_weights = Adversaries(spec, settings, seeded_rng(seed)).weights
    train_fn, eval_fn = (
        partial(fn, shards, settings) for fn in (adversarial_pass, validation_pass)
    )
    document = run.train(
        train_fn, initial_weights, serialize_weights, stopping, eval_fn
    )
    return _save_generator(document, shards.spark, folder), run


def _check_draws(draws: int) -> None:
    if draws < 1:
        raise ValueError(f"draws must be at least 1, got {draws}")


def _header(spec: WindowSpec, **settings: object) -> dict:
    return {"kind": KIND, "window": asdict(spec), "settings": settings}


def _compute_validation_metrics(
    generator: Generator, examples: DataFrame, seed: int
) -> Metrics:
    samples_df = generator.draw(select_split(examples, "val"), seed=seed)
    metrics = ErrorMetrics("generated", horizon=generator.spec.forecast_horizon)
    return dict.fromkeys(
        ("val_mae", "val_loss"), samples_df.agg(metrics.mae()).first()[0]
    )


def _load_pools(spark: SparkSession, path: str, document: dict) -> DataFrame | None:
    name = document.get("pools")
    return (
        spark.read.parquet(resolve_artifact_path(spark, path, name)) if name else None
    )


def _save_generator(document: dict, spark: SparkSession, folder: str) -> Generator:
    generator = Generator(document, _load_pools(spark, folder, document))
    generator.save(spark, folder)
    return generator
