"""Train a generator, and write and load its synthetic samples."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.layout import OutputLayout, Stored
from shelfcast.jobs.records import Experiment
from shelfcast.models.adversarial import AdversarialSettings
from shelfcast.models.bootstrap import BootstrapSettings
from shelfcast.models.checkpoints import Checkpoint
from shelfcast.models.epochs import EarlyStopping, TrainingRun
from shelfcast.models.generator import Generator, fit_bootstrap, fit_generator
from shelfcast.operators.examples import ExampleSet
from shelfcast.operators.run_logs import GENERATOR_MODEL
from shelfcast.settings import DEFAULT_WINDOW, DRAWS_PER_EXAMPLE, SEED, WindowSpec
from shelfcast.sources.parquet import write_parquet
from shelfcast.sources.synthetic import PER_DRAW, read_synthetic, write_synthetic

logger = logging.getLogger(__name__)

# Quick mode uses every example but trains for fewer epochs and draws fewer samples.
QUICK_NUM_SAMPLES = 3
QUICK_STOPPING = EarlyStopping(max_epochs=5)


def train_generator(
    examples: ExampleSet,
    output_dir: str,
    seed: int = SEED,
    adversarial: AdversarialSettings | None = None,
    stopping: EarlyStopping | None = None,
    quick: bool = False,
    bootstrap: BootstrapSettings | None = None,
) -> tuple[Generator, TrainingRun]:
    """Fit a generator and save it to ``output_dir`` with its settings and metric log.

    The run is recorded for reporting. With ``quick``, training defaults to only a few epochs.
    """
    if adversarial and bootstrap:
        raise ValueError("a generator is either adversarial or a bootstrap, not both")
    train_val_df = examples.table("train", "val")
    model_dir = OutputLayout(output_dir).generator
    experiment = Experiment(examples.spark, output_dir)
    label = experiment.label("generator")
    if bootstrap:
        generator, run = fit_bootstrap(
            train_val_df, model_dir, examples.spec, seed, bootstrap, label
        )
        experiment.record_run(run, model="bootstrap")
        return generator, run
    stopping = stopping or (QUICK_STOPPING if quick else None)
    fit_args = (seed, adversarial, stopping, label)
    generator, run = fit_generator(train_val_df, model_dir, examples.spec, *fit_args)
    if adversarial:
        experiment.record_run(run, model=GENERATOR_MODEL, **asdict(adversarial))
    else:
        experiment.record_run(run, model="distribution")
    return generator, run


def generate_synthetic(
    examples: ExampleSet,
    checkpoint: str | Checkpoint,
    output_path: str,
    draws: int | None = None,
    seed: int = SEED,
    quick: bool = False,
    sample_layout: str = PER_DRAW,
) -> Stored:
    """Write ``draws`` synthetic weeks per training example (default 5, or 3 if ``quick``).

    ``checkpoint`` is a generator model file, a directory (its latest model file is used), or a
    user-supplied ``Checkpoint``. A user-supplied checkpoint ignores ``sample_layout`` and always
    produces one row per draw.
    """
    is_custom = isinstance(checkpoint, Checkpoint)
    generator = checkpoint if is_custom else Generator.load(examples.spark, checkpoint)
    if generator.spec.widths != examples.spec.widths:
        raise ValueError(
            f"the generator was trained for {generator.spec}, not {examples.spec}"
        )
    train_df = examples.table("train")
    n_real = examples.timeline.count("train")
    if draws is None:
        draws = QUICK_NUM_SAMPLES if quick else DRAWS_PER_EXAMPLE
    sampling_args = (draws, seed) if is_custom else (draws, seed, sample_layout)
    stored = write_synthetic(
        generator.synthesize(train_df, *sampling_args), output_path
    )
    n_synthetic = stored.count()
    ratio = n_synthetic / n_real if n_real else None
    report = {"n_real": n_real, "n_synthetic": n_synthetic, "ratio": ratio}
    logger.info("Stored %s: %s", output_path, report)
    return Stored(output_path, stored, report)


def load_synthetic(
    spark: SparkSession, path: str, output_dir: str, spec: WindowSpec = DEFAULT_WINDOW
) -> tuple[DataFrame, Stored]:
    """Load a file's valid samples as examples and quarantine the malformed ones for inspection."""
    samples = read_synthetic(spark, path, spec)
    quarantine_path = OutputLayout(output_dir).table("malformed_samples")
    malformed_df = write_parquet(samples.malformed(), quarantine_path)
    report = {"n_malformed": malformed_df.count()}
    logger.info(
        "Set %d malformed samples aside in %s", report["n_malformed"], quarantine_path
    )
    return samples.examples(), Stored(quarantine_path, malformed_df, report)
