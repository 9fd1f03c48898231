"""Run the end-to-end study of whether synthetic data augmentation improves forecast accuracy."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent_improvement
from shelfcast.jobs import panels
from shelfcast.jobs.forecasting import train_forecaster
from shelfcast.jobs.layout import OutputLayout
from shelfcast.jobs.records import Experiment
from shelfcast.jobs.synthesis import generate_synthetic, train_generator
from shelfcast.models.adversarial import AdversarialSettings
from shelfcast.models.bootstrap import BootstrapSettings
from shelfcast.models.checkpoints import Checkpoint
from shelfcast.models.epochs import EarlyStopping
from shelfcast.models.forecaster import ForecasterSettings
from shelfcast.models.store import MODEL_FILE
from shelfcast.operators.examples import ExampleSet
from shelfcast.runtime import map_concurrently, create_summary_df
from shelfcast.settings import (
    AUGMENTED,
    NUM_BEST_SELLERS,
    DEFAULT_WINDOW,
    MIN_HISTORY_DAYS,
    REAL_ONLY,
    SEED,
    SYNTHETIC_RATIO,
    WindowSpec,
)
from shelfcast.sources import files
from shelfcast.sources.headed_csv import read_csv
from shelfcast.sources.panels import panel_exists, read_panel, write_panel
from shelfcast.sources.raw import read_raw_table, read_raw_tables
from shelfcast.sources.schemas import TEST_RESULT
from shelfcast.sources.synthetic import PER_DRAW, PER_EXAMPLE

logger = logging.getLogger(__name__)

TRIAL_NUM_SAMPLES = 2
# Most product-days have zero sales, so a median forecast would always be 0.
SHOP_FORECASTER = ForecasterSettings(method="ridge")

_BASELINE_SCHEMA = "data_type string, n_train bigint, n_test bigint, naive_mae double, naive_rmse double"


@dataclass(frozen=True)
class StudySettings:
    """Settings for all stages. ``quick`` reduces the number of generator epochs and samples."""

    min_history_days: int = MIN_HISTORY_DAYS
    window: WindowSpec = DEFAULT_WINDOW
    adversarial: AdversarialSettings | None = None
    forecaster: ForecasterSettings = ForecasterSettings()
    stopping: EarlyStopping | None = None
    draws: int | None = None
    ratio: float = SYNTHETIC_RATIO
    seed: int = SEED
    quick: bool = False
    bootstrap: BootstrapSettings | None = None


def run_augmentation_experiment(
    examples: ExampleSet,
    output_dir: str,
    settings: StudySettings = StudySettings(),
    checkpoint: str | Checkpoint | None = None,
) -> DataFrame:
    """Generate samples, fit a forecaster with and without them, and test both on real examples.

    A generator is trained first unless ``checkpoint`` provides a saved or user-supplied one. A
    failure in any stage aborts the experiment. Returns one row per data type.
    """
    _synthesize(examples, output_dir, settings, PER_DRAW, checkpoint)
    return _build_comparison(
        examples.spark, output_dir, _train_forecasters(examples, output_dir, settings)
    )


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(forecaster=SHOP_FORECASTER),
    *,
    file_names: Mapping[str, str] | None = None,
    rebuild: bool = False,
    skip_preprocess: bool = False,
    skip_forecasters: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw exports to forecaster comparison, writing all outputs.

    All four exports must exist, although a fully written panel is reused unless ``rebuild`` is set.
    With ``skip_preprocess``, only the panel is required. With ``skip_forecasters``, the study stops
    after sampling and returns an empty DataFrame. Samples are written with one row per example.
    """
    path = OutputLayout(output_dir).panel
    has_panel = panel_exists(spark, path)
    n_rows = None
    if skip_preprocess and not has_panel:
        raise FileNotFoundError(
            f"preprocessing is skipped, but no panel is stored at {path}"
        )
    if not skip_preprocess and (rebuild or not has_panel):
        min_days = settings.min_history_days
        build_result = panels.build_daily_panel(
            spark, input_dir, output_dir, min_days, file_names
        )
        n_rows = build_result.report["num_records"]
    elif not skip_preprocess:
        read_raw_tables(spark, input_dir, file_names)

    panel = read_panel(spark, path)
    examples = ExampleSet.from_panel(panel, settings.window)
    _synthesize(examples, output_dir, settings, PER_EXAMPLE)
    reports = (
        [] if skip_forecasters else _train_forecasters(examples, output_dir, settings)
    )
    return _build_comparison(
        spark, output_dir, reports, n_panel_rows=n_rows or panel.count()
    )


def run_best_seller_trial(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(
        forecaster=SHOP_FORECASTER, draws=TRIAL_NUM_SAMPLES
    ),
    n_products: int = NUM_BEST_SELLERS,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a trial study on the best sellers, in a subdirectory separate from full-run outputs.

    The full panel is reused, or built if missing. A forecaster that fails is logged and omitted
    from the result; a failure in any earlier stage aborts the trial.
    """
    path = OutputLayout(output_dir).panel
    name_overrides = file_names or {}
    if not panel_exists(spark, path):
        table_names = ("orders", "items", "reviews")
        raw_tables = [
            read_raw_table(spark, input_dir, name, name_overrides.get(name))
            for name in table_names
        ]
        write_panel(panels.shop_panel(*raw_tables, settings.min_history_days), path)
    best_sellers = panels.extract_best_sellers(spark, path, n_products)

    trial_dir = files.join(output_dir, "best_sellers")
    examples = ExampleSet.from_panel(best_sellers.rows, settings.window)
    _synthesize(examples, trial_dir, settings, PER_DRAW)
    reports = _train_forecasters(examples, trial_dir, settings, keep_going=True)
    return _build_comparison(
        spark, trial_dir, reports, n_products=best_sellers.report["num_products"]
    )


def _synthesize(
    examples: ExampleSet,
    output_dir: str,
    settings: StudySettings,
    sample_layout: str,
    checkpoint: str | Checkpoint | None = None,
) -> None:
    layout = OutputLayout(output_dir)
    seed = settings.seed
    quick = settings.quick
    if checkpoint is None:
        train_args = (
            settings.adversarial,
            settings.stopping,
            quick,
            settings.bootstrap,
        )
        train_generator(examples, output_dir, seed, *train_args)
        checkpoint = files.join(layout.generator, MODEL_FILE)
    sampling_args = (settings.draws, seed, quick, sample_layout)
    generate_synthetic(examples, checkpoint, layout.samples, *sampling_args)


def _train_forecasters(
    examples: ExampleSet,
    output_dir: str,
    settings: StudySettings,
    keep_going: bool = False,
) -> list[dict]:
    def train(data_type: str) -> dict | None:
        samples_path = (
            OutputLayout(output_dir).samples if data_type == AUGMENTED else None
        )
        train_args = (settings.ratio, settings.forecaster, settings.stopping)
        try:
            return train_forecaster(
                examples, output_dir, samples_path, *train_args
            ).report
        except Exception:
            if not keep_going:
                raise
            logger.exception("The %s forecaster failed; going on without it", data_type)
            return None

    reports = map_concurrently(examples.spark, train, (REAL_ONLY, AUGMENTED))
    if all(reports):
        Experiment(examples.spark, output_dir).end()
    return list(filter(None, reports))


def _build_comparison(
    spark: SparkSession, output_dir: str, reports: list[dict], **sizes: int
) -> DataFrame:
    """Join each forecaster's recorded test errors to its example counts and naive baseline errors."""
    paths = [OutputLayout(output_dir).result(report["data_type"]) for report in reports]
    empty_df = create_summary_df(spark, [], TEST_RESULT.ddl)
    results = reduce(
        DataFrame.union, (read_csv(spark, p, TEST_RESULT) for p in paths), empty_df
    )
    baseline_mae = (
        results.filter(F.col("data_type") == REAL_ONLY).select("test_mae").scalar()
    )
    return (
        create_summary_df(spark, reports, _BASELINE_SCHEMA)
        .join(results.drop("model", "split"), "data_type")
        .withColumn("baseline_mae", baseline_mae)
        .withColumn("mae_improvement", percent_improvement("baseline_mae", "test_mae"))
        .selectExpr(
            "data_type",
            *(f"{size}L AS {name}" for name, size in sizes.items()),
            "* EXCEPT (data_type, baseline_mae)",
        )
    )
