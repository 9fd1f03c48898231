"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import (
    backtest,
    comparisons,
    evaluation,
    forecasting,
    panels,
    refresh,
    reports,
    study,
    synthesis,
    tuning,
)
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.adversarial import AdversarialSettings
from shelfcast.models.bootstrap import BootstrapSettings
from shelfcast.models.checkpoints import Checkpoint
from shelfcast.models.epochs import EarlyStopping
from shelfcast.models.forecaster import ForecasterSettings
from shelfcast.models.grid import ForecasterGrid
from shelfcast.operators.custom_panel import validate_panel
from shelfcast.operators.evaluation import error_metrics
from shelfcast.operators.examples import ExampleSet
from shelfcast.operators.panel import series_spans
from shelfcast.operators.profiles import column_profile, panel_profile
from shelfcast.plans.catalog import named_queries
from shelfcast.runtime import get_session
from shelfcast.settings import (
    NUM_BEST_SELLERS,
    MIN_HISTORY_DAYS,
    SEED,
    SPLITS,
    SYNTHETIC_RATIO,
    WindowSpec,
)
from shelfcast.sources import schemas
from shelfcast.sources.metric_logs import read_metric_log
from shelfcast.sources.panels import read_panel, read_custom_panel, write_examples
from shelfcast.sources.parquet import read_parquet, write_parquet
from shelfcast.sources.raw import RAW_TABLES, read_raw_table, read_raw_tables
from shelfcast.streaming import runs as run_streams
from shelfcast.streaming import sales as sales_streams
from shelfcast.streaming.runner import read_file_stream

Arguments = argparse.Namespace

# Maps each settings class to the prefix of its CLI options.
_SETTINGS_PREFIXES = {
    WindowSpec: "",
    EarlyStopping: "",
    ForecasterSettings: "",
    AdversarialSettings: "gan_",
    BootstrapSettings: "bootstrap_",
}

_OPTIONS = {
    "input": {"required": True, "help": "folder with the raw exports"},
    "source": {"required": True, "help": "the Parquet file or folder to read"},
    "panel": {"required": True, "help": "path of a stored panel"},
    "output": {
        "required": True,
        "help": "output folder; for 'generate' a .parquet path",
    },
    "model": {
        "required": True,
        "help": "a model file, or a model's folder for its newest",
    },
    "checkpoint": {"help": "use this generator instead of training one"},
    "samples": {"help": "synthetic samples to add to the train split"},
    "min-history-days": {"type": int, "default": MIN_HISTORY_DAYS},
    "products": {
        "type": int,
        "default": NUM_BEST_SELLERS,
        "help": "number of best sellers",
    },
    "draws": {"type": int, "help": "synthetic weeks per real example"},
    "ratio": {
        "type": float,
        "default": SYNTHETIC_RATIO,
        "help": "synthetic examples per real one",
    },
    "seed": {"type": int, "default": SEED},
    "adversarial": {
        "action": "store_true",
        "help": "train the generator against a critic",
    },
    "bootstrap": {
        "action": "store_true",
        "help": "generate from pools of real residual weeks",
    },
    "grid": {
        "type": json.loads,
        "action": "append",
        "help": 'lists of settings, such as \'{"method": ["trees"], "max_depth": [4, 6]}\'',
    },
    "every-days": {
        "type": int,
        "default": 7,
        "help": "days from one retraining to the next",
    },
    "files": {"required": True, "nargs": "+", "help": "paths of your own checkpoints"},
    "loader": {
        "required": True,
        "help": "module:function that loads one, on the executors",
    },
    "model-loader": {
        "help": "module:function that loads your own model, on the executors"
    },
    "quick": {
        "action": "store_true",
        "help": "fewer generator epochs, and three draws",
    },
    "split": {"choices": SPLITS, "nargs": "+", "default": ["test"]},
    "rebuild": {
        "action": "store_true",
        "help": "build the panel even if one is stored",
    },
    "skip-preprocess": {"action": "store_true", "help": "require a stored panel"},
    "skip-forecasters": {"action": "store_true", "help": "stop after sampling"},
    "runs": {"required": True, "help": "Parquet table of training runs"},
    "logs": {"help": "folder of CSV logs, or a Parquet log table"},
    "results": {"help": "Parquet table of result records"},
    "dataset": {"help": "the stored panel to describe"},
    "tables": {"required": True, "help": "folder of Parquet tables"},
    "interval": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "files-per-batch": {"type": int},
    **{f"{role}-file": {"help": f"name of the {role} export"} for role in RAW_TABLES},
}
_EXPORT_OPTIONS = ("input", *(f"{role}-file" for role in RAW_TABLES))
_GENERATOR_OPTIONS = (
    "seed",
    "adversarial",
    AdversarialSettings,
    "bootstrap",
    BootstrapSettings,
    EarlyStopping,
)
_STUDY_OPTIONS = (
    "output",
    "draws",
    "ratio",
    *_GENERATOR_OPTIONS,
    ForecasterSettings,
    WindowSpec,
)
_MODEL_OPTIONS = ("model", "model-loader", WindowSpec)
_STREAM_OPTIONS = ("source", "output", "interval", "files-per-batch")

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], object], tuple]] = {}


def _register_command(name: str, *options: str | type) -> Callable:
    def register(job: Callable) -> Callable:
        _COMMANDS[name] = (job, options)
        return job

    return register


@_register_command("check-exports", *_EXPORT_OPTIONS)
def _profile_exports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the nulls and distinct values in every column of the four raw exports."""
    return column_profile(
        read_raw_tables(spark, args.input, _get_file_names(args))._asdict()
    )


@_register_command("build-panel", *_EXPORT_OPTIONS, "output", "min-history-days")
def _build_panel(spark: SparkSession, args: Arguments) -> dict:
    """Build the daily panel from the shop's four raw exports."""
    file_names = _get_file_names(args)
    min_days = args.min_history_days
    return panels.build_daily_panel(
        spark, args.input, args.output, min_days, file_names
    ).report


@_register_command("refresh-panel", *_EXPORT_OPTIONS, "output", "min-history-days")
def _refresh_panel(spark: SparkSession, args: Arguments) -> dict:
    """Merge an incremental batch of orders, items and reviews into a panel."""
    batch_dfs = _read_exports(spark, args, "orders", "items", "reviews")
    refresh.refresh_panel(*batch_dfs, args.output, args.min_history_days)
    return {"panel": refresh.refreshed_panel_path(args.output)}


@_register_command("retract-orders", "source", "output", "min-history-days")
def _retract_orders(spark: SparkSession, args: Arguments) -> dict:
    """Apply a batch of order status changes to a refreshed panel."""
    changes_df = read_parquet(spark, args.source, schemas.STATUS_CHANGES)
    refresh.retract_orders(changes_df, args.output, args.min_history_days)
    return {"panel": refresh.refreshed_panel_path(args.output)}


@_register_command("validate-panel", "source", "output")
def _validate_panel(spark: SparkSession, args: Arguments) -> dict:
    """Check custom daily sales data for date gaps, duplicate dates and missing values."""
    validation_df = validate_panel(read_custom_panel(spark, args.source))
    agg_exprs = ("count(*) AS n_products", "count_if(is_clean) AS n_clean")
    saved_df = write_parquet(
        validation_df, OutputLayout(args.output).table("panel_faults")
    )
    return saved_df.selectExpr(*agg_exprs).first().asDict()


@_register_command("import-panel", "source", "output", "min-history-days")
def _import_panel(spark: SparkSession, args: Arguments) -> dict:
    """Import custom daily sales data as a standard panel."""
    return panels.import_custom_panel(
        spark, args.source, args.output, args.min_history_days
    ).report


@_register_command("best-sellers", "panel", "products")
def _extract_best_sellers(spark: SparkSession, args: Arguments) -> dict:
    """Write a panel of the best-selling products next to the full panel."""
    best_sellers = panels.extract_best_sellers(spark, args.panel, args.products)
    return {"panel": best_sellers.path, **best_sellers.report}


@_register_command("export-examples", "panel", "output", WindowSpec)
def _export_examples(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build sliding-window examples from a panel and write them by split."""
    examples = _examples(spark, args)
    write_examples(examples.table(), OutputLayout(args.output).table("examples"))
    return examples.timeline.profile()


@_register_command(
    "train-generator", "panel", "output", "quick", *_GENERATOR_OPTIONS, WindowSpec
)
def _train_generator(spark: SparkSession, args: Arguments) -> dict:
    """Train and save a generator of synthetic weeks."""
    options = (
        args.seed,
        _build_adversarial_settings(args),
        _build_stopping_settings(args),
        args.quick,
        _build_bootstrap_settings(args),
    )
    _, run = synthesis.train_generator(_examples(spark, args), args.output, *options)
    return {"run": run.folder}


@_register_command(
    "generate", *_MODEL_OPTIONS, "panel", "output", "draws", "seed", "quick"
)
def _generate(spark: SparkSession, args: Arguments) -> dict:
    """Generate and write synthetic weeks for every training example."""
    options = (args.draws, args.seed, args.quick)
    examples = _examples(spark, args)
    model = _model(args, args.model)
    return synthesis.generate_synthetic(examples, model, args.output, *options).report


@_register_command(
    "train-forecaster",
    *(
        "panel",
        "output",
        "samples",
        "ratio",
        "seed",
        ForecasterSettings,
        EarlyStopping,
        WindowSpec,
    ),
)
def _train_forecaster(spark: SparkSession, args: Arguments) -> dict:
    """Train, save and test a forecaster, optionally with synthetic data augmentation."""
    options = (
        args.samples,
        args.ratio,
        _build_forecaster_settings(args),
        _build_stopping_settings(args),
    )
    return forecasting.train_forecaster(
        _examples(spark, args), args.output, *options
    ).report


@_register_command("tune", "panel", "output", "grid", "seed", WindowSpec)
def _tune(spark: SparkSession, args: Arguments) -> dict:
    """Compare forecasters on the validation period, then save and test the best."""
    settings = ForecasterSettings(seed=args.seed)
    grids = [
        ForecasterGrid(
            "/".join(param_grid.get("method", [settings.method])), settings, param_grid
        )
        for param_grid in args.grid or []
    ]
    examples = _examples(spark, args)
    grids = grids or tuning.default_grids(args.seed)
    return tuning.tune_forecaster(examples, args.output, grids).report


@_register_command(
    "backtest", "panel", "output", "every-days", "seed", ForecasterSettings, WindowSpec
)
def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a rolling-origin backtest over the holdout period and report errors in sales units."""
    panel_df = read_panel(spark, args.panel)
    spec = WindowSpec(**_get_overrides(args, WindowSpec))
    options = (
        spec,
        _build_forecaster_settings(args, backtest.BACKTEST_FORECASTER),
        args.every_days,
    )
    return backtest.backtest_forecaster(panel_df, args.output, *options).errors.orderBy(
        "date"
    )


@_register_command("forecast", *_MODEL_OPTIONS, "panel", "output")
def _forecast(spark: SparkSession, args: Arguments) -> dict:
    """Forecast the days after each product's last observed date with a saved or custom model."""
    model = _model(args, args.model)
    return forecasting.write_next_week_forecast(
        spark, model, args.panel, args.output
    ).report


@_register_command("evaluate", "model", "panel", "split", "seed")
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the six error metrics of a saved forecaster or generator."""
    options = (args.model, args.panel, args.split, args.seed)
    return evaluation.evaluate_saved_model(spark, *options).metrics


@_register_command(
    "score-checkpoints",
    "files",
    "loader",
    "panel",
    "output",
    "split",
    "seed",
    WindowSpec,
)
def _score_checkpoints(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write predictions from custom model checkpoints and report their six error metrics."""
    examples = _examples(spark, args)
    loader = pkgutil.resolve_name(args.loader)
    options = (
        {path: path for path in args.files},
        loader,
        args.output,
        args.split,
        args.seed,
    )
    scores_df = evaluation.score_checkpoints(examples, *options).scores
    predictions_df = scores_df.selectExpr(
        "*", "coalesce(forecast, generated) AS prediction"
    )
    return error_metrics(
        predictions_df, ["checkpoint", "split"], horizon=examples.spec.forecast_horizon
    )


@_register_command(
    "experiment", "panel", "checkpoint", "model-loader", "quick", *_STUDY_OPTIONS
)
def _run_experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare forecasters trained with and without synthetic examples."""
    settings = replace(
        _build_study_settings(args, ForecasterSettings()), quick=args.quick
    )
    examples = _examples(spark, args)
    model = _model(args, args.checkpoint)
    return study.run_augmentation_experiment(examples, args.output, settings, model)


@_register_command(
    "study",
    *(
        *_EXPORT_OPTIONS,
        "min-history-days",
        "quick",
        "rebuild",
        "skip-preprocess",
        "skip-forecasters",
    ),
    *_STUDY_OPTIONS,
)
def _run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline, from the raw exports to the augmentation experiment."""
    settings = _build_study_settings(args, study.SHOP_FORECASTER)
    return study.run_study(
        spark,
        args.input,
        args.output,
        replace(settings, min_history_days=args.min_history_days, quick=args.quick),
        file_names=_get_file_names(args),
        rebuild=args.rebuild,
        skip_preprocess=args.skip_preprocess,
        skip_forecasters=args.skip_forecasters,
    )


@_register_command(
    "trial", *_EXPORT_OPTIONS, "min-history-days", "products", *_STUDY_OPTIONS
)
def _run_trial(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a small-scale trial of the study on the best-selling products."""
    settings = _build_study_settings(
        args, study.SHOP_FORECASTER, study.TRIAL_NUM_SAMPLES
    )
    settings = replace(settings, min_history_days=args.min_history_days)
    file_names = _get_file_names(args)
    return study.run_best_seller_trial(
        spark, args.input, args.output, settings, args.products, file_names
    )


@_register_command(
    "compare-generators", "panel", "output", "seed", EarlyStopping, WindowSpec
)
def _compare_generators(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train several generator variants and compare them."""
    stopping = _build_stopping_settings(args) or comparisons.VARIANT_STOPPING
    examples = _examples(spark, args)
    return comparisons.compare_generators(
        examples, args.output, stopping=stopping, seed=args.seed
    )


@_register_command("report", "output", "dataset")
def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the training runs recorded in an output directory and export their JSON reports."""
    return reports.report_studies(spark, args.output, args.dataset)


@_register_command("summarize-runs", "source", "output")
def _summarize_runs(spark: SparkSession, args: Arguments) -> dict:
    """Write a summary and loss curves for every run logged under a directory."""
    summary_df = reports.summarize_runs(spark, args.source, args.output)
    return {
        "n_runs": write_parquet(
            summary_df, OutputLayout(args.output).table("run_summary")
        ).count()
    }


@_register_command("store-results", "source", "output")
def _store_results(spark: SparkSession, args: Arguments) -> dict:
    """Upsert result records into the CSV store."""
    results_df = read_parquet(spark, args.source, schemas.RUN_RESULTS)
    return {"n_records": reports.upsert_results(results_df, args.output).count()}


@_register_command("export-reports", "runs", "logs", "results", "dataset", "output")
def _export_reports(spark: SparkSession, args: Arguments) -> dict:
    """Write one JSON report per experiment."""
    reports_df = reports.export_reports(
        read_parquet(spark, args.runs, schemas.TRAINING_RUNS),
        args.output,
        args.logs and read_metric_log(spark, args.logs),
        args.results and read_parquet(spark, args.results, schemas.RUN_RESULTS),
        args.dataset and panel_profile(series_spans(read_panel(spark, args.dataset))),
    )
    return {"n_experiments": reports_df.count()}


@_register_command("stream-sales", *_STREAM_OPTIONS, *_EXPORT_OPTIONS)
def _stream_sales(spark: SparkSession, args: Arguments) -> dict:
    """Update daily sales from a stream of orders."""
    static_dfs = _read_exports(spark, args, "items")
    return _follow(
        spark, args, schemas.ORDERS, sales_streams.track_daily_sales, *static_dfs
    )


@_register_command("stream-ratings", *_STREAM_OPTIONS, *_EXPORT_OPTIONS)
def _stream_ratings(spark: SparkSession, args: Arguments) -> dict:
    """Update daily ratings from a stream of reviews."""
    static_dfs = _read_exports(spark, args, "orders", "items")
    return _follow(
        spark, args, schemas.REVIEWS, sales_streams.track_daily_ratings, *static_dfs
    )


@_register_command("stream-history", *_STREAM_OPTIONS)
def _stream_history(spark: SparkSession, args: Arguments) -> dict:
    """Update each product's latest model input from a stream of panel rows."""
    return _follow(
        spark, args, schemas.CUSTOM_PANEL, sales_streams.track_latest_history
    )


@_register_command("stream-errors", *_STREAM_OPTIONS)
def _stream_errors(spark: SparkSession, args: Arguments) -> dict:
    """Update each run's error metrics from a stream of predictions."""
    return _follow(
        spark, args, schemas.MODEL_OUTPUTS, run_streams.track_forecast_metrics
    )


@_register_command("stream-runs", *_STREAM_OPTIONS)
def _stream_runs(spark: SparkSession, args: Arguments) -> dict:
    """Update each run's status from a stream of metric log records."""
    return _follow(spark, args, schemas.METRIC_LOG, run_streams.track_run_status)


@_register_command("query", "tables", "output")
def _run_query(spark: SparkSession, args: Arguments) -> dict:
    """Run a named query and write its result."""
    result_df = named_queries()[args.name](spark, args.tables)
    return {
        "n_rows": write_parquet(
            result_df, OutputLayout(args.output).table(args.name)
        ).count()
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Sales forecasting data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for option in options:
            if option in _SETTINGS_PREFIXES:
                _add_settings_arguments(subparser, option)
            else:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument("name", choices=sorted(named_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON lines."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        report = args.job(get_session(), args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"shelfcast: {error}") from error
    rows = (
        [row.asDict() for row in report.collect()]
        if isinstance(report, DataFrame)
        else [report]
    )
    for row in rows:
        print(json.dumps(row, default=str))


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type
) -> None:
    group = parser.add_argument_group(
        inspect.getdoc(settings_cls).splitlines()[0].replace("``", "")
    )
    for field in fields(settings_cls):
        if field.name not in _OPTIONS:
            flag = (_SETTINGS_PREFIXES[settings_cls] + field.name).replace("_", "-")
            group.add_argument(
                f"--{flag}", type=field.type, help=f"default: {field.default}"
            )


def _get_overrides(args: Arguments, settings_cls: type) -> dict[str, object]:
    values = {
        f.name: getattr(args, _SETTINGS_PREFIXES[settings_cls] + f.name)
        for f in fields(settings_cls)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_adversarial_settings(args: Arguments) -> AdversarialSettings | None:
    overrides = _get_overrides(args, AdversarialSettings)
    return AdversarialSettings(**overrides) if overrides or args.adversarial else None


def _build_bootstrap_settings(args: Arguments) -> BootstrapSettings | None:
    overrides = _get_overrides(args, BootstrapSettings)
    return BootstrapSettings(**overrides) if overrides or args.bootstrap else None


def _build_stopping_settings(args: Arguments) -> EarlyStopping | None:
    overrides = _get_overrides(args, EarlyStopping)
    return EarlyStopping(**overrides) if overrides else None


def _build_forecaster_settings(
    args: Arguments, defaults: ForecasterSettings = ForecasterSettings()
) -> ForecasterSettings:
    return replace(defaults, **_get_overrides(args, ForecasterSettings))


def _build_study_settings(
    args: Arguments,
    forecaster_defaults: ForecasterSettings,
    default_draws: int | None = None,
) -> study.StudySettings:
    return study.StudySettings(
        window=WindowSpec(**_get_overrides(args, WindowSpec)),
        adversarial=_build_adversarial_settings(args),
        forecaster=_build_forecaster_settings(args, forecaster_defaults),
        stopping=_build_stopping_settings(args),
        draws=default_draws if args.draws is None else args.draws,
        ratio=args.ratio,
        seed=args.seed,
        bootstrap=_build_bootstrap_settings(args),
    )


def _examples(spark: SparkSession, args: Arguments) -> ExampleSet:
    return panels.load_examples(
        spark, args.panel, WindowSpec(**_get_overrides(args, WindowSpec))
    )


def _model(args: Arguments, path: str | None) -> str | Checkpoint | None:
    if args.model_loader is None:
        return path
    if path is None:
        raise ValueError("--model-loader needs a checkpoint to load")
    loader = pkgutil.resolve_name(args.model_loader)
    return Checkpoint(path, loader, WindowSpec(**_get_overrides(args, WindowSpec)))


def _get_file_names(args: Arguments) -> dict[str, str | None]:
    return {role: getattr(args, f"{role}_file") for role in RAW_TABLES}


def _read_exports(spark: SparkSession, args: Arguments, *roles: str) -> list[DataFrame]:
    return [
        read_raw_table(spark, args.input, role, _get_file_names(args)[role])
        for role in roles
    ]


def _follow(
    spark: SparkSession,
    args: Arguments,
    schema: schemas.TableSchema,
    start_stream: Callable,
    *static_dfs: DataFrame,
) -> dict:
    stream_df = read_file_stream(spark, args.source, schema, args.files_per_batch)
    stream = start_stream(stream_df, *static_dfs, args.output, args.interval)
    stream.query.awaitTermination()
    return {"table": stream.table.path}
