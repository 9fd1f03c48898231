"""Select a forecaster type and its hyperparameters, and evaluate only the best model on test data.

Candidates are compared on the validation period. Random folds would leak overlapping windows of
the same product between training and validation, which rewards overfitting.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.forecaster import (
    Forecaster,
    ForecasterSettings,
    build_gbt_regressor,
)
from shelfcast.models.grid import Candidate, ForecasterGrid
from shelfcast.operators.evaluation import error_metrics
from shelfcast.operators.examples import ExampleSet
from shelfcast.runtime import map_concurrently, create_summary_df
from shelfcast.settings import PRODUCT_DATE_KEYS, REAL_ONLY, SEED
from shelfcast.sources import files
from shelfcast.sources.headed_csv import write_single_record
from shelfcast.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

# Model kind and candidate ID reserved for the reloaded best model.
BEST, WINNER = "best", 0
_CANDIDATE_SCHEMA = (
    "candidate int, model_kind string, settings string, val_mae double, val_rmse double,"
    " best_candidate int"
)


@dataclass(frozen=True)
class TuningResult:
    """The persisted ``candidates`` and ``predictions``, the reloaded ``winner``, and its metrics.

    Includes validation predictions for every candidate and test predictions for the best model.
    """

    candidates: DataFrame
    predictions: DataFrame
    winner: Forecaster
    report: dict[str, object]

    def detailed(self) -> DataFrame:
        """Join each prediction with its candidate's settings and validation metrics."""
        best_labels = {"candidate": F.lit(WINNER), "model_kind": F.lit(BEST)}
        best_df = self.candidates.filter("candidate = best_candidate").withColumns(
            best_labels
        )
        candidates_df = F.broadcast(self.candidates.union(best_df))
        return self.predictions.join(candidates_df, "candidate").select(
            *(
                "candidate",
                *PRODUCT_DATE_KEYS,
                "split",
                "model_kind",
                "settings",
                "target_sales",
            ),
            *("prediction", "val_mae", "val_rmse", "best_candidate"),
        )


def default_grids(seed: int = SEED) -> list[ForecasterGrid]:
    """Return grids for linear and ridge regression, and GBTs with two depths and step sizes."""
    settings = ForecasterSettings(seed=seed)
    return [
        ForecasterGrid("linear", settings, {"method": ["linear", "ridge"]}),
        ForecasterGrid(
            "nonlinear",
            build_gbt_regressor(settings),
            {"maxDepth": [4, 6], "stepSize": [0.05, 0.1]},
        ),
    ]


def tune_forecaster(
    examples: ExampleSet, output_dir: str, grids: Sequence[ForecasterGrid]
) -> TuningResult:
    """Fit all candidates, numbered from 1, and save the one with the lowest validation MAE.

    The lowest candidate ID wins on a tie or when there are no validation examples, and diverged
    fits rank last. The best model is reloaded from storage and evaluated once on the test split,
    and its test metrics are written to a single-row CSV.
    """
    if not grids:
        raise ValueError("tuning needs at least one grid")
    spark = examples.spark
    layout = OutputLayout(output_dir)
    horizon = examples.spec.forecast_horizon
    candidates = dict(enumerate(_fit_candidates(examples, output_dir, grids), 1))
    scored_dfs = (
        _score_candidate(examples.table("val"), i, c.forecaster)
        for i, c in candidates.items()
    )
    val_df = write_parquet(
        reduce(DataFrame.union, scored_dfs), layout.table("val_predictions")
    )
    records = {i: _record(i, c) for i, c in candidates.items()}
    for row in error_metrics(val_df, ["candidate"], ["mae", "rmse"], horizon).collect():
        records[row.candidate] |= {"val_mae": row.mae, "val_rmse": row.rmse}
    best_id = min(
        records, key=lambda candidate_id: _get_validation_loss(records[candidate_id])
    )
    summary_df = create_summary_df(
        spark,
        (r | {"best_candidate": best_id} for r in records.values()),
        _CANDIDATE_SCHEMA,
    )
    candidates_df = write_parquet(summary_df, layout.table("candidates"))

    candidates[best_id].forecaster.save(spark, layout.forecaster(BEST))
    best_model = Forecaster.load(spark, layout.forecaster(BEST))
    test_df = _score_candidate(examples.table("test"), WINNER, best_model)
    test_df = write_parquet(test_df, layout.table("test_predictions"))
    metric_exprs = ErrorMetrics(horizon=horizon).named("mae", "rmse", prefix="test_")
    test_metrics = test_df.agg(*metric_exprs).first().asDict()
    result = {
        "model": best_model.settings["method"],
        "data_type": REAL_ONLY,
        "split": "test",
    }
    write_single_record(spark, layout.result(BEST), result | test_metrics)
    report = records[best_id] | test_metrics
    logger.info("Chose among %d forecasters: %s", len(candidates), report)
    return TuningResult(candidates_df, val_df.union(test_df), best_model, report)


def _fit_candidates(
    examples: ExampleSet, output_dir: str, grids: Sequence[ForecasterGrid]
) -> list[Candidate]:
    def fit_grid(index: int) -> list[Candidate]:
        grid_dir = files.join(output_dir, "grids", str(index + 1))
        return grids[index].fit(examples.table("train", "val"), grid_dir, examples.spec)

    return sum(map_concurrently(examples.spark, fit_grid, range(len(grids))), [])


def _record(candidate_id: int, candidate: Candidate) -> dict[str, object]:
    settings = json.dumps(candidate.settings, default=str)
    return {
        "candidate": candidate_id,
        "model_kind": candidate.kind,
        "settings": settings,
    }


def _get_validation_loss(record: dict[str, object]) -> float:
    mae = record.get("val_mae")
    return math.inf if mae is None or math.isnan(mae) else mae


def _score_candidate(
    examples: DataFrame, candidate_id: int, forecaster: Forecaster
) -> DataFrame:
    columns = (*PRODUCT_DATE_KEYS, "split", "target_sales", "prediction")
    return forecaster.predict(examples).select(
        F.lit(candidate_id).alias("candidate"), *columns
    )
