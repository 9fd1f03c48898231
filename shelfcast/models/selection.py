"""Model selection for linear forecasters on the validation period.

Any number of configurations takes two passes: one to compute the moments shared by all ridge fits,
and one to score every model. Only the chronological split is used, since a random split would leak
overlapping windows between training and validation.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.models.linear import Moments, linear_network
from shelfcast.models.network import DenseNetwork
from shelfcast.models.training_set import (
    Block,
    Sums,
    TrainingSet,
    error_sums,
    pooled_errors,
)
from shelfcast.runtime import create_summary_df
from shelfcast.settings import CONDITION_ARRAY_COLS, DEFAULT_WINDOW, WindowSpec

HISTORY_LENGTHS = (7, 14, 30)
PENALTIES = (0.001, 0.01, 0.1)
ABLATION_PENALTY = 0.001
ABLATION_VARIANTS = {
    "none": (),
    "history": ("sales_history",),
    "history_temporal": ("sales_history", "temporal_features"),
    "history_reviews": ("sales_history", "review_features"),
    "all": CONDITION_ARRAY_COLS,
}


def parameter_sweep(
    examples: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW,
    history_lengths: Sequence[int] = HISTORY_LENGTHS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Compute validation errors for every combination of history length and ridge penalty.

    ``is_best`` marks the lowest MAE; ties go to the shorter history, then the larger penalty.
    """
    window = spec.history_window
    if not all(1 <= days <= window for days in history_lengths):
        raise ValueError(
            f"history lengths must lie between 1 and {window}, got {history_lengths}"
        )
    grid = [
        {
            "history_days": days,
            "penalty": penalty,
            "inputs": range(window - days, window),
        }
        for days, penalty in product(history_lengths, penalties)
    ]
    rows = _evaluate_settings(examples, ["sales_history"], spec, grid)
    best = min(
        rows,
        key=lambda r: (r["val_mae"], r["history_days"], -r["penalty"]),
        default=None,
    )
    return create_summary_df(
        examples.sparkSession,
        ({**row, "is_best": row is best} for row in rows),
        "history_days int, penalty double, n_train bigint, n_val bigint,"
        " val_mae double, val_rmse double, is_best boolean",
    )


def condition_ablation(
    examples: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW,
    penalty: float = ABLATION_PENALTY,
) -> DataFrame:
    """Compute validation errors for each subset of condition columns in ``ABLATION_VARIANTS``."""
    source_cols = np.repeat(
        CONDITION_ARRAY_COLS, [spec.widths[name] for name in CONDITION_ARRAY_COLS]
    )
    variants = [
        {
            "variant": name,
            "penalty": penalty,
            "inputs": np.flatnonzero(np.isin(source_cols, cols)),
        }
        for name, cols in ABLATION_VARIANTS.items()
    ]
    rows = _evaluate_settings(examples, CONDITION_ARRAY_COLS, spec, variants)
    return create_summary_df(
        examples.sparkSession,
        ({**row, "n_inputs": len(row["inputs"])} for row in rows),
        "variant string, n_inputs int, n_val bigint, val_mae double, val_rmse double",
    )


def _evaluate_settings(
    examples: DataFrame,
    input_cols: Sequence[str],
    spec: WindowSpec,
    configs: list[dict],
) -> list[dict]:
    """Return each config with its row counts and validation errors, or [] if a split is empty."""
    with TrainingSet(examples, input_cols, spec) as data:
        if not (data.n_train and data.n_val):
            return []
        moments = Moments(data)
        models = [
            linear_network(moments.ridge(c["penalty"], c["inputs"])) for c in configs
        ]
        errors = data.total(partial(_sum_validation_errors, models))["errors"]
    counts = {"n_train": data.n_train, "n_val": data.n_val}
    return [
        {**config, **counts, **pooled_errors(sums, data.n_val, "val")}
        for config, sums in zip(configs, errors)
    ]


def _sum_validation_errors(
    models: list[DenseNetwork], train: Block, val: Block
) -> Sums:
    return {
        "errors": np.array(
            [error_sums(model(val.inputs), val.targets) for model in models]
        )
    }
