"""Schema definitions for every table that the jobs read or write."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its columns with their SQL types.

    ``optional`` columns may be absent, and ``free_text`` columns may contain line breaks.
    """

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def check(self, present: Collection[str]) -> None:
        """Raise ``MissingColumnsError`` if any required column is not in ``present``."""
        missing = [
            name
            for name in self.columns
            if name not in present and name not in self.optional
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the schema's columns, filling missing optional columns with null."""
        present = df.columns
        self.check(present)
        return df.selectExpr(
            *(
                f"CAST({name if name in present else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


def _build_struct_ddl(fields: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


ORDERS = TableSchema(
    "shop_orders",
    {
        "order_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_timestamp": "timestamp_ntz",
    },
    optional=("order_delivered_timestamp",),
)

ITEMS = TableSchema(
    "shop_order_items",
    {
        "order_id": "string",
        "order_item_no": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    optional=("order_item_no", "seller_id", "shipping_limit_date", "freight_value"),
)

REVIEWS = TableSchema(
    "shop_reviews",
    {
        "review_seq": "bigint",
        "order_id": "string",
        "review_score": "double",
        "review_creation_date": "timestamp_ntz",
        "review_comment": "string",
    },
    optional=("review_seq", "review_comment"),
    free_text=("review_comment",),
)

PRODUCTS = TableSchema(
    "shop_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
    },
    optional=("product_weight_g",),
    free_text=("product_category_name",),
)

STATUS_CHANGES = TableSchema(
    "shop_status_changes",
    {
        "change_seq": "bigint",
        "order_id": "string",
        "new_status": "string",
        "changed_at": "timestamp_ntz",
    },
)

MEASURE_COLUMNS = {
    "daily_sales": "bigint",
    "daily_revenue": "double",
    "avg_rating": "double",
    "review_count": "bigint",
}

CUSTOM_PANEL = TableSchema(
    "custom_panel",
    {"row_seq": "bigint", "product_id": "string", "date": "date", **MEASURE_COLUMNS},
    optional=("row_seq", "daily_revenue"),
)

PANEL_FEATURE_COLUMNS = {
    "day_of_week": "int",
    "is_weekend": "int",
    "month": "int",
    "day": "int",
    "is_holiday": "int",
    "daily_sales_norm": "double",
    "avg_rating_norm": "double",
    "review_count_log": "double",
    "review_count_norm": "double",
}

PANEL = TableSchema(
    "daily_panel",
    {
        "product_id": "string",
        "date": "date",
        **MEASURE_COLUMNS,
        **PANEL_FEATURE_COLUMNS,
    },
    optional=("daily_revenue", "month", "day", "is_holiday", "review_count_log"),
)

EXAMPLES = TableSchema(
    "examples",
    {
        "product_id": "string",
        "date": "date",
        "split": "string",
        "sales_history": "array<double>",
        "temporal_features": "array<double>",
        "review_features": "array<double>",
        "target_sales": "array<double>",
    },
)

SYNTHETIC_SAMPLES = TableSchema(
    "synthetic_samples",
    {
        "sample_id": "bigint",
        "product_id": "string",
        "date": "string",
        "sales_history": "array<double>",
        "temporal_features": "array<double>",
        "review_features": "array<double>",
        "synthetic_sales": "array<double>",
    },
    optional=("sample_id",),
)

MODEL_OUTPUTS = TableSchema(
    "model_outputs",
    {
        "output_id": "bigint",
        "run_id": "bigint",
        "split": "string",
        "product_id": "string",
        "date": "date",
        "prediction": "array<float>",
        "target_sales": "array<float>",
        "real_score": "double",
        "fake_score": "double",
    },
    optional=("real_score", "fake_score"),
)

BACKTEST_FORECASTS = TableSchema(
    "backtest_forecasts",
    {
        "product_id": "string",
        "date": "date",
        "n_train": "bigint",
        "sales_min": "bigint",
        "sales_max": "bigint",
        "actual_units": "array<bigint>",
        "naive_units": "array<bigint>",
        "prediction_units": "array<double>",
    },
)

MODEL_WEIGHTS = TableSchema(
    "model_weights",
    {
        "model_name": "string",
        "layer_no": "int",
        "unit_no": "int",
        "bias": "double",
        "weights": "array<double>",
    },
)

TRAINING_RUNS = TableSchema(
    "training_runs",
    {
        "run_id": "bigint",
        "experiment_id": "bigint",
        "model": "string",
        "data_type": "string",
        "started_at": "timestamp_ntz",
        "max_epochs": "int",
        "batch_size": "int",
        "hidden_dim": "int",
        "lambda_gp": "double",
        "n_critic": "int",
    },
    optional=(
        "started_at",
        "max_epochs",
        "batch_size",
        "hidden_dim",
        "lambda_gp",
        "n_critic",
    ),
)

# Metrics logged by training runs: generator metrics first, then forecaster metrics.
LOGGED_METRICS = (
    "d_loss",
    "gp",
    "real_score",
    "fake_score",
    "g_loss",
    "wasserstein_dist",
    "val_real_score",
    "val_fake_score",
    "val_mae",
    "train_loss",
    "val_loss",
    "val_rmse",
    "test_mae",
    "test_rmse",
)

METRIC_LOG = TableSchema(
    "metric_log",
    {
        "log_seq": "bigint",
        "run_id": "bigint",
        "logged_at": "timestamp_ntz",
        "epoch": "int",
        "step": "bigint",
        **dict.fromkeys(LOGGED_METRICS, "double"),
    },
    optional=("logged_at", "epoch", *LOGGED_METRICS),
)

RUN_RESULTS = TableSchema(
    "run_results",
    {
        "run_id": "bigint",
        "experiment_id": "bigint",
        "model": "string",
        "data_type": "string",
        "split": "string",
        "test_mae": "double",
        "test_rmse": "double",
        "val_mae": "double",
        "written_at": "timestamp_ntz",
    },
    optional=("test_mae", "test_rmse", "val_mae"),
)

# Runs trained by this library record one extra column in each of the two tables.
RECORDED_RUNS = replace(
    TRAINING_RUNS, columns={**TRAINING_RUNS.columns, "n_train": "bigint"}
)
RECORDED_RESULTS = replace(
    RUN_RESULTS, columns={**RUN_RESULTS.columns, "zero_rmse": "double"}
)

TEST_RESULT = TableSchema(
    "test_result",
    {
        "model": "string",
        "data_type": "string",
        "split": "string",
        "test_mae": "double",
        "test_rmse": "double",
    },
)

VALIDATION_CURVES = ("val_real_score", "val_fake_score", "wasserstein_dist")
COMPARISON_FIELDS = (
    "baseline_mae",
    "baseline_rmse",
    "augmented_mae",
    "augmented_rmse",
    "mae_improvement",
    "rmse_improvement",
)
DATASET_STATS_FIELDS = {
    "num_products": "bigint",
    "num_records": "bigint",
    "first_date": "date",
    "last_date": "date",
}

EXPERIMENT_REPORT = TableSchema(
    "experiment_report",
    {
        "experiment_id": "bigint",
        "validation_metrics": _build_struct_ddl(
            dict.fromkeys(
                VALIDATION_CURVES, "array<struct<step: bigint, value: double>>"
            )
        ),
        "baseline_comparison": _build_struct_ddl(
            dict.fromkeys(COMPARISON_FIELDS, "double")
        ),
        "dataset_stats": _build_struct_ddl(DATASET_STATS_FIELDS),
    },
    optional=("validation_metrics", "baseline_comparison", "dataset_stats"),
)
