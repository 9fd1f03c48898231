"""DuckDB reference SQL for the queries in ``plans.scoring``."""

from shelfcast.plans.inputs_sql import (
    CUSTOM_EXAMPLES,
    CUSTOM_PANEL,
    REAL_AND_SYNTHETIC_WEEKS,
    SHOP_EXAMPLES,
    error_metrics_sql,
    examples_sql,
)
from shelfcast.plans.panels_sql import CATEGORY_PANEL


def _apply_layer_sql(
    query: str,
    model_name: str,
    layer_no: int,
    input_col: str,
    output_col: str,
    lower_bound: str = "0",
) -> str:
    """Return SQL that applies one stored dense layer to the array ``input_col`` of ``query``."""
    activation_expr = f"greatest(unit.bias + list_dot_product(unit.weights, {input_col}), {lower_bound})"
    return f"""
    SELECT * EXCLUDE (units), [{activation_expr} FOR unit IN units] AS {output_col}
    FROM (SELECT *, (SELECT list(w ORDER BY unit_no) FROM model_weights AS w
                     WHERE model_name = '{model_name}' AND layer_no = {layer_no}) AS units
          FROM ({query}))"""


def _linear_forecast_sql(query: str) -> str:
    return _apply_layer_sql(
        query, "linear_forecaster", 1, "sales_history", "prediction"
    )


def _dense_forecast_sql(query: str) -> str:
    hidden_layer_query = _apply_layer_sql(
        query, "dense_forecaster", 1, "sales_history", "hidden"
    )
    return _apply_layer_sql(
        hidden_layer_query, "dense_forecaster", 2, "hidden", "prediction"
    )


LINEAR_FORECASTS = f"SELECT product_id, date, split, prediction FROM ({_linear_forecast_sql(CUSTOM_EXAMPLES)})"

DENSE_FORECASTS = f"SELECT product_id, date, split, prediction FROM ({_dense_forecast_sql(SHOP_EXAMPLES)})"

_UNCLAMPED_FORECASTS = _apply_layer_sql(
    CUSTOM_EXAMPLES, "linear_forecaster", 1, "sales_history", "unclamped", "NULL"
)

CLAMPED_FORECASTS = f"SELECT product_id, date, unclamped, prediction FROM ({_linear_forecast_sql(_UNCLAMPED_FORECASTS)})"

LATEST_HISTORIES = f"""
    SELECT product_id, max(date) AS last_date, min(daily_sales) AS sales_min,
           max(daily_sales) AS sales_max,
           list(daily_sales_norm ORDER BY date)[-30:] AS sales_history
    FROM ({CUSTOM_PANEL}) GROUP BY product_id"""

NEXT_WEEK_FORECASTS = f"""
    SELECT product_id, step, last_date + step AS date, prediction_norm,
           sales_min + prediction_norm * (sales_max - sales_min) AS prediction_units
    FROM (SELECT *, unnest(prediction) AS prediction_norm, unnest(range(1, 8))::INT AS step
          FROM ({_linear_forecast_sql(LATEST_HISTORIES)}))"""

_CRITIC_INPUTS = f"""
    SELECT *, target_sales || sales_history || temporal_features || review_features AS inputs
    FROM ({REAL_AND_SYNTHETIC_WEEKS})"""
_CRITIC_HIDDEN = _apply_layer_sql(_CRITIC_INPUTS, "dense_critic", 1, "inputs", "hidden")

CRITIC_SCORES = f"""
    SELECT origin, sample_id, product_id, date, scores[1] AS score
    FROM ({_apply_layer_sql(_CRITIC_HIDDEN, "dense_critic", 2, "hidden", "scores", "NULL")})"""

_HOLDOUT_EXAMPLES = f"SELECT * FROM ({CUSTOM_EXAMPLES}) WHERE split != 'train'"

STORED_FORECASTER_ERRORS = error_metrics_sql(
    f"""
    SELECT 'linear_forecaster' AS model_name, * FROM ({_linear_forecast_sql(_HOLDOUT_EXAMPLES)})
    UNION ALL BY NAME SELECT 'dense_forecaster' AS model_name, * FROM ({_dense_forecast_sql(_HOLDOUT_EXAMPLES)})""",
    "model_name, split",
)

NAIVE_ERRORS = error_metrics_sql(
    f"""
    SELECT split, target_sales, unnest(['zero', 'last_week', 'history_mean']) AS method,
           unnest([repeat([0.0::DOUBLE], 7), sales_history[24:30],
                   repeat([list_avg(sales_history)], 7)]) AS prediction
    FROM ({SHOP_EXAMPLES})""",
    "method, split",
    *("mae", "rmse", "wape"),
)

LAST_WEEK_ERRORS_BY_CATEGORY = error_metrics_sql(
    f"""
    SELECT *, sales_history[24:30] AS prediction
    FROM ({examples_sql(CATEGORY_PANEL, "product_category_name")}) WHERE split = 'test'""",
    "product_category_name",
    *("mae", "rmse", "wape"),
)
