"""Every exact query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import (
    errors,
    errors_sql,
    examples,
    examples_sql,
    inputs_sql,
    panel_steps,
    panel_steps_sql,
    panels,
    panels_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    synthetic,
    synthetic_sql,
    training,
    training_sql,
)
from tests.compare import assert_rows_equal, run_sql

EXPECTED_SQL = {
    panels.write_panel: inputs_sql.SHOP_PANEL,
    panels.read_panel: inputs_sql.CUSTOM_PANEL,
    panels.import_custom_panel: inputs_sql.CUSTOM_PANEL,
    panels.validate_panel: panels_sql.PANEL_VALIDATION,
    panels.source_profile: panels_sql.STAGE_SIZES,
    panels.sales_fact: inputs_sql.DELIVERED_UNITS,
    panels.order_reviews: inputs_sql.ORDER_RATINGS,
    panels.sparse_panel: inputs_sql.SHOP_DAYS,
    panels.series_span: panels_sql.SELLING_SPANS,
    panels.scale_stats: panels_sql.SCALING_CONSTANTS,
    panels.train_only_scaling: panels_sql.TRAIN_SCALED_PANEL,
    panels.category_panel: panels_sql.CATEGORY_PANEL,
    panels.top_series: panels_sql.BEST_SELLER_PANEL,
    panels.panel_profile: panels_sql.PANEL_SIZES,
    panels.rating_sales_correlation: panels_sql.RATING_SALES_CORRELATIONS,
    panel_steps.filter_status: panel_steps_sql.DELIVERED_ORDERS,
    panel_steps.purchase_date: panel_steps_sql.PURCHASE_DATES,
    panel_steps.join_orders: panel_steps_sql.ITEMS_WITH_ORDERS,
    panel_steps.join_reviews: panel_steps_sql.ORDERS_WITH_RATINGS,
    panel_steps.join_products: panel_steps_sql.ITEMS_WITH_CATEGORIES,
    panel_steps.daily_sales: panel_steps_sql.DAILY_SALES,
    panel_steps.daily_reviews: panel_steps_sql.DAILY_RATINGS,
    panel_steps.eligible_series: panel_steps_sql.ELIGIBLE_SERIES,
    panel_steps.keep_eligible: panels_sql.ELIGIBLE_DAYS,
    panel_steps.fill_gaps: panel_steps_sql.GAP_FILLED_DAYS,
    panel_steps.fill_zero: inputs_sql.CUSTOM_DAYS,
    panel_steps.calendar_features: panel_steps_sql.CALENDAR_FEATURES,
    panel_steps.holiday_flag: panel_steps_sql.HOLIDAY_FLAGS,
    panel_steps.minmax_scale: panel_steps_sql.SCALED_SALES,
    panel_steps.rating_scale: panel_steps_sql.SCALED_RATINGS,
    panel_steps.log_count_scale: panel_steps_sql.SCALED_REVIEW_COUNTS,
    examples.training_examples: inputs_sql.CUSTOM_EXAMPLES,
    examples.examples_from_orders: inputs_sql.SHOP_EXAMPLES,
    examples.split_profile: examples_sql.SPLIT_SIZES,
    examples.chronological_split: examples_sql.DAYS_WITH_SPLIT,
    examples.select_split: examples_sql.VALIDATION_DAYS,
    examples.drop_short_series: examples_sql.DAYS_IN_EXAMPLES,
    examples.sliding_windows: examples_sql.HISTORIES_AND_TARGETS,
    examples.trailing_review_features: examples_sql.REVIEW_FEATURES,
    examples.temporal_vector: examples_sql.TEMPORAL_FEATURES,
    examples.condition_vector: examples_sql.CONDITION_VECTORS,
    examples.first_examples: examples_sql.FIRST_TRAIN_EXAMPLES,
    examples.assign_batches: examples_sql.ORDERED_BATCHES,
    training.fit_residual_pools: training_sql.RESIDUAL_POOLS,
    training.bootstrap_synthetic: training_sql.BOOTSTRAPPED_WEEKS,
    training.forecast_features: training_sql.FEATURES_BY_FORECAST_DAY,
    scoring.forecast: scoring_sql.LINEAR_FORECASTS,
    scoring.clamp_nonnegative: scoring_sql.CLAMPED_FORECASTS,
    scoring.forecast_next_week: scoring_sql.NEXT_WEEK_FORECASTS,
    scoring.score_with_model: scoring_sql.DENSE_FORECASTS,
    scoring.score_with_critic: scoring_sql.CRITIC_SCORES,
    scoring.evaluate_model: scoring_sql.STORED_FORECASTER_ERRORS,
    scoring.naive_baselines: scoring_sql.NAIVE_ERRORS,
    scoring.last_week_by_category: scoring_sql.LAST_WEEK_ERRORS_BY_CATEGORY,
    synthetic.read_synthetic: inputs_sql.VALID_SAMPLES,
    synthetic.write_synthetic: synthetic_sql.CLEAN_SAMPLE_FILE,
    synthetic.augmentation_profile: synthetic_sql.AUGMENTATION_COUNTS,
    synthetic.sample_quality: synthetic_sql.WEEK_STATISTICS,
    synthetic.paired_samples: synthetic_sql.PAIRED_DAYS,
    synthetic.wasserstein_distance: synthetic_sql.DISTANCE_BY_STEP,
    synthetic.draw_diversity: synthetic_sql.DRAW_SPREAD_BY_CATEGORY,
    synthetic.conditioning_fidelity: synthetic_sql.CONDITION_FITS,
    synthetic.calendar_effects: synthetic_sql.CALENDAR_LIFTS,
    errors.all_metrics: errors_sql.ALL_METRICS,
    errors.mae: errors_sql.MAE,
    errors.mse: errors_sql.MSE,
    errors.rmse: errors_sql.RMSE,
    errors.smape: errors_sql.SMAPE,
    errors.mape: errors_sql.MAPE,
    errors.wape: errors_sql.WAPE,
    errors.pinball_loss: errors_sql.PINBALL_LOSSES,
    errors.batch_mean_metrics: errors_sql.BATCH_MEAN_ERRORS,
    errors.error_by_horizon_step: errors_sql.ERRORS_BY_STEP,
    errors.gain_by_product: errors_sql.PRODUCT_GAINS,
    errors.error_by_volume_tier: errors_sql.ERRORS_BY_TIER,
    errors.critic_report: errors_sql.CRITIC_SUMMARY,
    errors.sample_moments: errors_sql.GENERATOR_MOMENTS,
    runs.run_summary: runs_sql.RUN_SUMMARIES,
    runs.epoch_summary: runs_sql.EPOCH_SUMMARIES,
    runs.validation_table: runs_sql.FIRST_VALIDATION_VALUES,
    runs.best_epochs: runs_sql.BEST_EPOCHS,
    runs.run_health: runs_sql.EPOCH_FLAGS,
    runs.failure_patterns: runs_sql.FAILURE_PATTERNS,
    runs.hyperparameter_sensitivity: runs_sql.DISTANCE_BY_SETTING,
    runs.training_throughput: runs_sql.TRAINING_SPEEDS,
    runs.compare_runs: runs_sql.RUN_COMPARISONS,
    runs.results_csv: runs_sql.LATEST_RESULTS,
    runs.summary_json: runs_sql.EXPERIMENT_REPORTS,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since each is too small to use all cores."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, folder).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, folder, query):
    expected = run_sql(folder, EXPECTED_SQL[query])
    assert_rows_equal(results[query].result(), expected)
    assert expected.num_rows > 0
