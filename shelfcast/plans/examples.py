"""Queries that split a panel chronologically and build examples and batches from it."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import arrays, noise
from shelfcast.jobs.layout import OutputLayout
from shelfcast.operators import batches, examples, splits
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize, create_temp_dir
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    DRAWS_PER_EXAMPLE,
    EXAMPLE_ARRAY_COLS,
    QUICK_MODE_EXAMPLES,
    SEED,
)
from shelfcast.sources.panels import write_examples

_SHUFFLED_EPOCHS = 3


def training_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build examples (30-day history, conditions, 7-day target) from the stored custom panel."""
    return Inputs(spark, sf_dir).stored_custom_examples().table()


def examples_from_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build examples for all products from raw orders and write them partitioned by split."""
    examples_df = Inputs(spark, sf_dir).shop_examples(rated=True).table()
    return write_examples(
        examples_df, OutputLayout(create_temp_dir(spark, "examples")).table("examples")
    )


def split_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date range, product count and example count of each split of the shop panel."""
    return splits.Timeline(
        materialize(Inputs(spark, sf_dir).shop_spans(), "spans")
    ).profile()


def chronological_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each row of the custom panel with its split."""
    inputs = Inputs(spark, sf_dir)
    return inputs.custom_timeline.with_split(
        inputs.custom_panel().select(*PRODUCT_DATE_KEYS, "daily_sales")
    )


def select_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation rows of the custom panel."""
    return splits.select_split(chronological_split(spark, sf_dir), "val")


def drop_short_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the custom panel rows that belong to at least one example."""
    return splits.drop_short_series(chronological_split(spark, sf_dir))


def sliding_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history and target windows of each example."""
    return _select_example_columns(spark, sf_dir, "sales_history", "target_sales")


def trailing_review_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each example's mean scaled rating and review count over its history window."""
    return _select_example_columns(spark, sf_dir, "review_features")


def temporal_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekday and weekend flag of each example's first target day."""
    return _select_example_columns(spark, sf_dir, "temporal_features")


def condition_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each example's conditioning features as one flat, model-agnostic vector."""
    examples_df = Inputs(spark, sf_dir).custom_examples().table()
    return examples_df.select(
        *PRODUCT_DATE_KEYS, "split", arrays.condition_vector().alias("conditions")
    )


def first_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 500 train examples in key order, used to generate samples in quick mode."""
    train_examples = Inputs(spark, sf_dir).custom_examples().table("train")
    limited = examples.first_examples(train_examples, QUICK_MODE_EXAMPLES)
    return limited.select(*PRODUCT_DATE_KEYS, "position", *EXAMPLE_ARRAY_COLS)


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the validation and test examples to batches in key order."""
    return batches.assign_batches(
        Inputs(spark, sf_dir).custom_timeline.example_keys("val", "test")
    )


def shuffle_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically reshuffle the train examples into batches for each of three epochs."""
    train_keys = Inputs(spark, sf_dir).custom_timeline.example_keys("train")
    return batches.shuffle_batches(train_keys.drop("split"), _SHUFFLED_EPOCHS)


def limit_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batches of each split, capped at the quick mode limits."""
    example_keys = Inputs(spark, sf_dir).custom_timeline.example_keys()
    limited = batches.assign_batches(
        example_keys, batches.QUICK_BATCH_SIZE, batches.QUICK_LIMITS
    )
    return limited.select("split", "position", "batch_id", *PRODUCT_DATE_KEYS)


def keyed_noise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate deterministic uniform and normal random values per train example and draw."""
    key_cols = (*PRODUCT_DATE_KEYS, "draw")
    train_keys = Inputs(spark, sf_dir).custom_timeline.example_keys("train")
    return train_keys.selectExpr(
        "*", f"explode(sequence(1, {DRAWS_PER_EXAMPLE})) AS draw"
    ).select(
        *key_cols,
        noise.keyed_uniform(key_cols, SEED).alias("uniform_value"),
        noise.keyed_normal(key_cols, SEED).alias("normal_value"),
    )


def _select_example_columns(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    return (
        Inputs(spark, sf_dir)
        .custom_examples()
        .table()
        .select(*PRODUCT_DATE_KEYS, "split", *columns)
    )
