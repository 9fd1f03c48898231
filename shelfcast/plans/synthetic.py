"""Queries that load synthetic samples, augment training data and evaluate sample quality.

The real data used for comparison is always the train split of the user's panel.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.layout import OutputLayout
from shelfcast.jobs.synthesis import load_synthetic
from shelfcast.models import realism
from shelfcast.operators import augmentation, distance, quality
from shelfcast.operators.sales import join_products
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import create_temp_dir
from shelfcast.settings import CATEGORY_COL, DRAWS_PER_EXAMPLE, SYNTHETIC_RATIO
from shelfcast.sources import schemas
from shelfcast.sources import synthetic as sample_files


def read_synthetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stored samples as training examples, quarantining and counting malformed rows."""
    path = Inputs(spark, sf_dir).path(schemas.SYNTHETIC_SAMPLES)
    valid_df, _ = load_synthetic(spark, path, create_temp_dir(spark, "samples"))
    return valid_df


def write_synthetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the valid samples to a clean sample file with typed dates and return its rows."""
    valid_df = Inputs(spark, sf_dir).samples().examples()
    path = OutputLayout(create_temp_dir(spark, "samples")).samples
    samples_df = valid_df.withColumnRenamed("target_sales", "synthetic_sales")
    return sample_files.write_synthetic(samples_df, path)


def sample_synthetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one synthetic example per real training example, without replacement."""
    inputs = Inputs(spark, sf_dir)
    quota = augmentation.synthetic_quota(
        inputs.custom_timeline.count("train"), SYNTHETIC_RATIO
    )
    return augmentation.sample_synthetic(inputs.samples().examples(), quota)


def augment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all real examples plus synthetic ones, added to the train split at up to 5:1."""
    inputs = Inputs(spark, sf_dir)
    return augmentation.augment(
        inputs.custom_examples().table(),
        inputs.samples().examples(),
        ratio=DRAWS_PER_EXAMPLE,
        n_train=inputs.custom_timeline.count("train"),
    )


def augmentation_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the available real and synthetic examples and the number training would use."""
    inputs = Inputs(spark, sf_dir)
    n_real = inputs.custom_timeline.count("train")
    return augmentation.augmentation_profile(n_real, inputs.samples())


def sample_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare real and synthetic weeks by mean, stddev, range, zero share and autocorrelation."""
    return quality.sample_quality(Inputs(spark, sf_dir).weeks())


def paired_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each synthetic week to its corresponding real week, with one row per day."""
    inputs = Inputs(spark, sf_dir)
    return quality.paired_samples(
        inputs.custom_examples().table(), inputs.samples().examples()
    )


def wasserstein_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Wasserstein distance between real and synthetic sales per forecast day."""
    return distance.wasserstein_distance(Inputs(spark, sf_dir).weeks())


def approx_wasserstein_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the Wasserstein distance between real and synthetic sales per category."""
    inputs = Inputs(spark, sf_dir)
    weeks_df = join_products(inputs.weeks(), inputs.read(schemas.PRODUCTS))
    return distance.approx_wasserstein_distance(weeks_df, [CATEGORY_COL])


def draw_diversity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure variation among draws of the same example, per category, to detect mode collapse."""
    inputs = Inputs(spark, sf_dir)
    return quality.draw_diversity(
        inputs.samples().examples(), inputs.read(schemas.PRODUCTS)
    )


def conditioning_fidelity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how strongly real and synthetic weeks correlate with sales history and reviews."""
    return quality.conditioning_fidelity(Inputs(spark, sf_dir).weeks())


def calendar_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare weekday and holiday effects in real and synthetic sales."""
    return quality.calendar_effects(Inputs(spark, sf_dir).weeks())


def realism_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each week's realism with a classifier whose training data excludes that product."""
    return realism.realism_score(Inputs(spark, sf_dir).weeks())
