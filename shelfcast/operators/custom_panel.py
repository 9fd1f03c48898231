"""Validate and clean user-supplied daily sales."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite
from shelfcast.operators.panel import fill_invalid_measures
from shelfcast.operators.sales import drop_null_keys
from shelfcast.settings import PRODUCT_DATE_KEYS, PRODUCT_COL
from shelfcast.sources.schemas import MEASURE_COLUMNS


def clean_daily_rows(raw_daily: DataFrame) -> DataFrame:
    """Deduplicate user-supplied daily totals to one row per product and date.

    All measures come from the row with the highest ``row_seq``; invalid ones are set to 0.
    """
    latest_measures = (
        F.expr(f"max_by({name}, row_seq) AS {name}") for name in MEASURE_COLUMNS
    )
    return fill_invalid_measures(
        drop_null_keys(with_row_seq(raw_daily))
        .groupBy(*PRODUCT_DATE_KEYS)
        .agg(*latest_measures)
    )


def validate_panel(raw_daily: DataFrame) -> DataFrame:
    """Count the data quality issues per product that would shift or distort its windows.

    Rows with a null product form one group, for which ``is_clean`` is always false.
    """
    is_complete = reduce(and_, map(is_finite, MEASURE_COLUMNS))
    daily_counts = raw_daily.groupBy(*PRODUCT_DATE_KEYS).agg(
        F.expr("count(*) AS n_rows"), F.count_if(~is_complete).alias("n_incomplete")
    )
    issue_counts = daily_counts.groupBy(PRODUCT_COL).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(IF(date IS NULL, n_rows, 0)) AS n_undated"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr(
            "coalesce(datediff(max(date), min(date)) + 1 - count(date), 0) AS missing_days"
        ),
        F.expr("count_if(date IS NOT NULL AND n_rows > 1) AS repeated_days"),
        F.expr("sum(n_incomplete) AS n_incomplete"),
    )
    n_issues = "n_undated + missing_days + repeated_days + n_incomplete"
    return issue_counts.withColumn(
        "is_clean", F.expr(f"{PRODUCT_COL} IS NOT NULL AND {n_issues} = 0")
    )


def with_row_seq(raw_daily: DataFrame) -> DataFrame:
    """Add a constant ``row_seq`` if absent, raising if rows for a product and date then conflict."""
    if "row_seq" in raw_daily.columns:
        return raw_daily
    version_counts = (
        drop_null_keys(raw_daily)
        .select(*PRODUCT_DATE_KEYS, *MEASURE_COLUMNS)
        .distinct()
        .groupBy(*PRODUCT_DATE_KEYS)
        .count()
    )
    if (
        conflict := version_counts.filter("count > 1")
        .orderBy(*PRODUCT_DATE_KEYS)
        .first()
    ):
        raise ValueError(
            f"product {conflict[PRODUCT_COL]!r} has conflicting rows for {conflict['date']};"
            " remove all but one, or add a row_seq column that tells which is newer"
        )
    return raw_daily.withColumn("row_seq", F.lit(0))
