"""Profile the input tables and the panel."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import correlation
from shelfcast.operators.panel import is_eligible, series_spans
from shelfcast.operators.sales import drop_null_keys, delivered_items
from shelfcast.runtime import materialize
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    FORECAST_HORIZON,
    MIN_HISTORY_DAYS,
    PRODUCT_COL,
)
from shelfcast.sources.raw import RawTables

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15
_NEGLIGIBLE_CORRELATION = 1e-9

# SQL for a product's row count after each stage of the panel build.
_STAGE_ROW_EXPRS = {
    "joined": "n_units",
    "product_days": "IF(known, n_days, 0)",
    "eligible_days": "IF(known AND eligible, n_days, 0)",
    "panel": "IF(known AND eligible, bigint(days_active), 0)",
}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, exact distinct values and, for strings, characters per table and column."""
    unpivoted = reduce(
        DataFrame.union, (_unpivot_columns(name, df) for name, df in tables.items())
    )
    column_keys = ["table_name", "column_name"]
    column_stats = (
        unpivoted.groupBy(*column_keys, "value")
        .count()
        .groupBy(*column_keys)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("sum(count * length(value)) AS n_chars"),
        )
    )
    values_sql = ", ".join(
        f"({table!r}, {name!r}, {dtype == 'string'})"
        for table, df in tables.items()
        for name, dtype in df.dtypes
    )
    all_columns = unpivoted.sparkSession.sql(
        f"VALUES {values_sql} AS listed(table_name, column_name, is_text)"
    )
    return all_columns.join(column_stats, column_keys, "left").selectExpr(
        *column_keys,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_null", "n_distinct")
        ),
        "IF(is_text, coalesce(n_chars, 0), NULL) AS n_chars",
    )


def source_profile(
    raw: RawTables, min_history_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Count rows and distinct products in each input and after each stage of the panel build."""
    input_profiles = [_profile_input(name, df) for name, df in raw._asdict().items()]
    daily_counts = (
        delivered_items(raw.orders, raw.items).groupBy(*PRODUCT_DATE_KEYS).count()
    )
    spans = series_spans(
        daily_counts, totals=["sum(count) AS n_units", "count(date) AS n_days"]
    )
    stage_structs = ", ".join(
        f"('{stage}', coalesce(sum({n_rows}), 0), count_if(known AND {n_rows} > 0))"
        for stage, n_rows in _STAGE_ROW_EXPRS.items()
    )
    flags = {
        "known": F.isnotnull(PRODUCT_COL),
        "eligible": is_eligible(min_history_days),
    }
    stage_counts = spans.withColumns(flags).agg(
        F.expr(f"array({stage_structs}) AS stages")
    )
    return reduce(
        DataFrame.union, [*input_profiles, stage_counts.select(F.inline("stages"))]
    )


def panel_profile(spans: DataFrame) -> DataFrame:
    """Return one row with the size and date range of the gap-filled panel, given its ``spans``."""
    return spans.selectExpr(
        "coalesce(sum(days_active), 0) AS num_records",
        "count(*) AS num_products",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )


def approx_sales_profile(units: DataFrame) -> DataFrame:
    """Count exact units and approximate distinct orders, products and product-days per month."""
    distinct_keys = {
        "orders": ["order_id"],
        "products": [PRODUCT_COL],
        "product_days": PRODUCT_DATE_KEYS,
    }
    estimates = (
        _approx_count_distinct(*cols).alias(f"approx_{name}")
        for name, cols in distinct_keys.items()
    )
    by_month = drop_null_keys(units).groupBy(
        F.trunc("date", "month").alias("month_start")
    )
    return by_month.agg(F.expr("count(*) AS n_sales"), *estimates)


def approx_volume_tiers(units: DataFrame) -> DataFrame:
    """Assign each product a 'low', 'medium' or 'high' tier by approximate quartiles of units sold."""
    volumes = (
        drop_null_keys(units).groupBy(PRODUCT_COL).agg(F.expr("count(*) AS volume"))
    )
    volumes = materialize(volumes, "volumes")
    quartiles = volumes.selectExpr(
        "percentile_approx(volume, array(0.25, 0.75))"
    ).scalar()
    return volumes.withColumn("cuts", quartiles).selectExpr(
        PRODUCT_COL,
        "volume",
        "cuts[0] AS low_cut",
        "cuts[1] AS high_cut",
        "IF(volume > cuts[1], 'high', IF(volume <= cuts[0], 'low', 'medium')) AS tier",
    )


def rating_sales_correlation(
    daily: DataFrame, days_ahead: int = FORECAST_HORIZON
) -> DataFrame:
    """Correlate each product's daily rating with its units sold over the next ``days_ahead`` days.

    Days without reviews or without a full lookahead window are excluded. ``daily`` does not need
    to be gap-filled.
    """
    window_spec = f"PARTITION BY {PRODUCT_COL} ORDER BY date"
    sales_ahead = f"sum(daily_sales) OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {days_ahead} FOLLOWING)"
    last_date = f"max(date) OVER (PARTITION BY {PRODUCT_COL})"
    pairs = daily.selectExpr(
        PRODUCT_COL,
        "avg_rating",
        f"coalesce({sales_ahead}, 0) AS sales_ahead",
        f"review_count > 0 AND datediff({last_date}, date) >= {days_ahead} AS qualifies",
    ).selectExpr(
        PRODUCT_COL,
        "IF(qualifies, avg_rating, NULL) AS rating",
        "IF(qualifies, sales_ahead, NULL) AS sales",
    )
    summary = pairs.groupBy(PRODUCT_COL).agg(
        F.expr("count(rating) AS n_days"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("avg(sales) AS mean_next_week_sales"),
        correlation("rating", "sales").alias("correlation"),
    )
    thresholded = F.expr(
        f"IF(abs(correlation) <= {_NEGLIGIBLE_CORRELATION}, 0, correlation)"
    )
    return summary.withColumn("correlation", thresholded)


def _approx_count_distinct(*cols: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), _SKETCH_BITS))


def _profile_input(name: str, df: DataFrame) -> DataFrame:
    n_products = (
        f"count(DISTINCT {PRODUCT_COL})"
        if PRODUCT_COL in df.columns
        else "bigint(NULL)"
    )
    return df.selectExpr(
        f"'{name}' AS stage", "count(*) AS n_rows", f"{n_products} AS n_products"
    )


def _unpivot_columns(table: str, df: DataFrame) -> DataFrame:
    # Adding 0 normalizes -0.0 to 0.0; otherwise they would cast to two distinct strings.
    name_value_pairs = ", ".join(
        f"({name!r}, string(`{name}`{' + 0' if dtype == 'double' else ''}))"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        f"{table!r} AS table_name",
        f"inline(array({name_value_pairs})) AS (column_name, value)",
    )
