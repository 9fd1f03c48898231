"""Tests that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pytest
from shelfcast.plans import errors, inputs_sql, panels, synthetic, synthetic_sql
from tests.compare import run_sql
from tests.frames import collect_sorted_tuples

SALES_SQL = f"SELECT * FROM ({inputs_sql.DELIVERED_UNITS}) WHERE product_id NOTNULL AND date NOTNULL"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(sorted_values, value, quantile, relative_error):
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_monthly_distinct_counts(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', date)::DATE, count(*), count(DISTINCT order_id),
               count(DISTINCT product_id), count(DISTINCT (product_id, date))
        FROM ({SALES_SQL}) GROUP BY 1 ORDER BY 1"""
    exact_rows = [tuple(row.values()) for row in run_sql(folder, exact_sql).to_pylist()]
    approx_rows = collect_sorted_tuples(panels.approx_sales_profile(spark, folder))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_volume_tiers(spark, folder):
    rows = panels.approx_volume_tiers(spark, folder).collect()
    exact = run_sql(
        folder, f"SELECT product_id, count(*) FROM ({SALES_SQL}) GROUP BY 1"
    )
    assert {row.product_id: row.volume for row in rows} == dict(
        zip(*exact.to_pydict().values())
    )
    ((low, high),) = {(row.low_cut, row.high_cut) for row in rows}
    volumes = sorted(row.volume for row in rows)
    assert is_within_rank_tolerance(
        volumes, low, 0.25, 0.001
    ) and is_within_rank_tolerance(volumes, high, 0.75, 0.001)
    for row in rows:
        assert (
            row.tier
            == ("low", "medium", "high")[(row.volume > low) + (row.volume > high)]
        )


def test_error_quantiles(spark, folder):
    steps_sql = inputs_sql.explode_steps_sql(inputs_sql.VALID_OUTPUTS)
    sql = f"SELECT run_id, split, list_sort(list(abs(p - y))) AS errors FROM ({steps_sql}) GROUP BY ALL"
    exact = {
        (r["run_id"], r["split"]): r["errors"] for r in run_sql(folder, sql).to_pylist()
    }
    rows = errors.approx_error_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        sorted_errors = exact[row.run_id, row.split]
        assert (row.n_values, row.max_error) == (len(sorted_errors), sorted_errors[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert is_within_rank_tolerance(sorted_errors, value, quantile, 0.001)


def test_wasserstein_distance_by_category(spark, folder):
    exact = run_sql(folder, synthetic_sql.EXACT_DISTANCE_BY_CATEGORY).to_pylist()
    actual = {
        row[0]: row
        for row in synthetic.approx_wasserstein_distance(spark, folder).collect()
    }
    assert len(actual) == len(exact)
    for category, n_real, n_synthetic, distance in (row.values() for row in exact):
        assert actual[category][1:] == pytest.approx(
            (n_real, n_synthetic, distance), abs=0.0015, rel=0
        )
