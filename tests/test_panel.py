"""Unit tests for the panel-building rules, using a small set of orders."""

import datetime as dt

import pytest

from shelfcast.operators import panel, sales
from shelfcast.sources import schemas
from tests.compare import assert_rows_equal
from tests.frames import make_daily_df, day, make_table_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def shop(spark):
    parse_ts = dt.datetime.fromisoformat
    orders = [
        ("o1", "delivered", parse_ts("2018-01-01 10:00")),
        ("o2", "delivered", parse_ts("2018-01-01 23:59:59")),
        ("o3", "delivered", parse_ts("2018-03-01")),
        ("o4", "canceled", parse_ts("2018-01-15")),
        ("o5", "delivered", parse_ts("2018-02-28")),
    ]
    items = [
        ("o1", "A", 10),
        ("o1", "A", 10),
        ("o2", "A", 12),
        ("o3", "A", 11),
        ("o4", "A", 99),
    ]
    items += [("o9", "A", 99), ("o1", "B", 5), ("o5", "B", None), ("o1", None, 7)]
    reviews = [("o1", 5), ("o1", 4), ("o2", 3), ("o3", 2)]
    order_columns = "order_id order_status order_purchase_timestamp"
    return (
        make_table_df(spark, schemas.ORDERS, order_columns, orders),
        make_table_df(spark, schemas.ITEMS, "order_id product_id price", items),
        make_table_df(spark, schemas.REVIEWS, "order_id review_score", reviews),
    )


@pytest.fixture(scope="module")
def daily(shop):
    return sales.daily_totals(sales.delivered_items(*shop))


def test_daily_totals_count_units_and_weight_ratings_by_unit(daily):
    assert collect_sorted_tuples(daily) == [
        ("A", day(0), 3, 32.0, 4.0, 3),
        ("A", day(59), 1, 11.0, 2.0, 1),
        ("B", day(0), 1, 5.0, 4.5, 1),
        ("B", day(58), 1, 0.0, 0.0, 0),
    ]


def test_order_line_totals_match_unit_level_totals(shop, daily):
    orders_df, items_df, reviews_df = shop
    lines_df = sales.join_reviews(
        sales.filter_status(sales.dated_order_lines(orders_df, items_df)), reviews_df
    )
    assert_rows_equal(sales.daily_totals(lines_df, units="units"), daily)


def test_sixty_day_series_is_retained_gap_filled_and_scaled(daily):
    panel_df = panel.build_panel(daily)
    assert panel_df.columns == list(schemas.PANEL.columns)
    assert collect_sorted_tuples(panel_df, "product_id", "date") == [
        ("A", day(offset)) for offset in range(60)
    ]
    columns = ("date", "daily_sales_norm", "avg_rating_norm", "review_count_norm")
    first, *gap_days, last = (
        row[1:] for row in collect_sorted_tuples(panel_df, *columns)
    )
    assert first == pytest.approx((1, 0.8, 1))
    assert last == pytest.approx((1 / 3, 0.4, 0.5))
    assert set(gap_days) == {(0, 0, 0)}


def test_min_history_days_is_configurable(daily):
    assert panel.build_panel(daily, min_history_days=59).count() == 60 + 59
    assert panel.build_panel(daily, min_history_days=61).count() == 0


@pytest.mark.parametrize(
    ("numbers", "expected_day"), [((1, 2, 3), 9), ((None,) * 3, 5)]
)
def test_first_review_date_follows_export_order_when_available(
    spark, numbers, expected_day
):
    creation_dates = (None, dt.datetime(2018, 1, 9), dt.datetime(2018, 1, 5))
    columns = "review_seq review_creation_date order_id"
    reviews_df = make_table_df(
        spark, schemas.REVIEWS, columns, zip(numbers, creation_dates, "ooo")
    )
    assert (
        sales.aggregate_order_reviews(reviews_df).first().review_creation_date.day
        == expected_day
    )


def test_scaling_ignores_peaks_and_gaps_after_fit_period(spark):
    daily_df = make_daily_df(
        spark, {"early": {0: 2, 1: 4, 3: 10}, "late": {2: 1, 3: 5}}
    )
    scaled_df = panel.build_panel(daily_df, min_history_days=1, fit_until=day(1))
    values = [
        row[2]
        for row in collect_sorted_tuples(
            scaled_df, "product_id", "date", "daily_sales_norm"
        )
    ]
    assert values == [0.0, 1.0, -1.0, 4.0, None, None]


def test_top_series_breaks_ties_by_key(spark):
    daily_df = make_daily_df(
        spark, {"c": {0: 9}, "b": {0: 2, 1: 3}, "a": {0: 5}, "d": {0: 1}}
    )
    assert collect_sorted_tuples(panel.top_series(daily_df, 2), "product_id") == [
        ("a",),
        ("c",),
    ]
