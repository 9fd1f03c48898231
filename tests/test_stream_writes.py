"""Append-only sales and ratings streams write no tombstones."""

import pytest

from shelfcast.operators.sales import daily_totals, delivered_items
from shelfcast.sources import keyed_table, schemas
from shelfcast.streaming import sales
from shelfcast.streaming.runner import read_file_stream
from tests.compare import assert_rows_equal
from tests.test_stored_layouts import count_rows_by_table, make_shop_tables


@pytest.fixture
def arrivals(spark, tmp_path, monkeypatch):
    """Return a factory that streams a shop table in two batches, both too large to broadcast."""
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10, raising=False)

    def make_stream(table):
        table_index = (schemas.ORDERS, schemas.ITEMS, schemas.REVIEWS).index(table)
        for start, stop in ((0, 900), (900, 1100)):
            batch_df = make_shop_tables(spark, start, stop)[table_index].coalesce(1)
            batch_df.write.parquet(str(tmp_path / "arrivals"), "append")
        return read_file_stream(
            spark, str(tmp_path / "arrivals"), table, files_per_batch=1
        )

    return make_stream


def test_daily_sales_writes_each_order_line_once(spark, tmp_path, arrivals):
    orders, items, _ = make_shop_tables(spark, 0, 1100)
    result_df = sales.track_daily_sales(
        arrivals(schemas.ORDERS), items, str(tmp_path / "out")
    ).wait()
    assert count_rows_by_table(tmp_path.rglob("part-*"))["sold_lines"] == 1100
    assert_rows_equal(
        result_df,
        daily_totals(delivered_items(orders, items)).select(result_df.columns),
    )


def test_daily_ratings_writes_each_order_line_once(spark, tmp_path, arrivals):
    shop_tables = make_shop_tables(spark, 0, 1100)
    reviews_stream = arrivals(schemas.REVIEWS)
    result_df = sales.track_daily_ratings(
        reviews_stream, *shop_tables[:2], str(tmp_path / "out")
    ).wait()
    assert count_rows_by_table(tmp_path.rglob("part-*"))["rated_lines"] == 1100
    assert_rows_equal(
        result_df, daily_totals(delivered_items(*shop_tables)).select(result_df.columns)
    )
