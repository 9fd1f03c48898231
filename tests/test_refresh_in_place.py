"""A refreshed panel is written and read without shuffling its gap-filled rows."""

from shelfcast.jobs import panels, refresh
from shelfcast.sources import keyed_table
from tests.compare import assert_rows_equal
from tests.test_stored_layouts import get_executed_plan, make_shop_tables


def test_large_batches_do_not_shuffle_gap_filled_rows(spark, tmp_path, monkeypatch):
    plans = []
    original_write = keyed_table._write
    output_dir = str(tmp_path)

    def spy_write(index, df, path):
        if "is_holiday" in df.columns:
            plans.append(get_executed_plan(df))
        original_write(index, df, path)

    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(keyed_table, "_write", spy_write)
    first_batch = make_shop_tables(spark, 0, 4000)
    second_batch = make_shop_tables(spark, 4000, 4200)
    refresh.refresh_panel(*first_batch, output_dir, 2)
    stored_df = refresh.refresh_panel(*second_batch, output_dir, 2)
    assert "Union" in get_executed_plan(
        stored_df
    ) and "Exchange" not in get_executed_plan(stored_df)
    assert_rows_equal(
        stored_df, panels.shop_panel(*make_shop_tables(spark, 0, 4200), 2)
    )
    assert len(plans) == 3
    for plan in plans:
        assert "Exchange" not in plan.partition("Generate")[0], plan

    cancel_exprs = (
        "1 AS change_seq",
        "'canceled' AS new_status",
        "order_purchase_timestamp AS changed_at",
    )
    retracted_df = refresh.retract_orders(
        second_batch[0].selectExpr("order_id", *cancel_exprs), output_dir, 2
    )
    assert_rows_equal(retracted_df, panels.shop_panel(*first_batch, 2))
