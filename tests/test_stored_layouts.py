"""Storage layouts avoid downstream shuffles and keep incremental I/O proportional to the change."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import panels, refresh
from shelfcast.operators.examples import pack_series
from shelfcast.operators.panel import build_panel
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize, get_shuffle_partitions
from shelfcast.sources import keyed_table, schemas
from shelfcast.sources.keyed_table import MAX_RETAINED_VERSIONS, KeyedTable
from shelfcast.sources.panels import read_panel, write_panel
from shelfcast.streaming import sales
from shelfcast.streaming.runner import read_file_stream
from tests.compare import assert_rows_equal
from tests.frames import make_df, session_settings, collect_sorted_tuples

N_ORDERS = 100_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_by_table(part_files):
    counts = Counter()
    for path in part_files:
        counts[path.parts[-3]] += pq.read_metadata(path).num_rows
    return counts


@pytest.fixture
def opened(monkeypatch):
    """Record the files scanned by lookups and merges, using files of a few thousand rows each."""
    scanned_files = set()
    original_scan = KeyedTable._scan

    def spy_scan(*args):
        df = original_scan(*args)
        scanned_files.update(
            Path(uri.removeprefix("file://")) for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 2000)
    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    monkeypatch.setattr(KeyedTable, "read", lambda table: None)
    return scanned_files


def make_shop_tables(spark, start, stop):
    """Build the orders, items and reviews DataFrames, with 200 orders per day."""
    df = spark.range(start, stop).selectExpr(
        "md5(string(id)) AS order_id",
        "'delivered' AS order_status",
        "TIMESTAMP_NTZ'2018-01-01' + make_dt_interval(id div 200) AS order_purchase_timestamp",
        "string(id * id % 97) AS product_id",
        "double(id % 7) AS price",
        "id AS review_seq",
        "double(id % 5 + 1) AS review_score",
        "order_purchase_timestamp AS review_creation_date",
    )
    return [
        table.conform(df) for table in (schemas.ORDERS, schemas.ITEMS, schemas.REVIEWS)
    ]


def test_relocated_panel_is_packed_without_shuffle(spark, odd_dir, tmp_path):
    panel_df = Inputs(spark, odd_dir).custom_panel()
    new_path = tmp_path / "it's [50%] é" / "p.parquet"
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5}):
        write_panel(
            panel_df.orderBy(F.desc("date")), str(tmp_path / "a [b]" / "panel.parquet")
        )
    shutil.copytree(tmp_path / "a [b]" / "panel.parquet", new_path)
    stored_df = read_panel(spark, str(new_path))
    assert "Exchange" not in get_executed_plan(pack_series(stored_df))
    assert_rows_equal(stored_df, panel_df)
    assert collect_sorted_tuples(
        pack_series(stored_df).drop("events")
    ) == collect_sorted_tuples(pack_series(panel_df).drop("events"))
    assert spark.catalog.listTables() == []
    for part_file in new_path.glob("part-*"):
        keys = list(
            zip(
                *pq.read_table(part_file, columns=["product_id", "date"])
                .to_pydict()
                .values()
            )
        )
        assert keys == sorted(keys)


def test_empty_panel_preserves_schema(spark, empty_dir, tmp_path):
    write_panel(
        Inputs(spark, empty_dir).custom_panel(), str(tmp_path / "panel.parquet")
    )
    assert read_panel(spark, str(tmp_path / "panel.parquet")).isEmpty()


def test_bucketing_panel_adds_no_shuffle_after_gap_filling(spark, odd_dir):
    daily_df = materialize(Inputs(spark, odd_dir).custom_days(), "days")
    repartitioned_df = schemas.PANEL.conform(build_panel(daily_df)).repartition(
        get_shuffle_partitions(spark), "product_id"
    )
    plan = get_executed_plan(repartitioned_df)
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_panel_with_appended_rows_is_read_as_unbucketed_parquet(
    spark, odd_dir, tmp_path
):
    panel_df = Inputs(spark, odd_dir).custom_panel()
    path = str(tmp_path / "panel.parquet")
    write_panel(panel_df.filter("day > 1"), path)
    panel_df.filter("day = 1").write.parquet(path, mode="append")
    assert "Exchange" in get_executed_plan(pack_series(read_panel(spark, path)))
    assert_rows_equal(read_panel(spark, path), panel_df)


def test_incremental_refresh_reads_and_writes_few_rows(
    spark, tmp_path, opened, monkeypatch
):
    def ingest_batch(start, stop):
        existing_files = set(tmp_path.rglob("part-*"))
        opened.clear()
        refresh.refresh_panel(*make_shop_tables(spark, start, stop), str(tmp_path))
        return count_rows_by_table(
            set(tmp_path.rglob("part-*")) - existing_files
        ), count_rows_by_table(opened)

    with session_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        initial_rows_written, _ = ingest_batch(0, N_ORDERS)
        rows_written, rows_read = ingest_batch(N_ORDERS, N_ORDERS + 1000)
    assert (rows_written["lines"], rows_written["reviews"], rows_written["sales"]) == (
        1000,
        1000,
        2000,
    )
    assert rows_read["sales"] == 2000 and rows_read["panel"] == 0
    assert 0 < rows_written["panel"] < 0.02 * initial_rows_written["panel"]

    rows_written, rows_read = ingest_batch(N_ORDERS + 1000, N_ORDERS + 1002)
    assert (rows_written["lines"], rows_written["reviews"], rows_written["sales"]) == (
        2,
        2,
        4,
    )
    assert (
        0
        < max(rows_read[name] for name in ("lines", "reviews", "sales"))
        < 0.06 * N_ORDERS
    )
    monkeypatch.undo()
    stored_df = read_panel(spark, refresh.refreshed_panel_path(str(tmp_path)))
    assert_rows_equal(
        stored_df, panels.shop_panel(*make_shop_tables(spark, 0, N_ORDERS + 1002))
    )


def test_rows_written_by_interrupted_refresh_can_be_retracted(
    spark, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert
    output_dir = str(tmp_path)

    def fail_after_panel_upsert(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if table.path == refresh.refreshed_panel_path(output_dir):
            raise InterruptedError

    first_batch = make_shop_tables(spark, 150, 250)
    second_batch = make_shop_tables(spark, 250, 700)
    refresh.refresh_panel(*first_batch, output_dir, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_after_panel_upsert)
        refresh.refresh_panel(*second_batch, output_dir, 2)
    interrupted_df = read_panel(spark, refresh.refreshed_panel_path(output_dir))
    assert_rows_equal(
        interrupted_df, panels.shop_panel(*make_shop_tables(spark, 150, 700), 2)
    )
    cancel_exprs = (
        "1 AS change_seq",
        "'canceled' AS new_status",
        "order_purchase_timestamp AS changed_at",
    )
    retracted_df = refresh.retract_orders(
        second_batch[0].selectExpr("order_id", *cancel_exprs), output_dir, 2
    )
    assert_rows_equal(retracted_df, panels.shop_panel(*first_batch, 2))


def test_new_day_for_all_products_scans_only_recent_months(spark, tmp_path, opened):
    def ingest_days(start_day, stop_day):
        key_exprs = (
            "string(id % 50) AS product_id",
            "date_from_unix_date(id div 50) AS date",
        )
        df = spark.range(50 * start_day, 50 * stop_day).selectExpr(
            "id AS row_seq",
            *key_exprs,
            "id % 11 AS daily_sales",
            "0 avg_rating",
            "0 review_count",
        )
        schemas.CUSTOM_PANEL.conform(df).write.parquet(
            str(tmp_path / "arrivals"), "append"
        )
        stream_df = read_file_stream(
            spark, str(tmp_path / "arrivals"), schemas.CUSTOM_PANEL
        )
        opened.clear()
        sales.track_latest_history(stream_df, str(tmp_path / "output")).wait()

    ingest_days(0, 2000)
    ingest_days(2000, 2001)
    assert 0 < count_rows_by_table(opened)["days"] < 0.06 * 50 * 2000


def test_random_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    rng = random.Random(0)
    expected, snapshots = {}, []
    for batch_id, batch_size in enumerate([400, 40, 5, 5, 60, 3, 1, 200, 2, 30, 1, 1]):
        keys = rng.sample(range(400), batch_size)
        rows = [
            (key, value)
            for key in keys
            for value in range(batch_id, batch_id + rng.randrange(3))
        ]
        table.upsert(
            make_df(spark, "key int, value int", rows),
            make_df(spark, "key int", zip(keys)),
        )
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        snapshots.append((table.read(), sorted(sum(expected.values(), []))))
        oldest_retained_df, expected_rows = snapshots[-MAX_RETAINED_VERSIONS:][0]
        assert collect_sorted_tuples(oldest_retained_df) == expected_rows
    lookup_keys_df = make_df(spark, "key int", zip(range(0, 400, 2)))
    assert collect_sorted_tuples(table.matching(lookup_keys_df)) == [
        row for row in snapshots[-1][1] if row[0] % 2 == 0
    ]
