"""Readers and writers round-trip data without loss and reject invalid input."""

import datetime as dt
import gzip
from math import inf

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.numeric import without_nan
from shelfcast.operators.profiles import column_profile
from shelfcast.operators.run_logs import metric_curves
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize, staged
from shelfcast.settings import WindowSpec
from shelfcast.sources import files, schemas
from shelfcast.sources.headed_csv import read_csv, write_csv
from shelfcast.sources.keyed_table import MAX_RETAINED_VERSIONS, KeyedTable
from shelfcast.sources.metric_logs import read_metric_log
from shelfcast.sources.panels import read_examples, read_panel, write_examples
from shelfcast.sources.parquet import write_parquet
from shelfcast.sources.raw import RAW_TABLES, read_raw_table, read_raw_tables
from shelfcast.sources.schemas import MissingColumnsError
from shelfcast.sources.synthetic import read_synthetic, write_synthetic
from tests.compare import assert_rows_equal
from tests.frames import make_df, session_settings, make_table_df, collect_sorted_tuples
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.mark.parametrize("table", RAW_TABLES.values(), ids=RAW_TABLES)
def test_raw_tables_round_trip_through_csv(spark, odd_dir, tmp_path, table):
    df = Inputs(spark, odd_dir).read(table)
    write_csv(df.repartition(2), str(tmp_path / "export"))
    normalizers = {
        "string": lambda name: F.nullif(name, F.lit("")),
        "double": without_nan,
    }
    expected_df = df.withColumns(
        {c: normalizers.get(dtype, F.col)(c) for c, dtype in df.dtypes}
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "export"), table), expected_df)


@pytest.mark.parametrize("line_breaks", [None, False])
def test_free_text_csv_is_splittable_with_or_without_line_breaks(
    spark, tmp_path, line_breaks
):
    texts = [
        text for text in EDGE_CASE_TEXTS if line_breaks is None or "\n" not in text
    ]
    columns = "product_id product_category_name"
    df = make_table_df(spark, schemas.PRODUCTS, columns, zip(texts, reversed(texts)))
    write_csv(df.coalesce(1), str(tmp_path / "with space"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        loaded_df = read_csv(
            spark, str(tmp_path / "with space"), schemas.PRODUCTS, line_breaks
        )
        assert loaded_df.rdd.getNumPartitions() > 1
        assert_rows_equal(loaded_df, df)


def test_csv_without_free_text_is_splittable_without_prescan(spark, tmp_path):
    mixed_line_endings = b"o,1,toy\r\no,1,toy\n" * 50
    (tmp_path / "items.csv").write_bytes(
        b"order_id,price,product_id\n" + mixed_line_endings
    )
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    loaded_df = read_csv(spark, str(tmp_path / "items.csv"), schemas.ITEMS)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    for split_bytes in (100, 1 << 20):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            assert collect_sorted_tuples(loaded_df, "product_id") == [("toy",)] * 100
            assert (loaded_df.select("price").rdd.getNumPartitions() > 1) == (
                split_bytes == 100
            )


def test_external_csv_columns_are_matched_by_name(spark, tmp_path):
    text = (
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        '"review_comment",title,review_creation_date,review_score,order_id\r\n'
        '"a\r\nb",x,2018-11-04 00:30:00,4,o1\r\n'
        ",,2018-11-05,NaN,o2\r\n"
    )
    (tmp_path / "feedback.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert collect_sorted_tuples(
        read_raw_table(spark, str(tmp_path), "reviews", "feedback.csv.gz")
    ) == [
        (None, "o1", 4.0, dt.datetime(2018, 11, 4, 0, 30), "a\r\nb"),
        (None, "o2", None, dt.datetime(2018, 11, 5), None),
    ]


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        read_raw_tables(spark, str(tmp_path))
    (tmp_path / "shop_orders.csv").write_text("order_id,order_status\no1,delivered\n")
    with pytest.raises(MissingColumnsError, match="order_purchase_timestamp"):
        read_raw_tables(spark, str(tmp_path))


@pytest.mark.parametrize(
    "second_part",
    [
        "product_category_name,product_id,product_weight_g\ntoys,b,1\n",
        "product_id,product_category_name,product_weight_g\nb,toys,heavy\n",
    ],
    ids=["other header", "wrong type"],
)
def test_read_csv_fails_on_part_file_with_schema_mismatch(spark, tmp_path, second_part):
    (tmp_path / "1.csv").write_text(
        "product_id,product_category_name,product_weight_g\na,toys,1\n"
    )
    (tmp_path / "2.csv").write_text(second_part)
    with pytest.raises(Exception, match="2.csv"):
        read_csv(spark, str(tmp_path), schemas.PRODUCTS).collect()


def test_column_profile(spark):
    df = make_df(
        spark, "name string, x double", [("é😀", 0.0), ("é😀", -0.0), (None, 1.0)]
    )
    assert collect_sorted_tuples(
        column_profile({"full": df, "empty": df.limit(0)})
    ) == [
        ("empty", "name", 0, 0, 0, 0),
        ("empty", "x", 0, 0, 0, None),
        ("full", "name", 3, 1, 1, 4),
        ("full", "x", 3, 0, 2, None),
    ]


def test_logs_are_discovered_recursively_and_matched_by_header(spark, tmp_path):
    contents = {
        "a/version_0/metrics.csv": "log_seq,run_id,step,d_loss,gp\n0,1,9,-inf,\n1,1,9,nan,0.5\n\n",
        "b/metrics.csv": '"note","val_mae","step","run_id","log_seq"\r\n"x, y","0.1",3,2,7\r\n',
        "b/results.csv": "model,test_mae\nlinear,0.3\n",
        "b/notes.txt": "step,d_loss\n1,99\n",
    }
    for name, text in contents.items():
        files.write_text(spark, str(tmp_path / name), text)
    assert collect_sorted_tuples(
        metric_curves(read_metric_log(spark, str(tmp_path)))
    ) == [
        (0, "d_loss", 1, None, 9, -inf),
        (1, "gp", 1, None, 9, 0.5),
        (7, "val_mae", 2, None, 3, 0.1),
    ]


def test_logs_without_ids_get_run_id_per_folder_and_keep_file_order(spark, tmp_path):
    for run in "ab":
        files.write_text(
            spark, str(tmp_path / run / "metrics.csv"), "step,g_loss\n9,1\n2,3\n"
        )
    log_df = read_metric_log(spark, str(tmp_path))
    latest_df = log_df.groupBy("run_id").agg(
        F.max_by("g_loss", "log_seq").alias("g_loss")
    )
    assert collect_sorted_tuples(latest_df, "g_loss") == [(3.0,), (3.0,)]


def test_read_synthetic_validates_format_and_columns(spark, odd_dir, tmp_path):
    samples_df = Inputs(spark, odd_dir).samples().rows
    with pytest.raises(ValueError, match="unknown sample format"):
        read_synthetic(spark, str(tmp_path / "samples.npz"))
    samples_df.drop("synthetic_sales").write.parquet(str(tmp_path / "partial.parquet"))
    with pytest.raises(MissingColumnsError, match="synthetic_sales"):
        read_synthetic(spark, str(tmp_path / "partial.parquet"))


def test_read_synthetic_assigns_unique_ids_when_missing(spark, odd_dir, tmp_path):
    samples = Inputs(spark, odd_dir).samples()
    samples.rows.drop("sample_id").repartition(2).write.parquet(
        str(tmp_path / "samples.parquet")
    )
    loaded_df = read_synthetic(spark, str(tmp_path / "samples.parquet")).examples()
    assert (
        loaded_df.select("sample_id").distinct().count() == samples.examples().count()
    )


def test_read_synthetic_ignores_stored_validity_flag(spark, odd_dir, tmp_path):
    samples = Inputs(spark, odd_dir).samples()
    path = str(tmp_path / "samples.parquet")
    write_synthetic(samples.rows.withColumn("usable_for_30_7", F.lit(True)), path)
    assert_rows_equal(read_synthetic(spark, path).examples(), samples.examples())
    assert (
        read_synthetic(spark, path).malformed().count()
        == samples.malformed().count()
        > 0
    )
    assert (
        read_synthetic(spark, path, WindowSpec(history_window=14)).examples().isEmpty()
    )


def test_read_panel_validates_path_and_columns(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="daily_panel"):
        read_panel(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingColumnsError, match="daily_sales_norm"):
        read_panel(spark, Inputs(spark, odd_dir).path(schemas.CUSTOM_PANEL))


def test_write_examples_partitions_by_split(spark, examples, tmp_path):
    path = str(tmp_path / "examples.parquet")
    write_examples(examples.table("val", "test"), path)
    val_df = examples.table("val")
    assert_rows_equal(read_examples(spark, path).filter("split = 'val'"), val_df)
    assert spark.read.parquet(f"{path}/split=val").count() == val_df.count()


def test_write_parquet_does_not_overwrite_folder_without_parquet_suffix(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="must end in .parquet"):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_repeated_upserts_replace_by_key_with_bounded_storage(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "run [1]"), ["key"])
    expected = {}
    for value in range(50):
        updates = {"shared": value, f"own {value % 7}": value}
        table.upsert(make_df(spark, "key string, value int", updates.items()))
        expected.update(updates)
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert spark.read.parquet(
        files.escape_glob(table.path)
    ).count() <= MAX_RETAINED_VERSIONS * len(expected)


def test_emptied_bucket_does_not_expose_older_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    df = spark.range(20)
    for _ in range(MAX_RETAINED_VERSIONS):
        table.upsert(df)
    table.upsert(df.filter("id = 3"), replacing=df)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.matching(df))
        == [(3,)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(spark.range(3).selectExpr("id", "'old' AS value"))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        failing_expr = "string(assert_true(id < 8, 'stopped')) AS value"
        table.upsert(spark.range(9).selectExpr("id", failing_expr))
    assert_rows_equal(table.read(), snapshot_df)
    table.upsert(spark.range(1).selectExpr("id", "'new' AS value"))
    assert collect_sorted_tuples(table.read()) == [(0, "new"), (1, "old"), (2, "old")]
    assert collect_sorted_tuples(snapshot_df, "value") == [("old",)] * 3


def test_staged_table_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3), "rows")
    with staged(materialized_df, "rows") as staged_df:
        assert staged_df.count() == 3
        staging_dir = staged_df.inputFiles()[0].rpartition("/rows/")[0]
    assert not files.exists(spark, staging_dir) and materialized_df.count() == 3
