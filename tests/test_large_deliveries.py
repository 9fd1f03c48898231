"""Large batches are never broadcast, and shuffles of stored rows are kept to a minimum."""

import pytest

from shelfcast.sources import keyed_table
from shelfcast.sources.keyed_table import KeyedTable
from tests.frames import collect_sorted_tuples
from tests.test_stored_layouts import get_executed_plan


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10, raising=False)


def test_many_keys_in_small_files_are_not_broadcast(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(spark.range(1000).selectExpr("id", "0 AS value"))
    table.upsert(
        spark.range(100).selectExpr("id", "1 AS value"), replacing=spark.range(150)
    )
    for df, stop in ((table.read(), 1000), (table.matching(spark.range(200)), 200)):
        assert "Broadcast" not in get_executed_plan(df)
        assert collect_sorted_tuples(df) == [
            (n, int(n < 100)) for n in range(stop) if not 100 <= n < 150
        ]


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 100)
    table = KeyedTable(spark, str(tmp_path / "it's [1]"), ["id"], n_buckets=2)
    for value, size in enumerate([0, 500, 20]):
        table.upsert(spark.range(size).selectExpr("id", f"{value} AS value"))
    assert table.deal(spark.range(9)).rdd.getNumPartitions() == 5
    assert "Exchange" not in get_executed_plan(table.read())
    assert collect_sorted_tuples(table.read()) == [
        (n, 1 + (n < 20)) for n in range(500)
    ]
    assert collect_sorted_tuples(table.matching(spark.range(19, 21))) == [
        (19, 2),
        (20, 1),
    ]
