"""Test that split CSV reads match Python's csv reader. All free-text values are synthetic."""

import bz2
import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import schemas
from shelfcast.sources.headed_csv import read_csv
from shelfcast.sources.schemas import TableSchema
from tests.frames import session_settings, collect_sorted_tuples

NOTES_TABLE = TableSchema(
    "notes", {"id": "int", "title": "string", "body": "string"}, free_text=("body",)
)
TEXT_FRAGMENTS = [
    "\n",
    "\r\n",
    '"',
    '""',
    ",",
    '","',
    "\\",
    "é😀",
    " ",
    "#",
    "1,a,b",
    "\ufffe",
    "\uffff",
]


def override_split_size(spark, n_bytes, batch_rows=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    return session_settings(spark, settings)


def make_notes_csv(seed, n_rows, **dialect):
    rng, buffer = random.Random(seed), io.StringIO()
    fields = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 4, 30])))
        for _ in range(2 * n_rows)
    )
    rows = [(1000 * seed + n, next(fields), next(fields)) for n in range(n_rows)]
    csv.writer(buffer, **dialect).writerows([NOTES_TABLE.columns, *rows])
    return buffer.getvalue()


def reference_parse_csv(text):
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        (int(note_id), title or None, body or None) for note_id, title, body in rows
    ]


def count_non_empty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize(
    ("split_bytes", "n_rows", "line_end"),
    [
        (3, 3, "\r\n"),
        (29, 25, "\n"),
        (500, 150, "\r\n"),
        (4000, 150, "\n"),
        (1 << 20, 150, "\r\n"),
    ],
)
def test_rows_are_independent_of_split_size(
    spark, tmp_path, split_bytes, n_rows, line_end
):
    text = make_notes_csv(1, n_rows, lineterminator=line_end)
    (tmp_path / "notes [1].csv").write_bytes(text.encode())
    with override_split_size(spark, split_bytes, batch_rows=7):
        df = read_csv(spark, str(tmp_path / "notes [1].csv"), NOTES_TABLE)
        assert collect_sorted_tuples(df) == reference_parse_csv(text)
    assert df.rdd.getNumPartitions() > len(text) // split_bytes


def test_splits_are_stable_after_config_change_and_plan_has_no_shuffle(spark, tmp_path):
    text = make_notes_csv(2, 900)
    (tmp_path / "notes.csv").write_bytes(text.encode())
    with override_split_size(spark, 5000):
        df = read_csv(spark, str(tmp_path / "notes.csv"), NOTES_TABLE)
    with override_split_size(spark, 3000):
        assert collect_sorted_tuples(df) == reference_parse_csv(text)
    assert (
        df.sparkSession is spark and count_non_empty_partitions(df) > len(text) // 5000
    )
    plan = df.filter("id > 5")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("from_csv") == 1


def test_handles_unescaped_quotes_blank_lines_bom_and_gzip_parts(spark, tmp_path):
    irregular_rows = "".join(
        f'{n},5" disk,"for 3""\n,\ndrives"\n\n{n + 1},plain,7"\r\n' for n in (1, 3, 5)
    )
    texts = [
        f'id,title,body\n{irregular_rows}7,"no line end",\n8,,"at\nthe end"',
        make_notes_csv(1, 10, quoting=csv.QUOTE_ALL),
        make_notes_csv(2, 10),
    ]
    (tmp_path / "0.csv").write_bytes(b"")
    (tmp_path / "1.csv").write_bytes(texts[0].encode())
    (tmp_path / "2.csv").write_bytes(texts[1].encode("utf-8-sig"))
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(texts[2].encode()))
    with override_split_size(spark, 31):
        df = read_csv(spark, str(tmp_path), NOTES_TABLE)
    assert collect_sorted_tuples(df) == [
        row for text in texts for row in reference_parse_csv(text)
    ]


@pytest.mark.parametrize(
    "split_bytes", [9_000, 40_000], ids=["within blocks", "across blocks"]
)
def test_multiline_bzip2_file_is_read_in_parallel(spark, tmp_path, split_bytes):
    text = make_notes_csv(3, 16_000)
    (tmp_path / "notes.csv.bz2").write_bytes(
        bz2.compress(text.encode(), compresslevel=1)
    )
    df = read_csv(
        spark, str(tmp_path / "notes.csv.bz2"), NOTES_TABLE, split_bytes=split_bytes
    )
    assert collect_sorted_tuples(df) == reference_parse_csv(text)
    assert count_non_empty_partitions(df) > 3


def test_skips_broadcast_when_too_many_records_span_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.csv_records._BROADCAST_RANGES", 2)
    monkeypatch.setattr(F, "broadcast", None)
    texts = [make_notes_csv(seed, 60) for seed in (4, 5)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), NOTES_TABLE, split_bytes=300)
    assert collect_sorted_tuples(df) == [
        row for text in texts for row in reference_parse_csv(text)
    ]


def test_quoted_carriage_return_does_not_terminate_record(spark, tmp_path):
    text = "id,title,body\r\n" + "".join(f'{n},"a\rb",c\r\n' for n in range(20))
    (tmp_path / "notes.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path / "notes.csv"), NOTES_TABLE, split_bytes=50)
    assert collect_sorted_tuples(df) == reference_parse_csv(text)


def test_unknown_column_without_line_breaks_uses_native_split_scan(spark, tmp_path):
    lines = [f'o{n},toy,{n},"a ""b"", c"' for n in range(2000)]
    (tmp_path / "items.csv").write_text(
        "\n".join(["order_id,product_id,price,extra", *lines])
    )
    with override_split_size(spark, 3000):
        df = read_csv(spark, str(tmp_path / "items.csv"), schemas.ITEMS)
        assert count_non_empty_partitions(df) > 15
        assert collect_sorted_tuples(df, "price", "order_id") == [
            (n, f"o{n}") for n in range(2000)
        ]
    assert "Arrow" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("second_part", "message"),
    [
        ("id,body,title\n1,a,b\n", "2.csv does not have the header"),
        ('id,title,body\n1,"a,b\n2,c,d\n', "never closed in .*2.csv"),
        ("id,title,body\none,a,b\n", "MALFORMED_RECORD"),
    ],
    ids=["other header", "open quote", "wrong type"],
)
def test_split_read_raises_on_malformed_part_file(
    spark, tmp_path, second_part, message
):
    (tmp_path / "1.csv").write_bytes(make_notes_csv(1, 20).encode())
    (tmp_path / "2.csv").write_text(second_part)
    with override_split_size(spark, 300), pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), NOTES_TABLE).collect()
