"""Tests that WARC archives round-trip exactly at any split size. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest

from shelfcast.llm import frames, queries, queries_sql
from shelfcast.llm.warc import read_warc, write_warc
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpus import generate_text, records


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'extra' AS payload", "'extra' AS original")


def member(payload, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_edge_case_pages_round_trip_exactly_once_at_any_split_size(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    rows = [
        (n, f"https://example.com/{n}", generate_text(n, 40)) for n in range(10, 30)
    ]
    rows += [(1, None, None), (2, "https://example.com/a b\r\nWARC-Type: x", "")]
    rows += [(3, "u", "é\r\n\r\n")]
    rows += [
        (4, "u", generate_text(4, 30_000)),
        (-5, "u", generate_text(10, 40)),
        (None, "u", generate_text(11, 40)),
    ]
    rows += [(6, "u", "twice over"), (6, "u", "twice over"), (None, "u", "no id")]
    output_dir = str(tmp_path / "a b%20[c]")
    assert write_warc(
        make_pages_df(spark, rows), output_dir, min_revisit_bytes=1
    ) == len(rows)

    revisits = {(-5, generate_text(10, 40)): 10, (None, generate_text(11, 40)): 11}
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = revisits.get((page_id, html))
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        expected[page_id, len(payload), original_id, *type_and_payload] += 1
    for split_bytes in (97, 1 << 20):
        result_df = read_warc(spark, output_dir, split_bytes)
        result_df = result_df.select(
            "page_id", "payload_bytes", "refers_to", "record_type", "payload"
        )
        assert Counter(tuple(row.values()) for row in records(result_df)) == expected
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), output_dir)


def test_archives_nested_in_payload_are_not_parsed_as_records(spark, tmp_path):
    payloads = [b"first", member(b"inner") * 3, b"\x1f\x8b\x08" * 30, b"last"]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(data, level=0) for data in payloads)
    )
    rows = records(read_warc(spark, str(tmp_path), split_bytes=1).orderBy("offset"))
    assert [row["payload"] for row in rows] == payloads


def test_corrupt_record_raises_with_file_and_offset(spark, tmp_path):
    valid_member = member(b"good")
    (tmp_path / "a.warc.gz").write_bytes(
        valid_member + valid_member[:-9] + valid_member
    )
    with pytest.raises(Exception, match=f"a.warc.gz at byte {len(valid_member)}"):
        read_warc(spark, str(tmp_path), split_bytes=len(valid_member)).collect()


def test_whole_file_gzip_is_rejected_before_full_decompression(spark, tmp_path):
    rng = random.Random(0)
    content = b"".join(
        gzip.decompress(member(rng.randbytes(50_000))) for _ in range(100)
    )
    # Corrupt the gzip trailer so that a reader that decompresses to the end hits a checksum error.
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content, 1)[:-8] + bytes(8))
    with pytest.raises(Exception, match="at byte 0: not one complete WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_payload_digest_is_base32_sha1(spark, tmp_path):
    payloads = [b"", random.Random(0).randbytes(3_000_000)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(member, payloads)))
    rows = records(read_warc(spark, str(tmp_path)).orderBy("offset"))
    expected = [
        base64.b32encode(hashlib.sha1(data).digest()).decode() for data in payloads
    ]
    assert [row["payload_digest"] for row in rows] == expected


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.ARCHIVED_PAGES_SQL)
    assert_rows_equal(queries.warc_round_trip(spark, medium_dir), expected)
