"""Write and read WARC 1.1 archives (ISO 28500) with one gzip member per record.

The reader is splittable. Each task scans its byte range for the gzip magic number, syncs to the
first candidate whose members decode as WARC records, and reads the records that start in the range.

Tasks access archives through PyArrow file systems: a shared mount, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.frames import join_details, utf8_bytes
from shelfcast.runtime import materialize, repartition_by_keys
from shelfcast.sources import files

RECORD_COLUMNS = """
    archive string, offset long, record_type string, record_id string, date string, url string,
    page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary
"""
GZIP_MAGIC = b"\x1f\x8b\x08"
# Standard WARC profile URI for a revisit record whose payload is identical to the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 16 << 10
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when an offset does not start a complete gzip member with exactly one WARC record."""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write rows of ``page_id``, ``url`` and ``html`` as WARC records and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as the response and the others as revisits of it. A null html becomes an empty
    payload, and long payloads are not truncated. A null url is written as ``about:blank``, and a
    null id sorts lowest. Duplicate rows each get a record of the same type. Other columns are
    ignored, and empty input writes no archive. ``folder`` must not already contain archives.
    """
    spark = pages.sparkSession
    if files.glob(spark, folder, "*.warc.gz"):
        raise FileExistsError(f"there are archives in {folder} already")
    folder = files.get_qualified_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_record(page, date), compresslevel=6, mtime=0)
            for batch in batches
            for start in range(0, len(batch), 256)
            for page in batch.slice(start, 256).to_pylist()
        )
        yield pa.record_batch({"n_records": [_write_archive(folder, members)]})

    joined = join_details(
        rows, materialize(originals, "originals"), "content", "left"
    ).drop("content")
    n_written = (
        joined.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
    )
    files.write_text(spark, files.join(folder, files.SUCCESS_MARKER), "")
    return n_written or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` as one row per record, regardless of ``split_bytes``.

    ``payload`` is the record block as transferred, without its HTTP header. ``payload_bytes`` and
    ``payload_digest`` (Base32 SHA-1) are computed from it. A revisit record has a null payload and
    takes its size and digest from its headers. Missing headers become nulls, a path without
    archives returns no rows, and a corrupt member fails the job with its file name and offset.
    """
    file_reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    archives = file_reader.load(files.escape_glob(path)).where("length > 0")
    splits = archives.select("_metadata.file_path", F.explode(split_starts)).toDF(
        "path", "start"
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, file_path = _resolve_uri(split["path"])
            with filesystem.open_input_file(file_path) as file:
                reader = _ArchiveReader(file, split["path"])
                for offset, record in reader.owned(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(
                        {
                            "archive": split["path"],
                            "offset": offset,
                            **_parse_record(record),
                        }
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_by_keys(splits, "path", "start").mapInArrow(
        read_splits, RECORD_COLUMNS
    )


class _ArchiveReader:
    """Locates and decompresses the gzip members of an open file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_at = b"", 0

    def owned(self, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and content of each record whose member starts in the byte range."""
        offset = (
            next(filter(self._is_start, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(stop, self._size):
            record, next_offset = self._inflate(offset)
            yield offset, record
            offset = next_offset
        # Validate ahead: the next split would skip corruption near its start as a false positive.
        self._follow(offset)

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, min(stop, self._size), _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            index = -1
            while (index := data.find(GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _is_start(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Validate members spanning more than one stored block, or up to the end of the file.

        This rules out an archive embedded in a payload, which cannot decode for that long.
        """
        stop = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < stop:
            _, offset = self._inflate(offset)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the member at ``offset`` and return its record and the next member's offset."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof and (data := self._read(position, _READ_BYTES)):
                if _exceeds_one_record(content):
                    break
                content += decompressor.decompress(data)
                position += len(data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"{self._name} at byte {offset}: {error}"
            ) from error
        record = bytes(content)
        if not decompressor.eof or not _is_single_record(record):
            raise CorruptArchiveError(
                f"{self._name} at byte {offset}: not one complete WARC record"
            )
        return record, position - len(decompressor.unused_data)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        stop = min(offset + n_bytes, self._size)
        if offset < self._buffered_at or stop > self._buffered_at + len(self._buffer):
            self._buffer, self._buffered_at = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffered_at : stop - self._buffered_at]


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _payload_digest(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _header("HTTP/1.1 200 OK", http_headers) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(page["original"], digest, date)
        fields["Refers-To-Page-ID"] = page["original"]
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    payload = body[: -len(_BLANK_LINE)]
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
    if fields.get("warc-type") == "revisit":
        header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        payload = None
        n_bytes = _parse_int(http_headers.get("content-length"))
        digest = header_digest or None
    else:
        n_bytes = len(payload)
        digest = _payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _is_single_record(data: bytes) -> bool:
    fields, body = _split_header(data)
    length = _parse_int(fields.get("content-length"))
    return data.startswith(b"WARC/") and length == len(body) - len(_BLANK_LINE)


def _exceeds_one_record(prefix: bytearray) -> bool:
    """Return whether a member extends past its first record, as in a file gzipped as a whole."""
    if (header_end := prefix.find(_BLANK_LINE)) < 0:
        return False
    length = _parse_int(
        _split_header(bytes(prefix[:header_end]))[0].get("content-length")
    )
    return len(prefix) > header_end + (length or 0) + 2 * len(_BLANK_LINE)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _write_archive(folder: str, members: Iterator[bytes]) -> int:
    """Write this task's archive to a temp file and rename it, so that retries are idempotent."""
    if (first := next(members, None)) is None:
        return 0
    filesystem, output_dir = _resolve_uri(folder)
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{output_dir}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(output_dir)
    n_members = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for member in itertools.chain([first], members):
            stream.write(member)
            n_members += 1
    filesystem.move(temp_path, f"{output_dir}/{name}")
    return n_members


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    parts = urlsplit(uri)
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    return fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")
