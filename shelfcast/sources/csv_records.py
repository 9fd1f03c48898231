"""Split a CSV file into records in parallel, even when quoted fields contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside quotes. A first pass
therefore computes the quote parity of every byte range, and a prefix sum of these parities tells
each range where its first record starts. Tasks then assemble their own lines into records locally,
and only the few records that cross a range boundary are shuffled.

A quote inside an unquoted field, as in ``5" disk``, is literal text. A line containing one can end
in the same quote state regardless of its initial state, and the prefix sum then resets at that line.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.runtime import materialize, create_summary_df
from shelfcast.sources import files

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_FIELD_PATTERN = '(?:[^",][^,]*)?'
_UNCLOSED_LAST_FIELD_PATTERN = f'(?:(?:"{_QUOTED_CONTENT_PATTERN}")?{_UNQUOTED_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'
# Match lines that end inside quotes when starting outside and inside quotes, respectively.
_OPENS_QUOTE_PATTERN = f"^{_UNCLOSED_LAST_FIELD_PATTERN}$"
_STAYS_IN_QUOTE_PATTERN = f'^{_QUOTED_CONTENT_PATTERN}(?:"{_UNQUOTED_FIELD_PATTERN},{_UNCLOSED_LAST_FIELD_PATTERN})?$'
# The first pass only needs headers and lines containing a quote or an embedded carriage return.
_RELEVANT_LINE_FILTER = """start = 0 OR contains(string(line), '"')
    OR contains(string(substring(line, 1, length(line) - 1)), '\\r')"""

# Segment kinds in a range: the rest of an earlier record, complete records, the start of a later one.
_REST, _WHOLE, _START = range(3)
_RANGE_KEYS = ("file", "start")
# Broadcast up to this many ranges adjacent to crossed boundaries, to filter out the rest in the JVM.
_BROADCAST_RANGES = 500_000
_LINES_SCHEMA = "path string, file long, start long, line binary"
_QUOTE_STATE_SCHEMA = (
    "file long, start long, opens boolean, stays boolean, breaks boolean, header binary"
)

_RangeKey = tuple[int, int]


class MultilineCsvReader:
    """Read the CSV files with headers at ``path`` in byte ranges of ``split_bytes``.

    The first pass collects a few flags per range, which is smaller than Spark's own list of splits.
    Raises ``ValueError`` if a file ends inside a quoted field.
    """

    def __init__(self, spark: SparkSession, path: str, split_bytes: int) -> None:
        self._spark = spark
        self._split_bytes = split_bytes
        self._lines = _lines(spark, path, split_bytes)
        relevant_lines = self._lines.filter(_RELEVANT_LINE_FILTER).drop("path")
        quote_states = relevant_lines.mapInArrow(
            _compute_range_quote_states, _QUOTE_STATE_SCHEMA
        ).toArrow()
        self._ranges = quote_states.sort_by(
            [(name, "ascending") for name in _RANGE_KEYS]
        )
        opens, stays = (self._ranges[name].to_numpy() for name in ("opens", "stays"))
        is_first = self._ranges["start"].to_numpy() == 0
        self._ends_open = _accumulate_quote_state(
            opens, np.where(is_first, opens, stays)
        )
        if unclosed := self._ranges.filter(
            self._ends_open & np.roll(is_first, -1)
        ).to_pylist():
            raise ValueError(
                f"a quoted field is never closed in {self.path(unclosed[0]['file'])}"
            )

    @property
    def has_line_breaks(self) -> bool:
        """Whether any record contains a line feed or a carriage return."""
        return bool(self._ranges["breaks"].to_numpy().any())

    def headers(self) -> dict[bytes, int]:
        """Map each distinct header line to the ID of a file that starts with it."""
        first_ranges = self._ranges.drop_null()
        return dict(
            zip(first_ranges["header"].to_pylist(), first_ranges["file"].to_pylist())
        )

    def path(self, file_id: int) -> str:
        """Return the path of the file with the given ID."""
        return self._lines.filter(F.col("file") == file_id).first().path

    def records(self) -> DataFrame:
        """Return the text of each data record as ``record``, without its line terminator."""
        step = self._split_bytes
        range_keys = zip(*self._ranges.select(_RANGE_KEYS).to_pydict().values())
        starts_in_quotes = {
            (file_id, start)
            for (file_id, open_start), (_, next_start) in compress(
                pairwise(range_keys), self._ends_open
            )
            for start in range(open_start + step, next_start + step, step)
        }
        lines = self._lines.drop("path")
        records = lines.mapInArrow(
            partial(_extract_complete_records, starts_in_quotes), "text binary"
        )
        if starts_in_quotes:
            boundary_lines = _filter_to_ranges(
                lines,
                starts_in_quotes
                | {(file_id, start - step) for file_id, start in starts_in_quotes},
            )
            records = records.union(
                materialize(
                    _assemble_boundary_records(boundary_lines, starts_in_quotes),
                    "records",
                )
            )
        length_expr = "length(text) - int(endswith(text, X'0D'))"
        record_expr = f"string(substring(text, 1, {length_expr})) AS record"
        return records.filter(f"{length_expr} > 0").selectExpr(record_expr)


def _lines(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read every line along with its byte range, which is stable across reads.

    Spark would otherwise recompute the splits from the current settings and executors. A scan uses
    the session that created it, so the files are opened in a separate session with a fixed config.
    """
    pinned_session = spark.newSession()
    size_keys = (
        f"spark.sql.files.{name}" for name in ("maxPartitionBytes", "openCostInBytes")
    )
    inherited_conf = spark.conf.getAll.items() - pinned_session.conf.getAll.items()
    for name, value in {
        **dict(inherited_conf),
        **dict.fromkeys(size_keys, split_bytes),
    }.items():
        pinned_session.conf.set(name, value)
    lines = pinned_session.read.text(files.escape_glob(path), lineSep="\n").selectExpr(
        "_metadata.file_path",
        "xxhash64(_metadata.file_path)",
        "_metadata.file_block_start",
        "binary(value)",
    )
    return create_summary_df(spark, [], _LINES_SCHEMA).union(lines)


def _filter_to_ranges(lines: DataFrame, range_keys: set[_RangeKey]) -> DataFrame:
    """Keep the lines of at least the given ranges, preserving order and partitioning."""
    if len(range_keys) > _BROADCAST_RANGES:
        return lines
    range_rows = (dict(zip(_RANGE_KEYS, range_key)) for range_key in range_keys)
    ranges_df = create_summary_df(
        lines.sparkSession, range_rows, "file long, start long"
    )
    return lines.join(F.broadcast(ranges_df), list(_RANGE_KEYS), "left_semi")


def _assemble_boundary_records(
    lines: DataFrame, starts_in_quotes: set[_RangeKey]
) -> DataFrame:
    """Reassemble the records that span more than one range."""
    schema = "file long, start long, kind long, text binary"
    fragments = lines.mapInArrow(
        partial(_extract_partial_records, starts_in_quotes), schema
    )
    file_window = Window.partitionBy("file").orderBy("start", "kind")
    sorted_texts_expr = (
        "sort_array(collect_list(struct(start, string(text) AS text))).text"
    )
    return (
        fragments.withColumn(
            "number", F.count_if(F.col("kind") == _START).over(file_window)
        )
        .filter("number > 0")
        .groupBy("file", "number")
        .agg(F.array_join(F.expr(sorted_texts_expr), "\n").cast("binary").alias("text"))
        .select("text")
    )


def _compute_range_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield whether each range ends in quotes if it starts outside (opens) or inside (stays) them."""
    for (file_id, start), chunks in _group_by_range(batches):
        end_states, has_breaks, header = {"opens": False, "stays": True}, False, None
        for lines in chunks:
            opens, stays = _compute_line_quote_states(lines)
            end_states = {
                name: _accumulate_quote_state(opens, stays, was_open)[-1]
                for name, was_open in end_states.items()
            }
            has_breaks |= opens.any() or _find_char_positions(lines, "\r")[1].any()
            if start == 0 and header is None:
                header = lines[0].as_py()
        summary = pa.RecordBatch.from_pylist(
            [dict(file=file_id, start=start, **end_states, breaks=has_breaks)]
        )
        yield summary.append_column("header", pa.array([header], pa.binary()))


def _extract_complete_records(
    starts_in_quotes: set[_RangeKey], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for _, kind, texts in _pieces(starts_in_quotes, batches):
        if kind == _WHOLE:
            yield pa.record_batch({"text": texts})


def _extract_partial_records(
    starts_in_quotes: set[_RangeKey], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for (file_id, start), kind, text in _pieces(starts_in_quotes, batches):
        if kind != _WHOLE:
            yield pa.record_batch(
                {"file": [file_id], "start": [start], "kind": [kind], "text": text}
            )


def _pieces(
    starts_in_quotes: set[_RangeKey], batches: Iterator
) -> Iterator[tuple[_RangeKey, int, pa.Array]]:
    """Concatenate each range's lines into segments; a header is a ``_REST`` with no ``_START``."""
    for range_key, chunks in _group_by_range(batches):
        is_open = range_key in starts_in_quotes
        pending = []
        has_continuation = is_open or range_key[1] == 0
        for lines in chunks:
            still_open = _accumulate_quote_state(
                *_compute_line_quote_states(lines), is_open
            )
            record_ends = np.flatnonzero(~still_open) + 1 + sum(map(len, pending))
            is_open = still_open[-1]
            pending = [*pending, lines]
            if len(record_ends):
                lines = pa.concat_arrays(pending)
                records = _concat_lines(lines, record_ends)
                pending = [lines[record_ends[-1] :]]
                if has_continuation:
                    yield range_key, _REST, records[:1]
                    records, has_continuation = records[1:], False
                yield range_key, _WHOLE, records
        if is_open:
            lines = pa.concat_arrays(pending)
            yield range_key, _REST if has_continuation else _START, _concat_lines(
                lines, [len(lines)]
            )


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_RangeKey, Iterator[pa.Array]]]:
    """Yield each range in a partition with an iterator over its lines, one chunk per batch."""

    def iter_chunks() -> Iterator[tuple[_RangeKey, pa.Array]]:
        for batch in filter(len, batches):
            file_ids, starts = (batch[name].to_numpy() for name in _RANGE_KEYS)
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
                )
                + 1
            )
            lines = batch["line"].cast(pa.binary())
            for first, stop in pairwise([0, *boundaries, len(batch)]):
                yield (int(file_ids[first]), int(starts[first])), lines[first:stop]

    for range_key, group in groupby(iter_chunks(), itemgetter(0)):
        yield range_key, map(itemgetter(1), group)


def _compute_line_quote_states(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends in quotes if it starts outside (opens) or inside (stays) them."""
    quoted_indices = np.flatnonzero(np.bincount(_find_char_positions(lines, '"')[0]))
    opens = np.zeros(len(lines), bool)
    stays = np.ones(len(lines), bool)
    quoted_lines = lines.take(quoted_indices)
    opens[quoted_indices] = pc.match_substring_regex(quoted_lines, _OPENS_QUOTE_PATTERN)
    stays[quoted_indices] = pc.match_substring_regex(
        quoted_lines, _STAYS_IN_QUOTE_PATTERN
    )
    return opens, stays


def _find_char_positions(
    lines: pa.Array, character: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index of each occurrence of a character and the bytes left in that line."""
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32)[lines.offset :][: len(lines) + 1]
    text = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    match_ends = np.flatnonzero(text == ord(character)) + offsets[0] + 1
    line_indices = np.searchsorted(offsets[1:], match_ends)
    return line_indices, offsets[1:][line_indices] - match_ends


def _accumulate_quote_state(
    opens: np.ndarray, stays: np.ndarray, was_open: bool = False
) -> np.ndarray:
    """Return whether a quote is open after each consecutive line or range, using a prefix sum."""
    flips = np.cumsum(opens) + was_open
    flips_before_reset = np.maximum.accumulate(
        np.where(opens == stays, flips - opens, 0)
    )
    return (flips - flips_before_reset) % 2 == 1


def _concat_lines(lines: pa.Array, record_ends: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, record_ends), lines), b"\n"
    )
