"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A suffix array only finds repeats within its shard, so equal strings must be co-located. The anchor
(minimizer) of a window is the smallest hash among its fixed-length substrings. Equal windows have
equal anchors, and adjacent windows usually share one, so each text splits into few segments.

1. Segments whose anchor occurs only once contain no repeats, so their bytes are never shuffled.
2. Identical segments form an equivalence class, represented by its first and last member.
3. Skewed anchors (those with too many classes) are split by re-segmenting with longer anchors, up
   to the window length. This bounds the shard size without losing any matches.
4. All classes of an anchor go to the same shard, whose suffix array finds the repeats in each.
5. Each class's spans are propagated to all its members. Only these spans are removed.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    release_memory,
    mix_bits,
    sliced_udf,
)
from shelfcast.llm.frames import (
    join_details,
    let,
    rename_conflicting_columns,
    row_key,
    utf8_bytes,
)
from shelfcast.llm.suffix_array import permuted_common_prefixes, build_suffix_array
from shelfcast.operators.joins import lookup
from shelfcast.runtime import materialize, repartition_by_keys

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_SEGMENT_SCHEMA = (
    "row_key binary, start long, stop long, anchor long, n_hits long, digest long"
)
_SEGMENT_CLASS_KEYS = ("anchor", "digest")
# Anchor lengths as fractions of the window length.
_ANCHOR_LENGTH_RATIOS = (1 / 3, 0.95, 1)
_WINDOWS_PER_SEGMENT = 512
# Windows hashed per batch, small enough to fit in the CPU cache.
_WINDOWS_PER_HASH_BATCH = 1 << 15
_SEGMENTS_PER_BATCH = 50_000
# Anchors first seen in the same byte range of a text share a shard, so their segments can merge.
_RANGE_BYTES = 1024
_SEPARATOR = 256


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2 << 20,
    max_variants: int = 1000,
) -> DataFrame:
    """Add ``removed`` (each text's maximal repeated byte spans) and ``kept_bytes`` (the remainder).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in
    the input, including in the same text. All occurrences are removed, so no tie-breaking is needed,
    and a span boundary may split a multi-byte character. Null, empty and shorter texts are
    unchanged, and long texts are searched in full. Duplicate rows count as repeats of each other.
    Ids may be null, and empty input gives empty output. Conflicting input columns are renamed to
    ``input_removed`` and ``input_kept_bytes``. ``shard_bytes`` and ``max_variants`` limit memory
    per task and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        row_key("text").alias("row_key"), utf8_bytes("text").alias("data")
    )
    spans = _find_repeated_spans(texts, min_bytes, shard_bytes, max_variants)
    removed = materialize(_merge_spans_by_group(spans, "row_key"), "removed")
    n_spans = removed.agg(F.sum(F.size("spans"))).first()[0] or 0

    docs = rename_conflicting_columns(docs, "removed", "kept_bytes")
    keyed_docs = docs.select(
        row_key("text").alias("row_key"), F.struct("*").alias("row")
    )
    spans_col = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    row = F.col("row").withField("removed", spans_col)
    row = row.withField("kept_bytes", _remove_spans(utf8_bytes("row.text"), spans_col))
    return join_details(keyed_docs, removed, "row_key", "left", n_spans).select(
        F.inline(F.array(row))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, max_variants: int
) -> DataFrame:
    """Return possibly overlapping (``row_key``, ``start``, ``stop``) spans covering exactly the repeats."""
    pieces = texts.withColumn("start", F.lit(0).cast("long"))
    candidates = None
    member_dfs, representative_dfs = [], []
    for anchor_length in sorted(
        {math.ceil(ratio * window) for ratio in _ANCHOR_LENGTH_RATIOS}
    ):
        segments = _find_shared_segments(pieces, window, anchor_length)
        representatives = segments.filter("is_first OR is_last")
        if candidates is None:
            keys = materialize(representatives.select("row_key").distinct(), "keys")
            candidates = materialize(
                join_details(texts, keys, "row_key").distinct(), "suspects"
            )
        is_skewed = (F.col("n_variants") > max_variants) & F.lit(anchor_length < window)
        # For a skewed anchor, compare each class only with its own copy in this pass. It is compared
        # with the other classes after re-segmenting with a longer anchor.
        shard_key = F.when(is_skewed, F.col("own_route")).otherwise(F.col("route"))
        representative_dfs.append(
            representatives.filter(~is_skewed | F.col("is_copied")).withColumn(
                "route", shard_key
            )
        )
        member_dfs.append(segments)
        if segments.filter(is_skewed).isEmpty():
            break
        pieces = _fetch_segment_bytes(
            candidates, segments.filter(is_skewed & F.col("is_first"))
        )

    class_spans = _find_repeats_per_class(
        reduce(DataFrame.union, representative_dfs), candidates, window, shard_bytes
    )
    member_spans = lookup(
        reduce(DataFrame.union, member_dfs), class_spans, _SEGMENT_CLASS_KEYS
    )
    return member_spans.selectExpr(
        "row_key", "start + begin AS start", "start + end AS stop"
    )


def _find_repeats_per_class(
    representatives: DataFrame, texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the segment-relative ``begin`` and ``end`` offsets of the repeats in each class."""
    # ``texts`` is deduplicated, so a class made up only of one row's duplicates fetches it twice.
    copy_ids = F.expr("sequence(0, int(is_copied AND is_first AND is_last))")
    representatives = representatives.withColumn("copy", F.explode(copy_ids))
    n_bytes = representatives.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 1
    sharded = representatives.withColumn(
        "shard", F.pmod("route", F.lit(math.ceil(n_bytes / shard_bytes)))
    )
    pieces = repartition_by_keys(
        _fetch_segment_bytes(texts, sharded, "shard", "copy"), "shard"
    ).groupBy("shard")
    first_members = sharded.filter("is_first AND copy = 0")
    first_members = first_members.select(
        "shard", "row_key", "start", "stop", *_SEGMENT_CLASS_KEYS
    )

    def search(pieces: pa.Table, segments: pa.Table) -> pa.Table:
        spans = _search_shard(pieces, segments, window)
        release_memory()
        return spans

    shards = pieces.cogroup(
        repartition_by_keys(first_members, "shard").groupBy("shard")
    )
    return shards.applyInArrow(search, "anchor long, digest long, begin long, end long")


def _find_shared_segments(
    pieces: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with class statistics and shard keys."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _segment_batch(batch, window, anchor_length)

    segments = pieces.filter(F.length("data") >= window).mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )
    segments = materialize(segments, "segments")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("n_hits").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    shared = join_details(segments, materialize(repeated_anchors, "anchors"), "anchor")

    range_hash = F.xxhash64("row_key", F.floor(F.col("start") / _RANGE_BYTES))
    sort_key = F.shiftright(F.xxhash64("row_key"), 1) + F.col("start")
    class_stats = shared.groupBy(*_SEGMENT_CLASS_KEYS).agg(
        (F.count("*") > 1).alias("is_copied"),
        F.min(sort_key).alias("first_lot"),
        F.max(sort_key).alias("last_lot"),
        F.min_by(range_hash, sort_key).alias("own_route"),
    )
    class_stats = materialize(class_stats, "variants")
    anchor_stats = class_stats.groupBy("anchor").agg(
        F.count("*").alias("n_variants"),
        F.min_by("own_route", "first_lot").alias("route"),
    )
    enriched = lookup(
        shared, lookup(class_stats, anchor_stats, "anchor"), _SEGMENT_CLASS_KEYS
    ).select(
        *(
            "row_key",
            "start",
            "stop",
            *_SEGMENT_CLASS_KEYS,
            "route",
            "own_route",
            "n_variants",
            "is_copied",
        ),
        (sort_key == F.col("first_lot")).alias("is_first"),
        (sort_key == F.col("last_lot")).alias("is_last"),
    )
    return materialize(enriched, "shared")


def _fetch_segment_bytes(
    texts: DataFrame, segments: DataFrame, *group_cols: str
) -> DataFrame:
    """Fetch the bytes of the merged segment ranges for each text and group."""
    ranges = _merge_spans_by_group(segments, "row_key", *group_cols).select(
        "row_key", *group_cols, F.inline("spans")
    )
    data = F.expr("substring(data, int(start) + 1, int(stop - start)) AS data")
    joined = join_details(texts, materialize(ranges, "stretches"), "row_key")
    return joined.select("row_key", *group_cols, "start", data)


def _merge_spans_by_group(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's spans into maximal ranges. A group must lie within a single text."""

    def merge(span_lists: pa.Array) -> pa.Array:
        group_offsets = np.repeat(
            np.arange(len(span_lists)) << 32, span_lists.value_lengths().to_numpy()
        )
        starts, stops = merge_spans(
            *(
                bound.to_numpy() + group_offsets
                for bound in span_lists.flatten().flatten()
            )
        )
        merged = pa.StructArray.from_arrays(
            [starts % 2**32, stops % 2**32], ["start", "stop"]
        )
        counts = np.bincount(starts >> 32, minlength=len(span_lists))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), merged)

    grouped = spans.groupBy(*group_cols).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return grouped.withColumn("spans", sliced_udf(merge, SPANS_SCHEMA)("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes before, between and after the sorted ``spans``."""

    def concat_gaps(text_bytes: Column) -> Column:
        def gap_after(span: Column, index: Column) -> Column:
            gap_stop = F.coalesce(
                F.get(spans, index + 1)["start"], F.length(text_bytes)
            )
            return _slice_bytes(text_bytes, span["stop"], gap_stop)

        prefix = _slice_bytes(text_bytes, F.lit(0), spans[0]["start"])
        return F.concat_ws("", prefix, F.transform(spans, gap_after)).cast("binary")

    return F.when(F.size(spans) > 0, let(data, concat_gaps)).otherwise(data)


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (stop - start).cast("int")).cast(
        "string"
    )


def _segment_batch(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch of text pieces into segments, yielding record batches of bounded size."""

    def to_record_batch(segments: list[tuple]) -> pa.RecordBatch:
        names = ["row_key", "start", "stop", "anchor", "n_hits", "digest"]
        row_indices, *fields = (
            np.array(segments, np.uint64).reshape(-1, len(names)).view(np.int64).T
        )
        return pa.record_batch([batch["row_key"].take(row_indices), *fields], names)

    segments = []
    for row_index, (offset, piece) in enumerate(
        zip(batch["start"].to_pylist(), batch["data"])
    ):
        data = piece.as_py()
        for start, stop, anchor, n_hits in _iter_segments(data, window, anchor_length):
            digest = xxhash.xxh3_64_intdigest(data[start:stop])
            segments.append(
                (row_index, offset + start, offset + stop, anchor, n_hits, digest)
            )
            if len(segments) == _SEGMENTS_PER_BATCH:
                yield to_record_batch(segments)
                segments = []
    yield to_record_batch(segments)


def _iter_segments(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, stop, anchor, n_hits)`` for each run of windows that share an anchor.

    ``n_hits`` is 2 if the anchor stays the same after one of its occurrences leaves the window, and
    1 otherwise. A segment can only repeat within itself in the first case.
    """
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_HASH_BATCH):
        hashes = _hash_substrings(
            data[base : base + _WINDOWS_PER_HASH_BATCH + window - 1], anchor_length
        )
        anchors = _reduce_sliding_windows(
            hashes, 1, window - anchor_length + 1, np.minimum
        )
        is_unchanged = anchors[1:] == anchors[:-1]
        recurring = set(
            anchors[1:][
                is_unchanged & (hashes[: len(is_unchanged)] == anchors[1:])
            ].tolist()
        )
        boundaries = [0, *(np.flatnonzero(~is_unchanged) + 1).tolist(), len(anchors)]
        for (run_start, run_stop), anchor in zip(
            pairwise(boundaries), anchors[boundaries[:-1]].tolist()
        ):
            for start in range(run_start, run_stop, _WINDOWS_PER_SEGMENT):
                stop = min(start + _WINDOWS_PER_SEGMENT, run_stop) + window - 1
                yield base + start, base + stop, anchor, 1 + (anchor in recurring)


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    return _reduce_sliding_windows(
        mix_bits(words), width, length, lambda left, right: mix_bits(left * 3 + right)
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _search_shard(pieces: pa.Table, segments: pa.Table, window: int) -> pa.Table:
    """Return the segment-relative spans covered by windows that occur more than once in ``pieces``."""
    data, offsets = flatten_bytes(pieces["data"].combine_chunks())
    symbols = np.insert(data.astype(np.int16), offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(symbols)

    bytes_to_separator = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        len(symbols)
    )
    is_repeated = (permuted_common_prefixes(symbols, suffix_array) >= window) & (
        bytes_to_separator >= window
    )
    is_repeated[suffix_array[:-1][is_repeated[suffix_array[1:]]]] = True
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )

    starts = _locate_segments(segments, pieces, offsets)
    stops = (
        starts + segments["stop"].to_numpy() - segments["start"].to_numpy() - window + 1
    )
    first_run = np.searchsorted(run_stops, starts, side="right")
    n_runs = np.searchsorted(run_starts, stops) - first_run
    segment_idx = np.repeat(np.arange(len(segments)), n_runs)
    run_idx = (
        first_run[segment_idx]
        + np.arange(len(segment_idx))
        - lengths_to_offsets(n_runs)[segment_idx]
    )
    begin = np.maximum(run_starts[run_idx] - starts[segment_idx], 0)
    end = (
        np.minimum(run_stops[run_idx], stops[segment_idx])
        - starts[segment_idx]
        + window
        - 1
    )
    class_keys = {
        name: segments[name].take(segment_idx) for name in _SEGMENT_CLASS_KEYS
    }
    return pa.table({**class_keys, "begin": begin, "end": end})


def _locate_segments(
    segments: pa.Table, pieces: pa.Table, offsets: np.ndarray
) -> np.ndarray:
    """Return each segment's offset in the concatenated pieces, which start at ``offsets``."""

    def encode_positions(table: pa.Table) -> np.ndarray:
        text_idx = (
            pc.index_in(table["row_key"], pieces["row_key"]).to_numpy().astype(np.int64)
        )
        return (text_idx << 32) + table["start"].to_numpy()

    piece_positions = encode_positions(pieces)
    segment_positions = encode_positions(segments)
    originals = np.flatnonzero(pieces["copy"].to_numpy() == 0)
    originals = originals[np.argsort(piece_positions[originals])]
    piece_idx = originals[
        np.searchsorted(piece_positions[originals], segment_positions, side="right") - 1
    ]
    return offsets[piece_idx] + segment_positions - piece_positions[piece_idx]
