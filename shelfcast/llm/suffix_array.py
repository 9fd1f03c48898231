"""Linear-time suffix array and longest common prefix (LCP) construction for one shard, in NumPy.

The suffix array is built by induced sorting (SA-IS; Nong, Zhang and Chan, 2009). The permuted LCP
array is derived from the irreducible LCP values (Karkkainen, Manzini and Puglisi, 2009).
"""

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets

_PENDING = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, by text position.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    position. Only the remaining, irreducible positions are compared, four 16-bit symbols at a time.
    """
    n = len(symbols)
    padded = np.append(symbols.astype(np.uint16) + 1, np.zeros(4, np.uint16))
    predecessor = np.empty(n, np.int32)
    predecessor[order] = np.append(n, order)[:-1]
    positions = np.arange(n, dtype=np.int32)
    prev_symbols = padded[positions - 1]
    irreducible = np.flatnonzero(
        (prev_symbols != padded[predecessor - 1]) | (prev_symbols == 0)
    )

    packed = np.ndarray(n + 1, np.uint64, padded, strides=padded.strides)
    suffix_pos = irreducible.copy()
    pred_pos = predecessor[irreducible]
    for values, step in ((packed, 4), (padded, 1)):
        matching = np.arange(len(suffix_pos))
        while len(
            matching := matching[
                values[suffix_pos[matching]] == values[pred_pos[matching]]
            ]
        ):
            suffix_pos[matching] += step
            pred_pos[matching] += step
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = suffix_pos
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends in a sentinel (a unique smallest symbol)."""
    counts = np.bincount(text)
    if counts.max() == 1:
        order = np.empty(len(text), np.int32)
        order[lengths_to_offsets(counts)[text]] = np.arange(len(text))
        return order
    if len(counts) <= np.iinfo(np.int16).max:
        text = text.astype(np.int16)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    approx_order = _induced_sort(text, is_s_type, counts, lms_positions)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        approx_order[is_lms[approx_order]]
    ]
    return _induced_sort(
        text,
        is_s_type,
        counts,
        lms_positions[_sort_suffixes(_name(text, lms_positions, lms_order))],
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next one) rather than L-type.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length_idx = np.flatnonzero(lengths[1:] == lengths[:-1])
    offsets = lengths_to_offsets(lengths[same_length_idx])
    flat_idx = np.arange(offsets[-1], dtype=np.int32)
    left, right = (
        text[
            flat_idx
            + np.repeat(
                (starts[idx] - offsets[:-1]).astype(np.int32), lengths[same_length_idx]
            )
        ]
        for idx in (same_length_idx, same_length_idx + 1)
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length_idx + 1] = np.logical_or.reduceat(left != right, offsets[:-1])
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    n = len(text)
    bucket_offsets = lengths_to_offsets(counts)
    s_counts = np.bincount(text[is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - s_counts, s_counts]).reshape(-1)
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)

    # Suffix 0 induces nothing, so 0 also marks slots that stay empty.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append(
        order[::-1],
        n - bucket_offsets[1:],
        text[lms_positions[::-1]],
        lms_positions[::-1],
    )
    runs = _run_offsets(text)
    _scan(order, bucket_offsets[:-1].copy(), np.where(is_s_type, -1, text), runs)
    order[1:][is_s_slot[1:]] = _PENDING
    _scan(order[::-1], n - bucket_offsets[1:], np.where(is_s_type, text, -1), runs)
    return order


def _run_offsets(text: np.ndarray) -> np.ndarray:
    """Return the offset of each position within its run of equal symbols."""
    positions = np.arange(len(text), dtype=np.int32)
    return positions - np.maximum.accumulate(
        positions * np.append(True, text[1:] != text[:-1])
    )


def _scan(
    order: np.ndarray, heads: np.ndarray, suffix_buckets: np.ndarray, runs: np.ndarray
) -> None:
    """For each suffix ``i`` in ``order``, append suffix ``i - 1`` to its bucket, if it has one.

    All slots before the first pending one are final, so they are processed as one batch.
    """
    suffix_buckets[-1] = -1
    cursor, batch_size = 0, 1
    while cursor < len(order):
        batch = order[cursor : cursor + batch_size]
        if has_pending := batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        cursor = cursor + len(batch)
        batch_size = 2 * len(batch) + 1024
        prev_suffixes = batch - 1
        buckets = suffix_buckets[prev_suffixes]
        valid_idx = np.flatnonzero(buckets >= 0)
        _append(order, heads, buckets[valid_idx], prev_suffixes[valid_idx])
        if has_pending:
            _induce_bucket_runs(order, cursor, heads, suffix_buckets, runs)


def _induce_bucket_runs(
    order: np.ndarray,
    cursor: int,
    heads: np.ndarray,
    suffix_buckets: np.ndarray,
    runs: np.ndarray,
) -> None:
    """Fill the rest of the bucket at ``cursor`` in one vectorized step.

    Only the bucket's own unscanned suffixes can still add to it, each inducing the run of equal
    symbols that precedes it. The regular scan would interleave these runs round-robin, taking one
    iteration per symbol of the longest run.
    """
    bucket = suffix_buckets[order[cursor]]
    unscanned = order[cursor : heads[bucket]]
    if (run_lengths := runs[unscanned]).any():
        source_idx = np.repeat(np.arange(len(unscanned)), run_lengths)
        distance = (
            np.arange(1, len(source_idx) + 1)
            - lengths_to_offsets(run_lengths)[source_idx]
        )
        induced = (unscanned[source_idx] - distance)[distance.argsort(kind="stable")]
        order[heads[bucket] :][: len(induced)] = induced
        heads[bucket] += len(induced)
        suffix_buckets[induced] = -1


def _append(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, items: np.ndarray
) -> None:
    """Write items at their bucket heads, preserving input order, and advance the heads."""
    sort_idx = buckets.argsort(kind="stable")
    buckets = buckets[sort_idx].astype(np.intp)
    positions = np.arange(len(buckets))
    group_starts = positions.copy()
    group_starts[1:] *= buckets[1:] != buckets[:-1]
    order[heads[buckets] + positions - np.maximum.accumulate(group_starts)] = items[
        sort_idx
    ]
    np.add.at(heads, buckets, 1)
