"""Detect and redact credentials with regex rules and a conditional random field (CRF).

The rules always match three common formats. The CRF assigns a BIO tag (begin, inside, outside) to
every token to detect secrets the rules miss: bearer tokens, passwords in URLs and prose, vendor
keys and private key blocks. Scanning does not require a shuffle.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import lengths_to_offsets, sliced_udf
from shelfcast.llm.crf import ChainCrf
from shelfcast.llm.frames import rename_conflicting_columns
from shelfcast.llm.secret_features import N_FEATURE_VALUES, Tokens

# (kind, start, end), where the range is half-open and measured in code points.
Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Maps each kind to its regex and the minimum length of the last capture group.
RULES = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
MIN_PROBABILITY = 0.9

_SLICE_BYTES = 512 << 10
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def fit_secret_tagger(
    labelled_df: DataFrame, max_rows: int = 4000, n_steps: int = 50
) -> ChainCrf:
    """Train the CRF for ``n_steps`` steps on each row's full ``text`` and its ``secrets`` spans.

    At most ``max_rows`` rows are sampled, by a hash of the text and spans. Null ``secrets`` are
    treated as empty, and a tagger trained on no rows tags nothing.
    """
    ordered_df = labelled_df.select("text", "secrets").orderBy(
        F.xxhash64("text", "secrets")
    )
    sample = ordered_df.limit(max_rows).toArrow()
    tokens = Tokens.of(sample["text"].combine_chunks())
    _, starts, stops = tokens.locate(tokens.starts, tokens.stops)
    token_offsets = lengths_to_offsets(tokens.counts)
    tags = np.full(len(starts), OUTSIDE)
    for lo, hi, spans in zip(
        token_offsets, token_offsets[1:], sample["secrets"].to_pylist()
    ):
        for span in spans or []:
            overlaps_span = (stops[lo:hi] > span["start"]) & (
                starts[lo:hi] < span["end"]
            )
            token_idx = lo + np.flatnonzero(overlaps_span)
            tags[token_idx[:1]], tags[token_idx[1:]] = BEGIN, INSIDE
    features = list(tokens.features())
    return ChainCrf.fit(
        features, N_FEATURE_VALUES, tags, len(TAGS), tokens.counts, n_steps
    )


def scan_secrets(
    docs_df: DataFrame, tagger: ChainCrf, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a ``secrets`` column of spans, each with ``kind``, ``start`` and ``end`` in code points.

    Spans are sorted by start, with ties in ``RULES`` order and CRF spans last. Rule spans may
    overlap. A CRF span is dropped if a rule span contains it, or if the mean probability that its
    tokens are secret is below ``min_probability``.

    Texts are scanned in full, in time and memory linear in their length. Null and empty texts have
    no spans. Only ``text`` is read, duplicate rows get the same spans, and empty input gives empty
    output. An existing ``secrets`` column is renamed to ``input_secrets``.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return spans_to_arrow(find_secrets(texts, tagger, min_probability))

    secrets_col = sliced_udf(scan_batch, SPANS_SCHEMA, _SLICE_BYTES)("text")
    return rename_conflicting_columns(docs_df, "secrets").withColumn(
        "secrets", secrets_col
    )


def redact_secrets(
    docs_df: DataFrame,
    tagger: ChainCrf,
    placeholder: str = "[SECRET]",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` detects in ``text``, leaving the rest unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, find_secrets(texts, tagger, min_probability))
        redacted = [
            _replace(t.as_py(), spans, placeholder) if spans else None
            for t, spans in text_spans
        ]
        return pa.array(redacted, pa.string())

    redacted_col = sliced_udf(redact_batch, "string", _SLICE_BYTES)("text")
    return docs_df.withColumn("text", F.coalesce(redacted_col, "text"))


def find_secrets(
    texts: pa.Array, tagger: ChainCrf, min_probability: float = MIN_PROBABILITY
) -> list[list[Span]]:
    """Return the sorted secret spans for each text in a batch."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(f"({pattern})" for pattern, _ in RULES.values())
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        spans_by_row[row] = find_rule_spans(texts[row].as_py())
    for row, start, end in zip(*_predict_spans(texts, tagger, min_probability)):
        spans_by_row[row].append((TAGGED_KIND, int(start), int(end)))
    return [_sort_and_filter_spans(spans) for spans in spans_by_row]


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span())
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match.groups()[-1]) >= min_length
    ]


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert lists of spans to an Arrow array matching ``SPANS_SCHEMA``."""
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _predict_spans(
    texts: pa.Array, tagger: ChainCrf, min_probability: float
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each decoded span that meets ``min_probability``."""
    tokens = Tokens.of(texts)
    features = list(tokens.features())
    token_offsets = lengths_to_offsets(tokens.counts)
    tags = tagger.decode(features, tokens.counts)
    continues_span = np.append((tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False)
    continues_span[token_offsets] = False
    first_idx = np.flatnonzero((tags != OUTSIDE) & ~continues_span[:-1])
    last_idx = np.flatnonzero((tags != OUTSIDE) & ~continues_span[1:])

    # Marginals are slower than decoding, so compute them only for the few texts that have a span.
    has_span = np.diff(np.searchsorted(first_idx, token_offsets)) > 0
    token_mask = np.repeat(has_span, tokens.counts)
    outside_prob = np.zeros(len(tags))
    marginals, _ = tagger.expectations(
        (f[token_mask] for f in features), tokens.counts[has_span]
    )
    outside_prob[token_mask] = marginals[OUTSIDE]
    cum_outside = np.append(0, outside_prob.cumsum())
    is_confident = (
        1
        - (cum_outside[last_idx + 1] - cum_outside[first_idx])
        / (last_idx + 1 - first_idx)
        >= min_probability
    )
    return tokens.locate(
        tokens.starts[first_idx[is_confident]], tokens.stops[last_idx[is_confident]]
    )


def _sort_and_filter_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            filtered_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return filtered_spans


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not parts:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
