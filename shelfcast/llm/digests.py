"""Per-group checksums for comparing two runs without a row-by-row diff."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.runtime import repartition_by_keys

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_GROUPS_PER_BATCH = 10_000


def concat_sha256_by_group(
    df: DataFrame, group_col: str, order_col: str, text: Column, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each group's non-null texts, sorted and joined by ``separator``.

    SHA-256 is sequential, so a group cannot be split across tasks. Rows are sorted externally and
    streamed through the hash, so no task holds an entire group in memory.
    """
    parts_df = df.where(text.isNotNull()).select(
        group_col, order_col, text.cast("binary").alias("data")
    )
    parts_df = (
        repartition_by_keys(parts_df, group_col)
        .sortWithinPartitions(group_col, order_col)
        .drop(order_col)
    )
    output_schema = parts_df.selectExpr(group_col, "'' AS sha256").schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    separator_bytes = separator.encode()

    def hash_group(group_rows: Iterable[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, data) in enumerate(group_rows):
            hasher.update(separator_bytes + data if i else data)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            {group_col: key, "sha256": hash_group(group)}
            for key, group in groupby(rows, itemgetter(0))
        )
        for records in batched(digests, _GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return parts_df.mapInArrow(hash_partition, output_schema)
