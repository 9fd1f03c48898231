"""Upserts on plain Parquet with low write amplification."""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.joins import BROADCAST_ROWS, join_in_place, lookup
from shelfcast.runtime import shared_folder, staged, create_summary_df
from shelfcast.sources import files
from shelfcast.sources.bucketed import with_bucket_metadata, write_prepartitioned

# A directory is reused only once none of this many most recent versions references it.
MAX_RETAINED_VERSIONS = 3
ROWS_PER_FILE = 1 << 19
# A task can sort a bucket of this many rows without spilling.
ROWS_PER_BUCKET = 1 << 20
# Every layer is more than this many times as large as the next newer one.
_GROWTH_FACTOR = 2
_INDEX_FILE = "_layers.json"


class KeyedTable:
    """A Parquet table in which newer rows replace all older ones with the same non-null keys.

    Each upsert is appended as a layer, and reads resolve each key to the newest layer containing it
    (merge-on-read). A new layer is compacted with preceding layers that are not much larger. This
    keeps the layer count low, and each row is rewritten only a logarithmic number of times.

    Layers are sorted by the first key: chronologically if it is a date, otherwise by its hash.
    Lookups use each file's min/max range to skip files that cannot contain a requested value.

    If the first key is not skewed, the table can be created with ``n_buckets``. All layers are then
    hash-bucketed by that key, and stored rows are read, joined and merged without a shuffle.

    An upsert commits by replacing a small index file that lists the layers. A failure at any point
    leaves the previous version readable, and upserts are idempotent. New layers reuse the
    directories of compacted ones, which bounds storage. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        n_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._first_buckets = n_buckets

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        if files.exists(self.spark, files.join(self.path, "_buckets.json")):
            raise ValueError(
                f"{self.path} has the former bucket layout; rebuild it elsewhere"
            )
        return files.exists(self.spark, files.join(self.path, _INDEX_FILE))

    def read(self) -> DataFrame:
        """Return the current snapshot, valid for ``MAX_RETAINED_VERSIONS - 1`` more upserts."""
        index = self._index()
        return self._current(
            index, [self._scan(index, layer) for layer in index["layers"]]
        )

    def matching(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Semi-join the table with ``keys_df``, whose columns must be keys and include the first.

        Callers that later join on these keys can pass ``exact=False`` to save a shuffle. The result
        may then include rows for other keys, even stale ones.
        """
        index, join_keys = self._index(), keys_df.columns
        can_broadcast = (
            keys_df.agg(F.approx_count_distinct(F.xxhash64(*join_keys))).first()[0]
            <= BROADCAST_ROWS
        )
        cells = None
        if can_broadcast or index["is_dated"]:
            cells = sorted(
                keys_df.select(_cell(index)).distinct().toArrow()[0].to_pylist()
            )
        layers = [self._scan(index, layer, cells) for layer in index["layers"]]
        if can_broadcast:
            broadcast_keys = F.broadcast(keys_df.distinct())
            return self._current(
                index,
                [
                    layer.join(broadcast_keys, join_keys, "left_semi")
                    for layer in layers
                ],
            )
        rows = self._current(index, layers)
        join_fn = join_in_place if _buckets(index) else lookup
        if not exact:
            return rows
        return join_fn(
            rows, keys_df.distinct().hint("merge"), join_keys, "left_semi"
        ).select(rows.columns)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the table's buckets, so derived rows are written without a shuffle."""
        n_buckets = _buckets(self._index()) if self.exists() else self._first_buckets
        return rows.repartition(n_buckets, self.keys[0]) if n_buckets else rows

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert ``rows``, replacing existing rows whose keys appear in ``rows`` or ``replacing``."""
        entries = self.deal(rows).withColumn("_deleted", F.lit(False))
        if not self.exists():
            layout = {
                "keys": self.keys,
                "schema": entries.schema.toNullable().toDDL(),
                "is_dated": dict(rows.dtypes)[self.keys[0]] == "date",
                "n_buckets": self._first_buckets,
            }
            index = {**layout, "version": 0, "layers": [], "retired": []}
            self._add_layer(index, _partition_entries(index, entries), n_kept=0)
            return
        if replacing is not None:
            deleted_keys = self.deal(replacing.select(self.keys)).distinct()
            tombstones = deleted_keys.withColumn("_deleted", F.lit(True))
            entries = _union_bucketed([entries, tombstones], allowMissingColumns=True)
        with self._staged(entries) as staged_df:
            if n_rows := staged_df.count():
                self._merge(staged_df, n_rows)

    @contextmanager
    def _staged(self, entries: DataFrame) -> Iterator[DataFrame]:
        """Write entries to a temporary staging table, using this table's bucketing if it has any."""
        index = self._index()
        if not _buckets(index):
            with staged(entries, "upsert") as staged_df:
                yield staged_df
            return
        temp_dir = files.TemporaryDirectory(
            self.spark, shared_folder(self.spark), "upsert"
        )
        try:
            path = files.join(temp_dir.path, "rows")
            _write(index, _partition_entries(index, entries), path)
            staged_df = self.spark.read.schema(index["schema"]).parquet(
                files.escape_glob(path)
            )
            yield with_bucket_metadata(
                staged_df, path, index["keys"][0], _buckets(index)
            )
        finally:
            temp_dir.remove()

    def _current(self, index: dict, layers: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the newest layer that contains it, excluding tombstones.

        The keys of newer layers are broadcast only if their row count is small. Spark would decide
        by file size, which is misleading: millions of sorted keys compress to a few megabytes.
        """
        keys = index["keys"]
        entries = _union_with_layer_number(layers)
        if sum(layer["n_rows"] for layer in index["layers"][1:]) > BROADCAST_ROWS:
            entries = _get_latest_entries(entries, keys)
        elif len(layers) > 1:
            latest_layer_by_key = (
                _union_with_layer_number(layers[1:], 1)
                .groupBy(keys)
                .agg(F.max("_layer").alias("_last"))
            )
            entries = entries.join(F.broadcast(latest_layer_by_key), keys, "left")
            entries = entries.filter("_last IS NULL OR _layer = _last")
        columns = StructType.fromDDL(index["schema"]).names
        return entries.select(columns).filter("NOT _deleted").drop("_deleted")

    def _merge(self, staged_df: DataFrame, n_rows: int) -> None:
        index = self._index()
        retained_layers = list(index["layers"])
        dfs_to_merge = [staged_df]
        while (
            retained_layers and retained_layers[-1]["n_rows"] <= _GROWTH_FACTOR * n_rows
        ):
            n_rows += retained_layers[-1]["n_rows"]
            dfs_to_merge.insert(0, self._scan(index, retained_layers.pop()))
        if (
            not retained_layers
            and 0 < _GROWTH_FACTOR * _buckets(index) * ROWS_PER_BUCKET < n_rows
        ):
            index["n_buckets"] = math.ceil(n_rows / ROWS_PER_BUCKET)
        entries = _get_latest_entries(
            _partition_entries(index, _union_with_layer_number(dfs_to_merge)),
            ["_cell", *index["keys"]],
        )
        self._add_layer(
            index,
            entries if retained_layers else entries.filter("NOT _deleted"),
            len(retained_layers),
        )

    def _add_layer(self, index: dict, entries: DataFrame, n_kept: int) -> None:
        """Write ``entries`` as a new layer after the first ``n_kept`` layers and retire the rest."""
        version, layers, retired = (
            index["version"] + 1,
            index["layers"],
            index["retired"],
        )
        reusable_slots = [
            old
            for old in retired
            if version - old["last_version"] >= MAX_RETAINED_VERSIONS
        ]
        new_slot = {"slot": len(layers) + len(retired)}
        slot = max(reusable_slots, key=lambda old: old["n_rows"], default=new_slot)[
            "slot"
        ]

        _write(index, entries, self._folder(slot))
        written_df = self.spark.read.schema(index["schema"]).parquet(
            files.escape_glob(self._folder(slot))
        )
        by_file = written_df.select("_metadata.file_name", _cell(index)).groupBy(
            "file_name"
        )
        file_stats = by_file.agg(F.min("_cell"), F.max("_cell"), F.count("*")).collect()

        layer = {
            "slot": slot,
            "n_rows": sum(stats[-1] for stats in file_stats),
            "parts": file_stats,
        }
        retired = [old for old in retired if old["slot"] != slot] + [
            {
                "slot": old["slot"],
                "n_rows": old["n_rows"],
                "last_version": index["version"],
            }
            for old in layers[n_kept:]
        ]
        index |= {
            "version": version,
            "layers": [*layers[:n_kept], layer],
            "retired": retired,
        }
        files.write_text(
            self.spark, files.join(self.path, _INDEX_FILE), json.dumps(index)
        )

    def _index(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return json.loads(
            files.read_text(self.spark, files.join(self.path, _INDEX_FILE))
        )

    def _scan(
        self, index: dict, layer: dict, cells: list[int] | None = None
    ) -> DataFrame:
        """Read a layer, skipping files that cannot contain any of the sorted ``cells``, if given."""
        paths = [
            files.escape_glob(files.join(self._folder(layer["slot"]), name))
            for name, min_cell, max_cell, _ in layer["parts"]
            if cells is None
            or bisect_left(cells, min_cell) < bisect_right(cells, max_cell)
        ]
        if not paths:
            return create_summary_df(self.spark, [], index["schema"])
        entries = self.spark.read.schema(index["schema"]).parquet(*paths)
        if cells is not None or not _buckets(index):
            return entries
        return with_bucket_metadata(
            entries, self._folder(layer["slot"]), index["keys"][0], _buckets(index)
        )

    def _folder(self, slot: int) -> str:
        return files.join(self.path, f"slot={slot}")


def _buckets(index: dict) -> int:
    return index.get("n_buckets") or 0


def _cell(index: dict) -> Column:
    """Map the first key to a bounded clustering value (cell): its epoch day or 20 bits of its hash.

    Each bucket covers a disjoint range of cells.
    """
    first_key = index["keys"][0]
    if n_buckets := _buckets(index):
        cells_per_bucket = math.ceil(2**20 / n_buckets)
        cell = F.pmod(F.hash(first_key), n_buckets) * cells_per_bucket + F.pmod(
            F.xxhash64(first_key), cells_per_bucket
        )
    else:
        cell = (
            F.unix_date(first_key)
            if index["is_dated"]
            else F.shiftright(F.xxhash64(first_key), 44)
        )
    return F.coalesce(cell, F.lit(0)).alias("_cell")


def _partition_entries(index: dict, entries: DataFrame) -> DataFrame:
    """Add ``_cell`` and repartition to the layer layout. Already bucketed input is not shuffled."""
    entries_with_cell = entries.select("*", _cell(index))
    if _buckets(index):
        return entries_with_cell.repartition(_buckets(index), index["keys"][0])
    return entries_with_cell.repartitionByRange("_cell", *index["keys"])


def _write(index: dict, partitioned_df: DataFrame, directory: str) -> None:
    sort_cols = ["_cell", *index["keys"]]
    options = {"maxRecordsPerFile": ROWS_PER_FILE, "compression": "zstd"}
    if _buckets(index):
        write_prepartitioned(
            partitioned_df,
            directory,
            index["keys"][0],
            _buckets(index),
            sort_cols,
            **options,
        )
    else:
        partitioned_df.sortWithinPartitions(sort_cols).write.options(**options).parquet(
            directory, "overwrite"
        )


def _union_bucketed(parts: list[DataFrame], **options: bool) -> DataFrame:
    """Union DataFrames while preserving their bucketing, which requires unqualified column names."""
    unqualified_dfs = (part.toDF(*part.columns) for part in parts)
    return reduce(partial(DataFrame.unionByName, **options), unqualified_dfs)


def _union_with_layer_number(layers: list[DataFrame], start: int = 0) -> DataFrame:
    return _union_bucketed(
        [df.withColumn("_layer", F.lit(n)) for n, df in enumerate(layers, start)]
    )


def _get_latest_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Keep each key's entries from its newest layer. Entries with a null in any key are all kept."""
    latest_layer = F.max("_layer").over(Window.partitionBy(keys))
    keep_condition = reduce(or_, map(F.isnull, keys), F.expr("_layer = _last"))
    return (
        entries.withColumn("_last", latest_layer)
        .filter(keep_condition)
        .drop("_layer", "_last")
    )
