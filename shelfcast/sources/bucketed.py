"""Read and write bucketed Parquet tables so that per-key operations avoid a shuffle.

Spark gets bucketing metadata only from its catalog, and the in-memory catalog is lost when the
application exits. The bucket spec is therefore saved in a sidecar file, and a table is registered
only while it is being written or opened. Other tools see plain Parquet, as do sessions with a
shared metastore, which is never modified.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import get_shuffle_partitions
from shelfcast.sources import files
from shelfcast.sources.parquet import create_overwrite_writer, write_parquet

_LAYOUT_FILE = "_layout.json"
# Set to false so Spark does not treat brackets or asterisks in a table location as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5,}\.[^/]*$")


def write_bucketed(rows: DataFrame, path: str, key: str, order: str) -> DataFrame:
    """Overwrite ``path`` with one sorted file per bucket of ``key`` and return the written rows.

    The bucket count matches the shuffle partition count, so rows already partitioned by ``key``
    stay in the same partition.
    """
    spark = rows.sparkSession
    if not _uses_in_memory_catalog(spark):
        return write_parquet(rows, path)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    bucket_spec = {
        "key": key,
        "order": order,
        "n_buckets": min(get_shuffle_partitions(spark), max_buckets),
    }
    writer = create_overwrite_writer(
        rows.repartition(bucket_spec["n_buckets"], key), path
    )
    writer = (
        writer.bucketBy(bucket_spec["n_buckets"], key)
        .sortBy(key, order)
        .option(_GLOB_PATHS_OPTION, False)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.get_absolute_path(spark, path)
        )
        written_df = spark.table(table_name)
    if not written_df.inputFiles():
        # Empty buckets produce no files, but readers need at least one to infer the schema.
        return write_parquet(rows.limit(0), path)
    files.write_text(spark, files.join(path, _LAYOUT_FILE), json.dumps(bucket_spec))
    return written_df


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, applying any saved bucket spec unless it has non-bucketed files."""
    df = spark.read.parquet(files.escape_glob(path))
    layout_file = files.join(path, _LAYOUT_FILE)
    if not files.exists(spark, layout_file):
        return df
    bucket_spec = json.loads(files.read_text(spark, layout_file))
    clause_template = "CLUSTERED BY (`{key}`) SORTED BY (`{key}`, `{order}`) INTO {n_buckets:d} BUCKETS"
    return _read_as_bucketed_table(df, path, clause_template.format(**bucket_spec))


def write_prepartitioned(
    rows: DataFrame,
    path: str,
    key: str,
    n_buckets: int,
    order: Sequence[str],
    **options: object,
) -> None:
    """Overwrite a table's dedicated subdirectory with rows already partitioned by bucket."""
    spark = rows.sparkSession
    if not _uses_in_memory_catalog(spark):
        rows.sortWithinPartitions(*order).write.options(**options).parquet(
            path, mode="overwrite"
        )
        return
    writer = rows.write.options(**options).bucketBy(n_buckets, key).sortBy(*order)
    with _temp_table_name(spark) as table_name:
        writer = writer.option(_GLOB_PATHS_OPTION, False)
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=files.get_absolute_path(spark, path),
        )


def with_bucket_metadata(
    rows: DataFrame, path: str, key: str, n_buckets: int
) -> DataFrame:
    """Attach bucket metadata to ``rows`` if the underlying files are bucketed.

    ``rows`` must be the full table that ``write_prepartitioned`` wrote to ``path``.
    """
    return _read_as_bucketed_table(
        rows, path, f"CLUSTERED BY (`{key}`) INTO {n_buckets:d} BUCKETS"
    )


def _read_as_bucketed_table(
    rows: DataFrame, path: str, bucket_clause: str
) -> DataFrame:
    spark = rows.sparkSession
    if not (
        _uses_in_memory_catalog(spark)
        and all(map(_BUCKET_FILE_PATTERN.search, rows.inputFiles()))
    ):
        return rows
    location = json.dumps(files.get_absolute_path(spark, path), ensure_ascii=False)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({rows.schema.toDDL()}) USING parquet {bucket_clause}"
            f" OPTIONS ({_GLOB_PATHS_OPTION} false) LOCATION {location}"
        )
        return spark.table(table_name)


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table leaves its files intact, and existing DataFrames remain valid.
    """
    table_name = f"spark_catalog.default.shelfcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
