"""Run streaming queries that upsert into keyed tables.

Orders reach their final status weeks after purchase and reviews arrive months late, so there is no
watermark and late data is never dropped. State therefore grows with the number of keys and is kept
off-heap in RocksDB. Each micro-batch upserts the current totals of its changed keys rather than
increments, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.runtime import staged
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import TableSchema

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table, which can be read at any time."""

    query: StreamingQuery
    table: KeyedTable

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` using the given schema."""
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def open_keyed_table(
    stream_df: DataFrame, output_dir: str, name: str, *keys: str
) -> KeyedTable:
    """Open the keyed table ``name`` in a stream's output directory."""
    return KeyedTable(stream_df.sparkSession, files.join(output_dir, name), keys)


def start_upsert_stream(
    table: KeyedTable,
    updates_df: DataFrame,
    interval: str | None = None,
    batch_handler: Callable[[DataFrame], None] | None = None,
) -> StreamingTable:
    """Start a query that upserts each micro-batch into ``table`` or passes it to ``batch_handler``.

    With a trigger ``interval`` such as '1 minute' the query keeps running; without one it processes
    the available data and stops. Either way a restart resumes from the checkpoint next to the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch outside the stream's own session so that AQE can split skewed keys.
        with staged(batch_df, "batch", table.spark) as staged_df:
            (batch_handler or table.upsert)(staged_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_default_conf(table.spark, _STATE_STORE_CONF):
        return StreamingTable(
            writer.start(checkpointLocation=f"{table.path}_checkpoint"), table
        )


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys; a query started in the block keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
