"""Spark session setup, shared temporary storage and execution helpers."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(app_name: str = "shelfcast") -> SparkSession:
    """Get or create a session; master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    It may be unset only in local mode, where everything runs on a single machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    return files.TemporaryDirectory(spark, shared_folder(spark), label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and write it to a temporary Parquet table that survives executor loss."""
    return _materialize_to_parquet(
        df, create_temp_dir(df.sparkSession, label), df.sparkSession
    )


@contextmanager
def staged(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, reading it in ``spark`` if given."""
    spark = spark or df.sparkSession
    temp_dir = files.TemporaryDirectory(spark, shared_folder(spark), label)
    try:
        yield _materialize_to_parquet(df, temp_dir.path, spark)
    finally:
        temp_dir.remove()


def _materialize_to_parquet(
    df: DataFrame, output_dir: str, spark: SparkSession
) -> DataFrame:
    path = files.join(output_dir, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def create_arrow_table(records: Iterable[Mapping], ddl: str) -> pa.Table:
    """Build a small Arrow table from records and a DDL schema; missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(ddl)))


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Build a small DataFrame of aggregates or model parameters; missing fields are null."""
    return spark.createDataFrame(
        create_arrow_table(records, ddl), StructType.fromDDL(ddl)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, regardless of the current core count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the configured maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step whose output is much larger than its input.

    Adaptive query execution (AQE) sizes tasks by input bytes and would coalesce such a step into a
    few long-running tasks. An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def add_codegen_boundary(df: DataFrame) -> DataFrame:
    """Start a new generated method for downstream operators, leaving the rows unchanged.

    Whole-stage codegen fuses adjacent filters and projections into one method. The JVM is slow to
    JIT-compile long methods and interprets those over 8,000 bytes, which is about 20x slower.
    Exploding a constant array starts a new method with negligible overhead.
    """
    return df.selectExpr("*", "explode(array(0)) AS _").drop("_")


def with_large_expressions(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns whose expressions have dozens of terms, with a codegen boundary after each."""
    for name, column in columns.items():
        df = add_codegen_boundary(df.withColumn(name, column))
    return df


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class RowCounter:
    """Collects row counts at named observation points during an action, without an extra scan.

    Use the counts for reporting only: rows are counted again if Spark recomputes a stage.
    """

    def __init__(self) -> None:
        self._points: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """Return ``df`` with a row count observation attached."""
        observation = Observation()
        self._points[name] = (observation, df)
        return df.observe(observation, F.expr("count(*) AS n_rows"))

    def counts(self) -> dict[str, int]:
        """Return the row count for each observation point. Call this after the action has run."""
        counts = {}
        for name, (observation, df) in self._points.items():
            try:
                counts[name] = observation.get["n_rows"]
            except (KeyError, Py4JJavaError):
                # Spark drops observed metrics when it prunes a branch that contributes no rows.
                counts[name] = df.count()
        return counts
