"""Read and write run results as CSV and experiment reports as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import without_nan
from shelfcast.sources import files
from shelfcast.sources.headed_csv import CSV_OPTIONS, WRITE_OPTIONS
from shelfcast.sources.schemas import EXPERIMENT_REPORT, RUN_RESULTS


def write_run_results(results: DataFrame, directory: str) -> None:
    """Write results partitioned by data type, overwriting only the partitions in ``results``."""
    # Keep data_type in the files, because a partition directory name cannot represent every string.
    writer = RUN_RESULTS.conform(results).withColumn("data", F.col("data_type")).write
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").partitionBy(
        "data"
    )
    writer.csv(directory, mode="overwrite")


def read_run_results(spark: SparkSession, directory: str) -> DataFrame:
    """Read all stored results with their declared schema, converting NaN to null."""
    files.require_exists(spark, directory, RUN_RESULTS.name)
    # Use a nullValue that is never written, so only unquoted empty fields are read as null.
    reader = spark.read.options(**CSV_OPTIONS, nullValue="\0", recursiveFileLookup=True)
    results = reader.csv(
        files.escape_glob(directory),
        RUN_RESULTS.ddl,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return results.withColumns(
        {name: without_nan(name) for name in RUN_RESULTS.optional}
    )


def write_reports(reports: DataFrame, path: str) -> None:
    """Overwrite ``path`` with experiment reports in JSON Lines format."""
    reports.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read exported experiment reports with their nested sections."""
    files.require_exists(spark, path, EXPERIMENT_REPORT.name)
    return spark.read.json(
        files.escape_glob(path), EXPERIMENT_REPORT.ddl, mode="FAILFAST"
    )
