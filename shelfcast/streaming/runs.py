"""Streaming error metrics and status for training runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.operators.evaluation import (
    HEADLINE_METRICS,
    RUN_SPLIT_KEYS,
    is_valid_output,
)
from shelfcast.operators.run_logs import NORMAL_RANGES, Ranges, run_status
from shelfcast.settings import FORECAST_HORIZON
from shelfcast.streaming.runner import (
    StreamingTable,
    open_keyed_table,
    start_upsert_stream,
)


def track_forecast_metrics(
    outputs: DataFrame,
    output_dir: str,
    interval: str | None = None,
    horizon: int = FORECAST_HORIZON,
) -> StreamingTable:
    """Maintain error metrics per run and split from predictions deduplicated by ``output_id``."""
    flagged_df = outputs.withColumn("usable", is_valid_output(horizon)).selectExpr(
        "output_id",
        *RUN_SPLIT_KEYS,
        "usable",
        *(
            f"IF(usable, {name}, NULL) AS {name}"
            for name in ("prediction", "target_sales")
        ),
    )
    metrics_df = (
        deduplicate_before_shuffle(flagged_df)
        .dropDuplicates(["output_id"])
        .groupBy(*RUN_SPLIT_KEYS)
        .agg(
            F.expr("count_if(usable) AS n_examples"),
            F.expr("count_if(NOT usable) AS n_rejected"),
            *ErrorMetrics(horizon=horizon).named(*HEADLINE_METRICS),
        )
    )
    table = open_keyed_table(outputs, output_dir, "forecast_metrics", *RUN_SPLIT_KEYS)
    return start_upsert_stream(table, metrics_df, interval)


def track_run_status(
    log: DataFrame,
    output_dir: str,
    interval: str | None = None,
    ranges: Ranges = NORMAL_RANGES,
) -> StreamingTable:
    """Maintain progress, latest losses, best validation error and alerts per run from its logs."""
    table = open_keyed_table(log, output_dir, "run_status", "run_id")
    return start_upsert_stream(table, run_status(log, ranges), interval)


def deduplicate_before_shuffle(outputs: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by ``output_id`` so duplicates do not skew one shuffle task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["output_id"].dictionary_encode(null_encoding="encode")
            _, first_indices = np.unique(ids.indices.to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return outputs.mapInArrow(deduplicate_batches, outputs.schema)
