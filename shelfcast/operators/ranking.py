"""Exact ranks within groups of any size.

A window function sorts each group in a single task. This module distributes the sort across range
partitions instead, and computes each group's per-partition offset from a small table of row counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.runtime import materialize, get_shuffle_partitions


def sort_into_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, adding a ``block`` number and a consecutive ``block_row``.

    Blocks are range partitions of roughly equal size, numbered in sort order. Their boundaries are
    sampled, so the result is materialized to give all downstream readers the same boundaries.
    """
    sort_exprs = [F.asc_nulls_last(name) for name in order_cols]
    # Break ties by input partition ID, which also spreads heavily duplicated keys across blocks.
    blocks = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_exprs, "_source"
        )
        .sortWithinPartitions(*sort_exprs)
        .withColumn("block", F.spark_partition_id())
        .withColumn("block_row", F.monotonically_increasing_id())
    )
    return materialize(blocks.drop("_source"), "sorted")


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Rows are sorted ascending with nulls last; ties are broken arbitrarily.
    """
    blocks = sort_into_blocks(df, [*group_cols, *order_cols])
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("n_rows").over(group_window.orderBy("block")) - F.col(
        "n_rows"
    )
    offsets = (
        blocks.groupBy("block", *group_cols)
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(block_row) AS first_row"))
        .select(
            *(F.expr(f"{name} AS _{name}") for name in ("block", *group_cols)),
            (preceding_rows - F.col("first_row")).alias("_offset"),
            F.sum("n_rows").over(group_window).alias("group_size"),
        )
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _{name}" for name in ("block", *group_cols))
    )
    return blocks.join(broadcast_if_small(offsets), join_condition).selectExpr(
        *df.columns, "block_row + _offset + 1 AS position", "group_size"
    )
