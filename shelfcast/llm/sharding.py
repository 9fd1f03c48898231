"""Sharding by hierarchical weighted rendezvous hashing, based on CRUSH (Weil et al., 2006).

Each row is assigned a region, then a rack, then a shard. At each level, the row's key is hashed to
an exponential arrival time per child, with the child's weight as the rate, and the earliest child
is selected. A draw depends only on the key and the child, so changing a weight moves rows only
into, out of or within the subtrees that contain it.

The last region may have vacant shard positions. These get draws like real shards, and a parent
whose earliest child is vacant is delayed until its earliest real child. The exponential
distribution is memoryless, so shares stay exactly proportional to weights, and filling the next
position moves rows only into the new shard, at any shard count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import rename_conflicting_columns, unique_column_name
from shelfcast.operators.ranking import with_position

LEVELS = ("region", "rack", "shard")
_FRACTION_BITS = 52


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of weighted shards, grouped in order into racks and then into regions.

    ``planned_weight`` is the expected weight of shards added later.
    """

    weights: tuple[float, ...]
    shards_per_rack: int = 4
    racks_per_region: int = 4
    planned_weight: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (self.shards_per_rack, self.racks_per_region, self.planned_weight)
        if not self.weights or min(*self.weights, *sizes) <= 0:
            raise ValueError(
                "a tree needs at least one shard, and positive weights and sizes"
            )

    @classmethod
    def uniform(cls, n_shards: int, **kwargs) -> "ShardTree":
        """Create a tree of equally weighted shards."""
        return cls((1.0,) * n_shards, **kwargs)

    def choose(self, key: Column, level: int, parent: Column) -> Column:
        """Return the index of the child of ``parent`` selected at ``level``. The root is parent 0."""
        last_node = self._last(level)
        delay = self._delay(key, level)
        candidates = []
        for i in range(self._fanout(level)):
            node = parent * self._fanout(level) + i
            node_delay = (
                F.when(node < last_node, 0.0)
                .when(node == last_node, delay)
                .otherwise(math.inf)
            )
            arrival_time = self._draw(key, level, node) + node_delay
            candidates.append(F.struct(arrival_time.alias("time"), node.alias("node")))
        return F.array_min(F.array(*candidates))["node"]

    def _draw(self, key: Column, level: int, node: Column) -> Column:
        key_hash = F.xxhash64(F.lit(self.seed), F.lit(level), node, key)
        uniform = (
            F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        weights_sql = ", ".join(f"{weight!r}D" for weight in self._node_weights(level))
        return -F.ln(uniform) / F.expr(f"array({weights_sql})")[node]

    def _delay(self, key: Column, level: int) -> Column:
        """Return the delay added to the draw of a level's last node to skip its vacant positions."""
        if len(self.weights) % self._span(level) == 0:
            return F.lit(0.0)
        child_level = level + 1
        first_child = self._last(level) * self._fanout(child_level)
        draws = [
            self._draw(key, child_level, F.lit(first_child + i))
            for i in range(self._fanout(child_level))
        ]
        *full_child_draws, last_draw = draws[
            : self._last(child_level) - first_child + 1
        ]
        occupied_times = F.array(
            *full_child_draws, last_draw + self._delay(key, child_level)
        )
        return F.array_min(occupied_times) - F.array_min(F.array(*draws))

    def _span(self, level: int) -> int:
        """Return the number of shard positions under one node at ``level``."""
        return (self.racks_per_region * self.shards_per_rack, self.shards_per_rack, 1)[
            level
        ]

    def _last(self, level: int) -> int:
        return (len(self.weights) - 1) // self._span(level)

    def _fanout(self, level: int) -> int:
        return (self._last(0) + 1, self.racks_per_region, self.shards_per_rack)[level]

    def _node_weights(self, level: int) -> list[float]:
        padded_weights = [
            *self.weights,
            *[self.planned_weight] * (-len(self.weights) % self._span(0)),
        ]
        span = self._span(level)
        return [
            float(sum(padded_weights[i : i + span]))
            for i in range(0, len(padded_weights), span)
        ]


def with_shard_location(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", prefix: str = ""
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, prefixed with ``prefix``, without a shuffle.

    Placement depends only on the key and the tree, so texts may be null or of any length. Rows with
    equal keys share a shard, as do all rows with a null key. Empty input gives empty output. An
    input column that conflicts with an output name, even the key, is renamed to ``input_<name>``.
    """
    renamed_schema = rename_conflicting_columns(
        df, *(prefix + name for name in LEVELS)
    ).schema
    located_df = df.select(
        F.col(key).alias("key"), F.struct("*").cast(renamed_schema).alias("row")
    )
    parent, row = F.lit(0), F.col("row")
    for level, name in enumerate(LEVELS):
        # explode() gives each level its own codegen method, keeping it small enough to compile.
        child = F.explode(F.array(tree.choose(F.col("key"), level, parent)))
        located_df = located_df.withColumn(name, child)
        parent = F.col(name)
        row = row.withField(prefix + name, parent)
    return located_df.select(row.alias("row")).select("row.*")


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Apply ``with_shard_location`` and add a consecutive, zero-based ``slot`` within each shard.

    Slots are ordered by key, nulls last, with ties broken by a content hash. They are computed over
    range partitions, so a shard never has to pass through a single task. An existing ``slot``
    column is renamed to ``input_slot``.
    """
    content_hash = F.xxhash64(F.col("row").cast("string")).alias("content")
    temp_key = unique_column_name(df, "_key")
    located_df = with_shard_location(
        rename_conflicting_columns(df.withColumn(temp_key, F.col(key)), "slot"),
        tree,
        temp_key,
    )
    packed_df = located_df.selectExpr(
        "shard", f"{temp_key} AS key", f"struct(* EXCEPT ({temp_key})) AS row"
    )
    ranked_df = with_position(
        packed_df.select("*", content_hash), ["shard"], ["key", "content"]
    )
    row = F.col("row").withField("slot", F.col("position") - 1)
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, tree: ShardTree, output_dir: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new ``output_dir`` as Parquet, partitioned by region, rack and shard.

    Adaptive query execution splits large shards across several tasks and files. Input columns that
    conflict with the partition columns are written as ``input_<name>``.
    """
    located_df = with_shard_location(df, tree, key).hint("rebalance", "shard")
    located_df.write.partitionBy(*LEVELS).parquet(output_dir)
