"""Build a trie of conversation prefixes using van Emde Boas recursion.

Turns in a shared prefix only need to be stored, or run through a model, once. The trie shows where
conversations diverge and how much prefix sharing saves.

To build tries of a given height, every sequence is split at half that height, and its lower half is
attached to the node id of the prefix above the split. The upper trie and all lower forests are then
tries of half the height, so one recursive call builds them together. The totals of the lower
subtrees are then propagated to their ancestors. Recursion depth is logarithmic in the trie depth.

A sequence is stored as one narrow row per turn. Its node id is the XOR of 128-bit hashes of its
turns and their depths (Zobrist, 1970), which tasks can aggregate in any order. Similarly, each
conversation in a node carries a partial sum of the node's totals, so a prefix shared by all
conversations does not become a hot key.

An attacker who knows the hashes could construct two conversations with the same node id. Every
build therefore uses new random salts, and node ids are only meaningful within their own trie.
"""

import secrets
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.conversations import content_digest, rank_turns
from shelfcast.llm.frames import utf8_bytes
from shelfcast.operators.joins import lookup
from shelfcast.runtime import materialize, repartition_by_keys

_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_NODE_ID_PARTS = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node is identified by ``node`` and represents the first ``depth`` turns of ``conv_id``, the
    smallest id among its ``n_convs`` conversations. It also has ``parent_conv_id``, ``n_children``
    and the ``n_tokens`` of its last turn. ``n_leaves`` and ``saved_tokens`` are totals over its
    subtree, in which each node saves ``(n_convs - 1) * n_tokens`` tokens.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    local_height: int = 1024,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, including the empty prefix.

    Turns are compared by role and text. ``n_tokens`` is a turn's token count, by default its bytes.
    ``conversations`` may supply additional ids, which have no turns and terminate at the root.

    Turns are ordered by turn number, nulls first, with ties broken by role and then text. A null
    role or text is treated as empty, long texts are compared in full, and duplicate rows count as
    separate turns. Null ids form a single conversation that sorts last. Other columns are ignored
    regardless of name, and input with no conversations gives no nodes. ``local_height`` limits how
    many turns of a conversation are grouped in one task; it must be a power of two and does not
    affect the result.
    """
    if local_height < 1 or local_height.bit_count() != 1:
        raise ValueError(f"local_height must be a power of two, got {local_height}")
    n_tokens = (
        F.length(utf8_bytes("text"))
        if n_tokens is None
        else F.coalesce(n_tokens, F.lit(0))
    )
    turn_columns = {"content": content_digest(), "n_tokens": n_tokens.cast("long")}
    ranked_turns = rank_turns(turns, local_height, **turn_columns)
    height = 1 << (ranked_turns.agg(F.max("n_turns")).first()[0] or 0).bit_length()
    steps = _steps(ranked_turns, conversations)
    local_height = min(local_height, height)
    rooted_steps = steps.withColumn("above", _name(lambda part: F.lit(0).cast("long")))
    banded_steps = rooted_steps.withColumn("band", F.expr(f"depth div {local_height}"))
    nodes, ends, partial_totals = _build_tries(
        _Sequences(banded_steps, local_height), height
    )
    return PrefixTrie(_build_node_summary(nodes, partial_totals.all_steps()), ends)


@dataclass(frozen=True)
class _Sequences:
    """The steps of all conversations, grouped into sequences of the height currently being built.

    Sequences up to ``local_height`` fit in one ``band``, so those levels share a shuffle and a sort.
    Taller ones use an aggregation and a join, with conversations too short to split set aside in
    ``resting``.
    """

    steps: DataFrame
    local_height: int
    resting: DataFrame | None = None
    is_sorted: bool = False

    def all_steps(self) -> DataFrame:
        """Return all steps, including those set aside in ``resting``."""
        steps = self.steps.drop(*self._sides(2))
        return steps if self.resting is None else steps.unionByName(self.resting)

    def revised(
        self,
        height: int,
        aggregates: Mapping[str, Column],
        updates: Mapping[str, Column],
    ) -> "_Sequences":
        """Apply column ``updates``, which may reference per-sequence ``aggregates``, to every step."""
        if height <= self.local_height:
            window = Window.partitionBy("conv_id", "band", *self._sides(height))
            window_aggs = {name: agg.over(window) for name, agg in aggregates.items()}
            steps = (
                self._sorted_steps()
                .withColumns(window_aggs)
                .withColumns(updates)
                .drop(*aggregates)
            )
            return _Sequences(steps, self.local_height, is_sorted=True)
        if self.resting is None:
            all_steps = materialize(self.all_steps(), "steps")
            is_long = F.col("n_turns") >= self.local_height
            by_length = _Sequences(
                all_steps.filter(is_long), self.local_height, all_steps.filter(~is_long)
            )
            return by_length.revised(height, aggregates, updates)
        sequence_index = F.expr(f"depth div {height} AS number")
        steps = self.steps.withColumn("sequence", F.struct("conv_id", sequence_index))
        totals = steps.groupBy("sequence").agg(
            *(aggregates[name].alias(name) for name in aggregates)
        )
        steps = (
            lookup(steps, totals, "sequence")
            .withColumns(updates)
            .drop("sequence", *aggregates)
        )
        return replace(self, steps=materialize(steps, "steps"))

    def _sides(self, height: int) -> dict[str, Column]:
        """Return one column per split, from a full band down to ``height``, giving each step's half."""
        bits = reversed(
            range(height.bit_length() - 1, self.local_height.bit_length() - 1)
        )
        return {f"side_{bit}": F.getbit("depth", F.lit(bit)) for bit in bits}

    def _sorted_steps(self) -> DataFrame:
        """Sort the steps so that every local level's window keys are a prefix of the sort order."""
        if self.is_sorted:
            return self.steps
        steps = repartition_by_keys(self.all_steps(), "conv_id", "band").withColumns(
            self._sides(2)
        )
        return steps.sortWithinPartitions("conv_id", "band", *self._sides(2))


def _steps(ranked_turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, starting at 0, with the turn's hash as ``symbol``."""
    lengths = ranked_turns.filter("position = 1").select("conv_id", "n_turns")
    if conversations is not None:
        lengths = lengths.union(conversations.selectExpr("conv_id", "0L"))
        lengths = lengths.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    steps = ranked_turns.selectExpr(
        "conv_id", "n_turns", "position AS depth", "n_tokens", "content"
    )
    steps = steps.union(
        lengths.selectExpr("conv_id", "n_turns", "0L", "0L", "binary('')")
    )
    turn_hash = _name(
        lambda _: F.xxhash64(F.lit(secrets.token_hex(8)), "depth", "content")
    )
    return steps.withColumn("symbol", turn_hash).drop("content")


def _build_tries(
    sequences: _Sequences, height: int
) -> tuple[DataFrame, DataFrame, _Sequences]:
    """Build tries for all sequences of ``height``; return nodes, terminal nodes and partial totals.

    A node's totals only cover the part of its subtree that lies within its own trie.
    """
    if height == 1:
        return _build_single_node_tries(sequences)
    nodes, ends, partial_totals = _build_tries(
        _split_sequences(sequences, height), height // 2
    )
    return nodes, ends, _propagate_subtree_totals(partial_totals, height)


def _split_sequences(sequences: _Sequences, height: int) -> _Sequences:
    """Split each sequence and attach its lower half to the node id of the prefix above the split."""
    is_upper = F.col("depth") % height < height // 2
    upper_hash = {
        part: F.bit_xor(F.when(is_upper, F.col("symbol")[part]))
        for part in _NODE_ID_PARTS
    }
    prefix_id = _name(lambda part: F.col("above")[part].bitwiseXOR(F.col(part)))
    ancestor_id = F.when(is_upper, F.col("above")).otherwise(prefix_id)
    return sequences.revised(height, upper_hash, {"above": ancestor_id})


def _build_single_node_tries(
    sequences: _Sequences,
) -> tuple[DataFrame, DataFrame, _Sequences]:
    """Build single-node tries, initially assigning each node's totals to its smallest ``conv_id``."""
    node_id = _name(lambda part: F.col("above")[part].bitwiseXOR(F.col("symbol")[part]))
    visits = materialize(
        sequences.all_steps().withColumn("node", node_id).drop("symbol"), "visits"
    )
    nodes = visits.groupBy("node", F.col("above").alias("parent"), "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("n_tokens").alias("n_tokens"),
        F.expr("bigint(max(n_turns) = depth) AS n_leaves"),
        F.expr("(count(*) - 1) * max(n_tokens) AS saved_tokens"),
    )
    nodes = materialize(nodes, "nodes")
    join_key = F.struct("conv_id", "depth").alias("step")
    partials = visits.select("*", join_key).join(
        nodes.select(join_key, *_TOTAL_COLUMNS), "step", "left"
    )
    partials = partials.drop("step", "above", "n_tokens").fillna(
        0, list(_TOTAL_COLUMNS)
    )
    ends = visits.filter("depth = n_turns").select("conv_id", "node")
    return nodes, ends, _Sequences(partials, sequences.local_height)


def _propagate_subtree_totals(partial_totals: _Sequences, height: int) -> _Sequences:
    """Add the totals at the root of each lower half to every step in the matching upper half."""
    offset = F.col("depth") % height - height // 2
    lower_totals = {
        f"lower_{name}": F.sum(F.when(offset == 0, F.col(name)))
        for name in _TOTAL_COLUMNS
    }
    updated_totals = {
        name: F.col(name) + F.coalesce(F.when(offset < 0, F.col(lower_name)), F.lit(0))
        for name, lower_name in zip(_TOTAL_COLUMNS, lower_totals)
    }
    return partial_totals.revised(height, lower_totals, updated_totals)


def _build_node_summary(nodes: DataFrame, partials: DataFrame) -> DataFrame:
    children = nodes.selectExpr("parent AS node", "1L AS n_children")
    partials = partials.selectExpr("node", *_TOTAL_COLUMNS, "0L AS n_children")
    sums = (F.sum(name).alias(name) for name in ("n_children", *_TOTAL_COLUMNS))
    totals = (
        partials.unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(*sums)
    )
    parents = nodes.filter("n_leaves = 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    return lookup(
        nodes.drop(*_TOTAL_COLUMNS).join(totals, "node"), parents, "parent", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
        "n_tokens",
        "node",
    )


def _name(build_part: Callable[[str], Column]) -> Column:
    return F.struct(*(build_part(part).alias(part) for part in _NODE_ID_PARTS))
