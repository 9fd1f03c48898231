"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per allowed epoch. A document's virtual
finish time is its source's cumulative size divided by the source's weight. Sorting all queues by
that time interleaves them so that every prefix has the target proportions, and the mix is the
prefix that fits the budget. An exhausted source's share is redistributed to the other sources.

Only keys and sizes are sorted, using range partitioning, so one very large source costs no more
than many small ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.noise import keyed_hash
from shelfcast.llm.frames import (
    join_details,
    rename_conflicting_columns,
    row_key,
    with_running_totals,
    words,
)
from shelfcast.operators.joins import broadcast_if_small, lookup
from shelfcast.operators.ranking import with_position
from shelfcast.runtime import materialize

_SHUFFLE_ORDER = ("lot", "row_key")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``docs``; ``schedule`` has one row per selected document and epoch."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the total size
        sampled), ``source`` and ``n_copies``.
        """
        copy_counts = self.schedule.groupBy("row_key").agg(
            F.count("*").alias("n_copies")
        )
        usage_df = lookup(
            _join_on_source(self.sizes, self.targets), copy_counts, "row_key", "left"
        )
        return usage_df.fillna(0, "n_copies").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * n_copies AS taken",
            "source",
            "n_copies",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        If ``position_col`` is given, add a column of that name with the cumulative size of the mix
        up to and including the row. A conflicting input column is renamed to ``input_<name>``.
        """
        docs = (
            rename_conflicting_columns(self.docs, position_col)
            if position_col
            else self.docs
        )
        keyed_docs = docs.select(
            _document_key().alias("row_key"), F.struct("*").alias("row")
        )
        positions = self.schedule.groupBy("row_key").agg(
            F.collect_list("mixed").alias("turns")
        )
        sampled_df = join_details(
            keyed_docs, positions, "row_key", n_items=self.schedule.count()
        )
        sampled_df = sampled_df.select("row", F.explode("turns").alias("mixed"))
        if position_col:
            sampled_df = sampled_df.select(
                F.col("row").withField(position_col, F.col("mixed")).alias("row")
            )
        return sampled_df.select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size, using each row up to ``max_epochs`` times.

    ``weights`` has one row per source, with ``source`` and ``weight`` columns. Sources without a
    positive weight are excluded, and null is treated as a regular source. ``size`` gives a row's
    token count and defaults to its word count. Rows of size 0, such as null or empty texts, are
    never sampled, and long rows are never truncated. Duplicate rows all count towards the size and
    are sampled together. Ties in finish time are broken by hash, so the plan is deterministic for
    a given input and seed. Empty input yields an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("budget_share must not be negative, and max_epochs at least 1")
    size = F.size(words(F.col("text"))) if size is None else F.coalesce(size, F.lit(0))
    columns = [
        _document_key().alias("row_key"),
        "doc_id",
        "source",
        size.cast("long").alias("size"),
    ]
    sizes = materialize(docs.select(*columns), "sizes")
    targets = _compute_target_sizes(sizes, weights, budget_share, max_epochs)

    entries = (
        sizes.filter("size > 0")
        .groupBy("source", "row_key")
        .agg(F.sum("size").alias("size"))
    )
    queued_df = (
        _join_on_source(
            entries, targets.filter("weight > 0").select("source", "weight", "budget")
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
        .withColumn("lot", keyed_hash(["row_key", "epoch"], seed, "mix"))
    )
    queued_df = with_running_totals(
        queued_df, ["source"], ["epoch", *_SHUFFLE_ORDER], {"served": "size"}
    )
    finish_times = queued_df.withColumn("finish", F.col("served") / F.col("weight"))
    interleaved_df = with_running_totals(
        finish_times, [], ["finish", *_SHUFFLE_ORDER], {"mixed": "size"}
    )
    schedule = interleaved_df.filter("mixed <= budget").select(
        "row_key", "epoch", "finish", "mixed"
    )
    return MixPlan(docs, sizes, targets, materialize(schedule, "schedule"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = with_position(docs.select("source").distinct(), [], ["source"])
    weight = F.lit(list(weights))[(F.col("position") - 1) % len(weights)]
    return sources.select("source", weight.alias("weight"))


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size by water-filling, treating documents as divisible.

    Sources are exhausted in order of supply divided by weight. For each source, assuming that all
    earlier ones are exhausted gives a candidate virtual time at which the budget is spent. The
    actual time is the maximum of these candidates.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(
        source_sizes, weights.select("source", "weight"), "left"
    ).selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"IF(weight > 0, source_size * {int(max_epochs)}, 0) AS supply",
        "try_divide(supply, weight) AS dry_at",
    )
    running_total_cols = {"supply_so_far": "supply", "weight_so_far": "weight"}
    sources = with_running_totals(sources, [], ["dry_at", "source"], running_total_cols)
    sources = materialize(sources, "sources")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = F.lit(float(budget_share) * (total_size or 0))
    remaining_budget = budget - F.col("supply_so_far") + F.col("supply")
    active_weight = F.lit(total_weight) - F.col("weight_so_far") + F.col("weight")
    (virtual_time,) = (
        sources.filter("weight > 0")
        .agg(F.max(F.try_divide(remaining_budget, active_weight)))
        .first()
    )
    target = F.least("supply", F.col("weight") * (virtual_time or 0.0))
    return sources.withColumns({"budget": budget, "target": target})


def _document_key() -> Column:
    return row_key("text", "source")


def _join_on_source(
    df: DataFrame, per_source_df: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup_df = broadcast_if_small(per_source_df.withColumnRenamed("source", "listed"))
    return df.join(lookup_df, F.expr("source <=> listed"), how).drop("listed")
