"""Repair conversation structure by removing invalid turns and restoring role alternation.

Edits are computed from two characters per turn, its role initial and its condition code, and the
texts are joined to the result afterwards. No task parses more than one block of turns. In a
multi-block conversation, each block is first parsed from every stack top, and the minimum-cost path
through the resulting transitions determines each block's entry and exit state.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.conversations import (
    content_digest,
    null_to_empty,
    rank_turns,
    join_turn_texts,
)
from shelfcast.llm.role_grammar import (
    ACCEPTED,
    BLANK,
    BOTTOM,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    SOUND,
    TRUNCATED,
    Transition,
    Repairer,
    RoleGrammar,
    find_min_cost_paths,
)
from shelfcast.operators.joins import lookup
from shelfcast.runtime import materialize

WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_BLOCK_CACHE_SIZE = 4096

_TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: long, rank: int, n_turns: int>>"
)
_PATH_SCHEMA = "array<struct<entry: int, exit: int, first_turn: long>>"
_BLOCK_RESULT_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<member: int, role: string>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``turns`` and a ``report`` with one row per conversation.

    ``turns`` has ``conv_id``, ``turn`` (renumbered from 0), ``role`` and ``text``. The report counts
    the input's ``gaps`` in turn numbers, its ``blank``, ``duplicate`` and ``truncated`` turns and
    its ``illegal`` adjacent role pairs. It also has the total edit ``cost`` and an ``audit`` string
    with one letter per edit, in order: K (keep), R (reassign role), D (delete) or I (insert).
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    grammar: RoleGrammar = RoleGrammar(),
    block_turns: int = 1024,
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's roles conform to ``grammar``.

    Each turn is classified by the first fault that applies: blank if it has no visible character,
    duplicate if its role and text occurred earlier, truncated if it lacks a sentence terminator.
    Blank and duplicate turns are always deleted, which also removes duplicate rows. Inserted turns
    have empty text. Cost ties are broken by the lexicographically smallest audit string.
    ``conversations`` may list additional ids that have no turns.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated
    as empty, long texts are processed in full, and null ids form one conversation. Other columns
    are ignored regardless of name, and empty input gives empty output. ``block_turns`` limits the
    work per conversation in a single task and does not affect the cost or audit.
    """
    repairer = Repairer(grammar)
    if block_turns < 1:
        raise ValueError("block_turns must be at least 1")
    if not repairer.repairs("", "", BOTTOM, is_last=True):
        raise ValueError(
            "the grammar must allow a conversation of assignable roles alone"
        )
    blocks = materialize(_blocks(turns, block_turns), "blocks")
    repair_udf = _make_cached_block_udf(grammar, _repair_block, _BLOCK_RESULT_SCHEMA)
    outcome = repair_udf("initials", "conditions", "entry", "exit")
    repaired_blocks = materialize(
        _with_best_path(blocks, grammar).withColumn("outcome", outcome), "edited"
    )
    report = _build_report(repaired_blocks, conversations, repairer.stacks.neighbours())
    return RepairResult(_build_repaired_turns(turns, repaired_blocks), report)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Group turns into blocks with ordered ``members`` and their ``initials`` and ``conditions``."""
    last_char = F.right(F.rtrim(null_to_empty("text"), F.lit(WHITESPACE)), F.lit(1))
    condition = (
        F.when(last_char == "", BLANK)
        .when(last_char.isin(*SENTENCE_TERMINATORS), SOUND)
        .otherwise(TRUNCATED)
    )
    initial = F.rpad(null_to_empty("role"), 1, " ")
    derived_cols = {
        "content": content_digest(),
        "initial": initial,
        "condition": condition,
    }
    ranked = rank_turns(turns, block_turns, **derived_cols)
    ranked = ranked.withColumn("said", F.struct("conv_id", "content"))

    occurrences = ranked.groupBy("said").agg(
        F.min("position").alias("first_said"), F.count("*").alias("n")
    )
    ranked = lookup(ranked, occurrences.where("n > 1").drop("n"), "said", "left")
    is_duplicate = (F.col("position") > F.col("first_said")) & (
        F.col("condition") != BLANK
    )
    member = F.struct(
        "position",
        "turn",
        "source",
        "initial",
        F.when(is_duplicate, DUPLICATE)
        .otherwise(F.col("condition"))
        .alias("condition"),
    )
    n_blocks = F.expr(f"(n_turns - 1) div {block_turns} + 1 AS n_blocks")
    return (
        ranked.groupBy(
            "conv_id", F.expr(f"(position - 1) div {block_turns} AS block"), n_blocks
        )
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn("initials", F.array_join("members.initial", ""))
        .withColumn("conditions", F.array_join("members.condition", ""))
    )


def _with_best_path(blocks: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` stack tops and its ``first_turn`` number."""
    path_type = to_arrow_type(DataType.fromDDL(_PATH_SCHEMA))

    def find_paths(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [_find_best_path(transitions.values) for transitions in conversations],
            path_type,
        )

    transitions_udf = _make_cached_block_udf(
        grammar, _compute_block_transitions, _TRANSITIONS_SCHEMA
    )
    boundary_flags = F.expr("block = 0"), F.expr("block = n_blocks - 1")
    join_key = F.struct("conv_id", F.col("block").cast("long").alias("block")).alias(
        "place"
    )
    paths = (
        blocks.where("n_blocks > 1")
        .withColumn(
            "options", transitions_udf("initials", "conditions", *boundary_flags)
        )
        .groupBy("conv_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(block, options))).options AS options"
            )
        )
        .select(
            "conv_id", F.posexplode(F.arrow_udf(find_paths, _PATH_SCHEMA)("options"))
        )
        .toDF("conv_id", "block", "route")
        .select(join_key, "route.*")
    )
    joined = blocks.select("*", join_key).join(paths, "place", "left").drop("place")
    return joined.fillna({"entry": BOTTOM, "exit": ACCEPTED, "first_turn": 0})


def _build_repaired_turns(turns: DataFrame, repaired_blocks: DataFrame) -> DataFrame:
    planned = repaired_blocks.selectExpr(
        "*", "posexplode(outcome.turns) AS (at, planned)"
    ).selectExpr(
        "conv_id",
        "first_turn + at AS turn",
        "planned.role AS new_role",
        "members[planned.member].source AS source",
    )
    retained = join_turn_texts(planned.where("source IS NOT NULL"), turns)
    inserted = planned.where("source IS NULL").selectExpr(
        "conv_id", "turn", "new_role", "''"
    )
    role = F.coalesce("new_role", "role").alias("role")
    return retained.select("conv_id", "turn", role, "text").union(inserted)


def _build_report(
    repaired_blocks: DataFrame, conversations: DataFrame | None, allowed_pairs: set[str]
) -> DataFrame:
    block_stats = repaired_blocks.selectExpr(
        "conv_id",
        "outcome.cost",
        "array_distinct(array_compact(members.turn)) AS numbers",
        "struct(block, initials, conditions, outcome.audit) AS part",
    )
    if conversations is not None:
        block_stats = block_stats.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    # Blocks are sorted, so only a block's first and last turn numbers can appear in other blocks.
    boundaries = (
        "IF(size(numbers) > 2, array(numbers[0], element_at(numbers, -1)), numbers)"
    )
    n_boundaries = f"size(array_distinct(flatten(collect_list({boundaries}))))"
    n_distinct_turns = f"sum(greatest(size(numbers) - 2, 0)) + {n_boundaries}"
    conversation_stats = block_stats.groupBy("conv_id").agg(
        F.expr(
            f"max(array_max(numbers)) - min(array_min(numbers)) + 1 - ({n_distinct_turns}) AS gaps"
        ),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    initials, conditions, audit = (
        F.array_join(f"parts.{name}", "")
        for name in ("initials", "conditions", "audit")
    )
    exclude_allowed = "".join(f"(?!\\Q{pair}\\E)" for pair in sorted(allowed_pairs))
    counts = {
        "gaps": F.col("gaps"),
        **{
            name: F.regexp_count(conditions, F.lit(code))
            for name, code in _FAULT_CODES.items()
        },
        "illegal": F.regexp_count(initials, F.lit(f"(?s){exclude_allowed}.(?=.)")),
        "cost": F.col("cost"),
    }
    count_cols = (
        F.coalesce(count, F.lit(0)).cast("long").alias(name)
        for name, count in counts.items()
    )
    return conversation_stats.select("conv_id", *count_cols, audit.alias("audit"))


def _make_cached_block_udf(
    grammar: RoleGrammar, func: Callable, result_schema: str
) -> Callable[..., Column]:
    """Wrap ``func(repairer, *values)`` as an Arrow UDF, cached because most blocks are identical."""
    result_type = to_arrow_type(DataType.fromDDL(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(_BLOCK_CACHE_SIZE)(partial(func, Repairer(grammar)))
        for batch in batches:
            columns = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(cached_func, *columns)), result_type)

    return lambda *columns: F.arrow_udf(process_batches, result_schema)(
        F.struct(*columns)
    )


def _compute_block_transitions(
    repairer: Repairer, initials: str, conditions: str, is_first: bool, is_last: bool
) -> list[tuple]:
    """Compute a block's minimum repair cost for each reachable pair of entry and exit stack tops."""
    transitions = []
    for entry in [BOTTOM] if is_first else repairer.stacks.shifts:
        repairs = repairer.repairs(initials, conditions, entry, is_last).values()
        audits = sorted({repair.audit for repair in repairs})
        for cost, audit, _, top in repairs:
            n_turns = len(audit) - audit.count(DELETE)
            transitions.append((entry, top, cost, audits.index(audit), n_turns))
    return transitions


def _find_best_path(blocks: pa.ListArray) -> list[tuple[int, int, int]]:
    """Find the minimum-cost path through the transitions of a conversation's blocks."""
    steps, turn_counts = [], []
    for transitions in blocks:
        steps.append(defaultdict(list))
        turn_counts.append({})
        for entry, top, cost, rank, n_turns in map(dict.values, transitions.as_py()):
            steps[-1][entry].append(Transition(cost, rank, "", top))
            turn_counts[-1][entry, top] = n_turns
    path, entry, first_turn = [], BOTTOM, 0
    for transition, block_counts in zip(
        find_min_cost_paths(BOTTOM, steps)[ACCEPTED], turn_counts
    ):
        path.append((entry, transition.top, first_turn))
        entry, first_turn = (
            transition.top,
            first_turn + block_counts[entry, transition.top],
        )
    return path


def _repair_block(
    repairer: Repairer, initials: str, conditions: str, entry: int, top: int
) -> tuple:
    """Return a block's cost and audit, plus each output turn's member index and new role, if any."""
    repair = repairer.repairs(initials, conditions, entry, top == ACCEPTED)[top]
    role_by_initial = {role[0]: role for role in repairer.grammar.assignable}
    member_indices = iter(range(len(initials)))
    new_roles = map(role_by_initial.get, repair.roles)
    turns = []
    for edit in repair.audit:
        member_index = None if edit == INSERT else next(member_indices)
        if edit != DELETE:
            turns.append((member_index, None if edit == KEEP else next(new_roles)))
    return repair.cost, repair.audit, turns
