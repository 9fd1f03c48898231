"""Turn ordering for conversations stored as ``conv_id``, ``turn``, ``role``, ``text`` rows.

Turns are sorted by turn number, nulls first, with ties broken by role and then text in code point
order. A null role or text is treated as empty, and all rows with a null ``conv_id`` form one
conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import join_details
from shelfcast.operators.ranking import with_position
from shelfcast.runtime import materialize

MAX_LOCAL_TURNS = 1024


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def content_digest() -> Column:
    """Return a 16-byte hash of a turn's role and text."""
    role = null_to_empty("role")
    content = F.concat_ws(":", F.length(role), role, null_to_empty("text"))
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def rank_turns(
    turns: DataFrame, max_local_turns: int = MAX_LOCAL_TURNS, **extra_cols: Column
) -> DataFrame:
    """Return ``conv_id``, ``turn``, 1-based ``position``, ``n_turns`` and ``extra_cols`` per row.

    Conversations with more than ``max_local_turns`` rows are ranked across range partitions, so
    they may have any length. Text is included in the sort key only for duplicate turn numbers. The
    result is materialized, and ``join_turn_texts`` restores the text using the ``source`` key.
    """
    tied_keys = (
        turns.groupBy(_turn_key())
        .agg((F.count("*") > 1).alias("is_tied"))
        .filter("is_tied")
    )
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    keyed_df = turns.select(
        _turn_key(),
        "conv_id",
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
        *aliased_cols,
    )
    sortable_df = join_details(
        keyed_df, materialize(tied_keys, "ties"), "place", "left"
    ).select(
        "conv_id",
        F.isnotnull("turn").alias("is_numbered"),
        "turn",
        *(
            F.when(F.col("is_tied"), F.col(name)).alias(name)
            for name in ("role", "text")
        ),
        *extra_cols,
    )
    turn_counts = turns.groupBy(_conversation_key()).count()
    long_conv_keys = turn_counts.filter(F.col("count") > max_local_turns).drop("count")
    ranked_df = _rank_within_conversation(
        sortable_df, ["is_numbered", "turn", "role", "text"], long_conv_keys
    )
    source = _source_key(F.when(F.isnotnull("text"), content_digest()))
    n_turns = F.col("group_size").alias("n_turns")
    result_df = ranked_df.select(
        "conv_id", "turn", "position", n_turns, source, *extra_cols
    )
    return materialize(result_df, "ordered")


def join_turn_texts(df: DataFrame, turns: DataFrame) -> DataFrame:
    """Replace the ``source`` key with ``role`` and ``text``; ``df`` must be narrow and distinct."""
    content_cols = (null_to_empty("role"), null_to_empty("text"))
    is_tied = F.isnotnull("source.content")
    untied_refs = df.filter(~is_tied).withColumn("source", F.col("source.place"))
    untied_df = join_details(
        turns.select(_turn_key().alias("source"), *content_cols), untied_refs, "source"
    )
    tied_df = join_details(
        turns.select(_source_key(content_digest()), *content_cols),
        df.filter(is_tied),
        "source",
    )
    # Only tied turns can match multiple identical rows, so only they need deduplication.
    return untied_df.drop("source").union(tied_df.drop("source").distinct())


def _rank_within_conversation(
    df: DataFrame, order_cols: list[str], long_conv_keys: DataFrame
) -> DataFrame:
    """Add ``position`` and ``group_size``; short conversations need only one shuffle."""
    window = Window.partitionBy("conv_id").orderBy(*order_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {"position": F.row_number().over(window).cast("long")}
    rank_cols["group_size"] = F.count("*").over(unbounded_window)
    if long_conv_keys.isEmpty():
        return df.withColumns(rank_cols)
    keyed_df, long_conv_keys = materialize(df, "turns").select(
        "*", _conversation_key()
    ), materialize(long_conv_keys, "long")
    short_df, long_df = (
        join_details(keyed_df, long_conv_keys, "conversation", how).select(df.columns)
        for how in ("left_anti", "inner")
    )
    return short_df.withColumns(rank_cols).unionByName(
        with_position(long_df, ["conv_id"], order_cols)
    )


def _conversation_key() -> Column:
    """Return a null-safe join key for a conversation."""
    return F.xxhash64("conv_id").alias("conversation")


def _turn_key() -> Column:
    """Hash the conversation ID and turn number. Hash collisions are treated as ties."""
    return F.xxhash64("conv_id", "turn").alias("place")


def _source_key(content_hash: Column) -> Column:
    return F.struct(_turn_key(), content_hash.alias("content")).alias("source")
