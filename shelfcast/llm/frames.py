"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfcast.operators.joins import broadcast_if_small, lookup
from shelfcast.operators.ranking import sort_into_blocks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A broadcast must satisfy both limits. Its hash table is a few times larger than the raw rows.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20
# Bloom filter size in 64-bit words. At two bits per key, most rows pass as false positives.
FILTER_WORDS = 1 << 20
FILTER_KEYS = 32 * FILTER_WORDS


def words(text: Column) -> Column:
    """Split text on ASCII whitespace; null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def utf8_bytes(text: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def row_key(*content: str) -> Column:
    """Return a 16-byte surrogate key that distinguishes rows with a null or duplicate ``doc_id``.

    Rows share a key only if their ``content`` columns also match.
    """
    key_fields = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(*content).alias("content")
    )
    return F.unhex(F.md5(F.to_json(key_fields)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not conflict with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def rename_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Rename columns that match the output ``names`` (case-insensitively) to ``input_<name>``."""
    reserved_names = {name.lower() for name in names}
    for column in rows.columns:
        if column.lower() in reserved_names:
            rows = rows.withColumnRenamed(
                column, unique_column_name(rows, f"input_{column}")
            )
    return rows


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, renaming conflicting input columns."""
    temp_col = unique_column_name(rows, "_record")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    columns = {field: F.col(temp_col)[field] for field in fields}
    return rename_conflicting_columns(rows, *fields).withColumns(columns).drop(temp_col)


def join_details(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    how: str = "inner",
    n_items: int | None = None,
) -> DataFrame:
    """Join wide ``rows`` to narrow, materialized ``details`` (``inner``, ``left``, ``left_anti``).

    If ``details`` fits the row and byte limits, it is broadcast to avoid shuffling ``rows``.
    Otherwise a Bloom filter of its keys is broadcast and only the rows that pass are shuffled;
    above ``FILTER_KEYS`` the filter is skipped. Shuffle joins let Spark split skewed keys, and all
    strategies return the same result. If ``details`` contains arrays, pass their total length as
    ``n_items``.
    """
    n_items = details.count() if n_items is None else n_items
    if n_items <= BROADCAST_ROWS and _estimate_total_bytes(details) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(details), key, how)
    if n_items > FILTER_KEYS:
        return lookup(rows, details, key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, details, key)
    joined_df = lookup(candidates_df, details, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, details: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``details`` and non-matches, without shuffling them.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) in which each key sets three bits
    of one word. The broadcast has at most ``FILTER_WORDS`` rows, regardless of the number of keys.
    """
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    shifts = (
        f"int(shiftrightunsigned(xxhash64({key}), {offset}) & 63)"
        for offset in (46, 52, 58)
    )
    mask = F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))
    bloom_df = details.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(word_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
) -> DataFrame:
    """Add inclusive running totals per group; ``values`` maps output names to input columns.

    Groups may have any size: rows are range-partitioned into sorted blocks, and each block's
    cumulative sum is offset by the totals of the group's preceding blocks.
    """
    blocks_df = sort_into_blocks(rows, [*group_cols, *order]).withColumn(
        "stretch", F.struct("block", *group_cols)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("stretch.block")
    block_window = Window.partitionBy("stretch").orderBy("block_row")
    block_sums = [F.sum(value).alias(name) for name, value in values.items()]
    preceding_sums = F.struct(
        *((F.sum(name).over(group_window) - F.col(name)).alias(name) for name in values)
    )
    offsets_df = (
        blocks_df.groupBy("stretch", *group_cols)
        .agg(*block_sums)
        .select("stretch", preceding_sums.alias("before"))
    )
    totals = {
        name: F.sum(values[name]).over(block_window) + F.col("before")[name]
        for name in values
    }
    joined_df = blocks_df.join(broadcast_if_small(offsets_df), "stretch")
    return joined_df.withColumns(totals).select(*rows.columns, *values)


def _estimate_total_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in bytes."""
    struct_df = rows.select(F.struct("*").alias("row"))
    return (
        struct_df.agg(F.sum(_estimate_value_bytes(F.col("row"), rows.schema))).first()[
            0
        ]
        or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as one 8-byte word plus any variable-length or nested data."""
    word_size = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_size,
        )
    if isinstance(kind, ArrayType):
        array_size = F.aggregate(
            value,
            3 * word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_size, word_size)
    if isinstance(kind, StringType | BinaryType):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    return word_size
