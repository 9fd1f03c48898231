"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Every stage takes the session, the previous stage's output and the table directory. Each result is
materialized in the shared checkpoint directory before the next stage starts, so executor loss never
causes a completed stage to be recomputed.

All stages process full texts of any length, accept nulls in any column, pass extra columns through
unchanged, and return an empty output for an empty input. An input column whose name conflicts with
a column added by a stage is renamed to ``input_<name>``.

Stages that use Python workers lower the session's Arrow batch size, unless it is already set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, near_duplicates, quality, queries, secret_scan
from shelfcast.llm.frames import rename_conflicting_columns, unique_column_name
from shelfcast.runtime import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: Sequence[str] = quality.STOP_WORDS,
) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty documents.

    Duplicate rows are either all kept or all dropped. The default ``stop_words`` cover English,
    German, French and Spanish; documents in other languages are dropped unless their stop words
    are added.
    """
    return quality.filter_by_quality(docs, stop_words=stop_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest id in each group.

    Null ids sort last, and ties on id are broken by a hash of the text. Null texts and texts with
    no words never match as near-duplicates, so they are dropped only if the id is also duplicated.
    """
    _limit_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    _limit_batch_size(spark)
    redacted_df = secret_scan.redact_secrets(docs, queries.fit_default_tagger(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents that contain words, at most twice each, to match target source weights.

    Appends a ``mix_position`` column. When sorted by it, every prefix of the result matches the
    target weights. A null source is treated as its own source. Duplicate rows are sampled together
    and share one position, and ties are broken by a hash.
    """
    return queries.plan_default_mix(docs).documents("mix_position")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``, ``n_tokens`` and ``decoded_sha256``.

    The digest is computed from the decoded bytes, so the ids can be verified against the text.
    All rows are kept. A null or empty text yields no ids and the digest of an empty byte string.
    """
    _limit_batch_size(spark)
    # The decoded bytes are not in the output, so an input ``decoded`` column is only renamed
    # temporarily.
    original_col = next(
        (name for name in docs.columns if name.lower() == "decoded"), "decoded"
    )
    temp_col = unique_column_name(docs, "_decoded")
    docs, vocabulary = rename_conflicting_columns(
        docs, "n_tokens", "decoded_sha256"
    ), queries.load_vocabulary(spark)
    encoded_df = bpe.encode_and_decode(
        docs.withColumnRenamed(original_col, temp_col), vocabulary
    )
    encoded_df = encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    encoded_df = encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256))
    return encoded_df.drop("text", "decoded").withColumnRenamed(temp_col, original_col)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since each task holds several off-heap batch copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Extra columns are passed through, and an empty table produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
