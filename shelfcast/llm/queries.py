"""Queries that apply each corpus operator to a full table with production settings.

Each query takes a Spark session and a directory of Parquet tables, except the two conversation
reports, which take a DataFrame of turns. Large outputs such as token ids and rewritten texts are
reported as digests, so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    bpe,
    language_id,
    mixing,
    near_duplicates,
    pieces,
    quality,
    repeats,
    secret_scan,
    sharding,
    topk,
    warc,
)
from shelfcast.llm.crf import ChainCrf
from shelfcast.llm.digests import EMPTY_SHA256, concat_sha256_by_group
from shelfcast.llm.frames import utf8_bytes
from shelfcast.llm.piece_model import PieceModel
from shelfcast.llm.prefix_trie import build_prefix_trie
from shelfcast.llm.repair import repair_conversations
from shelfcast.llm.secret_examples import generate_secret_examples
from shelfcast.runtime import create_temp_dir
from shelfcast.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 40
# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16
# Ids that differ only in this many low bits are collected into one bucket before hashing.
_LISTED_ID_BITS = 12


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``name`` from a directory of Parquet tables."""
    return spark.read.parquet(
        files.escape_glob(files.join(directory, f"{name}.parquet"))
    )


def load_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k vocabulary from a directory on the submitting machine (default ``TOKENIZER_DIR``)."""
    return bpe.Vocabulary.load(spark, _tokenizer_file(directory, RANK_FILE))


def load_piece_model(spark: SparkSession, directory: str | None = None) -> PieceModel:
    """Load the 32k SentencePiece model, resolving ``directory`` as in ``load_vocabulary``."""
    return PieceModel.load(spark, _tokenizer_file(directory, PIECE_FILE))


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a data mix of 1.5 times the corpus size that uses each document at most twice."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, budget_share=1.5, max_epochs=2)


def fit_default_tagger(docs: DataFrame) -> ChainCrf:
    """Fit a secret tagger on synthetic credentials injected into a sample of ``docs``."""
    return secret_scan.fit_secret_tagger(generate_secret_examples(docs))


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), load_vocabulary(spark)
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words the default mix uses from each document, with its source's target."""
    return plan_default_mix(read_table(spark, sf_dir, "documents")).usage()


def hash_tree_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(manifest, sharding.ShardTree.uniform(N_SHARDS))
    resized = sharding.with_shard_location(
        sharded, sharding.ShardTree.uniform(N_SHARDS + 1), prefix="grown_"
    )
    return resized.select(
        *manifest.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking those that share 80% of word bigrams."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicates.find_near_duplicate_groups(
        docs, shingle_words=2, threshold=0.8
    )
    return groups.drop("row_key")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    docs = read_table(spark, sf_dir, "documents")
    return secret_scan.scan_secrets(docs, fit_default_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for every 100th embedding, excluding self-matches."""
    vectors = topk.quantize(read_table(spark, sf_dir, "embeddings"))
    return topk.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = create_temp_dir(spark, "archives")
    warc.write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2 AS held_out")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much each document loses when repeated substrings of 400+ bytes are removed."""
    cleaned = repeats.remove_repeats(
        read_table(spark, sf_dir, "documents"), min_bytes=400
    )
    return cleaned.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document stats and rule results; ``base_failed`` means too short or repetitive."""
    return quality.assess_quality(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "concat_ws(',', broken_rules) AS broken_rules",
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return pieces.encode_and_decode(docs, load_piece_model(spark)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trie of conversation prefixes and the bytes saved by prefix sharing."""
    return trie_nodes(read_table(spark, sf_dir, "conversations"))


def repaired_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conversations with invalid turns removed and roles alternating."""
    return repair_conversations(read_table(spark, sf_dir, "conversations")).turns


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the sorted conversation ids ending there."""
    trie = build_prefix_trie(turns, conversations)
    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    bucket = F.shiftright("conv_id", _LISTED_ID_BITS).alias("run")
    id_lists = (
        trie.ends.dropna()
        .groupBy("node", bucket)
        .agg(F.array_join(sorted_ids, ",").alias("ids"))
    )
    digests = concat_sha256_by_group(id_lists, "node", "run", F.col("ids"), ",")
    return _with_digest(trie.nodes, digests, "ends_sha256").drop("node", "n_tokens")


def repair_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's violations and edits, with a digest of its repaired turns."""
    repair = repair_conversations(turns, conversations)
    line = F.concat_ws(":", "role", "text")
    digests = concat_sha256_by_group(repair.turns, "conv_id", "turn", line, "\n")
    return _with_digest(repair.report, digests, "repaired_sha256")


def _with_digest(df: DataFrame, digests: DataFrame, digest_col: str) -> DataFrame:
    join_condition = F.col(digests.columns[0]).eqNullSafe(F.col("digested"))
    joined = df.join(digests.toDF("digested", digest_col), join_condition, "left")
    return joined.drop("digested").fillna(EMPTY_SHA256, digest_col)


def _tokenizer_file(directory: str | None, filename: str) -> str:
    return (
        f"file://{Path(directory or os.environ['TOKENIZER_DIR'], filename).resolve()}"
    )
