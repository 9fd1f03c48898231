"""Tests that operators preserve input columns whose names conflict with their output columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import (
    bpe,
    language_id,
    pieces,
    quality,
    queries,
    repeats,
    secret_scan,
    sharding,
)
from shelfcast.llm.frames import rename_conflicting_columns
from shelfcast.llm.secret_examples import generate_secret_examples
from tests.llm.corpus import documents, generate_text, records


def make_tokenizer_operator(module, load_model):
    def round_trip(df):
        model = load_model(df.sparkSession)
        return module.decode(module.encode(df, model), model)

    return round_trip


def scanned(df):
    tagger = secret_scan.fit_secret_tagger(generate_secret_examples(df, 5), n_steps=1)
    return secret_scan.scan_secrets(df, tagger)


OPERATORS = {
    "bpe": make_tokenizer_operator(bpe, queries.load_vocabulary),
    "pieces": make_tokenizer_operator(pieces, queries.load_piece_model),
    "quality": quality.assess_quality,
    "language": lambda df: language_id.identify_language(
        df, language_id.fit_language_model(df)
    ),
    "secrets": scanned,
    "repeats": repeats.remove_repeats,
    "shards": lambda df: sharding.assign_shards(df, sharding.ShardTree.uniform(3)),
    "mixing stage": lambda df: corpus_pipeline.mix_sources(df.sparkSession, df, ""),
    "encoding stage": lambda df: corpus_pipeline.encode_tokens(df.sparkSession, df, ""),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_conflicting_input_columns_are_renamed_with_prefix(spark, operator):
    docs_df = documents(spark, [(1, generate_text(1, 100))])
    (expected,) = records(operator(docs_df))
    output_cols = [name.upper() for name in expected if name not in docs_df.columns]
    (actual,) = records(
        operator(docs_df.withColumns({name: F.lit(name) for name in output_cols}))
    )
    assert output_cols and actual == expected | {
        f"input_{name}": name for name in output_cols
    }


def test_appends_underscore_when_prefixed_name_also_conflicts(spark):
    df = spark.range(1).selectExpr("1 AS kept", "2 AS Input_Kept")
    assert records(rename_conflicting_columns(df, "kept")) == [
        {"input_kept_": 1, "Input_Kept": 2}
    ]
