"""Small test corpora. All words, names and credentials in them are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names of the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "size",
    "node",
    "block",
    "count",
    "spans",
    "_record",
    "a.b",
)
SYLLABLES = "th he in er an re on at en nd ti es or te ed it al ar st nt".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random pseudo-words with a realistic proportion of stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(("the", "of", "and"))
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, duplicates and edge-case texts."""
    return [
        *((n, generate_text(n, 120), "en", f"s{n % 3}") for n in range(10, 22)),
        (1, None, None, None),
        (2, "", "en", "s0"),
        (3, " \t\r\n\x0b\x0c ", "en", ""),
        (4, "One", None, "s1"),
        (5, "Ünï cödé 語 😀\x00 A b\x1c\n" * 40, "de", None),
        (6, generate_text(6, 60_000), "en", "s2"),
        (7, generate_text(7, 100), "en", "s0"),
        (7, generate_text(7, 100), "en", "s0"),
        (8, generate_text(8, 100), "en", "s1"),
        (8, generate_text(80, 100), "en", "s1"),
        (9, generate_text(10, 120), "en", None),
        (None, generate_text(11, 120), "en", "s2"),
        (None, generate_text(99, 100), None, None),
        (None, None, None, None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from rows that start with ``(doc_id, text)``."""
    padded_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns set to their own names."""
    docs_df = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the extra columns were passed through unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
