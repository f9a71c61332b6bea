"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "doc text_hash row score order label stream edits node count _other_doc_id a.b".split()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build documents from (doc_id, text) or (doc_id, text, source), adding conflicting columns."""
    records = [
        {
            "source": "web",
            "n_chars": len(row[1] or ""),
            **dict(zip(DOCUMENTS_SCHEMA.names, row)),
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        [row | dict.fromkeys(CONFLICTING_COLUMNS, "own") for row in records],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Return the result of ``make_documents_table`` as a DataFrame."""
    return spark.createDataFrame(make_documents_table(rows))


def assert_columns_preserved(result_df: DataFrame, rows: Sequence) -> None:
    """Assert that input columns keep their order and passthrough values are unchanged."""
    assert result_df.columns[: len(DOCUMENTS_SCHEMA)] == DOCUMENTS_SCHEMA.names
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random alphabetic words."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return [
        "w" + word_id.translate(str.maketrans("0123456789", "aeiouklmnr"))
        for word_id in word_ids
    ]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(random_words(rng, n_words, vocab_size))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
