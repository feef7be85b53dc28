"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import collect_as_dicts

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Ünï ÇÖDE \N{NO-BREAK SPACE} \N{LUNGS}\x00z",
    "y" * 5000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate a text of `num_words` random words."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans(string.digits, "aeioulnrst"))


def make_corpus(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame. Defaults to sequential IDs from 0, English and a single source."""
    base_columns = {
        "doc_id": list(range(len(texts))) if ids is None else ids,
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        pa.table(base_columns | columns, DOCUMENT_SCHEMA)
    ).coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one with a dot in its name."""
    return df.select("*", *(lit("clutter").alias(name) for name in (*names, "a.b")))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect all rows sorted by ID, with nulls last."""
    return sorted(
        collect_as_dicts(df), key=lambda row: (row[id_column] is None, row[id_column])
    )
