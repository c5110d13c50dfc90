"""Small corpora. All their words are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Ünï çödé 語 🙂",
    "a\x00b\x00",
    "12 34 !!",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row block size place rank segment sector document lines found count id shared home content "
    "original origin epoch label first repeat salt a.b"
).split()


def random_text(seed, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng.random(), 1, "qrstuvwxyz")
    return " ".join(words)


def make_document_rows(texts: list) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with large, randomly ordered IDs that may be negative."""
    base_ids = random.Random(1).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return [
        (base_id * 10**12, text) for base_id, text in zip(base_ids, texts, strict=True)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))
