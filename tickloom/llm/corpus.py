"""Corpus table loading and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from tickloom.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training, by ``doc_id`` hash."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == _HELD_OUT_FOLD


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def carried(df: DataFrame, *excluded_cols: str) -> DataFrame:
    """Nest all columns except ``excluded_cols`` in a ``row`` struct to avoid name collisions."""
    return df.drop(*excluded_cols).select(struct("*").alias("row"))
