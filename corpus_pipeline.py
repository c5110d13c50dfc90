"""Pipeline that turns raw documents into sharded training data.

Each stage takes a SparkSession, the previous stage's output, and the data directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import read_corpus
from tickloom.llm.decontamination import decontaminate
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.language import fit_language_model, keep_known_languages
from tickloom.llm.mixing import mix_sources
from tickloom.llm.sharding import assign_shards
from tickloom.storage import make_checkpointer


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return keep_known_languages(docs, fit_language_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens without replacement, downsampling the large sources."""
    return mix_sources(docs, budget=0.8, max_epochs=1.0)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 evenly sized shards and a slot within that shard."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("source_mixing", mixed_sources),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    checkpoint = make_checkpointer(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
