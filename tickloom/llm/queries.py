"""Queries that run each operator on its full table, given a Spark session and a data directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2, size

from tickloom.catalog import Job
from tickloom.llm.corpus import held_out, read_corpus, text_or_empty
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.jaccard import cluster_by_jaccard
from tickloom.llm.language import fit_language_model, identify_language
from tickloom.llm.lines import remove_repeated_lines
from tickloom.llm.mixing import build_mixing_schedule
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.sharding import assign_shards
from tickloom.llm.substrings import remove_repeated_substrings
from tickloom.llm.warc import read_archives, write_archives
from tickloom.storage import new_run_folder

QUALITY_THRESHOLD = 0.7


def expected_sql(query: Job) -> str:
    """Return the reference DuckDB SQL for ``query``, which must have a file in ``sql``."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edges at 0.85 Jaccard similarity on four-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir), words=4, threshold=0.85)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text and how closely it matches."""
    return detect_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    predictions = identify_language(
        docs.select("doc_id", held_out().alias("held_out"), "text"), model
    )
    return predictions.drop("text")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    digests = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(digests, shards=16).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set's labels."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), "text"
    )
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out())
    )
    scored = score_quality(docs, model).drop("text")
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output hash."""
    return remove_repeated_substrings(read_corpus(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule for 1.5x the corpus's tokens, capped at four epochs per source."""
    return build_mixing_schedule(
        read_corpus(spark, data_dir), budget=1.5, entropy=0.99, max_epochs=4.0
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the verification results."""
    pages = read_corpus(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, new_run_folder(spark, "warc")))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
