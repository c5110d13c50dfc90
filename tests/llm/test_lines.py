"""Test line deduplication against a sequential single-pass reference implementation."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, sha2, spark_partition_id

from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_document_rows
from tickloom.llm.corpus import read_corpus
from tickloom.llm.lines import remove_repeated_lines
from tickloom.llm.queries import line_dedup
from tickloom.session import using_settings


def reference_line_dedup(rows) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = [] if text is None else text.split("\n")
        non_blank = [(i, line.encode().strip()) for i, line in enumerate(lines)]
        non_blank = [(i, line) for i, line in non_blank if line]
        removed_indices = set()
        for first, middle, last in zip(
            non_blank, non_blank[1:], non_blank[2:], strict=False
        ):
            if (first[1], middle[1], last[1]) in seen:
                removed_indices.update(range(first[0], last[0] + 1))
            seen.add((first[1], middle[1], last[1]))
        runs = itertools.groupby(range(len(lines)), removed_indices.__contains__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        results.append(
            (doc_id, deduplicated_text, len(lines), len(removed_indices), spans)
        )
    return results


def as_tuples(df) -> list[tuple]:
    columns = ("doc_id", "text", "n_lines", "n_removed_lines", "removed_lines")
    return sorted(
        (*r[:4], list(map(tuple, r[4]))) for r in df.select(*columns).collect()
    )


def test_removes_duplicate_line_windows_from_sample_corpus(spark, sample_corpus):
    expected = reference_line_dedup(
        read_corpus(spark, sample_corpus).select("doc_id", "text").collect()
    )
    assert as_tuples(line_dedup(spark, sample_corpus)) == expected
    assert any(num_removed for _, _, _, num_removed, _ in expected)


def test_handles_overlapping_windows_blank_lines_and_edge_cases(spark):
    rng = random.Random(0)
    lines = ["a", "b", " a\r", "ab", "c", "", "  ", "é"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)),
        *("p\nq", "p\nq", "xy\nz\nw", "x\nyz\nw", "same\n" * 9),
        "\n".join(str(i % 30_000) for i in range(50_000)),
    ]
    rows = make_document_rows(texts)
    docs = documents(spark, rows + rows[10:30])
    result = remove_repeated_lines(docs.withColumn("n_lines", docs.doc_id))
    expected = {row[0]: row for row in reference_line_dedup(rows)}
    assert as_tuples(result) == sorted(
        expected[doc_id] for doc_id, _ in rows + rows[10:30]
    )
    assert result.columns == [
        *docs.columns,
        "n_lines",
        "n_removed_lines",
        "removed_lines",
    ]


def test_skewed_doc_id_is_processed_across_multiple_tasks(spark):
    doc_id = expr("if(id % 2 = 0, 0, id)")
    text = concat_ws("\n", lit("a\nb\nc"), doc_id).alias("text")
    docs = spark.range(8000, numPartitions=8).select("id", doc_id.alias("doc_id"), text)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with using_settings(spark, skew_join_settings):
        result = remove_repeated_lines(docs.withColumn("id", sha2(F.hex("id"), 512)))
        rows = result.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.doc_id == 0]
    assert [row.text for row in hot_key_rows] == ["a\nb\nc\n0"] * 4000
    assert len({row.task for row in hot_key_rows}) > 1


def test_null_id_sorts_first_and_empty_input_returns_no_rows(spark):
    result = remove_repeated_lines(
        documents(spark, [(-5, "a\nb\nc\nd"), (None, "a\nb\nc")])
    )
    assert {row.doc_id: row.text for row in result.collect()} == {
        None: "a\nb\nc",
        -5: "d",
    }
    assert remove_repeated_lines(documents(spark, [])).collect() == []
