"""Tests for consistent-hash sharding, using sequential key insertion as the reference."""

import bisect
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm import sharding
from tickloom.llm.corpus import read_corpus
from tickloom.llm.queries import ring_shards
from tickloom.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tickloom.operators.sequences import range_blocks
from tickloom.session import MAX_GROUP_ROWS, using_settings


def get_shard_assignments(spark, num_docs: int, **options) -> dict:
    sharded = assign_shards(spark.range(num_docs).toDF("doc_id"), **options)
    return {row.doc_id: (row.shard, row.slot) for row in sharded.collect()}


@pytest.mark.parametrize(
    ("shards", "nodes", "slack"), [(16, 256, 0), (7, 2, 0), (5, 3, 0.2)]
)
def test_assigns_keys_to_next_shard_on_ring_with_capacity(spark, shards, nodes, slack):
    ring = build_hash_ring(shards, nodes)
    capacities = compute_shard_capacities(5003, shards, slack)
    expected, loads = {}, Counter()
    for key_hash, doc_id in sorted(
        spark.range(5003).select(xxhash64("id"), "id").collect()
    ):
        node = bisect.bisect_left(ring, (key_hash, 0))
        shard = next(
            owner for _, owner in ring[node:] + ring if loads[owner] < capacities[owner]
        )
        expected[doc_id] = (shard, loads[shard])
        loads[shard] += 1
    assert (
        get_shard_assignments(
            spark, 5003, shards=shards, virtual_nodes=nodes, slack=slack
        )
        == expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        get_shard_assignments(spark, 20_000, shards=shards) for shards in (16, 17)
    )
    assert sum(before[key][0] != after[key][0] for key in before) < 2 * 20_000 / 17


def test_sample_corpus_is_sharded_evenly_without_python_on_executors(
    spark, sample_corpus
):
    result = ring_shards(spark, sample_corpus)
    rows = result.collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, sample_corpus).collect()
    }
    digests = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(62 + (shard < 8))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        term for term in ("Python", "Arrow", "RDD", "SinglePartition") if term in plan
    ]


def test_range_partitioning_skewed_keys_preserves_assignments(spark, monkeypatch):
    rows = [(i, "plain") for i in range(1000)] + [(None, str(i)) for i in range(1000)]
    docs = documents(spark, rows + [(7, "the same row")] * 1000)
    block_sizes = []

    def range_blocks_spy(*args):
        partitioned = range_blocks(*args)
        block_sizes.extend(
            row["count"] for row in partitioned.groupBy("block").count().collect()
        )
        return partitioned

    monkeypatch.setattr(sharding, "range_blocks", range_blocks_spy)
    expected = Counter(assign_shards(docs).collect())
    with using_settings(spark, {MAX_GROUP_ROWS: "200"}):
        assert Counter(assign_shards(docs).collect()) == expected
    assert 2000 < sum(block_sizes) < 2020 and max(block_sizes) < 400


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 50_000)]),
        (None, "no id"),
        (1, "other"),
    ] * 2
    docs = documents(spark, rows)
    sharded = assign_shards(docs.withColumn("shard", lit("stale")), shards=3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    actual = sharded.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    expected_slots = [
        (shard, slot) for shard, size in enumerate((7, 7, 6)) for slot in range(size)
    ]
    assert sorted(row[-2:] for row in actual) == expected_slots
    assert assign_shards(documents(spark, [])).collect() == []
