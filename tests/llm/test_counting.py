"""Test corpus-wide key counts against ``collections.Counter``."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tickloom.llm.counting import compute_count_magnitudes, lookup_count_magnitudes

NUM_BLOCKS = 30


@pytest.mark.parametrize("teams", [1, 4, 5])
def test_count_magnitudes_are_correct_for_any_number_of_block_groups(spark, teams):
    # One hot key has a third of the rows, many keys are unique, and the last block is empty.
    value = expr("case id % 3 when 0 then -1 when 1 then id else floor(sqrt(id)) end")
    block = pmod(F.hash("id"), lit(NUM_BLOCKS - 1))
    df = spark.range(9000).select(block.alias("block"), xxhash64(value).alias("key"))

    def extract_keys(table: pa.Table) -> np.ndarray:
        return table["key"].to_numpy().view(np.uint64)

    def attach_magnitudes(table: pa.Table, responses: pa.Table) -> pa.Table:
        magnitudes = lookup_count_magnitudes(extract_keys(table), responses).tolist()
        fan_in = [len(responses)] * len(table)
        return pa.table(
            {"key": table["key"], "magnitude": magnitudes, "partners": fan_in}
        )

    responses = compute_count_magnitudes(
        df.groupBy("block"), extract_keys, NUM_BLOCKS, teams
    )
    schema = "key long, magnitude long, partners long"
    actual = (
        df.groupBy("block")
        .cogroup(responses)
        .applyInArrow(attach_magnitudes, schema)
        .collect()
    )
    counts = Counter(row.key for row in df.collect())
    expected = {(key, count.bit_length()): count for key, count in counts.items()}
    assert Counter(row[:2] for row in actual) == expected
    assert max(row.partners for row in actual) == -(-NUM_BLOCKS // teams)
