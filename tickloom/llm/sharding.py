"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many virtual nodes on a ring. A key is assigned to the next node clockwise from its
hash, skipping nodes whose shard is full. Keys are inserted in hash order, so all keys in one ring
segment follow the same probe sequence. Assignments can therefore be computed from one count per
segment, and the rows themselves are processed only with built-in DataFrame functions.
"""

import bisect
import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from tickloom.llm.corpus import carried
from tickloom.operators.sequences import range_blocks, with_running_sum
from tickloom.session import max_group_rows, shuffle_partitions
from tickloom.storage import materialize

_RING_START = -(2**63)
_SECTORS_PER_PARTITION = 8


class _Segment(NamedTuple):
    """An inclusive hash range that lies within one sector and maps to one virtual node."""

    segment: int
    sector: int
    low: int
    high: int
    node: int


class _ShardAllocation(NamedTuple):
    """The shard and starting slot for a segment's keys with ranks in ``[first, stop)``."""

    segment: int
    first: int
    stop: int
    shard: int
    first_slot: int


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the (position, shard) of every virtual node in clockwise order.

    Adding shards does not move existing nodes.
    """

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    nodes = range(virtual_nodes)
    return sorted(
        (hash_node(shard, node), shard) for shard in range(shards) for node in nodes
    )


def compute_shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, the capacities sum to exactly ``rows``."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def assign_shards(
    docs: DataFrame, shards: int = 16, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Assign each row a ``shard`` by ``doc_id``, and a contiguous zero-based ``slot`` within it.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack the
    counts differ by at most one. Adding a shard or a few rows leaves most assignments unchanged,
    and more slack makes them more stable.

    All columns are preserved, except that existing ``shard`` or ``slot`` columns are replaced.
    Assignment does not depend on the text, so duplicates are distributed like any other documents.
    Null is a valid key, and rows with a duplicate key each get their own slot, ordered by content
    hash. Even a hot key shared by most rows is never handled by a single task.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "A ring needs shards and virtual nodes, and no negative slack."
        )
    spark = docs.sparkSession
    nodes = build_hash_ring(shards, virtual_nodes)
    min_sectors = max(
        len(nodes) // 4, _SECTORS_PER_PARTITION * shuffle_partitions(spark)
    )
    sector_bits = 64 - min_sectors.bit_length()
    segments = list(_split_ring([position for position, _ in nodes], sector_bits))

    hashed = carried(docs, "shard", "slot").withColumn("place", xxhash64("row.doc_id"))
    segmented = (
        hashed.withColumn("sector", shiftright("place", sector_bits))
        .join(_broadcast_table(spark, segments, _Segment._fields), "sector")
        .where(col("place").between(col("low"), col("high")))
    )
    counts = dict(segmented.groupBy("segment").count().collect())
    capacities = compute_shard_capacities(sum(counts.values()), shards, slack)
    allocations = list(
        _allocate_segments(segments, counts, [shard for _, shard in nodes], capacities)
    )

    return (
        _rank_within_segments(segmented, counts)
        .join(_broadcast_table(spark, allocations, _ShardAllocation._fields), "segment")
        .where((col("rank") >= col("first")) & (col("rank") < col("stop")))
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + col("rank") - col("first")).alias("slot"),
        )
    )


def _rank_within_segments(segmented: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return each ``row`` with its ``segment`` and its zero-based clockwise ``rank`` within it.

    Segments that exceed the per-task row limit are sorted across tasks, giving the same ranks.
    """
    max_rows = max_group_rows(segmented.sparkSession)
    skewed_counts = {
        segment: count for segment, count in counts.items() if count > max_rows
    }
    is_skewed = col("segment").isin(list(skewed_counts))
    df = segmented.withColumn("contents", xxhash64(col("row").cast("string")))
    ring_order = ["place", "contents"]
    columns = ["row", "segment", "number - 1 as rank"]
    row_number = F.row_number().over(Window.partitionBy("segment").orderBy(*ring_order))
    ranked = df.where(~is_skewed).withColumn("number", row_number).selectExpr(*columns)
    if not skewed_counts:
        return ranked

    # Break ties between identical rows with an id, materialised so it is stable on task retries.
    skewed = materialize(
        df.where(is_skewed).withColumn("copy", monotonically_increasing_id())
    )
    order = [*ring_order, "copy"]
    blocked = range_blocks(skewed, ["segment"], order, sum(skewed_counts.values()))
    numbered = with_running_sum(blocked, "number", lit(1), ["segment"], order)
    return ranked.unionByName(numbered.selectExpr(*columns))


def _split_ring(positions: Sequence[int], sector_bits: int) -> Iterator[_Segment]:
    """Split the ring at every node and into equal sectors, the join key for segment lookups."""
    sector_width = 1 << sector_bits
    low = _RING_START
    ends = sorted(
        {*positions, *range(_RING_START + sector_width - 1, -_RING_START, sector_width)}
    )
    for segment_id, high in enumerate(ends):
        node = bisect.bisect_left(positions, high) % len(positions)
        yield _Segment(segment_id, high >> sector_bits, low, high, node)
        low = high + 1


def _allocate_segments(
    segments: Sequence[_Segment],
    counts: Mapping[int, int],
    node_shards: list[int],
    capacities: list[int],
) -> Iterator[_ShardAllocation]:
    """Allocate each segment's keys to the next shards clockwise that have spare capacity."""
    loads = [0] * len(capacities)
    for segment in segments:
        assigned = 0
        node = segment.node
        num_keys = counts.get(segment.segment, 0)
        while assigned < num_keys:
            shard = node_shards[node]
            if size := min(num_keys - assigned, capacities[shard] - loads[shard]):
                yield _ShardAllocation(
                    segment.segment, assigned, assigned + size, shard, loads[shard]
                )
                assigned += size
                loads[shard] += size
            node = (node + 1) % len(node_shards)


def _broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    """Broadcast integer rows as a plan literal. The row count scales with the ring, not the data."""
    values = from_json(
        lit(json.dumps(rows, separators=(",", ":"))), "array<array<long>>"
    )
    table = spark.range(1, numPartitions=1).select(explode(values).alias("values"))
    return broadcast(
        table.select(*(table["values"][i].alias(n) for i, n in enumerate(names)))
    )
