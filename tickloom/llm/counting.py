"""Corpus-wide counts of 64-bit keys, exchanged as packed request and response arrays.

The key space is range-partitioned into as many *buckets* as there are blocks. A block sends each
bucket one row of keys and local counts, and the bucket responds with the totals. With very many
blocks, those rows would shrink to single keys, and a hot key would send a row from every block to
the same task. Blocks can therefore form *groups*, whose *relays* pre-aggregate the group's counts.
With sqrt(num_blocks) groups, the fan-in of each task is also limited to about sqrt(num_blocks).

Within a bucket, keys are truncated to their low 32 bits. Colliding keys share a count, so counts
may be overestimated but never underestimated, and are consistent across blocks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tickloom.llm.arrays import pack_ragged, run_offsets, unpack_ragged

_REQUEST_SCHEMA = "sender int, receiver int, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender int, receiver int, magnitudes binary"
_MAX_COUNT = 2**32 - 1


def compute_count_magnitudes(
    blocks: GroupedData,
    extract_keys: Callable[[pa.Table], np.ndarray],
    num_blocks: int,
    num_groups: int,
) -> GroupedData:
    """Return count responses grouped by block, given ``block`` ids in ``range(num_blocks)``.

    Decode each block's responses with :func:`lookup_count_magnitudes`. The counts do not depend
    on ``num_groups``.
    """
    relays_per_group = math.ceil(num_blocks / num_groups)

    def build_bucket_requests(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        return _build_requests(
            block["block"][0], _part(keys, num_blocks), keys.astype(np.uint32), counts
        )

    def build_relay_requests(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        first_relay = block["block"][0].as_py() % num_groups * relays_per_group
        return _build_requests(
            block["block"][0], first_relay + _part(keys, relays_per_group), keys, counts
        )

    def merge_relay_requests(requests: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts_by_key(requests, np.uint64)
        return _build_requests(
            requests["receiver"][0],
            _part(keys, num_blocks),
            keys.astype(np.uint32),
            counts,
        )

    def compute_responses(requests: DataFrame) -> GroupedData:
        return (
            requests.groupBy("receiver")
            .applyInArrow(_answer_requests, _RESPONSE_SCHEMA)
            .groupBy("sender")
        )

    if num_groups == 1:
        return compute_responses(
            blocks.applyInArrow(build_bucket_requests, _REQUEST_SCHEMA)
        )
    relay_requests = blocks.applyInArrow(build_relay_requests, _REQUEST_SCHEMA).groupBy(
        "receiver"
    )
    responses = compute_responses(
        relay_requests.applyInArrow(merge_relay_requests, _REQUEST_SCHEMA)
    )
    return (
        relay_requests.cogroup(responses)
        .applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
        .groupBy("sender")
    )


def lookup_count_magnitudes(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return each key's count magnitude. ``keys`` must be all the sender's keys, in any order.

    The magnitude is the count's bit length: 1 for a count of 1, 2 for 2-3, 3 for 4-7, up to 32.
    """
    magnitudes_in_key_order, _ = unpack_ragged(
        responses.sort_by("receiver")["magnitudes"]
    )
    return magnitudes_in_key_order[np.unique(keys, return_inverse=True)[1]]


def _part(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each key's partition id, splitting the 64-bit key space into equal ranges."""
    return ((keys >> 32) * num_partitions >> 32).astype(np.int32)


def _build_requests(
    sender: pa.Scalar, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    offsets = run_offsets(receivers)
    return pa.table(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "receiver": receivers[offsets[:-1]],
            "keys": pack_ragged(keys, offsets),
            "counts": pack_ragged(counts.astype(np.uint32), offsets),
        }
    )


def _sum_counts_by_key(
    requests: pa.Table, key_type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts, and each requested key's index into them."""
    keys, inverse = np.unique(
        unpack_ragged(requests["keys"], key_type)[0], return_inverse=True
    )
    totals = np.bincount(inverse, unpack_ragged(requests["counts"], np.uint32)[0])
    return keys, np.minimum(totals, _MAX_COUNT), inverse


def _answer_requests(requests: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(requests, np.uint32)
    return _build_responses(requests, np.frexp(totals)[1].astype(np.uint8)[inverse])


def _relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    return _build_responses(
        requests,
        lookup_count_magnitudes(
            unpack_ragged(requests["keys"], np.uint64)[0], responses
        ),
    )


def _build_responses(requests: pa.Table, magnitudes: np.ndarray) -> pa.Table:
    _, offsets = unpack_ragged(requests["counts"], np.uint32)
    routing_columns = requests.select(["sender", "receiver"])
    return routing_columns.append_column("magnitudes", pack_ragged(magnitudes, offsets))
