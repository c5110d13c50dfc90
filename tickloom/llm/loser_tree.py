"""K-way merge of sorted, front-coded runs with a loser tree that skips known common prefixes."""

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_sorted_runs(
    run_offsets: Sequence[int], prefix_lengths: Sequence[int], suffixes: Sequence[bytes]
) -> tuple[list[int], list[int]]:
    """Merge sorted runs, returning the string indices in sorted order and their LCP array.

    Run ``r`` spans indices ``run_offsets[r]`` to ``run_offsets[r + 1]`` (exclusive). String ``i``
    is the first ``prefix_lengths[i]`` bytes of its predecessor in the run, followed by
    ``suffixes[i]``. The LCP array holds the length of each string's longest common prefix with its
    predecessor in the merged order.

    Each tree node stores its loser and that loser's LCP with the string that beat it. Along the
    previous winner's path, all LCPs are relative to that winner, as is the front coding of its
    successor. The longer LCP therefore wins without a string comparison, and ties are resolved by
    comparing only the bytes after the common prefix.
    """
    num_leaves = 1 << max(len(run_offsets) - 2, 0).bit_length()
    cursors, ends = list(run_offsets[:-1]), list(run_offsets[1:])
    cursors += [0] * (num_leaves - len(cursors))
    ends += [0] * (num_leaves - len(ends))
    heads = [b""] * num_leaves
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run: int) -> tuple[int, int]:
        """Sift the next string of ``run`` up the tree and return the winner's run and LCP."""
        lcp = _EXHAUSTED
        if cursors[run] < ends[run]:
            lcp = prefix_lengths[cursors[run]]
            heads[run] = heads[run][:lcp] + suffixes[cursors[run]]
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if loser_lcps[node] > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    loser_lcps[node],
                )
            elif loser_lcps[node] == lcp != _EXHAUSTED:
                suffix = heads[run][lcp:]
                other_suffix = heads[other_run][lcp:]
                loser_lcps[node] = lcp + _common_prefix_length(suffix, other_suffix)
                if other_suffix < suffix:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(num_leaves):
        winner, winner_lcp = sift_up(leaf)
    order, lcps = [], []
    while winner_lcp != _EXHAUSTED:
        order.append(cursors[winner])
        lcps.append(winner_lcp)
        cursors[winner] += 1
        winner, winner_lcp = sift_up(winner)
    return order, lcps


def _common_prefix_length(first: bytes, second: bytes) -> int:
    if first[:1] != second[:1]:
        return 0
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (diff_bits.bit_length() + 7) // 8
