"""NumPy suffix arrays and longest common prefix (LCP) arrays for byte strings under 2 GB."""

from __future__ import annotations

import numpy as np

from tillflow.llm.batches import run_start_mask, uint64_prefixes

LANE_BYTES = 33
# A uint64 is less than BYTE_STEPS[k] when its leading 8 - k bytes are zero.
BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (start offsets in lexicographic order) and its inverse (the rank of each offset).

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that agree on their
    first `depth` bytes form a group and share a rank. Sorting a group by the ranks `depth` bytes ahead doubles
    the depth, and suffixes with a unique rank are skipped in later iterations.
    """
    size = len(data)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    unsorted = np.arange(size)
    keys = uint64_prefixes(data)
    depth = 8
    while len(unsorted):
        sort_order = np.argsort(keys)
        suffix_array[unsorted] = suffixes = suffix_array[unsorted[sort_order]]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(unsorted * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        next_starts = suffixes + depth
        keys = (rank[suffixes] << 32) + np.where(
            next_starts < size,
            rank.take(next_starts, mode="clip"),
            size - 1 - next_starts,
        )
        depth *= 2
    return suffix_array, rank


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` and its predecessor, capped at `limit` bytes.

    Uses the algorithm of Kasai et al. (2001): a suffix's LCP is at most one less than that of the suffix starting
    one byte earlier, so the comparison resumes there. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    prefixes = np.append(uint64_prefixes(data), np.uint64(0))
    predecessors = np.where(rank > 0, suffix_array[rank - 1], size)
    lcp = np.zeros(size, np.int64)
    for step in range(min(LANE_BYTES, size)):
        starts = np.arange(step, size, LANE_BYTES)
        prev_starts = predecessors[starts]
        max_length = np.minimum(size - np.maximum(starts, prev_starts), limit)
        length = np.clip(lcp[starts - 1] - 1, 0, max_length)
        lanes = np.flatnonzero(length < max_length)
        while len(lanes):
            differing_bits = (
                prefixes[starts[lanes] + length[lanes]]
                ^ prefixes[prev_starts[lanes] + length[lanes]]
            )
            length[lanes] += 8 - np.searchsorted(
                BYTE_STEPS, differing_bits, side="right"
            )
            lanes = lanes[(differing_bits == 0) & (length[lanes] < max_length[lanes])]
        lcp[starts] = np.minimum(length, max_length)
    return lcp[suffix_array]


def compute_window_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Return an id for each position. Two ids are equal if and only if the same `length` bytes start at both."""
    suffix_array, rank = build_suffix_array(data)
    return np.cumsum(build_lcp_array(data, suffix_array, rank, length) < length)[rank]
