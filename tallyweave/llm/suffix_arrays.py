"""Suffix array and longest common prefix (LCP) array construction per shard, and merging of sorted runs."""

import numpy as np

# A sort key packs two ranks and a position into one 64-bit integer, which limits the shard size.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 96


def uint64_windows(
    data: np.ndarray, byte_order: str = "<", beyond: int = 0
) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a uint64, plus ``beyond`` positions past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=(1,))


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings, which NumPy compares lexicographically."""
    return rows.view(f"S{rows.shape[1]}").ravel()


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that are tied so far
    form a group, ranked by its position in the array. Sorting a group by the ranks of the suffixes that follow the
    shared prefix doubles the sorted depth, and singleton groups are skipped in later rounds.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, got {n}")
    suffix_array = np.empty(n, np.int32)
    ranks = np.zeros(n + 1, np.int32)
    slots = np.arange(n, dtype=np.int32)
    # Positions are stored inverted so that a suffix sorts before any longer suffix that it is a prefix of.
    keys = (uint64_windows(data, ">") >> (64 - 8 * _INITIAL_PREFIX_BYTES)).astype(
        np.int64
    ) << _POSITION_BITS | (MAX_BYTES - slots)
    sorted_depth = _INITIAL_PREFIX_BYTES
    while len(keys):
        keys.sort()
        suffixes = ~keys & MAX_BYTES
        suffix_array[slots] = suffixes
        if sorted_depth >= depth:
            break
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) > MAX_BYTES
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        ranks[suffixes] = group_ranks
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        group_ranks = group_ranks[is_tied].astype(np.int64)
        keys = group_ranks << _POSITION_BITS | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        keys = keys << _POSITION_BITS | (MAX_BYTES - suffixes)
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor, capped at ``limit``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP decreases by at most one from each suffix to
    the next, so comparison resumes from that lower bound. The text is split into lanes processed in lockstep.
    ``suffix_array`` must be sorted to a depth of at least ``limit``.
    """
    n = len(data)
    ranks = np.full(n + 2, -1, np.int32)
    predecessors = np.full(n, n, np.int32)
    ranks[suffix_array] = np.arange(n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    # Ties are ordered arbitrarily, so the bound holds only where adjacent suffixes keep their order one byte later.
    bound_holds = ranks[predecessors + 1] < ranks[1:-1]

    windows = uint64_windows(data, beyond=limit + 1)
    lcp = np.empty(n, np.int32)
    lower_bounds = np.zeros(-(-n // _LANE_BYTES), np.int64)
    for step in range(min(n, _LANE_BYTES)):
        current = np.arange(step, n, _LANE_BYTES)
        previous = predecessors[step::_LANE_BYTES].astype(np.int64)
        lengths = lower_bounds[: len(current)]
        active_lanes = np.arange(len(current))
        while len(active_lanes):
            n_matched = lengths[active_lanes]
            diff_bits = (
                windows[current[active_lanes] + n_matched]
                ^ windows[previous[active_lanes] + n_matched]
            )
            n_matched += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lengths[active_lanes] = n_matched
            active_lanes = active_lanes[(diff_bits == 0) & (n_matched < limit)]
        lengths = np.minimum(
            np.minimum(lengths, limit), n - np.maximum(current, previous)
        )
        lcp[step::_LANE_BYTES] = lengths
        lower_bounds = np.maximum(lengths - 1, 0) * bound_holds[step::_LANE_BYTES]
    return lcp[suffix_array]


def merge_sorted_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the permutation that merges sorted runs of strings (rows of bytes), numbered consecutively from 0.

    Adjacent runs are merged pairwise, using binary search to find each string's insertion point in the other run.
    Prefixing each string with its pair id lets one search handle all pairs, halving the number of runs per pass.
    """
    order = np.arange(len(strings))
    while run_ids.any():
        is_right, run_ids = run_ids % 2 == 1, run_ids // 2
        keys = as_byte_strings(
            np.hstack([run_ids.astype(">u4")[:, None].view(np.uint8), strings[order]])
        )
        order = np.insert(
            order[~is_right],
            np.searchsorted(keys[~is_right], keys[is_right]),
            order[is_right],
        )
    return order
