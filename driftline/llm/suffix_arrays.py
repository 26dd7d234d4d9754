"""Suffix array and longest common prefix (LCP) array construction for a single shard, in NumPy."""

from __future__ import annotations

import numpy as np

from driftline.llm.blocks import run_starts

# Target number of symbols compared per step, summed over all pairs that still match.
_COMPARE_BATCH_SIZE = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer array, in lexicographic order.

    Uses Larsson-Sadakane prefix doubling. Suffixes are first sorted by as many symbols as fit in a machine word. Each
    pass then sorts only the groups that are still tied, by the rank of the suffix ``depth`` positions ahead, which
    doubles the depth. A group's rank comes from its first index, so it stays valid while other groups split.
    """
    size = len(symbols)
    if size == 0:
        return np.empty(0, np.int64)
    index_bits = size.bit_length()
    keys, depth = _pack_prefixes(symbols, 63 - index_bits)
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    tied = indices = np.arange(size)
    while len(tied):
        keys, tied = _sort_by(keys, tied, index_bits)
        is_group_start = run_starts(keys)
        suffixes[indices] = tied
        ranks[tied] = new_ranks = np.maximum.accumulate(indices * is_group_start) + 1
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied, indices = tied[unsorted], indices[unsorted]
        keys = new_ranks[unsorted] << index_bits | ranks.take(tied + depth, mode="clip")
        depth *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix and its predecessor in the suffix array.

    Kasai's algorithm visits suffixes in text order: advancing ``d`` positions reduces the LCP by at most ``d``, so
    comparison can resume from that lower bound. This variant halves ``d`` on each pass, so that each pass can be
    vectorized over all of its positions.
    """
    size = len(symbols)
    if size == 0:
        return np.empty(0, np.int64)
    padded = np.append(
        symbols.astype(np.promote_types(symbols.dtype, np.int8)), np.int8(-1)
    )
    prev_suffix = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    prev_suffix[suffixes] = np.append(size, suffixes[:-1])
    lcp[:1] = _match_lengths(padded, np.zeros(1, np.int64), prev_suffix[:1])
    for level in reversed(range((size - 1).bit_length())):
        step = 1 << level
        starts = np.arange(step, size, 2 * step)
        min_lcp = np.maximum(lcp[: size - step : 2 * step] - step, 0)
        lcp[step :: 2 * step] = min_lcp + _match_lengths(
            padded, starts + min_lcp, prev_suffix[step :: 2 * step] + min_lcp
        )
    return lcp[suffixes]


def _pack_prefixes(symbols: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into ``max_bits`` bits, zero-padded at the end. Return the keys and prefix length."""
    codes = symbols.astype(np.int64) + 1
    symbol_bits = int(codes.max()).bit_length()
    depth = max(1, min(max_bits // symbol_bits, len(symbols)))
    keys = codes.copy()
    for shift in range(1, depth):
        keys <<= symbol_bits
        keys[:-shift] |= codes[shift:]
    return keys, depth


def _sort_by(
    keys: np.ndarray, starts: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are packed into one int64 when they fit, which sorts several times faster."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], starts[order]
    packed = keys << index_bits | starts
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions. ``symbols`` must end with a unique sentinel."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, n_compared = np.flatnonzero(lengths), 1
    while len(active):
        offsets = (
            n_compared
            + np.arange(
                max(1, min(4 * n_compared, _COMPARE_BATCH_SIZE // len(active)))
            )[:, None]
        )
        equal = symbols.take(left[active] + offsets, mode="clip") == symbols.take(
            right[active] + offsets, mode="clip"
        )
        prefix_matches = np.logical_and.accumulate(equal) if len(offsets) > 1 else equal
        lengths[active] += prefix_matches.sum(axis=0)
        active = active[prefix_matches[-1]]
        n_compared = n_compared + len(offsets)
    return lengths
