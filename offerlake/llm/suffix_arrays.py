"""NumPy routines for passage deduplication: minimizer anchors and longest-previous-factor (LPF) arrays."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerlake.llm.batches import find_run_boundaries

# The Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def split_anchored_segments(
    data: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split `data` (at least `depth` bytes) into overlapping segments and return `(anchors, starts, ends)`.

    Each `depth`-byte window falls in one segment. Its anchor is its minimizer (Roberts et al., 2004), the smallest
    hash of its `width`-byte substrings, so identical windows always share an anchor and adjacent ones usually do.
    """
    hashes = _reduce_sliding_windows(
        data.astype(np.uint64) * _HASH_MULTIPLIER, width, _mix_hashes
    )
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _reduce_sliding_windows(indexed_hashes, depth - width + 1, np.minimum)
    bounds = find_run_boundaries(minimizers)
    return (
        hashes[minimizers[bounds[:-1]] & _LOW_32_BITS_MASK].view(np.int64),
        bounds[:-1],
        bounds[1:] + depth - 1,
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int, floor: int = 1
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any suffix listed earlier in `starts`.

    Every suffix must have at least `depth` bytes. Lengths are capped at `depth`, and those below `floor` become 0.
    The best earlier match is the nearest one on either side in suffix order: the previous or next smaller
    position (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
    """
    windows = sliding_window_view(data, depth)
    suffix_array = np.argsort(windows[starts].view(f"S{depth}").ravel(), kind="stable")
    sorted_windows = windows[starts[suffix_array]]
    mismatches = np.ones((len(starts) - 1, depth + 1), bool)
    np.not_equal(sorted_windows[1:], sorted_windows[:-1], out=mismatches[:, :depth])
    lcp = mismatches.argmax(axis=1)

    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp, floor)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1], floor)[::-1]
    factors = np.empty_like(previous_lcp)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    pointers = np.arange(-1, len(positions) - 1)
    lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(lengths >= floor)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= floor]
    return np.where(lengths >= floor, lengths, 0)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed
