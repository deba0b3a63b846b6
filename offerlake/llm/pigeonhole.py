"""Query planning for Hamming-distance search using the generalised pigeonhole principle.

Split 64 bits into m partitions, and assign them thresholds of -1 or more that sum to d - m + 1. Two fingerprints
within d bits are then within the threshold in at least one partition, however unequal the thresholds are. Each
fingerprint can therefore use its own thresholds and skip partitions where its value is a hot key (Qin et al., "GPH:
Similarity search in Hamming space", 2018). In this module, a partition's *allowance* is its threshold plus one.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import ceil, comb

import numpy as np

FINGERPRINT_BITS = 64
# Exact histograms are kept for cells of at most this many bits. A partition consists of one or more cells.
CELL_BITS = 16
# Each probe shuffles one row, which costs about as much as comparing this many candidates.
PROBE_COST = 100


def hamming_ball_size(width: int, allowance: int) -> int:
    """Count the `width`-bit values that differ from a given value in fewer than `allowance` bits."""
    return sum(comb(width, distance) for distance in range(allowance))


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniform fingerprints. Larger datasets need wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        n_probes = sum(
            hamming_ball_size(width, len(chunk))
            for chunk in np.array_split(range(max_distance + 1), n_partitions)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with those already in the partition.

    `cooccurrence[i, j]` is the number of fingerprints, out of `total`, with both bits i and j set.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def split_into_cells(
    partitions: Sequence[Sequence[int]],
) -> list[tuple[int, list[int]]]:
    """Return the partition index and bit positions of each cell."""
    return [
        (partition, cell.tolist())
        for partition, bits in enumerate(partitions)
        for cell in np.array_split(bits, ceil(len(bits) / CELL_BITS))
    ]


def project_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost allowances `[partition, fingerprint]` that sum to the maximum allowance.

    Uses dynamic programming. `costs[partition, allowance, fingerprint]` is the cost of assigning that allowance.
    """
    n_partitions, n_allowances, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_allowances)
        ]
        backpointers.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allowances = np.full((n_partitions, n_fingerprints), n_allowances - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allowances[partition] = backpointers[partition - 1][
            allowances[0], np.arange(n_fingerprints)
        ]
        allowances[0] -= allowances[partition]
    return allowances


class ProbePlanner:
    """Chooses each fingerprint's thresholds from the corpus's histograms `[cell, value]`."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, max_distance: int
    ):
        self._partitions = partitions
        self._cells = split_into_cells(partitions)
        self._max_distance = max_distance
        self._at_distance = [
            self._count_by_distance(histograms[i], len(cell[1]))
            for i, cell in enumerate(self._cells)
        ]

    def allowances(self, fingerprints: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            np.array(
                [
                    self._costs(fingerprints, partition)
                    for partition in range(len(self._partitions))
                ]
            )
        )

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool, np.ndarray]]:
        """Yield `(partition, values, fingerprints, is_member, is_probe)` for the index entries and their probes."""
        for partition, (bits, allowance) in enumerate(
            zip(self._partitions, self.allowances(fingerprints))
        ):
            index_keys = fingerprints & _build_bitmasks([bits])
            yield partition, index_keys, fingerprints, True, allowance > 0
            for distance in range(1, allowance.max(initial=0)):
                flip_masks = _build_bitmasks(combinations(bits, distance))
                probe_idx = np.flatnonzero(allowance > distance)
                for chunk in np.array_split(
                    probe_idx, ceil(len(probe_idx) * len(flip_masks) / 2**18)
                ):
                    probe_keys = (index_keys[chunk, None] ^ flip_masks).ravel()
                    yield partition, probe_keys, fingerprints[chunk].repeat(
                        len(flip_masks)
                    ), False, np.ones(len(probe_keys), bool)

    def _costs(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the candidate and probe cost per allowance, assuming a partition's cells are independent."""
        estimate = None
        for (cell_partition, bits), counts_by_distance in zip(
            self._cells, self._at_distance
        ):
            if cell_partition == partition:
                counts = counts_by_distance[:, project_bits(fingerprints, bits)]
                if estimate is not None:
                    probs = estimate / max(counts_by_distance[0].sum(), 1)
                    counts = np.array(
                        [
                            (probs[: d + 1] * counts[d::-1]).sum(axis=0)
                            for d in range(len(counts))
                        ]
                    )
                estimate = counts
        n_candidates = np.vstack([np.zeros(len(fingerprints)), estimate.cumsum(axis=0)])
        n_probes = [
            hamming_ball_size(len(self._partitions[partition]), allowance)
            for allowance in range(len(n_candidates))
        ]
        return n_candidates + PROBE_COST * np.array(n_probes, float)[:, None]

    def _count_by_distance(self, histogram: np.ndarray, width: int) -> np.ndarray:
        """Count the fingerprints at each exact Hamming distance from each cell value, as `[distance, value]`."""
        values = np.arange(2**width)
        counts = np.zeros((self._max_distance + 1, 2**width), np.float32)
        counts[0] = histogram[values]
        for bit in range(width):
            counts[1:] += counts[:-1, values ^ 1 << bit]
        return counts


def _build_bitmasks(bit_sets) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
