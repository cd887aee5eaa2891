"""Find all 64-bit fingerprints within a given Hamming distance of each other.

Split the bits into m partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, two near duplicates are within the threshold in some partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds can therefore be chosen per
fingerprint to avoid skewed buckets. Cost estimates affect that choice, but never the result.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookhouse.llm.batches import (
    Batches,
    group_bounds,
    positions_within_runs,
    slice_by_size,
    sum_partition_arrays,
    align_batches_to_groups,
)
from bookhouse.llm.tiles import assign_tiles
from bookhouse.operators.components import min_reachable_nodes

N_BITS = 64

# Shuffling one row costs about as much as verifying this many candidates.
_ROW_COST = 100
_HISTOGRAM_BITS = 12
_PAIRS_PER_BATCH = 2**20
_TILE_KEY = ["part", "key", "tile"]


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 512
) -> DataFrame:
    """Return edges (``one``, ``other``) with the near-duplicate graph's connected components.

    ``fingerprints`` must be materialized, with a ``fingerprint`` column of distinct bigints. Tasks
    emit a spanning forest of their verified matches rather than every matching pair.
    """
    index = PigeonholeIndex.fit(fingerprints, max_distance)
    schema = "part int, key bigint, probing boolean, fingerprint bigint"
    entries = fingerprints.mapInArrow(index.members_and_probes, schema)

    def verify_candidates(batches: Batches) -> Batches:
        for tiles in align_batches_to_groups(batches, _TILE_KEY):
            yield _spanning_links(tiles, max_distance)

    tiled = assign_tiles(entries, ["part", "key"], "fingerprint", block_rows)
    return tiled.mapInArrow(verify_candidates, "one bigint, other bigint")


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions, with a normalized value histogram for each piece of each partition."""

    max_distance: int
    n_fingerprints: int
    partitions: list[tuple[int, ...]]
    histograms: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "PigeonholeIndex":
        """Compute bit correlations and then histograms, each in a pass over all fingerprints."""
        moments = sum_partition_arrays(
            fingerprints, _bit_moments, (N_BITS + 1, N_BITS + 1)
        )
        count = max(int(moments[0, 0]), 1)
        means = moments[0, 1:] / count
        covariance = moments[1:, 1:] / count - np.outer(means, means)
        partitions = group_correlated_bits(
            covariance, n_partitions(count, max_distance)
        )
        pieces = [
            piece
            for partition in partitions
            for piece in _split_bit_partition(partition)
        ]

        def count_values(batches: Batches) -> np.ndarray:
            counts = np.zeros((len(pieces), 2**_HISTOGRAM_BITS))
            for batch in batches:
                bits = unpack_bits(batch["fingerprint"].to_numpy())
                for histogram, piece in zip(counts, pieces):
                    np.add.at(histogram, _pack_bits(bits, piece), 1.0)
            return counts

        frequencies = (
            sum_partition_arrays(
                fingerprints, count_values, (len(pieces), 2**_HISTOGRAM_BITS)
            )
            / count
        )
        return cls(max_distance, count, partitions, dict(zip(pieces, frequencies)))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost threshold allocation, indexed by partition and fingerprint."""
        bits = unpack_bits(fingerprints)
        costs = np.array(
            [self._costs(bits, partition) for partition in self.partitions]
        )
        return allocate_thresholds(costs)

    def members_and_probes(self, batches: Batches) -> Batches:
        """Index each fingerprint in every partition, and probe all keys within its thresholds."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, thresholds in enumerate(self.thresholds(fingerprints)):
                bits = self.partitions[part]
                keys = fingerprints & _bit_flip_masks(bits, len(bits))
                yield _build_index_entries(part, keys, fingerprints, probing=False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    should_probe = thresholds >= distance
                    flip_masks = _bit_flip_masks(bits, distance)
                    probe_keys = (keys[should_probe, None] ^ flip_masks).ravel()
                    probe_fingerprints = np.repeat(
                        fingerprints[should_probe], len(flip_masks)
                    )
                    yield _build_index_entries(
                        part, probe_keys, probe_fingerprints, probing=True
                    )

    def _costs(self, bits: np.ndarray, partition: tuple[int, ...]) -> np.ndarray:
        """Estimate probe and candidate costs per threshold from -1, assuming independent pieces."""
        distances = range(self.max_distance + 1)
        selectivity = np.zeros((len(distances), len(bits)))
        selectivity[0] = 1
        for piece in _split_bit_partition(partition):
            values, inverse = np.unique(_pack_bits(bits, piece), return_inverse=True)
            neighbours = (
                values[:, None] ^ _bit_flip_masks(tuple(range(len(piece))), d)
                for d in distances
            )
            freqs = [
                self.histograms[piece][keys].sum(axis=1)[inverse] for keys in neighbours
            ]
            selectivity = np.array(
                [
                    sum(selectivity[d - e] * freqs[e] for e in range(d + 1))
                    for d in distances
                ]
            )
        n_probes = np.array([[math.comb(len(partition), d)] for d in distances])
        marginal_costs = _ROW_COST * n_probes + self.n_fingerprints * selectivity
        return np.insert(np.cumsum(marginal_costs, axis=0), 0, 0, axis=0)


def n_partitions(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes, but keep buckets small for a large corpus.
    """

    def estimate_cost(count: int) -> float:
        width = N_BITS // count
        allocations = np.array_split(range(max_distance + 1), count)
        n_probes = sum(
            math.comb(width, d) for units in allocations for d in range(len(units))
        )
        return count * _ROW_COST + n_probes * (_ROW_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(covariance: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Build ``count`` equal-width partitions by greedily adding the most correlated bit to each."""
    affinity = np.square(covariance) * (1 - np.eye(N_BITS))
    remaining, partitions = list(range(N_BITS)), []
    for slots in np.array_split(remaining, count):
        selected = []
        for _ in slots:
            selected.append(
                remaining.pop(
                    affinity[np.ix_(remaining, selected or remaining)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds with no false negatives, by dynamic programming over partitions.

    ``costs[p, u, f]`` is the cost for fingerprint f of allocating u units (threshold u - 1) to
    partition p. The allocated units must sum to the maximum that a single partition can take.
    """
    n_units = costs.shape[1] - 1
    n_fingerprints = costs.shape[2]
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        splits = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(n_units + 1)
        ]
        choices.append(np.array([split.argmin(axis=0) for split in splits]))
        min_costs = np.array([split.min(axis=0) for split in splits])
    remaining = np.full(n_fingerprints, n_units)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each integer into a row of 64 bits, least significant bit first."""
    octets = values.astype("<u8").view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(-1, N_BITS)


def _bit_moments(batches: Batches) -> np.ndarray:
    moments = np.zeros((N_BITS + 1, N_BITS + 1))
    for batch in batches:
        bits = np.insert(
            unpack_bits(batch["fingerprint"].to_numpy()), 0, 1, axis=1
        ).astype(float)
        moments += bits.T @ bits
    return moments


def _split_bit_partition(partition: tuple[int, ...]) -> list[tuple[int, ...]]:
    n_pieces = math.ceil(len(partition) / _HISTOGRAM_BITS)
    return [tuple(piece.tolist()) for piece in np.array_split(partition, n_pieces)]


def _pack_bits(bits: np.ndarray, piece: tuple[int, ...]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


@cache
def _bit_flip_masks(bits: tuple[int, ...], count: int) -> np.ndarray:
    """Return all masks with exactly ``count`` of ``bits`` set."""
    masks = [sum(1 << bit for bit in subset) for subset in combinations(bits, count)]
    return np.array(masks, np.uint64).view(np.int64)


def _build_index_entries(
    part: int, keys: np.ndarray, fingerprints: np.ndarray, probing: bool
) -> pa.RecordBatch:
    parts = np.full(len(keys), part, np.int32)
    is_probe = np.full(len(keys), probing)
    return pa.record_batch(
        {"part": parts, "key": keys, "probing": is_probe, "fingerprint": fingerprints}
    )


def _spanning_links(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of probe-member matches. Members must come first in each tile."""
    fingerprints = tiles["fingerprint"].to_numpy()
    probing = np.asarray(tiles["probing"])
    bounds = group_bounds(tiles, _TILE_KEY)
    probe_rows = np.flatnonzero(probing)
    tile_idx = np.searchsorted(bounds, probe_rows, side="right") - 1
    n_members = np.add.reduceat(~probing, bounds[:-1], dtype=np.int64)[tile_idx]

    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for chunk in slice_by_size(n_members, _PAIRS_PER_BATCH):
        probe_idx = np.repeat(probe_rows[chunk], n_members[chunk])
        member_idx = np.repeat(
            bounds[tile_idx[chunk]], n_members[chunk]
        ) + positions_within_runs(n_members[chunk])
        differing_bits = (fingerprints[probe_idx] ^ fingerprints[member_idx]).view(
            np.uint64
        )
        is_match = np.bitwise_count(differing_bits) <= max_distance
        endpoints = (
            roots[node_ids[probe_idx[is_match]]],
            roots[node_ids[member_idx[is_match]]],
        )
        roots = min_reachable_nodes(*endpoints, len(roots))[roots]
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"one": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )
