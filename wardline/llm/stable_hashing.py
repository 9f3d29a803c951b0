"""Multiprobe LSH with Gaussian projections (Datar et al., 2004; Lv et al., 2007) for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product with a query is equivalent to
minimizing Euclidean distance. Each table quantizes a few random projections into equal-width slots. A neighbour outside
the query's bucket has most likely crossed the boundaries nearest to the query, so the buckets of all tables are probed
in ascending order of the summed squared distances to the boundaries crossed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from wardline.llm import ragged

# Number of bucket perturbations ranked per table and query, preselected by lowest expected cost.
NUM_PERTURBATIONS = 256
QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class HashFamily:
    """The hash functions of all tables, and the total number of buckets to probe per query."""

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    width: float
    probes: int

    @classmethod
    def random(
        cls,
        dimensions: int,
        radius: float,
        num_tables: int,
        projections: int,
        seed: int,
    ) -> "HashFamily":
        """Create an untuned hash family for vectors with a norm of at most ``radius``."""
        rng = np.random.default_rng(seed)
        shape = (num_tables, projections)
        directions = rng.standard_normal((dimensions + 1, *shape))
        return cls(
            radius,
            directions,
            rng.random(shape),
            rng.integers(2**63, size=shape),
            1.0,
            num_tables,
        )

    def tuned(
        self, queries: np.ndarray, true_neighbours: list[np.ndarray], recall: float
    ) -> "HashFamily":
        """Return a family with its width fitted to true neighbour distances and enough probes to reach ``recall``."""
        augmented = zip(_augment_queries(queries), map(self._lift, true_neighbours))
        distances = np.concatenate(
            [
                [],
                *(
                    np.linalg.norm(neighbours - query, axis=1)
                    for query, neighbours in augmented
                ),
            ]
        )
        if len(distances) == 0:
            return self
        family = replace(
            self, width=max(2 * np.quantile(distances, 0.9), 1e-3), probes=2**31
        )
        while True:
            required_probes = []
            for probe_sequence, neighbours in zip(
                family.probe_keys(queries), true_neighbours
            ):
                probe_ranks = {
                    key: rank for rank, key in enumerate(probe_sequence.tolist(), 1)
                }
                required_probes += [
                    min(probe_ranks.get(key, np.inf) for key in keys)
                    for keys in family.bucket_keys(neighbours).tolist()
                ]
            num_probes = np.quantile(required_probes, recall, method="higher")
            if np.isfinite(num_probes):
                return replace(family, probes=max(int(num_probes), len(self.shifts)))
            family = replace(family, width=1.5 * family.width)

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(np.floor(self._project(self._lift(vectors))))

    def probe_keys(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket keys to probe for each query, lowest cost first."""
        to_nearer, to_farther = _generate_perturbations(self.shifts.shape[1])
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            slots, fractions = np.divmod(
                self._project(
                    _augment_queries(queries[start : start + QUERY_BATCH_SIZE])
                ),
                1,
            )
            distances = np.minimum(fractions, 1 - fractions)
            key_deltas = np.where(fractions < 0.5, -1, 1) * self.multipliers
            order = np.argsort(distances, axis=2)
            distances = np.take_along_axis(distances, order, 2)
            key_deltas = np.take_along_axis(key_deltas, order, 2)
            costs = distances**2 @ to_nearer.astype(float) + (
                1 - distances
            ) ** 2 @ to_farther.astype(float)
            keys = self._keys(slots)[:, :, None] + key_deltas @ (to_nearer - to_farther)
            for query_keys, query_costs in zip(keys, costs):
                yield query_keys.ravel()[
                    np.argsort(query_costs, axis=None)[: self.probes]
                ]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) / self.width + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Combine slots into bucket keys. Keys are linear modulo 2**64, so moving up one slot adds its multiplier."""
        return (slots.astype(np.int64) * self.multipliers).sum(axis=2) + np.arange(
            len(self.shifts)
        )


class HashTables:
    """An LSH index over a set of vectors, with all tables stored as one sorted array of buckets."""

    def __init__(self, family: HashFamily, vectors: np.ndarray) -> None:
        keys = np.concatenate(
            [
                family.bucket_keys(vectors[start : start + 4096])
                for start in range(0, len(vectors), 4096)
            ]
        )
        self._family, self._count = family, len(vectors)
        self._members = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)
        self._buckets, self._sizes = np.unique(keys, return_counts=True)
        self._starts = ragged.sizes_to_offsets(self._sizes)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distinct indices of the vectors in each query's probed buckets."""
        for keys in self._family.probe_keys(queries):
            buckets = np.searchsorted(self._buckets, keys) % len(self._buckets)
            buckets = buckets[self._buckets[buckets] == keys]
            is_candidate = np.zeros(self._count, bool)
            is_candidate[
                self._members[
                    ragged.concat_ranges(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
            yield np.flatnonzero(is_candidate)


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


@cache
def _generate_perturbations(projections: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indicator matrices of the projections that cross their nearer and their farther boundary.

    Each column is one perturbation. Projections are ordered by distance to their nearer boundary, whose mean and mean
    square are known for each rank.
    """
    rank = np.arange(1, projections + 1)
    nearer_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    farther_costs = 1 - rank / (projections + 1) + nearer_costs
    perturbations = np.array(
        list(itertools.product((0, 1, -1), repeat=projections)), np.int8
    )
    best = perturbations[
        np.argsort(
            (perturbations == 1) @ nearer_costs + (perturbations == -1) @ farther_costs,
            kind="stable",
        )[:NUM_PERTURBATIONS]
    ].T
    return (best == 1).astype(np.int64), (best == -1).astype(np.int64)
