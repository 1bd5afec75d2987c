"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin. Bins are the genes: crossover and mutation operate on whole bins.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
# Each open bin is encoded as one integer that sorts by remaining capacity, with the bin index in these low bits.
_BIN_BITS = 32
_MAX_INJECTED = 8
_MAX_MUTATED = 6


class Island:
    """Evolves packings of items into bins of a fixed `capacity`. Item `lengths` must be in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity),
            np.count_nonzero(2 * self._lengths > capacity),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best fit: one in descending order, the rest with the small items shuffled."""
        items = np.arange(len(self._lengths))
        num_large = np.count_nonzero(2 * self._lengths > self._capacity)
        shuffled = (
            np.append(items[:num_large], self._random.permutation(items[num_large:]))
            for _ in range(population_size - 1)
        )
        return [
            self._best_fit(np.full(len(items), _UNPLACED, np.int32), order)
            for order in (items, *shuffled)
        ]

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the `population_size` fittest packings for `generations` generations and return them best first.

        A child replaces its primary parent unless its cost is higher, which preserves population diversity.
        Evolution stops early once a packing reaches the lower bound on the number of bins.
        """
        individuals = sorted(population, key=self.cost)[:population_size]
        costs = [self.cost(individual) for individual in individuals]
        for _ in range(generations):
            if min(costs)[0] <= self._fewest_bins:
                break
            for index, individual in enumerate(individuals):
                donor = individuals[index - self._random.integers(1, len(individuals))]
                child = self.cross(individual, donor)
                if (cost := self.cost(child)) <= costs[index]:
                    individuals[index], costs[index] = child, cost
        return sorted(individuals, key=self.cost)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then full and nearly empty bins over evenly filled ones."""
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins from `donor` into `receiver`.

        Receiver bins that now contain duplicate items are removed, and mutation also removes some underfilled bins.
        Displaced items are reinserted by best fit, in approximately descending order of length.
        """
        loads = self._fills(receiver)
        donor_loads = self._fills(donor)
        free_space = self._capacity - loads
        improves_load = np.bincount(donor, donor_loads[donor] > loads[receiver]) > 0
        is_injected = self._draw(
            improves_load / (1 + self._capacity - donor_loads) ** 2, _MAX_INJECTED
        )[donor]

        is_removed = self._draw(free_space, _MAX_MUTATED)
        is_removed[receiver[is_injected]] = True
        child = np.where(
            is_injected,
            donor + len(loads),
            np.where(is_removed[receiver], _UNPLACED, receiver),
        )
        displaced = np.flatnonzero(child == _UNPLACED)
        jittered_lengths = self._lengths[displaced] * self._random.uniform(
            0.8, 1.2, len(displaced)
        )
        return self._best_fit(child, displaced[np.argsort(-jittered_lengths)])

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:]

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask selecting 1 to `max_bins` bins by weighted sampling without replacement."""
        scores = weights / self._random.exponential(size=len(weights))
        sample_size = min(self._random.integers(1, max_bins + 1), len(scores))
        return (scores >= np.partition(scores, -sample_size)[-sample_size]) & (
            weights > 0
        )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, then renumber the bins consecutively."""
        free_space = self._capacity - self._fills(packing).astype(np.int64)
        lengths = self._lengths[items]
        usable_bins = np.flatnonzero(
            (free_space < self._capacity)
            & (free_space >= lengths.min(initial=self._capacity))
        )
        open_bins = np.sort(free_space[usable_bins] << _BIN_BITS | usable_bins).tolist()
        num_bins = len(free_space)
        assignments = []
        for encoded_length in (lengths << _BIN_BITS).tolist():
            index = bisect_left(open_bins, encoded_length)
            if index < len(open_bins):
                encoded_bin = open_bins.pop(index)
            else:
                encoded_bin = self._capacity << _BIN_BITS | num_bins
                num_bins = num_bins + 1
            assignments.append(encoded_bin)
            insort(open_bins, encoded_bin - encoded_length)
        packing[items] = np.array(assignments, np.int64) % (1 << _BIN_BITS)
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
