"""One island of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing is an array of each item's bin index, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import count

import numpy as np

_UNASSIGNED = -1

# Maximum number of bins injected per crossover, bins removed per mutation, and item swaps per repair.
_INJECTED_BINS = 4
_DISSOLVED_BINS = 3
_TRADES = 48


class Island:
    """Evolves a population of packings for items of the given sizes."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = lower_bound(self.sizes, capacity)

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Return up to ``population_size`` packings, fittest first, stopping early at the lower bound on bins.

        The initial packing uses best-fit decreasing and the best is always retained, so the result is never worse.
        """
        population = sorted(population or [self._founder(0.0)], key=self.cost)
        for _ in range(generations):
            if population[0].max() + 1 == self.fewest_bins:
                return population[:1]
            if len(population) < 2:
                population.append(self._founder(0.05))
            receiver = self.random.integers(len(population), size=2).min()
            donor = (receiver + self.random.integers(1, len(population))) % len(
                population
            )
            child = self.mutate(self.cross(population[receiver], population[donor]))
            population = sorted([*population, child], key=self.cost)[:population_size]
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to emptying a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove receiver bins with duplicate items, and reinsert displaced items."""
        loads = self._fills(donor)
        donor_bins = self.random.choice(
            np.flatnonzero(loads >= np.median(loads)), _INJECTED_BINS
        )
        is_injected = np.isin(donor, donor_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random bins weighted by free capacity, then reinsert their items."""
        slack = self.capacity - self._fills(packing)
        sampled = self.random.choice(
            len(slack),
            self.random.integers(_DISSOLVED_BINS),
            p=(slack + 1) / sum(slack + 1),
        )
        return self._repair(
            np.where(np.isin(packing, [slack.argmax(), *sampled]), _UNASSIGNED, packing)
        )

    def _founder(self, noise: float) -> np.ndarray:
        weights = self.sizes * self.random.uniform(
            1 - noise, 1 + noise, len(self.sizes)
        )
        return self._best_fit(
            np.full(len(self.sizes), _UNASSIGNED), np.argsort(-weights, kind="stable")
        )

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing != _UNASSIGNED
        packing[is_assigned] = (np.cumsum(self._fills(packing) > 0) - 1)[
            packing[is_assigned]
        ]
        self._trade(packing)
        return self._best_fit(packing, self._loose_items(packing))

    def _trade(self, packing: np.ndarray) -> None:
        """Swap unassigned items that fit in no bin with smaller ones, filling bins and leaving easier items to pack."""
        slack = np.append(self.capacity - self._fills(packing), 0)
        candidates = np.flatnonzero(slack[packing])
        sizes = self.sizes[candidates]
        bins = packing[candidates]
        swaps_left = _TRADES if len(candidates) else 0
        for item in self._loose_items(packing):
            while swaps_left and self.sizes[item] > slack.max():
                gains = self.sizes[item] - sizes
                gains *= gains <= slack[bins]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                slack[bins[best]] -= gains[best]
                sizes[best], candidates[best], item = (
                    self.sizes[item],
                    item,
                    candidates[best],
                )
                swaps_left -= 1

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the tightest bin that fits it, opening a new bin if none does."""
        slack = self.capacity - self._fills(packing)
        min_size = int(self.sizes[items].min(initial=self.capacity))
        usable = np.flatnonzero(slack >= min_size)
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist()))
        new_bins = count(len(slack))
        assignments = []
        for size in self.sizes[items].tolist():
            index = bisect_left(open_bins, (size, 0))
            bin_slack, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, next(new_bins))
            )
            assignments.append(bin_id)
            if bin_slack - size >= min_size:
                insort(open_bins, (bin_slack - size, bin_id))
        packing[items] = assignments
        return packing

    def _loose_items(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins."""
    sizes = np.sort(sizes)
    prefix_sums = np.concatenate(([0], np.cumsum(sizes)))
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    starts = np.searchsorted(sizes, thresholds)
    stops = np.searchsorted(sizes, capacity - thresholds, "right")
    volume_bounds = (
        len(sizes) - stops - (prefix_sums[starts] - prefix_sums[stops]) // capacity
    )
    return int(max(volume_bounds.max(), np.count_nonzero(2 * sizes > capacity)))
