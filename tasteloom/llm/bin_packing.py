"""Operators of a grouping genetic algorithm for bin packing (Falkenauer 1996), for a single island.

A packing maps each item to a bin id, with bins numbered consecutively from 0. Items are sorted
by length in descending order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MUTATED_BINS = 24


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    generator: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which rewards concentrating free space in few bins."""
        fill_ratios = self.fills(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the bin count meets the lower bound from total length or from items over half the capacity."""
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return packing.max() + 1 == min_bins

    def best_fit(self, partial: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the bin where it leaves the least free space."""
        packing = _renumber_bins(partial)
        fills = self.fills(partial)
        free_space = self.capacity - fills[fills > 0]
        unplaced = np.flatnonzero(partial == UNPLACED)
        usable = np.flatnonzero(
            free_space >= self.lengths[unplaced].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        num_bins = len(free_space)
        bin_ids = []
        for length in self.lengths[unplaced].tolist():
            if (index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                space, bin_id = open_bins.pop(index)
            else:
                space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if space > length:
                insort(open_bins, (space - length, bin_id))
            bin_ids.append(bin_id)
        packing[unplaced] = bin_ids
        return packing

    def tight_fill(self, partial: np.ndarray) -> np.ndarray:
        """Pack unplaced items into new bins, combining each long item with one or two that fill its bin if possible."""
        packing = _renumber_bins(partial)
        unplaced = np.flatnonzero(partial == UNPLACED)
        length_counts = np.bincount(self.lengths[unplaced], minlength=self.capacity + 1)
        bin_id = packing.max() + 1
        end_offsets = np.cumsum(length_counts[::-1])[::-1]
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            if packing[item] == UNPLACED:
                packing[item], space = bin_id, self.capacity - length
                length_counts[length] -= 1
                while space and (filler_length := self._filler(length_counts, space)):
                    packing[
                        unplaced[
                            end_offsets[filler_length] - length_counts[filler_length]
                        ]
                    ] = bin_id
                    length_counts[filler_length] -= 1
                    space -= filler_length
                bin_id += 1
        return packing

    def _filler(self, length_counts: np.ndarray, space: int) -> int:
        """Pick an available length that fills ``space`` alone or in a pair, else the longest that fits, else 0."""
        if length_counts[space]:
            return space
        fitting = length_counts[: space + 1].nonzero()[0]
        paired = fitting[length_counts[space - fitting] > (2 * fitting == space)]
        if len(paired):
            # Favour lengths near half the free space to save the short items, which fit anywhere.
            return int(paired[self.generator.binomial(len(paired) - 1, 0.5)])
        return int(fitting[-1]) if len(fitting) else 0

    def crossover(
        self, receiver: np.ndarray, donor: np.ndarray, injected_bins: int
    ) -> np.ndarray:
        """Inject whole, well-filled bins from ``donor`` into ``receiver`` and reinsert displaced items by best fit.

        Selection favours donor bins that pack their items more tightly than the receiver does. Receiver
        bins that contain any injected item are removed, as is the receiver's least-filled bin.
        """
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        gains = np.bincount(donor, donor_fills[donor] - receiver_fills[receiver]) * (
            donor_fills >= donor_fills.mean()
        )
        selected_bins = np.argsort(-(gains + 1) * self.generator.random(len(gains)))[
            :injected_bins
        ]
        injected = np.isin(donor, selected_bins, kind="table")
        evicted = np.isin(
            receiver,
            np.append(receiver[injected], receiver_fills.argmin()),
            kind="table",
        )
        return self.best_fit(
            np.where(
                injected,
                donor + len(receiver_fills),
                np.where(evicted, UNPLACED, receiver),
            )
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free space, and repack their items into new bins."""
        free_space = self.capacity - self.fills(packing)
        sampling_keys = self.generator.exponential(size=len(free_space)) / (
            free_space + free_space.mean() + 1
        )
        evicted = np.isin(
            packing, np.argsort(sampling_keys)[:MUTATED_BINS], kind="table"
        )
        return self.tight_fill(np.where(evicted, UNPLACED, packing))

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing, so results are never worse, then add random tight packings."""
        empty_packing = np.full(len(self.lengths), UNPLACED)
        population = [self.best_fit(empty_packing)]
        while len(population) < population_size and not self.is_optimal(population[-1]):
            population.append(self.tight_fill(empty_packing))
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Run one crossover and one mutation per generation. Return the top ``population_size`` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(by_cost)[:population_size]
            if self.is_optimal(by_cost[costs[0]]):
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            cost_a, cost_b, donor_cost = (
                costs[i] for i in self.generator.integers(len(costs), size=3)
            )
            receiver = by_cost[min(cost_a, cost_b)]
            injected_bins = self.generator.geometric(0.3)
            for child in (
                self.crossover(receiver, by_cost[donor_cost], injected_bins),
                self.mutate(receiver),
            ):
                by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]


def _renumber_bins(partial: np.ndarray) -> np.ndarray:
    """Renumber the bins of a partial packing consecutively from 0."""
    in_use = np.bincount(partial + 1)[1:] > 0
    return np.append(np.cumsum(in_use) - 1, UNPLACED)[partial]
