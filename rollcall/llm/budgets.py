"""Select document counts per length to fill a budget, as a bounded subset-sum problem.

A proportional allocation gets within one document of the budget. The remaining gap is closed by
*balancing* (Pisinger, "Linear time algorithms for knapsack problems with bounded weights", 1999):
a document may be added when the total is under budget, and a selected one removed when it is over.
This finds an optimal total without ever deviating by more than the longest document, so the dynamic
programming table does not grow with the budget or the number of documents.
"""

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np

# Linked list of the changes leading to a total: (length index, count delta, previous path).
_BacktrackPath = tuple[int, int, "_Trail"] | None


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng
) -> np.ndarray:
    """Select about the same fraction of each length within the budget, using systematic rounding."""
    quotas = counts * min(budget / max(float(lengths @ counts), 1.0), 1.0)
    allocation = np.floor(quotas).astype(np.int64)
    remaining = budget - int(lengths @ allocation)
    # Add one more document per length, in a random order weighted towards larger remainders.
    for index in np.argsort(
        rng.random(len(lengths)) / np.maximum(quotas - allocation, 1e-12)
    ):
        if lengths[index] <= remaining and allocation[index] < counts[index]:
            allocation[index] += 1
            remaining -= int(lengths[index])
    return allocation


class _BalancedSubsetSum:
    """Dynamic programming table of reachable totals, keyed by their excess over the budget.

    Selected documents are removed in a fixed order, and each state holds a cursor into that order.
    Of two states with the same total, the one with the lower cursor dominates and is kept, because
    it allows every transition the other does.
    """

    def __init__(self, lengths: list[int], allocation: list[int], excess: int):
        stops = accumulate(allocation)
        self._picks = [
            (i, stop - n, stop)
            for i, (n, stop) in enumerate(zip(allocation, stops))
            if n
        ]
        self._lengths = lengths
        self._ways: dict[int, tuple[int, _BacktrackPath]] = {}
        self._settle([(excess, 0, None)])

    def _handing_back(
        self, excess: int, prev_cursor: float
    ) -> Iterator[tuple[int, int, _BacktrackPath]]:
        cursor, path = self._ways[excess]
        for index, start, stop in self._picks:
            if cursor < stop and start < prev_cursor:
                yield excess - self._lengths[index], max(start, cursor) + 1, (
                    index,
                    -1,
                    path,
                )

    def _settle(self, states) -> set[int]:
        """Record dominant states and propagate removals; return the updated excesses that are <= 0."""
        within_budget, over_budget = set(), []
        while True:
            for excess, cursor, path in states:
                if cursor < (prev_cursor := self._ways.get(excess, (math.inf,))[0]):
                    self._ways[excess] = cursor, path
                    if excess > 0:
                        heapq.heappush(over_budget, (cursor, excess, prev_cursor))
                    else:
                        within_budget.add(excess)
            if not over_budget or 0 in within_budget:
                return within_budget
            states = self._handing_back(*heapq.heappop(over_budget)[1:])

    def offer(self, index: int, n_documents: int) -> None:
        """Extend under-budget totals with up to ``n_documents`` documents of the length at ``index``."""
        frontier = (
            [] if 0 in self._ways else [excess for excess in self._ways if excess < 0]
        )
        for _ in range(n_documents):
            if not frontier or 0 in frontier:
                break
            extended = (
                (excess + self._lengths[index], *self._ways[excess])
                for excess in frontier
            )
            frontier = self._settle(
                [(*state, (index, 1, path)) for *state, path in extended]
            )

    def best_changes(self, target: Fraction) -> np.ndarray:
        """Return per-length count deltas for the excess closest to ``target``; ties go to the lower."""
        deltas = np.zeros(len(self._lengths), np.int64)
        _, path = self._ways[
            min(self._ways, key=lambda excess: (abs(excess - target), excess))
        ]
        while path:
            index, delta, path = path
            deltas[index] += delta
        return deltas


def fill_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select for the total closest to ``budget``.

    ``lengths`` must be positive, and ``counts`` gives the number available at each length. All but
    a few documents are selected in proportion to ``counts``, preserving the length distribution.
    """
    gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // gcd
    scaled_budget = (budget + (gcd - 1) // 2) // gcd
    allocation = _allocate_proportionally(lengths, counts, scaled_budget, rng)
    order = rng.permutation(len(lengths))
    excess = int(lengths @ allocation) - scaled_budget
    solver = _BalancedSubsetSum(
        lengths[order].tolist(), allocation[order].tolist(), excess
    )
    for index, n_available in enumerate((counts - allocation)[order].tolist()):
        solver.offer(index, n_available)
    allocation[order] += solver.best_changes(
        Fraction(int(budget - scaled_budget * gcd), gcd)
    )
    return allocation
