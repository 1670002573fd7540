"""Pack a histogram of chunk lengths into few sequences: cutting stock by column generation.

A *pattern* specifies how many chunks of each length share a sequence. The linear program minimises
the number of sequences whose patterns meet the demand. Its dual prices define a knapsack subproblem
whose best solutions are the patterns to add (Gilmore and Gomory, 1961). There is one constraint per
length, so the problem size depends only on the sequence capacity, not on the number of documents.

Where possible, chunks of equal length go to different sequences, because they may be duplicates.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9

# Column generation stops within this relative gap of its lower bound, or when the total relative
# improvement over the last ``_MAX_STALLED_ITERATIONS`` iterations falls below it.
_OPTIMALITY_GAP = 2e-3
_MAX_STALLED_ITERATIONS = 25

# Number of candidate patterns, per length, retained between pricing iterations.
_PATTERNS_PER_LENGTH = 3


class Pattern(NamedTuple):
    """``n_sequences`` sequences, each with ``counts[i]`` chunks of the ``i``-th length."""

    counts: np.ndarray
    n_sequences: int


def _zero_patterns(n_patterns: int, n_lengths: int, capacity: int) -> np.ndarray:
    return np.zeros((n_patterns, n_lengths), np.min_scalar_type(capacity))


def _make_pattern_evaluator(patterns: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps dual prices to pattern values, exploiting pattern sparsity."""
    rows, cols = np.nonzero(patterns)
    counts = patterns[rows, cols]
    return lambda prices: np.bincount(rows, counts * prices[cols], len(patterns))


def _price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length by solving an unbounded knapsack."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > _EPSILON)[::-1]:
        step, gain = int(lengths[index]), prices[index]
        while step <= capacity:
            candidate_values = best_values[:-step] + gain
            is_better = candidate_values > best_values[step:] + _EPSILON
            np.copyto(best_values[step:], candidate_values, where=is_better)
            last_item[step:][is_better] = index
            step, gain = 2 * step, 2 * gain

    patterns = _zero_patterns(len(lengths), len(lengths), capacity)
    free_space = capacity - lengths
    np.fill_diagonal(patterns, 1)
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= lengths[items]
    return patterns


def _fill_pattern(
    pattern: np.ndarray,
    lengths: np.ndarray,
    remaining_tokens: np.ndarray,
    free_space: int,
) -> None:
    """Fill ``pattern`` in place: longest remaining length first, then by most remaining tokens.

    Each length is used once if possible. This keeps many lengths available until the end, so one
    of them can fill the remaining space exactly.
    """
    is_active = remaining_tokens >= 0
    is_fillable = np.arange(free_space + 1) >= 2 * lengths[is_active][0]
    is_fillable[0] = is_fillable[lengths[is_active]] = True
    candidates = np.flatnonzero(is_active)[-1:]
    while len(candidates):
        n_used = np.where(
            is_fillable[free_space - lengths[candidates]], pattern[candidates], np.inf
        )
        chosen = candidates[
            np.where(n_used == n_used.min(), remaining_tokens[candidates], -1).argmax()
        ]
        pattern[chosen] += 1
        free_space -= lengths[chosen]
        candidates = np.flatnonzero(is_active & (lengths <= free_space))


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis and its inverse, using each pattern until a length is exhausted.

    No later pattern contains that length, so each row of the inverse follows from earlier rows.
    """
    patterns = _zero_patterns(len(lengths), len(lengths), capacity)
    inverse = np.zeros(patterns.shape)
    remaining = demand.copy()
    is_active = demand > 0
    for row, pattern in enumerate(patterns):
        _fill_pattern(
            pattern,
            lengths,
            np.where(is_active, np.abs(remaining) * lengths, -1),
            capacity,
        )
        support = np.flatnonzero(pattern)
        exhausted = support[(remaining[support] / pattern[support]).argmin()]
        remaining -= remaining[exhausted] / pattern[exhausted] * pattern
        is_active[exhausted], earlier_rows = False, np.flatnonzero(
            patterns[:row, exhausted]
        )
        inverse[row, exhausted] = 1
        inverse[row] -= patterns[earlier_rows, exhausted] @ inverse[earlier_rows]
        inverse[row] /= pattern[exhausted]
    return patterns, inverse


class _MasterProblem:
    """The restricted master problem, solved with the revised simplex method."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        # Perturb the demand slightly to prevent cycling among degenerate bases.
        self._demand = demand + 1e-6 * np.random.default_rng(0).random(len(demand))
        self.patterns, self._inverse = _build_greedy_basis(
            lengths, self._demand, capacity
        )
        self._solve()

    def refresh(self) -> None:
        """Recompute the basis inverse and solution if rounding errors have accumulated."""
        if (
            np.abs(_make_pattern_evaluator(self.patterns)(self.prices) - 1).max()
            > _EPSILON
        ):
            self._inverse = np.linalg.inv(self.patterns.T.astype(float))
            self._solve()

    def _solve(self) -> None:
        self.uses = np.maximum(self._inverse @ self._demand, 0)
        self.prices = self._inverse.sum(axis=0)

    def admit(self, pattern: np.ndarray) -> None:
        """Pivot ``pattern`` into the basis, choosing the leaving pattern by the ratio test."""
        support = np.flatnonzero(pattern)
        direction = self._inverse[:, support] @ pattern[support]
        decreasing = np.flatnonzero(direction > 1e-7)
        leaving = decreasing[(self.uses[decreasing] / direction[decreasing]).argmin()]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.uses[leaving] / direction[leaving]
        self.prices -= (direction.sum() - 1) * pivot_row
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            pattern,
            pivot_row,
            step,
        )


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns with their fractional sequence counts."""
    master = _MasterProblem(lengths, demand, capacity)
    lower_bound = float(lengths @ demand) / capacity
    candidates = master.patterns[:0]
    objectives = [np.inf] * _MAX_STALLED_ITERATIONS
    while True:
        candidates = np.vstack(
            [candidates, _price_patterns(lengths, master.prices, capacity)]
        )
        evaluate = _make_pattern_evaluator(candidates)
        # Prices scaled so that no pattern's value exceeds 1 are dual feasible and give a lower bound.
        objectives.append(master.uses.sum())
        lower_bound = max(lower_bound, objectives[-1] / evaluate(master.prices).max())
        if objectives[-1] <= lower_bound * (1 + _OPTIMALITY_GAP) or objectives[
            -1 - _MAX_STALLED_ITERATIONS
        ] <= objectives[-1] * (1 + _OPTIMALITY_GAP):
            return master.patterns, master.uses
        for _ in lengths:
            values = evaluate(master.prices)
            if (
                values.max() <= 1 + _OPTIMALITY_GAP / 2
                or master.uses.sum() <= lower_bound * (1 + _OPTIMALITY_GAP)
            ):
                break
            master.admit(candidates[values.argmax()])
        master.refresh()
        candidates = candidates[
            np.argsort(evaluate(master.prices))[-_PATTERNS_PER_LENGTH * len(lengths) :]
        ]


def _pack_best_fit(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, n_initial: int
) -> list[Pattern]:
    """Pack a few chunks by best-fit decreasing, starting with ``n_initial`` empty sequences.

    Among the sequences it fits, a chunk prefers the fewest chunks of its length, then the fullest.
    """
    sequences = [*_zero_patterns(n_initial, len(lengths), capacity)]
    free_space = np.full(n_initial, capacity)
    for index in np.flatnonzero(demand)[::-1]:
        n_same_length = np.zeros_like(free_space)
        for _ in range(demand[index]):
            if not (free_space >= lengths[index]).any():
                sequences.extend(_zero_patterns(1, len(lengths), capacity))
                free_space = np.append(free_space, capacity)
                n_same_length = np.append(n_same_length, 0)
            chosen = np.where(
                free_space >= lengths[index],
                n_same_length * capacity + free_space,
                np.inf,
            ).argmin()
            sequences[chosen][index] += 1
            n_same_length[chosen] += 1
            free_space[chosen] -= lengths[index]
    return [Pattern(counts.astype(np.int64), 1) for counts in sequences]


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[Pattern]:
    """Return patterns with integer sequence counts that meet the demand exactly.

    The relaxation is rounded down, then up where the remaining demand allows it. The residual, less
    than one sequence per length, is packed by best fit.
    """
    if not len(lengths):
        return []
    patterns, fractional = solve_relaxation(lengths, demand, capacity)
    rounded = np.zeros(len(fractional), np.int64)
    remaining = demand.copy()
    for targets in (np.floor(fractional), np.ceil(fractional - 1e-3)):
        for index in np.argsort(rounded - fractional):
            support = np.flatnonzero(patterns[index])
            max_increment = (remaining[support] // patterns[index, support]).min()
            increment = max(min(int(targets[index]) - rounded[index], max_increment), 0)
            rounded[index] += increment
            remaining[support] -= increment * patterns[index, support].astype(np.int64)
    planned = [
        Pattern(counts.astype(np.int64), int(n))
        for counts, n in zip(patterns, rounded)
        if n
    ]
    min_sequences = -(-int(lengths @ remaining) // capacity)
    return planned + min(
        (_pack_best_fit(lengths, remaining, capacity, n) for n in (min_sequences, 0)),
        key=len,
    )
