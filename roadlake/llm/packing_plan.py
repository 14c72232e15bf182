"""Bin packing by linear grouping over a histogram of lengths.

Uses the Fernandez de la Vega-Lueker scheme, solving its linear programme (LP) with Gilmore-Gomory
column generation. Identically packed sequences are represented as one layout with a count, so
runtime and plan size are bounded by the sequence capacity, regardless of the number of documents.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# The LP has converged once it is within this relative gap, plus half a sequence, of a lower bound.
TOLERANCE = 1e-4


class Layout(NamedTuple):
    """A packing pattern of ``(length, copies)`` pairs shared by ``count`` sequences."""

    content: tuple[tuple[int, int], ...]
    count: int

    @property
    def filled(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * copies for length, copies in self.content)


def linear_groups(counts: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Split items, longest first, into equal-sized groups and round up to each group's maximum.

    ``counts`` is indexed by length. Returns the distinct rounded sizes in ascending order and their
    demands (item counts).
    """
    total = int(counts.sum())
    group_starts = np.arange(0, total, -(-total // n_groups))
    rounded = (
        len(counts)
        - 1
        - np.searchsorted(np.cumsum(counts[::-1]), group_starts, "right")
    )
    sizes, size_idx = np.unique(rounded, return_inverse=True)
    return sizes, np.bincount(size_idx, np.diff(group_starts, append=total))


def _max_value_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack pricing problem.

    Returns one row per size: the item counts of the highest-value configuration containing it.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for block_start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(block_start, min(block_start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes
        candidates = np.where(
            (remaining >= 0) & (prices > 0), best_value[remaining] + prices, 0
        )
        best_value[capacities] = candidates.max(axis=1)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        size_idx = last_item[capacities[active_rows]]
        configurations[active_rows, size_idx] += 1
        capacities[active_rows] -= sizes[size_idx]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that minimizes the number of sequences.

    Returns the configurations, as rows of item counts, and their fractional usage counts.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.linalg.inv(basis)
    # Perturb the demands to avoid degenerate ties, which can make the simplex method cycle.
    usage = basis_inv @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    lower_bound = sizes @ demands / capacity
    while True:
        candidates = _max_value_configurations(sizes, basis_inv.sum(axis=0), capacity)
        lower_bound = max(
            lower_bound, usage.sum() / (candidates @ basis_inv.sum(axis=0)).max()
        )
        if usage.sum() <= lower_bound * (1 + TOLERANCE) + 0.5:
            return basis.astype(np.int64), usage
        while (values := candidates @ basis_inv.sum(axis=0)).max() > 1 + TOLERANCE:
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            ratios = np.where(
                direction > 1e-7, usage / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            pivot = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot)
            usage = np.maximum(usage - ratios[leaving] * direction, 0)
            basis[leaving], basis_inv[leaving], usage[leaving] = (
                entering,
                pivot,
                ratios[leaving],
            )


def _fill_slots(slots: list[int], counts: np.ndarray, capacity: int) -> Counter:
    """Fill each slot with the longest available item that fits, carrying unused space forward."""
    content = Counter()
    free_space = capacity - sum(slots)
    for slot_size in slots:
        free_space += slot_size
        candidate_lengths = np.flatnonzero(counts[: free_space + 1])[::-1]
        if length := next(
            (int(n) for n in candidate_lengths if counts[n] > content[n]), 0
        ):
            content[length] += 1
            free_space -= length
    return content


def fill_configurations(
    configurations: list[tuple[list[int], int]],
    counts: np.ndarray,
    capacity: int,
    strict: bool,
) -> tuple[list[Layout], np.ndarray]:
    """Fill configuration slots with actual lengths; return the layouts and remaining item counts.

    If ``strict``, stop using a configuration once the actual lengths sum to less than its rounded
    slot sizes.
    """
    layouts, counts = [], counts.copy()
    for slots, n_needed in sorted(configurations, reverse=True):
        while n_needed and (content := _fill_slots(slots, counts, capacity)):
            n_seqs = int(
                min(n_needed, *(counts[n] // copies for n, copies in content.items()))
            )
            layout = Layout(tuple(content.items()), n_seqs)
            if strict and layout.filled < sum(slots):
                break
            counts[list(content)] -= n_seqs * np.array(list(content.values()))
            layouts.append(layout)
            n_needed -= n_seqs
    return layouts, counts


def best_fit_decreasing(
    layouts: list[Layout], counts: np.ndarray, capacity: int
) -> list[Layout]:
    """Place each remaining item, longest first, in the fullest sequence it fits, or a new one."""
    by_free_space = defaultdict(list)
    for layout in layouts:
        by_free_space[capacity - layout.filled].append(layout)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free = next(
                (n for n in range(length, capacity) if by_free_space.get(n)), capacity
            )
            content, count = (
                by_free_space[free].pop() if free < capacity else Layout((), remaining)
            )
            # The chosen sequence remains the best fit after each item, so add as many as will fit.
            copies = min(free // length, remaining)
            n_seqs = min(count, remaining // copies)
            by_free_space[free - copies * length].append(
                Layout((*content, (length, copies)), n_seqs)
            )
            if content and count > n_seqs:
                by_free_space[free].append(Layout(content, count - n_seqs))
            remaining -= copies * n_seqs
    return [layout for free in sorted(by_free_space) for layout in by_free_space[free]]


def plan_sequences(
    histogram: dict[int, int],
    capacity: int,
    n_groups: int = 64,
    small_item_ratio: float = 1 / 16,
) -> list[Layout]:
    """Return layouts that hold exactly the items in a histogram of lengths from 1 to ``capacity``.

    Items longer than ``small_item_ratio * capacity`` are rounded up to at most ``n_groups`` sizes
    and packed using the LP solution, with usage counts rounded down. All remaining items are placed
    by best-fit decreasing.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    # Items that fill an entire sequence do not need grouping.
    lengths = np.arange(capacity + 1)
    large_counts = counts * (
        (lengths > small_item_ratio * capacity) & (lengths < capacity)
    )
    if not large_counts.any():
        return best_fit_decreasing([], counts, capacity)
    sizes, demands = linear_groups(large_counts, n_groups)
    configurations = [
        (np.repeat(sizes, copies)[::-1].tolist(), int(usage))
        for copies, usage in zip(*solve_configuration_lp(sizes, demands, capacity))
    ]
    # Try both modes: gaps left by rounding only pay off if the remaining items can fill them.
    partial_plans = (
        fill_configurations(configurations, large_counts, capacity, strict)
        for strict in (False, True)
    )
    plans = (
        best_fit_decreasing(layouts, counts - large_counts + remaining, capacity)
        for layouts, remaining in partial_plans
    )
    return min(plans, key=lambda plan: sum(layout.count for layout in plan))
