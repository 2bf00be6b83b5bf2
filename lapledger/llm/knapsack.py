"""Bounded knapsack solvers that select item counts per length to meet a total length budget."""

import numpy as np


def bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return item counts per length, at most ``counts``, with total length nearest to ``budget``.

    Solves the bounded knapsack by binary splitting: each count is split into bundles of 1, 2, 4,
    ... items, and a dynamic programming table records the bundle that first reached each sum. Ties
    go to the smaller sum, and earlier lengths are preferred. All lengths must be positive.
    """
    max_sum = budget + min(budget, int(lengths.max(initial=0)))
    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(max_sum + 1, np.int32)
    bundles: list[tuple[int, int]] = []
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, n = min(count, max_sum // length), 1
        while count and not reachable[budget]:
            n = min(n, count)
            new_sums = n * length + np.flatnonzero(
                reachable[: -n * length] > reachable[n * length :]
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((i, n))
            count, n = count - n, 2 * n
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, n = bundles[backpointers[total]]
        selected[i] += n
        total -= n * lengths[i]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int
) -> np.ndarray:
    """Select counts like ``bounded_subset_sum``, but for any budget size and without length bias.

    The budget minus ``reserve`` is allocated proportionally across lengths, carrying the rounding
    error forward. The knapsack fills the remainder, so its table never has more entries than
    ``reserve`` plus twice the maximum length.
    """
    sizes = (lengths * counts).tolist()
    remaining_budget = max(budget - reserve, 0)
    remaining_size = sum(sizes)
    selected = np.zeros_like(counts)
    for i, (length, size) in enumerate(zip(lengths.tolist(), sizes)):
        quota = min(
            round(remaining_budget * size / remaining_size / length),
            remaining_budget // length,
            size // length,
        )
        selected[i] = quota
        remaining_budget = remaining_budget - quota * length
        remaining_size = remaining_size - size
    for i, length in enumerate(lengths.tolist()):
        extra = min(remaining_budget // length, int(counts[i] - selected[i]))
        selected[i] += extra
        remaining_budget -= extra * length
    return selected + bounded_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths)
    )
