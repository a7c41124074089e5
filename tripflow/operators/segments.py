"""Splitting a short series into runs of constant level at the least total cost."""

from __future__ import annotations

from functools import cache

# Totals this close, in proportion, count as equal.
TOLERANCE = 1e-9


def best_runs(values: list[int], shortest: int, run_cost: float) -> list[int]:
    """Where the runs start in the cheapest split of ``values``.

    A run has at least ``shortest`` values and costs the squared deviations from its mean plus
    ``run_cost``. Of equally cheap splits the one with the fewest runs wins, then the one whose
    first differing run starts earlier. A series that is too short stays one run.
    """
    size = len(values)
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)

    def deviation(start: int, end: int) -> float:
        # Whole numbers up to the division, so that large counts lose nothing.
        total, length = sums[end] - sums[start], end - start
        return (length * (squares[end] - squares[start]) - total * total) / length

    @cache
    def least(start: int, runs: int) -> float:
        """Least deviation of ``values[start:]`` in ``runs`` runs."""
        if runs == 1:
            return deviation(start, size) if size - start >= shortest else float("inf")
        ends = range(start + shortest, size - shortest * (runs - 1) + 1)
        return min((deviation(start, end) + least(end, runs - 1) for end in ends), default=float("inf"))

    if size < 2 * shortest:
        return [0] if values else []
    totals = {runs: least(0, runs) + runs * run_cost for runs in range(1, size // shortest + 1)}
    most = min(totals.values()) * (1 + TOLERANCE)
    runs = min(r for r, total in totals.items() if total <= most)
    starts, left = [0], most - runs * run_cost
    for after in range(runs - 1, 0, -1):
        begin = starts[-1]
        ends = range(begin + shortest, size - shortest * after + 1)
        end = next((e for e in ends if deviation(begin, e) + least(e, after) <= left), None)
        if end is None:
            # Only rounding can have left nothing; the cheapest end is the one meant.
            end = min(ends, key=lambda e: deviation(begin, e) + least(e, after))
        left -= deviation(begin, end)
        starts.append(end)
    return starts
