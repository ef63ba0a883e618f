"""Lasting shifts in short series, by cumulative sums of the distances from the mean."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

#: The largest cumulative sum, in units of deviation * sqrt(values), that a steady series
#: exceeds in one case of twenty.
STEADY_LIMIT = Fraction("1.358")


def steady_periods(values: Sequence[float]) -> list[tuple[int, int]]:
    """The series cut into periods [start, end) that show no shift within.

    A period is cut where the sum of its values so far strays furthest from what its mean
    predicts, if that is more than noise explains; the parts are then examined alike.  The sums
    are exact, so a series of equal values is never cut and ties go to the earliest place.
    """
    exact, found = [Fraction(v) for v in values], []
    waiting = [(0, len(exact))]
    while waiting:
        start, end = waiting.pop()
        part, n = exact[start:end], end - start
        total = sum(part)
        # n times the cumulative distance from the mean, and n times the sum of squares.
        strayed = [abs(n * sum_so_far - k * total)
                   for k, sum_so_far in enumerate(accumulate(part), 1)][:-1]
        spread = n * sum(v * v for v in part) - total * total
        furthest = max(strayed, default=Fraction(0))
        if furthest ** 2 > STEADY_LIMIT ** 2 * n * spread:
            cut = start + strayed.index(furthest) + 1
            waiting += [(cut, end), (start, cut)]
        else:
            found.append((start, end))
    return found
