"""Exact order statistics of many columns at once, without sorting or shuffling their values.

Each wanted rank of a column lies in a bracket of values.  One pass over the table counts, for
every bracket, the values on each side of two inner edges, and sketches what lies between them.
The counts tell where the rank is, and the sketch gives the edges for the next pass, so a
bracket shrinks several hundredfold in each.  Once few values are left, they are fetched.  Only
counts, sketches and such short lists leave a task, so a column of any size needs a few scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Cuts of a sketch, its accuracy, and how many values a bracket may hold to be fetched.
CUTS = 500
ACCURACY = 10_000
FETCHED = 5_000


@dataclass(frozen=True)
class _Bracket:
    """The ``size`` values of ``column`` between two others; ``below`` lie at or under ``low``.

    An end that is None is open, so infinite values count like others.
    """

    column: str
    low: float | None
    high: float | None
    below: int
    size: int
    #: Values of the bracket at even steps of rank, about; empty if nothing is known.
    sketch: tuple[float, ...] = field(default=(), compare=False)

    def edges(self, rank: int) -> tuple[float, float] | None:
        """Two values of the bracket that are likely to have ``rank`` between them."""
        if not self.sketch:
            return None
        step = (rank - self.below) / self.size * CUTS
        return (self.sketch[max(math.floor(step) - 1, 0)],
                self.sketch[min(math.ceil(step) + 1, CUTS)])


def number(column: str) -> Column:
    """The column as a double, with NaN as NULL."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _between(value: Column, low: float | None, high: float | None) -> Column:
    inside = value.isNotNull()
    if low is not None:
        inside &= value > low
    return inside if high is None else inside & (value < high)


def _probe(bracket: _Bracket, edges: tuple[float, float] | None) -> Column:
    """Counts around the two edges, and a sketch or all of the values between them."""
    value = number(bracket.column)
    low, high = edges or (bracket.low, bracket.high)
    inner = F.when(_between(value, low, high), value)
    few = (bracket.size * 4 / CUTS if edges else bracket.size) <= FETCHED
    content = F.sort_array(F.collect_list(inner)) if few else F.percentile_approx(
        inner, [n / CUTS for n in range(CUTS + 1)], ACCURACY)
    around = [F.count_if(_between(value, bracket.low, low)), F.count_if(value == low),
              F.count_if((value == high) & (value > low)),
              ] if edges else [F.count_if(F.lit(False))] * 3
    return F.struct(*[c.alias(name) for c, name in zip(around, ["less", "at_low", "at_high"])],
                    F.count(inner).alias("inside"), F.lit(few).alias("fetched"),
                    content.alias("content"))


def _narrowed(bracket: _Bracket, edges: tuple[float, float] | None, found: Row, rank: int
              ) -> _Bracket | float:
    """The value of ``rank``, or the smaller bracket that holds it."""
    low, high = edges or (bracket.low, bracket.high)
    column, at = bracket.column, bracket.below
    if rank < at + found.less:
        return _Bracket(column, bracket.low, low, at, found.less)
    at += found.less + found.at_low
    if rank < at:
        return low
    if rank < at + found.inside:
        if found.fetched:
            return found.content[rank - at]
        return _Bracket(column, low, high, at, found.inside, tuple(found.content))
    at += found.inside + found.at_high
    if rank < at:
        return high
    return _Bracket(column, high, bracket.high, at, bracket.below + bracket.size - at)


def order_statistics(df: DataFrame, ranks: dict[str, tuple[int, Sequence[int]]]
                     ) -> dict[tuple[str, int], float]:
    """The value at each rank (from 0) of each column, given as {column: (count, ranks)}.

    NULL and NaN aren't counted.
    """
    open_ranks = {(column, rank): _Bracket(column, None, None, 0, size)
                  for column, (size, wanted) in ranks.items() for rank in wanted}
    found: dict[tuple[str, int], float] = {}
    while open_ranks:
        probes = {key: (bracket, bracket.edges(key[1])) for key, bracket in open_ranks.items()}
        distinct = list(dict.fromkeys(probes.values()))
        row = df.agg(*[_probe(*probe).alias(f"p{n}") for n, probe in enumerate(distinct)]).first()
        results = dict(zip(distinct, row))
        for key, probe in probes.items():
            now = _narrowed(*probe, results[probe], key[1])
            if isinstance(now, _Bracket):
                open_ranks[key] = now
            else:
                found[key] = now
                del open_ranks[key]
    return found


def quantiles(df: DataFrame, sizes: dict[str, int], fractions: Sequence[float]
              ) -> dict[str, list[float | None]]:
    """Each column's values at position fraction * (size - 1), interpolated between ranks.

    ``sizes`` has the number of values in each column; an empty column gives None.
    """
    positions = {c: [p * (n - 1) for p in fractions] for c, n in sizes.items() if n}
    found = order_statistics(df, {c: (sizes[c], sorted(
        {rank(at) for at in positions[c] for rank in (math.floor, math.ceil)})) for c in positions})

    def between(column: str, at: float) -> float:
        low, high = found[column, math.floor(at)], found[column, math.ceil(at)]
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: [between(c, at) for at in positions[c]] if n else [None] * len(fractions)
            for c, n in sizes.items()}
