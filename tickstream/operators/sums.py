"""Sums of doubles that are the same for any order and partitioning of the rows.

Adding doubles rounds, so an ordinary sum depends on the order in which partitions arrive, and
near-ties can change rank from run to run. Here every value is split into parts on fixed grids.
A part is a small multiple of its grid, so the sums of parts round nothing, whatever their
order, and only the last step, which adds the five sums, rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Grids of 2**20 down to 2**-80 in steps of 2**25. Adding and subtracting 1.5 * 2**52 grids
# leaves a value rounded to the grid.
_TO_GRID = [1.5 * 2.0 ** (52 + power) for power in (20, -5, -30, -55, -80)]


def exact_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of ``value``, independent of row order; usable in place of ``F.sum``.

    Exact for sums below 2**72 of up to 500 million values a group, to 2**-81 a value. Beyond
    that it rounds as an ordinary sum does. It never overflows where an ordinary sum would not.
    NaN and infinities sum as usual; a sum over no value is NULL.
    """
    value = F.col(value) if isinstance(value, str) else value
    rounded = [(value + F.lit(shift)) - F.lit(shift) for shift in _TO_GRID]
    # The difference of two infinities is not a number; the first part already holds them.
    parts = [rounded[0], *[F.nanvl(fine - coarse, F.lit(0.0)) for coarse, fine in zip(rounded, rounded[1:])]]
    sums = [F.sum(part) if over is None else F.sum(part).over(over) for part in parts]
    total = sums[-1]
    for part in reversed(sums[:-1]):
        total = total + part
    return total
