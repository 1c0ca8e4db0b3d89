"""Exact rounding helpers built from integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(count, total) -> Column:
    """``100 * count / total`` rounded half up to two decimals; NULL when total is 0.

    Computed on integers so that the result never depends on floating-point
    representation of the quotient.
    """
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    count = count.cast("bigint")
    total = total.cast("bigint")
    basis_points = F.floor((count * 20000 + total) / (total * 2))
    return F.when(total > 0, basis_points.cast("double") / 100)


def round_half_up(c, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` decimals via a decimal cast."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")


def mean_rounded_micros(c) -> Column:
    """Mean of an integer column rounded to an integer, halves away from zero, exactly.

    The sum is kept as a 38-digit decimal and the division is done on integers
    (remainder subtracted first), so no intermediate rounding can move the result.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.sum(c.cast("decimal(38,0)"))
    n = F.count(c).cast("decimal(38,0)")
    num = F.abs(s) * 2 + n
    den = n * 2
    q = (num - F.pmod(num, den)) / den
    return F.when(n > 0, (F.signum(s) * q).cast("bigint"))
