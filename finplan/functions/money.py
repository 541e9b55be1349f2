"""Exact decimal money helpers.

Money is ``decimal(18,2)`` end to end.  Spark widens sums to ``decimal(28,2)``
and its decimal division keeps as few as six fractional digits, which can round a
percentage twice; ``pct`` therefore works on whole hundredths with integral
division, which is exact for any magnitude.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(10,6)"


def money(c: Column) -> Column:
    """Cast to the money type."""
    return c.cast(MONEY)


def round_money(c: Column) -> Column:
    """Round half away from zero to cents and cast to the money type."""
    return F.round(c, 2).cast(MONEY)


def convert(amount: Column, rate: Column, sign: Column) -> Column:
    """``amount`` at ``rate``, rounded once to cents, then signed.

    With the sign inside the product its type would pass 38 digits, and Spark would
    round to fewer places before the rounding to cents.
    """
    return (round_money(amount.cast(MONEY) * rate.cast(RATE)) * sign).cast(MONEY)


def zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def ratio(n: Column, d: Column, times: int = 1) -> Column:
    """``n / d * times`` rounded half away from zero to 2 places; NULL when d is 0.

    hundredths = (|n| * 200 * times + |d|) div (2 |d|) is round-half-up of
    |n| * 100 * times / |d| computed in integers, so no intermediate rounding occurs.
    """
    an = F.abs(n.cast("decimal(38,2)"))
    ad = F.nullif(F.abs(d.cast("decimal(38,2)")), F.lit(0))
    hundredths = F.call_function("div", an * (200 * times) + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def pct(n: Column, d: Column) -> Column:
    """``n`` as a percentage of ``d``, exact and rounded as in ``ratio``."""
    return ratio(n, d, 100)


def sum_money(c: Column | str) -> Column:
    """Sum of money values, back in the money type (NULL for no values)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def sum_money_or_zero(c: Column) -> Column:
    """Sum that is 0, not NULL, when nothing matched."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
