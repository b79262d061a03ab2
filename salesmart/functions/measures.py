"""Exact money measures shared by every report.

Money stays a decimal through every sum and is rounded once, at the end, half
away from zero.  Percentages and means are rounded with integer division on
the exact decimal operands, so no intermediate quotient is ever rounded twice
(``100 * a / b`` computed as a 10-digit decimal and then rounded to 2 digits
can turn 12.344999... into 12.35).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c) -> Column:
    """Round a decimal half away from zero to 2 places, typed decimal(38,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def _idiv(n: Column, d: Column) -> Column:
    return F.call_function("div", n, d)


def _cents(negative: Column, k: Column) -> Column:
    # k is a whole number of hundredths; scaling by 0.01 is exact.
    return F.when(negative, -k).otherwise(k).cast("decimal(38,0)") * F.lit(Decimal("0.01"))


def pct(n, d) -> Column:
    """100 * n / d, rounded half away from zero to 2 places; NULL when d is 0 or NULL.

    Computed as floor((|n| * 20000 + |d|) / (2 |d|)) hundredths, with the sign
    restored afterwards, which is the exact half-away-from-zero rounding of the
    true quotient.
    """
    n, d = _col(n), _col(d)
    an, ad = F.abs(n), F.abs(d)
    k = _idiv(an * 20000 + ad, F.nullif(ad * 2, F.lit(0)))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(
        _cents((n < 0) != (d < 0), k)).cast(MONEY)


def mean_r2(total, count) -> Column:
    """Exact mean total / count rounded half away from zero to 2 places; NULL for count 0."""
    s, c = _col(total), _col(count)
    k = _idiv(F.abs(s) * 200 + c, F.nullif(c * 2, F.lit(0)))
    return F.when(c.isNull() | (c == 0) | s.isNull(), F.lit(None)).otherwise(
        _cents(s < 0, k)).cast(MONEY)


def as_decimal(x) -> Decimal:
    """Turn a Python number into an exact Decimal parameter (0.1 stays 0.1)."""
    return x if isinstance(x, Decimal) else Decimal(str(x))
