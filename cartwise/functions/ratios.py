"""Exact rounding of ratios.

Percentages are computed from whole counts with integer arithmetic, so they
round half away from zero exactly and do not depend on floating point or on
how rows are split across tasks. The result is emitted as a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(_WIDE)


def _lit(v: int) -> Column:
    return F.lit(v).cast(_WIDE)


def int_div(a, b) -> Column:
    """Truncating integer division `a div b`; NULL when `b` is 0 or NULL."""
    return F.call_function("div", _wide(a), F.nullif(_wide(b), _lit(0)))


def rounded_parts(n, d, places: int) -> Column:
    """n / d as a whole number of 10^-places, rounded half away from zero.

    `d` must be positive; a NULL or zero `d` gives NULL. Computed as
    sign(n) * ((2 * |n| * 10^places + d) div (2 * d)), which is exact.
    """
    num, den = _wide(n), _wide(d)
    quotient = int_div(F.abs(num) * _lit(2 * 10**places) + den, den * _lit(2))
    return F.when(num < 0, -quotient).otherwise(quotient)


def round_ratio(n, d, places: int) -> Column:
    """n / d rounded half away from zero to `places` decimals, as a double."""
    return rounded_parts(n, d, places).cast("double") / F.lit(float(10**places))


def percent(n, d, places: int = 2) -> Column:
    """100 x n / d rounded half away from zero to `places` decimals."""
    return round_ratio(_wide(n) * _lit(100), d, places)


def percent_units(n, d, unit: int) -> Column:
    """100 x n / d as a whole number of 1/unit parts, rounded half up.

    Used to hold unrounded percentages as exact integers (e.g. billionths)
    so that their sums and means do not depend on evaluation order.
    """
    num, den = _wide(n), _wide(d)
    return int_div(num * _lit(200 * unit) + den, den * _lit(2)).cast(_WIDE)


def round_half_even(x, places: int) -> Column:
    """Round a decimal or double half to even, as a double."""
    x = F.col(x) if isinstance(x, str) else x
    return F.bround(x, places).cast("double")


def cents(money) -> Column:
    """A two-place money value as a whole number of cents, exactly."""
    money = F.col(money) if isinstance(money, str) else money
    return (money * 100).cast(_WIDE)
