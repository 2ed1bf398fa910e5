"""Exact rates: integer arithmetic rounded half away from zero.

Rates are reported as rounded decimals. Dividing decimals in Spark keeps a limited number of
digits and rounds once more, so a rate next to a rounding tie can come out one unit off. Here
a quotient ``num / den`` is rounded as ``(2 * 10^d * |num| + |den|) div (2 * |den|)`` on
``decimal(38,0)`` operands, which is exact for any realistic count, then signed and scaled.
It is all built-in arithmetic, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def as_int(c: Column) -> Column:
    return c.cast(_INT)


def cents(c: Column) -> Column:
    """A 2-decimal money value as an exact integer number of cents."""
    return (c * F.lit(100)).cast(_INT)


def _div(a: Column, b: Column) -> Column:
    # Integral division of non-negative decimal(38,0) values: exact, returns a long.
    return F.call_function("div", a.cast(_INT), b.cast(_INT))


def scaled_quotient(num: Column, den: Column, digits: int) -> Column:
    """``round(num / den, digits) * 10^digits`` as a long, half away from zero.

    Null when ``den`` is 0 or either side is null.
    """
    n = as_int(num)
    d = F.nullif(as_int(den), F.lit(0).cast(_INT))
    two_f = F.lit(2 * 10**digits).cast(_INT)
    magnitude = _div(F.abs(n) * two_f + F.abs(d), F.abs(d) * F.lit(2).cast(_INT))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def unscaled_to_decimal(unscaled: Column, digits: int, precision: int = 10) -> Column:
    """Turn an integer count of ``10^-digits`` units into ``decimal(precision, digits)``."""
    scaled = unscaled.cast(f"decimal(38,{digits})") / F.lit(10**digits)
    return scaled.cast(f"decimal({precision},{digits})")


def rounded_quotient(num: Column, den: Column, digits: int, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals; null for ``den = 0``."""
    return unscaled_to_decimal(scaled_quotient(num, den, digits), digits, precision)


def percent(k: Column, n: Column, digits: int = 2) -> Column:
    """``100 * k / n`` as ``decimal(10, digits)``, exact and rounded half away from zero."""
    return rounded_quotient(as_int(k) * F.lit(100), n, digits)


def fraction(k: Column, n: Column, digits: int = 4) -> Column:
    """``k / n`` as ``decimal(10, digits)``, exact and rounded half away from zero."""
    return rounded_quotient(k, n, digits)


def fraction_difference(k1: Column, n1: Column, k2: Column, n2: Column, digits: int = 4) -> Column:
    """``k1/n1 - k2/n2`` from the unrounded rates, then rounded; null if a side is empty."""
    num = as_int(k1) * as_int(n2) - as_int(k2) * as_int(n1)
    den = as_int(n1) * as_int(n2)
    return rounded_quotient(num, den, digits)


def money_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean of money values from their exact sum and count, rounded to ``digits`` decimals."""
    return rounded_quotient(cents(total), as_int(count) * F.lit(100), digits)


def money_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` for two money sums, exact and rounded."""
    return rounded_quotient(cents(part) * F.lit(100), cents(whole), digits)
