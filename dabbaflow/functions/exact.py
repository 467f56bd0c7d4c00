"""Exact decimal results of divisions.

Rates, growth percentages and mean minutes are rounded half away from zero
on the exact quotient.  Dividing decimals in Spark first rounds the quotient
to a fixed scale, and doubles miss decimal ties (23/160 as a percentage is
14.375, which doubles turn into 14.37), so the rounding here is done with
integer division on exact integers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_div(numerator: Column, denominator: Column, places: int,
              precision: int = 38, numerator_scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to `places` decimals.

    The numerator may be a decimal with `numerator_scale` places (money);
    the denominator must be integral.  NULL when the denominator is 0 or
    NULL.  Returns DECIMAL(precision, places).
    """
    num = (numerator * F.lit(10 ** numerator_scale)).cast(_WIDE) if numerator_scale else numerator.cast(_WIDE)
    den = (denominator.cast(_WIDE) * F.lit(10 ** numerator_scale)) if numerator_scale else denominator.cast(_WIDE)
    twice = F.nullif(den * F.lit(2), F.lit(0))
    units = F.signum(num).cast("long") * _idiv(F.abs(num) * F.lit(2 * 10 ** places) + den, twice)
    return to_decimal(units, places, precision)


def to_decimal(units: Column, places: int, precision: int = 38) -> Column:
    """An integer count of 10**-places units as DECIMAL(precision, places)."""
    step = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    return (units.cast(T.DecimalType(36, 0)) * step).cast(T.DecimalType(precision, places))


def percent(part: Column, whole: Column, places: int = 2, precision: int = 20,
            part_scale: int = 0) -> Column:
    """100 * part / whole, rounded half away from zero, exact."""
    return round_div(part * F.lit(100), whole, places, precision, part_scale)
