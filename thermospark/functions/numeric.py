"""Exact decimal arithmetic for percentages, means and rounding.

Spark rounds HALF_UP on decimals, but an average is first rounded to its own
scale and then to the display scale, which can move a value across a tie. These
helpers divide integers once and round half away from zero exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(value: Column | int) -> Column:
    if isinstance(value, int):
        return F.lit(value).cast(_WIDE)
    return value.cast(_WIDE)


def _int_div(a: Column, b: Column) -> Column:
    """Exact quotient of non-negative integers a // b (both DECIMAL(38,0))."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def div_round(numerator: Column, denominator: Column, scale: int, type_: str | None = None) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Both inputs are integers. NULL when the denominator is zero or NULL.
    The result is DECIMAL(38, scale) unless ``type_`` is given.
    """
    num = _wide(numerator)
    den = _wide(denominator)
    factor = _wide(10**scale)
    quotient = _int_div(F.abs(num) * factor * _wide(2) + F.abs(den), F.abs(den) * _wide(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    out = (signed / factor).cast(f"decimal(38,{scale})")
    result = F.when(den != 0, out)
    return result.cast(type_) if type_ else result


def pct(part: Column, whole: Column, scale: int = 2, type_: str | None = "decimal(5,2)") -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is 0."""
    return div_round(_wide(part) * _wide(100), whole, scale, type_)


def unscaled(value: Column, scale: int) -> Column:
    """A decimal (or a double, via its shortest text) as an integer count of 10^-scale units."""
    return (value.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_WIDE)


def mean_round(total_units: Column, count: Column, unit_scale: int, scale: int, type_: str | None = None) -> Column:
    """Mean of values given as the sum of their units at ``unit_scale``, rounded to ``scale`` places."""
    return div_round(total_units, _wide(count) * _wide(10**unit_scale), scale, type_)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in fractional seconds (microsecond exact, DOUBLE)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
