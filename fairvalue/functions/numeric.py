"""Column helpers for rounding, truncation and lenient number parsing.

All helpers return Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a fraction alone), optional exponent. Used to accept '1.234e+02' and
# reject 'nan', 'inf', '[43.1]' and empty text.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass (Spark sorts NaN above all numbers)."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = col_(c)
    bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def parse_decimal_text(c: Column | str) -> Column:
    """Plain-number parse of a text column (trim, regex gate, lenient cast)."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round by rint(x * 10^p) / 10^p: half to even on the scaled double."""
    scale = float(10 ** places)
    return F.rint(col_(c) * scale) / scale


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round``)."""
    return F.round(col_(c), places)


def trunc_toward_zero(c: Column | str) -> Column:
    """Drop the fraction of a double (2.7 -> 2, -2.7 -> -2) without a cast.

    ``x % 1`` keeps the sign of x and is exact in IEEE arithmetic, so the
    difference is the whole part and never overflows a long.
    """
    c = col_(c)
    return c - (c % F.lit(1.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)
