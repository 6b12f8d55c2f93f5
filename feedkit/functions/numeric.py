"""Arithmetic that never overflows, never divides by zero and never rounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A 64-bit integer has at most 19 digits, so its square fits in 38 digits:
# (-2**63)**2 = 85070591730234615865843651857942052864.
EXACT_SQUARE_TYPE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_square(c: Column | str) -> Column:
    """Square of an integer column as DECIMAL(38,0): exact for every BIGINT value.

    ``pow`` goes through DOUBLE and ``x * x`` on BIGINT overflows above
    3,037,000,499, so the operands are widened to DECIMAL(19,0) first.
    """
    wide = _col(c).cast(DecimalType(19, 0))
    return (wide * wide).cast(EXACT_SQUARE_TYPE)


def square(c: Column | str) -> Column:
    """Square of a floating-point column, as DOUBLE."""
    x = _col(c).cast("double")
    return x * x


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as DOUBLE; NULL when either is NULL or the
    denominator is zero, NaN when the denominator is NaN. Never raises."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def markup(price: Column | str, factor: float = 1.1) -> Column:
    """``price * factor`` as DOUBLE, unrounded."""
    return _col(price).cast("double") * F.lit(float(factor))


def scale(c: Column | str, factor: float = 2.0) -> Column:
    """``c * factor`` as DOUBLE."""
    return _col(c).cast("double") * F.lit(float(factor))


def divide_by(c: Column | str, divisor: float) -> Column:
    """``c / divisor`` for a non-zero constant divisor, as DOUBLE.

    The divisor is a DOUBLE literal: in SQL text ``3.1415`` would be a DECIMAL and
    the quotient would keep only six fractional digits.
    """
    if divisor == 0:
        raise ValueError("divisor must not be zero")
    return _col(c).cast("double") / F.lit(float(divisor))
