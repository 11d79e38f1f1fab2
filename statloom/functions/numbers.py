"""Exact quotient rounding and number formatting. Operands are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_COUNT = 9e18


def to_fixed_decimal(number: str) -> str:
    """Build SQL that casts ``number`` to decimal(38, 6), or null if it exceeds 32 integer digits."""
    return f"try_cast({number} AS decimal(38, 6))"


def rounded_quotient(
    numerator: str, denominator: str, digits: int, half_even: bool = False
) -> Column:
    """Divide two numbers of up to six decimal places exactly, and round once to a decimal.

    Ties round away from zero, or to even with ``half_even``. Plain division followed by rounding
    would round twice and can misround ties. Returns null if the denominator is zero or the
    quotient exceeds 18 digits.
    """
    dividend = f"try_multiply(abs({to_fixed_decimal(numerator)}), {2 * 10**digits})"
    divisor = f"abs({to_fixed_decimal(denominator)})"
    half_units = f"({dividend} div {divisor})"
    units = f"({half_units} + 1) div 2"
    if half_even:
        units += f" - int({dividend} % {divisor} = 0 AND {half_units} % 4 = 1)"
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return F.expr(
        f"""CASE WHEN double({dividend}) < double({divisor}) * {_MAX_COUNT}
            THEN CAST({sign} * ({units}) AS decimal(19, 0)) * {10**-digits:.{digits}f}BD END"""
    )


def rounded_fraction(
    count: str, total: str, digits: int = 4, half_even: bool = False
) -> Column:
    """Return the exact fraction ``count / total`` rounded once, or null if the total is 0."""
    return rounded_quotient(count, total, digits, half_even).cast("double")


def format_quotient(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Format a quotient as a string such as '1,250.63', rounding ties away from zero."""
    fits_decimal = " AND ".join(
        f"double({to_fixed_decimal(operand)}) = ({operand})"
        for operand in (numerator, denominator)
    )
    exact = F.when(
        F.expr(fits_decimal), rounded_quotient(numerator, denominator, digits)
    )
    approximate = F.expr(f"round(try_divide({numerator}, {denominator}), {digits})")
    return F.coalesce(
        F.format_number(exact, digits), F.format_number(approximate, digits)
    )
