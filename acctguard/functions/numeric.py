"""Exact rounding on Spark columns.

Float rounding of a mean or a ratio can land either side of a tie, and
the side depends on the order in which the floats were added.  The
reports therefore work in integer units: a value with at most ``k``
decimals becomes ``rint(x * 10**k)`` as a long, sums of units are exact,
and a ratio of two integers is rounded exactly with integer arithmetic.

Each Spark helper has a twin that writes the same arithmetic as DuckDB
SQL text, used by the reference queries that test the operators.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_EVEN = "half_even"
HALF_UP = "half_up"  # halves away from zero

# Decimal places in which fixed-point measures are summed.
UNIT_DIGITS = 4


def units(col: Column, digits: int = UNIT_DIGITS) -> Column:
    """``col`` in units of ``10**-digits`` as a long (exact for values with that many decimals)."""
    return F.rint(col * float(10**digits)).cast("long")


def round_np(col: Column, digits: int) -> Column:
    """Round a double half to even, scaling first (the NumPy convention)."""
    scale = float(10**digits)
    return F.rint(col * scale) / scale


def _exact_quotient(num: Column, den: Column) -> Column:
    """num / den for integral columns as a DECIMAL(38, 18); null when den is null or 0.

    The quotient keeps 18 decimals.  Two different rationals with
    divisors below 10**14 differ by more than 10**-18 from a rounding
    tie at four decimals or fewer, so rounding this quotient is exact.
    """
    n = num.cast("decimal(20,0)")
    d = F.nullif(den.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return n / d


def _round_decimal(value: Column, digits: int, mode: str) -> Column:
    if mode == HALF_EVEN:
        return F.bround(value, digits)
    if mode == HALF_UP:
        return F.round(value, digits)
    raise ValueError(f"unknown rounding mode {mode!r}")


def div_round(num: Column, den: Column, mode: str = HALF_EVEN) -> Column:
    """Round the exact ratio of two integral columns to a long; null if den is null or 0.

    Half-up means halves away from zero.
    """
    return _round_decimal(_exact_quotient(num, den), 0, mode).cast("long")


def ratio(num: Column, den: Column, digits: int, mode: str = HALF_EVEN, scale: int = 1) -> Column:
    """``scale * num / den`` rounded exactly to ``digits`` decimals, as a double."""
    numerator = num.cast("long") * F.lit(scale) if scale != 1 else num
    return _round_decimal(_exact_quotient(numerator, den), digits, mode).cast("double")


def mean_from_units(total_units: Column, n: Column, digits: int, mode: str, unit_digits: int = UNIT_DIGITS) -> Column:
    """The exact mean of values summed in units of ``10**-unit_digits``, rounded to ``digits`` decimals."""
    in_units = _round_decimal(_exact_quotient(total_units, n), digits - unit_digits, mode)
    return (in_units * F.lit(Decimal(1).scaleb(-unit_digits))).cast("double")


# ---------------------------------------------------------------------------
# DuckDB twins, as SQL text.


def sql_units(expr: str, digits: int = UNIT_DIGITS) -> str:
    return f"CAST(round_even(({expr}) * {float(10**digits)!r}, 0) AS BIGINT)"


def sql_round_np(expr: str, digits: int) -> str:
    scale = float(10**digits)
    return f"(round_even(({expr}) * {scale!r}, 0) / {scale!r})"


def sql_div_round(num: str, den: str, mode: str = HALF_EVEN) -> str:
    a = f"abs(CAST(({num}) AS HUGEINT))"
    b = f"abs(CAST(({den}) AS HUGEINT))"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    if mode == HALF_EVEN:
        bump = f"(2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1))"
    elif mode == HALF_UP:
        bump = f"(2 * {r} >= {b})"
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    magnitude = f"({q} + CASE WHEN {bump} THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"WHEN (({num}) < 0) <> (({den}) < 0) THEN -{magnitude} ELSE {magnitude} END)"
    )


def sql_ratio(num: str, den: str, digits: int, mode: str = HALF_EVEN, scale: int = 1) -> str:
    factor = scale * 10**digits
    return f"(CAST({sql_div_round(f'({num}) * {factor}', den, mode)} AS DOUBLE) / {float(10**digits)!r})"


def sql_mean_from_units(total_units: str, n: str, digits: int, mode: str, unit_digits: int = UNIT_DIGITS) -> str:
    if digits >= unit_digits:
        rounded = sql_div_round(f"({total_units}) * {10 ** (digits - unit_digits)}", n, mode)
    else:
        rounded = sql_div_round(total_units, f"({n}) * {10 ** (unit_digits - digits)}", mode)
    return f"(CAST({rounded} AS DOUBLE) / {float(10**digits)!r})"
