"""Exact decimal arithmetic for money columns.

Money is decimal(18,2). Nothing here goes through floating point: literals are
integers or Decimals, and rounding is done on whole cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")
MONEY_TYPE = "decimal(18,2)"
WORD_CENTS = Decimal(10**17)


def money(c: Column) -> Column:
    """Cast to decimal(18,2); ANSI mode makes an overflow fail instead of wrap."""
    return c.cast(MONEY_TYPE)


def zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY_TYPE)


def _quotient_half_away(n: Column, d: Column) -> Column:
    """n / d rounded to a whole number, halves away from zero; n and d are
    exact integers (decimal, scale 0). The truncated quotient and remainder
    are exact, so there is no double rounding; a zero divisor fails under
    ANSI mode."""
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    remainder = n % d
    quotient = ((n - remainder) / d).cast("decimal(38,0)")
    away = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(F.abs(remainder) * 2 >= F.abs(d), quotient + away).otherwise(quotient).cast("decimal(38,0)")


def divide_cents_half_away(numerator_cents: Column, divisor: Column) -> Column:
    """numerator / divisor rounded to a whole cent, halves away from zero.

    numerator_cents is an exact integer count of cents (decimal, scale 0). Counts
    that fit a machine word, nearly all, are divided as such, which takes a
    fraction of the time.
    """
    n, d = numerator_cents.cast("bigint"), divisor.cast("bigint")
    away = F.when(F.abs(n % d) * 2 < F.abs(d), 0).when((n < 0) != (d < 0), -1).otherwise(1)
    short = (F.call_function("div", n, d) + away).cast("decimal(18,0)") * F.lit(CENT)
    long = _quotient_half_away(numerator_cents, divisor) / F.lit(100)
    return F.when(F.abs(numerator_cents) < F.lit(WORD_CENTS), short.cast(MONEY_TYPE)).otherwise(long.cast(MONEY_TYPE))


def ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator of two money amounts, exact and rounded to
    `places` decimals, halves away from zero; NULL when the denominator is 0
    or NULL."""
    scale = 10**places
    n = (numerator * 100).cast("decimal(38,0)") * F.lit(scale)
    d = (denominator * 100).cast("decimal(38,0)")
    q = _quotient_half_away(n, F.when(d != 0, d))
    return (q / F.lit(scale)).cast(f"decimal({6 + places},{places})")


def annualized(net_amount_per_period: Column, billing_interval_months: Column) -> Column:
    """Annual value of a per-period amount: amount x 12 / months, to the cent.

    NULL if either input is NULL. Exact: the amount is taken in whole cents.
    """
    cents = (net_amount_per_period * 1200).cast("decimal(22,0)")
    return divide_cents_half_away(cents, billing_interval_months)


def differs_beyond(a: Column, b: Column, tolerance: Decimal | None) -> Column:
    """True when two amounts disagree.

    With a tolerance, the difference must be strictly greater than it, so a
    difference of exactly one cent passes a one-cent tolerance; one NULL side
    against a value also disagrees. Without a tolerance the comparison is
    exact and NULL-safe (NULL equals NULL).
    """
    if tolerance is None:
        return ~a.eqNullSafe(b)
    one_null = a.isNull() != b.isNull()
    too_far = F.coalesce(F.abs(a - b) > F.lit(tolerance), F.lit(False))
    return one_null | too_far
