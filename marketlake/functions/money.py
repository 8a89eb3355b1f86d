"""Exact money arithmetic for means and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.casts import MONEY_TYPE


def to_cents(amount: Column) -> Column:
    """A decimal(.,2) amount as a whole number of cents (exact)."""
    return (amount * F.lit(100)).cast("long")


def mean_cents_half_up(sum_cents: Column, n: Column) -> Column:
    """sum_cents / n rounded half away from zero to a cent, as money; NULL if n is 0.

    Integer division keeps it exact at any count, where a decimal mean would
    round twice.
    """
    magnitude = (F.abs(sum_cents) * F.lit(2) + n)
    twice = n * F.lit(2)
    # (magnitude - remainder) is a multiple of 2n, so this decimal division is exact.
    q = ((magnitude - F.pmod(magnitude, twice)).cast("decimal(38,0)") / twice.cast("decimal(38,0)")).cast("long")
    cents = F.signum(sum_cents).cast("long") * q
    return F.when(n > 0, (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY_TYPE))
