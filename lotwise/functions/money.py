"""Exact money arithmetic. Amounts have four decimals and never pass through floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)
CENT = Decimal("0.01")


def money(amount: Column) -> Column:
    """Round half up to four decimals."""
    return amount.cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum amounts exactly; the sum of no amounts is zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def to_minor_units(amount: Column) -> Column:
    """An amount as a whole number of ten-thousandths.

    A product of two amounts has eight decimals, which a wide decimal would round to six. With one factor in
    units it stays exact, so that only the final sum is rounded, by :func:`from_units`.
    """
    return (amount * 10_000).cast("decimal(20,0)")


def from_minor_units(units: Column) -> Column:
    """A sum in ten-thousandths as money, rounded half away from zero."""
    return (F.round(units) * F.lit(Decimal("0.0001"))).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null where the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
