"""Exact decimal money arithmetic for returns and settlements.

All rates are decimal literals: a Python float would turn the column into a
double. Rounding is half away from zero, which is what Spark's ``round`` and
decimal casts do.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisor that strips the 10 % admissions tax from a ticket price.
ADMISSIONS_TAX_DIVISOR = Decimal("1.10")
# Admissions tax rate applied to the base price.
ADMISSIONS_TAX_RATE = Decimal("0.1")
# Divisor that strips 21 % VAT from gross revenue in the period summary.
VAT_DIVISOR = Decimal("1.21")
# Divisor applied to revenue before author and performer royalty percentages.
ROYALTY_BASE_DIVISOR = Decimal("1.31")

AMOUNT = "decimal(18,3)"
MONEY = "decimal(18,2)"
WHOLE = "decimal(18,0)"


def lit_dec(value: Decimal) -> Column:
    return F.lit(value)


def r3(x: Column) -> Column:
    """Round half away from zero to three places, as decimal(18,3)."""
    return F.round(x, 3).cast(AMOUNT)


def whole_units(x: Column) -> Column:
    """Round half away from zero to whole units, as decimal(18,0)."""
    return F.round(x, 0).cast(WHOLE)


def base_price(price: Column) -> Column:
    """Price net of admissions tax: r3(price / 1.10)."""
    return r3(price / lit_dec(ADMISSIONS_TAX_DIVISOR))


def unit_tax(base: Column) -> Column:
    """Tax on one ticket: r3(base × 0.1)."""
    return r3(base * lit_dec(ADMISSIONS_TAX_RATE))


def total_tax(base: Column, quantity: Column) -> Column:
    """Tax on ``quantity`` tickets, rounded once: r3(base × 0.1 × quantity).

    This is not ``unit_tax × quantity``: at 5000 one ticket owes 454.546 but
    one hundred owe 45454.550.
    """
    return r3(base * lit_dec(ADMISSIONS_TAX_RATE) * quantity.cast("decimal(18,0)"))


def net_of_vat(amount: Column) -> Column:
    return r3(amount / lit_dec(VAT_DIVISOR))


def royalty(revenue: Column, pct: Column) -> Column:
    """r3(revenue / 1.31 × pct / 100), rounded once at the end."""
    return r3(revenue / lit_dec(ROYALTY_BASE_DIVISOR) * pct / F.lit(Decimal(100)))
