"""How ticket flags become ledger movements under each rule set.

Flags are nullable. Spark's three-valued logic is used on purpose: a test
that comes out NULL does not pass a ``where``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE, COMP, REFUND = "SALE", "COMP", "REFUND"
DROPPED, REFUNDED = "DROPPED", "REFUNDED"


def counted_current(is_voided: Column, is_comp: Column) -> Column:
    """Current rules keep a ticket only when ``NOT (voided AND comp)`` is true.

    That drops voided comps, and tickets whose flags leave the test unknown.
    """
    return F.coalesce(~(is_voided & is_comp), F.lit(False))


def is_comp_movement(is_voided: Column, is_comp: Column) -> Column:
    return F.coalesce((is_voided == F.lit(False)) & (is_comp == F.lit(True)), F.lit(False))


def movements(is_voided: Column, is_comp: Column) -> Column:
    """Array of movement labels for one ticket: a comp, a sale, or a sale and its refund."""
    refund = F.coalesce(is_voided, F.lit(False))
    return (
        F.when(is_comp_movement(is_voided, is_comp), F.array(F.lit(COMP)))
        .when(refund, F.array(F.lit(SALE), F.lit(REFUND)))
        .otherwise(F.array(F.lit(SALE)))
    )


def current_class(is_voided: Column, is_comp: Column) -> Column:
    """How the current tax return treats a ticket."""
    return (
        F.when(~counted_current(is_voided, is_comp), F.lit(DROPPED))
        .when(is_comp_movement(is_voided, is_comp), F.lit(COMP))
        .when(F.coalesce(is_voided, F.lit(False)), F.lit(REFUNDED))
        .otherwise(F.lit(SALE))
    )


def legacy_class(is_voided: Column, is_active: Column, is_comp: Column) -> Column:
    """Legacy label: DEVO for voided and inactive, CORT for active comps, else BASE."""
    return (
        F.when(F.coalesce(is_voided & ~is_active, F.lit(False)), F.lit("DEVO"))
        .when(F.coalesce(is_comp & is_active, F.lit(False)), F.lit("CORT"))
        .otherwise(F.lit("BASE"))
    )


def not_true(flag: Column) -> Column:
    """False or null."""
    return ~F.coalesce(flag, F.lit(False))


def is_true(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))
