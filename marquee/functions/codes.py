"""Code and label derivations printed on the returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased first three letters of a tariff description and the letter the
# tax return prints for them; any other prefix prints no letter.
TARIFF_LETTERS: dict[str, str] = {"MAY": "R", "GEN": "R", "MEN": "S", "JUB": "Q"}
# Letter printed for complimentary tickets.
COMP_LETTER = "Z"


def report_screen_code(code: Column) -> Column:
    """Stored screen code with every underscore removed, so aliased locations merge."""
    return F.replace(code, F.lit("_"), F.lit(""))


def fiscal_period(day: Column) -> Column:
    """Quarter of the month a return line belongs to: days 1-7, 8-15, 16-22, 23 on."""
    dom = F.dayofmonth(day)
    return (
        F.when(dom <= 7, F.lit(1))
        .when(dom <= 15, F.lit(2))
        .when(dom <= 22, F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def tariff_letter(description: Column) -> Column:
    """Letter for a tariff description; no trimming, so a leading space matches nothing."""
    prefix = F.upper(F.substring(description, 1, 3))
    expr = None
    for key, letter in TARIFF_LETTERS.items():
        cond = prefix == F.lit(key)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit(None).cast("string"))


def trimmed(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalised_label(text: Column) -> Column:
    """Trimmed and upper-cased, for terminals and seats typed by hand."""
    return F.upper(trimmed(text))


def code_number(code: Column) -> Column:
    """Numeric value of a code that is an optional sign and digits after trimming, else null."""
    t = F.trim(code)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
