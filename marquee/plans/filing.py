"""Returns as the tax authority gets them: numbered lines by month with a control sheet, and returns over a change of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.flags import counted_current, movements
from marquee.functions.money import AMOUNT
from marquee.operators.ledger import SLOT
from marquee.operators.lines import ticket_lines
from marquee.operators.numbering import numbered
from marquee.operators.schedule import shared_programme
from marquee.period import Period
from marquee.plans.tax_return import RETURN_COLUMNS, filing_order, tax_return
from marquee.sources.catalog import Catalog

CURRENT = "CURRENT"


def numbered_filing(ret: DataFrame) -> DataFrame:
    """The lines of a return, each with its month and its number in that month's filing order.

    Ties of the filing order go by line kind, ticket type and falling price; lines that still tie are equal.
    """
    months = ret.withColumn("month_start", F.trunc("report_date", "month"))
    order = [*filing_order(), F.asc_nulls_first("ticket_type"), F.desc_nulls_last("sale_price")]
    return numbered(months, order, "month_start").select("month_start", "line_no", *RETURN_COLUMNS)


def control_sheet(filing: DataFrame) -> DataFrame:
    """Per month and fiscal period, the number of lines, and quantity and tax of each ticket type."""
    types = {"NORMAL": "sold", "DEVOLUCION": "refunded", "CORTESIA": "comps"}

    def total(column: str, ticket_type: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("ticket_type") == ticket_type, F.col(column))), F.lit(0)).cast(kind)

    return filing.groupBy("month_start", "fiscal_period").agg(
        F.count(F.lit(1)).alias("return_lines"),
        *(total("quantity", own, "bigint").alias(name) for own, name in types.items()),
        *(total("total_tax", own, AMOUNT).alias(f"{name}_tax") for own, name in types.items()),
    )


def rules_in_force(prog: DataFrame, changes: DataFrame) -> DataFrame:
    """For each showing-location of a programme, whether its cinema is under the current rules on its day.

    ``changes`` holds ``venue_id``, ``valid_from``, ``rule_set`` and ``change_id``. The latest change up to the
    day of the showing holds, of several on one day the one with the highest id. Without any, or without a
    cinema, the older rules apply. Changes are compared per cinema and day, of which there are few.
    """
    places = prog.select("showing_location_id", "venue_id", F.to_date("starts_at").alias("day")).distinct()
    days = places.select("venue_id", "day").distinct().join(changes, "venue_id").where("valid_from <= day")
    held = days.groupBy("venue_id", "day").agg(F.max_by("rule_set", F.struct("valid_from", "change_id")).alias("rule_set"))
    current = F.coalesce(F.col("rule_set") == CURRENT, F.lit(False))
    return places.join(held, ["venue_id", "day"], "left").select("showing_location_id", current.alias("is_current")).distinct()


def rollout_tax_return(cat: Catalog, changes: DataFrame, period: Period) -> DataFrame:
    """The tax return of ``period`` with each showing under the rules in force at its cinema that day.

    The rule sets differ only in the tickets that the current one drops for their flags. Tickets are counted
    with and without these, per showing-location and tariff, and the rules then choose among the counts.
    """
    prog = shared_programme(cat, period)
    flags = F.col("is_voided"), F.col("is_comp")
    moves = ticket_lines(cat, scope=prog).select(
        "ticket_id", *SLOT, counted_current(*flags).alias("counted"), F.explode(movements(*flags)).alias("movement")
    )
    counts = moves.groupBy(*SLOT, "movement", "counted").agg(
        F.count(F.lit(1)).alias("quantity"), F.min("ticket_id").alias("first_ticket")
    )
    kept = counts.join(rules_in_force(prog, changes), "showing_location_id").where("counted OR NOT is_current")
    per_slot = kept.groupBy(*SLOT, "movement").agg(F.sum("quantity").alias("quantity"), F.min("first_ticket").alias("first_ticket"))
    return tax_return(cat, period, prog=prog, per_slot=per_slot)
