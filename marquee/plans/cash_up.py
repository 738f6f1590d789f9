"""The daily close of each selling terminal: what it took, what it paid back, and the net to account for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.codes import normalised_label
from marquee.functions.flags import is_true, not_true
from marquee.operators.lines import distinct_links, showing_location_facts, slot_list_prices
from marquee.sources.catalog import Catalog

MONEY = "decimal(18,2)"


def ticket_amounts(cat: Catalog) -> DataFrame:
    """The sum of list prices of each ticket's lines; null where none has a price."""
    carts = cat.cart_items.select("item_id", "showing_location_id", "tariff_id")
    lines = distinct_links(cat).join(carts, "item_id").join(showing_location_facts(cat), "showing_location_id")
    return slot_list_prices(cat, lines).groupBy("ticket_id").agg(F.sum("list_price").alias("amount"))


def terminal_cash_up(cat: Catalog) -> DataFrame:
    """Takings on the day of sale and refunds on the day of voiding, per terminal and day.

    Complimentary tickets are left out. A voided ticket counts as sold on the day of its sale and as refunded
    on the day it was voided, or that of its sale if the other is unknown. Terminal names are compared
    without surrounding white space and case.
    """
    tickets = cat.tickets.where(not_true(F.col("is_comp"))).select(
        "ticket_id", normalised_label(F.col("terminal")).alias("terminal"), "is_voided", "sold_at", "voided_at"
    )
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")
    sale = F.struct(F.to_date("sold_at").alias("cash_date"), F.lit(False).alias("back"))
    refund = F.struct(F.to_date(F.coalesce("voided_at", "sold_at")).alias("cash_date"), F.lit(True).alias("back"))
    both = F.when(is_true(F.col("is_voided")), F.array(sale, refund)).otherwise(F.array(sale))
    moves = tickets.join(ticket_amounts(cat), "ticket_id", "left").select("terminal", amount, F.inline(both))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(MONEY)
    back = F.col("back")
    return (
        moves.groupBy("terminal", "cash_date")
        .agg(
            F.count(F.when(~back, 1)).alias("sold"),
            total(~back).alias("takings"),
            F.count(F.when(back, 1)).alias("refunded"),
            total(back).alias("refunds"),
        )
        .withColumn("net", (F.col("takings") - F.col("refunds")).cast(MONEY))
    )
