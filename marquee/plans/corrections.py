"""What the tax return as filed leaves out or counts twice, in tickets and tax.

The return has no line for tickets sold at a flat price, and it credits a
price's tickets to every offer at that price. Both are long-standing filing
rules; this report tells how much tax hangs on them for each screen and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.flags import REFUND
from marquee.functions.money import base_price, total_tax
from marquee.operators.ledger import flat_price_counts, movement_counts, slot_counts
from marquee.operators.schedule import SHOWING_KEY, screen_calendar, shared_programme, showing_numbers, showing_offers
from marquee.period import Period
from marquee.plans.tax_return import assemble_return
from marquee.sources.catalog import Catalog
from marquee.sources.sinks import checkpointed

TAX = "decimal(18,3)"


def _per_screen_day(groups: DataFrame, name: str, times: str = "1") -> DataFrame:
    """Tickets and tax of movement groups by screen and day; refunds are negative, each group counts ``times``."""
    sign = F.when(F.col("movement") == REFUND, -1).otherwise(1) * F.expr(times)
    tax = total_tax(base_price(F.col("price")), F.col("quantity")) * sign
    return groups.groupBy("screen_code", F.to_date("starts_at").alias("report_date")).agg(
        F.sum(F.col("quantity") * sign).cast("bigint").alias(f"{name}_tickets"),
        F.sum(tax).cast(TAX).alias(f"{name}_tax"),
    )


def tax_return_corrections(cat: Catalog, period: Period) -> DataFrame:
    """Per screen and day with a missing or surplus group: its tickets and tax, the tax declared and the tax due.

    Ticket lines are counted once per showing-location, tariff and movement; the return itself, its
    flat-price tickets and its repeated groups are all worked out from those counts.
    """
    prog = shared_programme(cat, period)
    offers = checkpointed(showing_offers(cat, period, prog=prog))
    per_slot = checkpointed(slot_counts(cat, prog))
    counts = checkpointed(movement_counts(cat, period, prog=prog, offers=offers, per_slot=per_slot))

    flat = flat_price_counts(per_slot, prog, offers).where(F.col("price") > 0)
    offered = offers.groupBy(*SHOWING_KEY, "price").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    repeated = counts.join(offered, [*SHOWING_KEY, "price"])

    ret = assemble_return(screen_calendar(cat, period), offers, counts, showing_numbers(offers))
    refund = F.col("ticket_type") == "DEVOLUCION"
    declared = ret.groupBy("screen_code", "report_date").agg(
        F.sum(F.when(refund, -F.col("total_tax")).otherwise(F.col("total_tax"))).cast(TAX).alias("declared_tax")
    )
    key = ["screen_code", "report_date"]
    found = _per_screen_day(flat, "missing").join(_per_screen_day(repeated, "surplus", "lines - 1"), key, "full")
    found = found.join(declared, key, "left").na.fill(0)
    due = F.col("declared_tax") + F.col("missing_tax") - F.col("surplus_tax")
    return found.select(
        *key,
        "missing_tickets",
        "missing_tax",
        "surplus_tickets",
        "surplus_tax",
        "declared_tax",
        due.cast(TAX).alias("tax_due"),
    )
