"""What the choice of rule set changes: per-day totals of the current, pre-release and legacy returns.

A box office moving from one rule set to another needs to see, day by day,
how admissions and admissions tax differ before it files. Each return is
built as usual and reduced to one row per day; the three are stacked, so the
result has one row per day and rule set. The rule sets differ in how they read
a ticket's flags, so tickets are counted once per combination of flags, and all
three returns follow from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ledger import flag_counts, slot_counts_of
from marquee.operators.schedule import period_showings, shared_programme
from marquee.period import Period
from marquee.plans import legacy
from marquee.plans import tax_return as tr
from marquee.sources.catalog import Catalog
from marquee.sources.sinks import checkpointed

RULE_SETS = ("current", "prerelease", "legacy")


def _day_totals(ret: DataFrame, rule_set: str, sold: str, refund: str, comp: str) -> DataFrame:
    t = F.col("ticket_type")
    return ret.groupBy("report_date").agg(
        F.lit(rule_set).alias("rule_set"),
        F.coalesce(F.sum(F.when(t == F.lit(sold), F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(t == F.lit(refund), F.col("quantity"))), F.lit(0)).cast("bigint").alias("refunded"),
        F.coalesce(F.sum(F.when(t == F.lit(comp), F.col("quantity"))), F.lit(0)).cast("bigint").alias("comps"),
        F.sum("total_tax").cast("decimal(18,3)").alias("total_tax"),
    )


def rule_set_comparison(cat: Catalog, period: Period, pairing: str = "venue") -> DataFrame:
    """One row per day and rule set: tickets sold, refunded and given as comps, and tax owed."""
    showings = period_showings(cat, period).select("showing_id")
    places = cat.showing_locations.join(showings, "showing_id", "left_semi").select("showing_location_id")
    counts = checkpointed(flag_counts(cat, places))
    prog = shared_programme(cat, period)

    def modern(rule_set: str, keep_voided_comps: bool) -> DataFrame:
        ret = tr.tax_return(cat, period, prog=prog, per_slot=slot_counts_of(counts, keep_voided_comps))
        return _day_totals(ret, rule_set, "NORMAL", "DEVOLUCION", "CORTESIA")

    current, pre = modern("current", False), modern("prerelease", True)
    old = _day_totals(
        legacy.published(legacy.legacy_tax_return(cat, period, pairing=pairing, counts=counts)),
        "legacy",
        legacy.KIND_BASE,
        legacy.KIND_REFUND,
        legacy.KIND_COMP,
    )
    cols = ["report_date", "rule_set", "sold", "refunded", "comps", "total_tax"]
    return current.select(*cols).unionByName(pre.select(*cols)).unionByName(old.select(*cols))
