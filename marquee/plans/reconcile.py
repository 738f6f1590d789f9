"""Reconciliation of the sales tables against a tax return, and the ticket audit listing.

The base-table side counts every matched ticket line whatever its flags, at
its tariff price. Lines are counted per slot before meeting the showing
tables, so these totals cost one pass over the ticket tables plus
programme-sized joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ledger import SLOT, matched_line_counts, priced_slots
from marquee.operators.lines import ticket_lines
from marquee.period import Period
from marquee.sources import sinks
from marquee.sources.catalog import Catalog


def source_daily_totals(cat: Catalog, period: Period) -> DataFrame:
    """Matched ticket lines and their tariff-price revenue per showing date."""
    counted = matched_line_counts(cat, period)
    return counted.groupBy(F.to_date("starts_at").alias("report_date")).agg(
        F.sum("n").cast("bigint").alias("admissions"),
        F.sum(F.col("price") * F.col("n")).cast("decimal(18,2)").alias("revenue"),
    )


def venue_daily_totals(cat: Catalog, period: Period) -> DataFrame:
    """The same totals per cinema; summed over venues they equal the daily totals."""
    counted = matched_line_counts(cat, period, extra=("venue_id",))
    return counted.groupBy("venue_id", F.to_date("starts_at").alias("report_date")).agg(
        F.sum("n").cast("bigint").alias("admissions"),
        F.sum(F.col("price") * F.col("n")).cast("decimal(18,2)").alias("revenue"),
    )


def daily_reconciliation(source: DataFrame, from_return: DataFrame) -> DataFrame:
    """Both sides per day with their differences; a missing side counts as 0."""
    s = source.select(
        "report_date", F.col("admissions").alias("source_admissions"), F.col("revenue").alias("source_revenue")
    )
    r = from_return.select(
        "report_date", F.col("admissions").alias("return_admissions"), F.col("revenue").alias("return_revenue")
    )
    zero_money = F.lit(0).cast("decimal(18,2)")
    return s.join(r, "report_date", "full").select(
        "report_date",
        "source_admissions",
        "source_revenue",
        "return_admissions",
        "return_revenue",
        (F.coalesce("return_admissions", F.lit(0)) - F.coalesce("source_admissions", F.lit(0)))
        .cast("bigint")
        .alias("admissions_diff"),
        (F.coalesce("return_revenue", zero_money) - F.coalesce("source_revenue", zero_money))
        .cast("decimal(18,2)")
        .alias("revenue_diff"),
    )


def ticket_audit(cat: Catalog, film_code: str, day: Period) -> DataFrame:
    """Every matched ticket of one film code on the given showing day(s), with flags and price.

    The day and the film code are literals, so both reach the scans; only the
    slots of that film and day meet the ticket lines.
    """
    slots = sinks.checkpointed(priced_slots(cat, day).where(F.col("film_code") == F.lit(film_code)))
    lines = ticket_lines(cat, ticket_cols=("is_voided", "is_active", "is_comp"), scope=slots)
    return lines.join(slots, SLOT).select(
        "ticket_id",
        "film_code",
        "screen_code",
        "distributor_code",
        "starts_at",
        "is_voided",
        "is_active",
        "is_comp",
        F.col("price").alias("sale_price"),
    )


def audit_film_code(cat: Catalog) -> str | None:
    """Film code of the films row with the lowest film_id: a one-row parameter lookup."""
    row = cat.films.agg(F.min_by("film_code", "film_id").alias("c")).first()
    return None if row is None else row["c"]

