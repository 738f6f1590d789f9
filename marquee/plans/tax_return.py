"""The monthly admissions tax return under the current and pre-release rules.

Rows: one per screen-day and offer and movement type, plus one unsold row
per offer that sold nothing and one dark row per screen-day without offers.
The plan is calendar ⟕ offers ⟕ movement counts, all sized by the
programme, never by tickets: tickets only enter through ``movement_counts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.codes import COMP_LETTER
from marquee.functions.flags import COMP, REFUND
from marquee.functions.money import AMOUNT, base_price, total_tax, unit_tax
from marquee.operators.ledger import movement_counts
from marquee.operators.schedule import (
    screen_calendar,
    shared_programme,
    showing_numbers,
    showing_offers,
)
from marquee.operators.scope import scoped_events
from marquee.period import Period
from marquee.sources.catalog import Catalog

RETURN_COLUMNS = [
    "fiscal_period",
    "screen_code",
    "report_date",
    "starts_at",
    "film_code",
    "line_kind",
    "distributor_code",
    "first_ticket",
    "series",
    "base_price",
    "unit_tax",
    "quantity",
    "total_tax",
    "showing_location_id",
    "showing_id",
    "event_id",
    "tariff_price_id",
    "location_id",
    "tariff_id",
    "sale_price",
    "ticket_type",
    "showing_number",
    "tariff_letter",
]

MONEY_COLUMNS = ["base_price", "unit_tax", "total_tax", "sale_price"]


def assemble_return(
    calendar: DataFrame, offers: DataFrame, counts: DataFrame, numbers: DataFrame, by_venue: bool = False
) -> DataFrame:
    """Join the calendar, offers and counts and format the 23 return columns.

    With ``by_venue`` the calendar, offers and showing numbers carry the
    cinema, a screen-day meets only its own cinema's offers, and the result
    starts with a venue_id column.
    """
    offer_rows = offers.withColumn("offer_date", F.to_date("starts_at"))
    cal = calendar.alias("c")
    cond = (F.col("c.screen_code") == F.col("o.screen_code")) & (F.col("c.report_date") == F.col("o.offer_date"))
    if by_venue:
        cond = cond & F.col("c.venue_id").eqNullSafe(F.col("o.venue_id"))
    venue = [F.col("c.venue_id").alias("venue_id")] if by_venue else []
    with_offers = cal.join(offer_rows.alias("o"), cond, "left").select(
        *venue,
        "c.fiscal_period",
        "c.screen_code",
        "c.report_date",
        F.col("o.screen_code").alias("offer_screen"),
        "o.distributor_code",
        "o.film_code",
        "o.starts_at",
        "o.price",
        "o.tariff_letter",
    )
    cnt = counts.select(
        *([F.col("venue_id").alias("k_venue")] if by_venue else []),
        F.col("distributor_code").alias("k_dist"),
        F.col("film_code").alias("k_film"),
        F.col("screen_code").alias("k_screen"),
        F.col("starts_at").alias("k_start"),
        F.col("price").alias("k_price"),
        "movement",
        "quantity",
        "first_ticket",
    )
    count_cond = F.col("venue_id").eqNullSafe(F.col("k_venue")) if by_venue else F.lit(True)
    rows = with_offers.join(
        cnt,
        count_cond
        & (F.col("distributor_code") == F.col("k_dist"))
        & (F.col("film_code") == F.col("k_film"))
        & (F.col("offer_screen") == F.col("k_screen"))
        & (F.col("starts_at") == F.col("k_start"))
        & (F.col("price") == F.col("k_price")),
        "left",
    )
    number = numbers.select(
        *([F.col("venue_id").alias("n_venue")] if by_venue else []), F.col("starts_at").alias("n_start"), "showing_number"
    )
    same_venue = F.col("venue_id").eqNullSafe(F.col("n_venue")) if by_venue else F.lit(True)
    rows = rows.join(number, same_venue & (F.col("starts_at") == F.col("n_start")), "left")

    dark = F.col("price").isNull()
    is_comp = F.col("movement") == F.lit(COMP)
    is_refund = F.col("movement") == F.lit(REFUND)
    b = base_price(F.col("price"))
    zero = F.lit(0).cast(AMOUNT)
    quantity = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    letter = F.when(dark, F.lit(None).cast("string")).when(
        F.coalesce(is_comp, F.lit(False)), F.lit(COMP_LETTER)
    ).otherwise(F.col("tariff_letter"))
    zero_id = F.lit(0).cast("bigint")
    return rows.select(
        *(["venue_id"] if by_venue else []),
        F.col("fiscal_period").cast("int").alias("fiscal_period"),
        "screen_code",
        "report_date",
        "starts_at",
        "film_code",
        F.when(F.coalesce(is_refund, F.lit(False)), F.lit("DEVO")).otherwise(F.lit("BASE")).alias("line_kind"),
        "distributor_code",
        F.coalesce(F.col("first_ticket").cast("string"), F.lit("")).alias("first_ticket"),
        F.lit(1).cast("int").alias("series"),
        F.when(dark, zero).when(F.coalesce(is_comp, F.lit(False)), zero).otherwise(b).alias("base_price"),
        F.when(dark, zero).otherwise(unit_tax(b)).alias("unit_tax"),
        quantity.alias("quantity"),
        F.when(dark, zero).otherwise(total_tax(b, quantity)).alias("total_tax"),
        zero_id.alias("showing_location_id"),
        zero_id.alias("showing_id"),
        zero_id.alias("event_id"),
        zero_id.alias("tariff_price_id"),
        zero_id.alias("location_id"),
        zero_id.alias("tariff_id"),
        F.when(dark, zero).otherwise(F.col("price").cast(AMOUNT)).alias("sale_price"),
        F.when(F.coalesce(is_comp, F.lit(False)), F.lit("CORTESIA"))
        .when(F.coalesce(is_refund, F.lit(False)), F.lit("DEVOLUCION"))
        .otherwise(F.lit("NORMAL"))
        .alias("ticket_type"),
        F.when(letter.isNotNull(), F.col("showing_number")).cast("int").alias("showing_number"),
        letter.alias("tariff_letter"),
    )


def tax_return(
    cat: Catalog,
    period: Period,
    event_id: int | None = None,
    *,
    keep_voided_comps: bool = False,
    include_flat_price: bool = False,
    merge_equal_prices: bool = False,
    by_venue: bool = False,
    prog: DataFrame | None = None,
    per_slot: DataFrame | None = None,
) -> DataFrame:
    """Admissions tax return for ``period``; ``event_id`` None or unknown means all films.

    ``keep_voided_comps`` applies the pre-release rules, where a voided comp
    is booked as a sale plus a refund at its own tariff price.
    ``include_flat_price`` also counts tickets sold at a flat price, and
    ``merge_equal_prices`` credits a price shared by several tariffs once;
    both correct the return as filed, which does neither. ``by_venue``
    gives each cinema's own return (its screens, its showings numbered among
    themselves), marked by a leading venue_id column. ``prog`` and
    ``per_slot`` are the programme and its ``slot_counts``, if they exist already.
    """
    events = scoped_events(cat, event_id)
    prog = shared_programme(cat, period, events) if prog is None else prog
    offers = showing_offers(cat, period, events, prog, merge_equal_prices, by_venue)
    counts = movement_counts(
        cat,
        period,
        events,
        keep_voided_comps=keep_voided_comps,
        prog=prog,
        offers=offers,
        include_flat_price=include_flat_price,
        by_venue=by_venue,
        per_slot=per_slot,
    )
    return assemble_return(
        screen_calendar(cat, period, by_venue), offers, counts, showing_numbers(offers, by_venue), by_venue
    )


def filing_order() -> list[Column]:
    """Period, screen, date, time, film, distributor, then base price, letter and series descending;
    line kind breaks the tie between a sale and its refund."""
    rising = ("fiscal_period", "screen_code", "report_date", "starts_at", "film_code", "distributor_code")
    falling = ("base_price", "tariff_letter", "series")
    return [*map(F.asc_nulls_first, rising), *map(F.desc_nulls_last, falling), F.asc("line_kind")]


def sort_return(ret: DataFrame) -> DataFrame:
    """The return in filing order."""
    return ret.orderBy(*filing_order())


def captured_return(ret: DataFrame, exact_prices: bool = False) -> DataFrame:
    """The return as later reports read it: the four money columns in whole units.

    Rounding first means close prices can merge (2500.50 becomes 2501). With
    ``exact_prices`` the money columns keep their three decimals instead.
    """
    if exact_prices:
        return ret.select(*RETURN_COLUMNS)
    return ret.select(
        *[
            F.round(F.col(c), 0).cast("decimal(18,0)").alias(c) if c in MONEY_COLUMNS else F.col(c)
            for c in RETURN_COLUMNS
        ]
    )
