"""Data-quality audits of the sales tables: what the returns cannot see, and why.

Each audit answers one operational question (which tickets no cart line
explains, which seats were sold twice, which showings no return can report)
as one DataFrame. Ticket-sized inputs are always reduced by an aggregate or
a semi/anti join against a programme-sized side before anything else meets
them, so the skewed premiere showing-location never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.codes import normalised_label, trimmed
from marquee.functions.flags import current_class, is_true, legacy_class, not_true
from marquee.operators.lines import (
    current_tariff_prices,
    line_tasks,
    showing_location_facts,
    ticket_lines,
)
from marquee.period import Period
from marquee.sources.catalog import Catalog

SECONDS_MICROS = 1_000_000


def _linked_items(cat: Catalog) -> DataFrame:
    """Distinct item ids that some ticket_items row names."""
    return cat.ticket_items.select("item_id").distinct()


def cart_abandonment(cat: Catalog) -> DataFrame:
    """Per showing-location named by cart lines: lines, lines paid, share abandoned.

    The paid flag comes from a left join with the distinct linked item ids
    (keyed on item_id, so evenly spread); the per-showing-location aggregate
    then combines map-side even for a premiere holding a tenth of all lines.
    """
    paid = _linked_items(cat).withColumn("paid", F.lit(1))
    per_sl = (
        cat.cart_items.select("item_id", "showing_location_id")
        .join(paid, "item_id", "left")
        .groupBy("showing_location_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("paid").alias("paid_lines"))
    )
    return per_sl.select(
        "showing_location_id",
        "lines",
        "paid_lines",
        (F.lit(1.0) - F.col("paid_lines") / F.col("lines")).cast("double").alias("abandoned_share"),
    )


def cart_sessions(cat: Catalog) -> DataFrame:
    """One row per cart: lines, lines paid, showing-locations touched and its time span."""
    paid = _linked_items(cat).withColumn("paid", F.lit(1))
    per_cart = (
        cat.cart_items.select("item_id", "cart_id", "showing_location_id", "added_at")
        .join(paid, "item_id", "left")
        .groupBy("cart_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("paid").alias("paid_lines"),
            F.countDistinct("showing_location_id").alias("showing_locations"),
            F.min("added_at").alias("first_added"),
            F.max("added_at").alias("last_added"),
        )
    )
    span = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("first_added"), F.col("last_added")) / F.lit(SECONDS_MICROS)
    ).cast("bigint")
    return per_cart.select(
        "cart_id", "lines", "paid_lines", "showing_locations", "first_added", "last_added", span.alias("span_seconds")
    )


def terminal_void_rates(cat: Catalog) -> DataFrame:
    """Tickets, voids, comps and void rate per normalised selling terminal."""
    return (
        cat.tickets.groupBy(normalised_label(F.col("terminal")).alias("terminal"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count(F.when(is_true(F.col("is_voided")), F.lit(1))).alias("voided"),
            F.count(F.when(is_true(F.col("is_comp")), F.lit(1))).alias("comps"),
        )
        .withColumn("void_rate", (F.col("voided") / F.col("tickets")).cast("double"))
    )


def ticket_classes(cat: Catalog) -> DataFrame:
    """How the current and the legacy returns treat every ticket, null flags included."""
    return cat.tickets.select(
        "ticket_id",
        current_class(F.col("is_voided"), F.col("is_comp")).alias("current_class"),
        legacy_class(F.col("is_voided"), F.col("is_active"), F.col("is_comp")).alias("legacy_class"),
    )


def flat_price_tickets(cat: Catalog, period: Period) -> DataFrame:
    """Non-comp ticket lines on showing-locations of the period that have no tariff rows."""
    flat_sls = (
        cat.showing_locations.select("showing_location_id", "showing_id", "flat_price")
        .join(
            cat.showings.where(period.contains_instant(F.col("starts_at"))).select("showing_id", "starts_at"),
            "showing_id",
        )
        .join(cat.tariff_prices.select("showing_location_id"), "showing_location_id", "left_anti")
        .drop("showing_id")
    )
    tickets = cat.tickets.where(not_true(F.col("is_comp")))
    lines = ticket_lines(
        cat, ticket_cols=("is_voided",), cart_cols=("showing_location_id",), tickets=tickets, scope=flat_sls
    )
    return lines.join(flat_sls, "showing_location_id").select(
        "ticket_id", "item_id", "showing_location_id", "starts_at", "flat_price", "is_voided"
    )


def double_sold_seats(cat: Catalog) -> DataFrame:
    """(showing-location, seat) pairs held by two or more valid tickets.

    Seats spread a premiere's lines over many groups, and the distinct count
    runs as two aggregates (distinct ticket per seat, then count), both
    combinable map-side.
    """
    valid = cat.tickets.where(not_true(F.col("is_voided")))
    lines = ticket_lines(cat, ticket_cols=(), cart_cols=("showing_location_id", "seat"), tickets=valid)
    seat = normalised_label(F.col("seat"))
    held = (
        lines.select("showing_location_id", seat.alias("seat"), "ticket_id")
        .where(F.col("seat").isNotNull() & (F.col("seat") != F.lit("")))
        .groupBy("showing_location_id", "seat")
        .agg(
            F.countDistinct("ticket_id").alias("tickets"),
            F.min("ticket_id").alias("first_ticket"),
            F.max("ticket_id").alias("last_ticket"),
        )
    )
    return held.where(F.col("tickets") >= 2)


def film_code_conflicts(cat: Catalog) -> DataFrame:
    """Film codes shared by two or more events, with distinct titles and distributors."""
    title = F.lower(trimmed(F.col("title")))
    return (
        cat.films.where(F.col("film_code").isNotNull())
        .groupBy("film_code")
        .agg(
            F.countDistinct("event_id").alias("events"),
            F.countDistinct(title).alias("titles"),
            F.countDistinct("distributor_id").alias("distributors"),
        )
        .where(F.col("events") >= 2)
    )


def default_tariff_conflicts(cat: Catalog) -> DataFrame:
    """Showing-locations whose tariff rows carry no default tariff or more than one."""
    defaults = cat.tariffs.select("tariff_id", "is_default")
    return (
        cat.tariff_prices.select("showing_location_id", "tariff_id", "price")
        .join(defaults, "tariff_id", "left")
        .groupBy("showing_location_id")
        .agg(
            F.count(F.lit(1)).alias("tariff_rows"),
            F.count(F.when(is_true(F.col("is_default")), F.lit(1))).alias("defaults"),
            F.max("price").alias("top_price"),
        )
        .where(F.col("defaults") != 1)
    )


def shared_price_tariffs(cat: Catalog) -> DataFrame:
    """Prices offered under two or more tariffs at one showing-location."""
    return (
        cat.tariff_prices.where(F.col("price").isNotNull())
        .groupBy("showing_location_id", "price")
        .agg(F.countDistinct("tariff_id").alias("tariffs"), F.min("tariff_id").alias("lowest_tariff_id"))
        .where(F.col("tariffs") >= 2)
    )


def unpriced_tickets(cat: Catalog) -> DataFrame:
    """Ticket lines per showing day and price class: priced, or why the current return cannot price them.

    Lines are counted per (showing_location_id, tariff_id) first; the class
    depends only on that pair, so only slot-sized rows meet the tariff rows.
    """
    per_slot = (
        ticket_lines(cat, ticket_cols=(), cart_cols=("showing_location_id", "tariff_id"))
        .groupBy("showing_location_id", "tariff_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    latest = current_tariff_prices(cat).select(
        "showing_location_id", "tariff_id", "price", F.lit(True).alias("listed")
    )
    slots = per_slot.join(showing_location_facts(cat), "showing_location_id").join(
        latest, ["showing_location_id", "tariff_id"], "left"
    )
    price_class = (
        F.when(~F.col("has_tariffs"), F.lit("flat"))
        .when(F.col("tariff_id").isNull(), F.lit("null_tariff"))
        .when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price") <= 0, F.lit("zero_price"))
        .otherwise(F.lit("priced"))
    )
    return (
        slots.groupBy(F.to_date("starts_at").alias("report_date"), price_class.alias("price_class"))
        .agg(F.sum("tickets").cast("bigint").alias("tickets"))
    )


def orphan_tickets(cat: Catalog) -> DataFrame:
    """Tickets no cart line explains: no link row at all, or links only to missing cart lines."""
    tasks = line_tasks(cat)
    carts = cat.cart_items.select("item_id", F.lit(True).alias("has_line"))
    linked = (
        cat.ticket_items.select("ticket_id", "item_id")
        .repartition(tasks, "item_id")
        .join(carts.repartition(tasks, "item_id"), "item_id", "left")
        .repartition(tasks, "ticket_id")
        .groupBy("ticket_id")
        .agg(F.count("has_line").alias("lines"))
    )
    return (
        cat.tickets.select("ticket_id", "sold_at", "is_voided")
        .repartition(tasks, "ticket_id")
        .join(linked, "ticket_id", "left")
        .where(F.coalesce("lines", F.lit(0)) == 0)
        .select(
            "ticket_id",
            "sold_at",
            "is_voided",
            F.when(F.col("lines").isNull(), F.lit("no_link")).otherwise(F.lit("missing_line")).alias("reason"),
        )
    )


def unreportable_showings(cat: Catalog) -> DataFrame:
    """Showing-locations no tax return can report, with the first reason and their ticket count.

    The reasons are decided on programme-sized tables; only the (few)
    unreportable showing-locations are then semi-joined to the cart lines,
    so the ticket count reads just their lines.
    """
    shows = cat.showings.select("showing_id", "event_id", F.lit(True).alias("has_showing"))
    screened = cat.screens.select("location_id").distinct().withColumn("has_screen", F.lit(True))
    filmed = cat.films.select("event_id").distinct().withColumn("has_film", F.lit(True))
    distributed = (
        cat.films.join(cat.distributors.select("distributor_id"), "distributor_id", "left_semi")
        .select("event_id")
        .distinct()
        .withColumn("has_distributor", F.lit(True))
    )
    facts = (
        cat.showing_locations.select("showing_location_id", "showing_id", "location_id")
        .join(shows, "showing_id", "left")
        .join(screened, "location_id", "left")
        .join(filmed, "event_id", "left")
        .join(distributed, "event_id", "left")
    )
    reason = (
        F.when(F.col("has_showing").isNull(), F.lit("no_showing"))
        .when(F.col("has_screen").isNull(), F.lit("no_screen"))
        .when(F.col("has_film").isNull(), F.lit("no_film"))
        .when(F.col("has_distributor").isNull(), F.lit("no_distributor"))
    )
    bad = facts.select("showing_location_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    lines = cat.cart_items.select("item_id", "showing_location_id").join(
        bad.select("showing_location_id"), "showing_location_id", "left_semi"
    )
    sold = (
        lines.join(cat.ticket_items.select("item_id", "ticket_id"), "item_id")
        .groupBy("showing_location_id")
        .agg(F.countDistinct("ticket_id").alias("tickets"))
    )
    return bad.join(sold, "showing_location_id", "left").select(
        "showing_location_id", "reason", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets")
    )


EARLY_DAYS = 60


def tickets_outside_window(cat: Catalog) -> DataFrame:
    """Ticket lines sold after their showing began, or more than sixty days before it."""
    lines = ticket_lines(cat, ticket_cols=("sold_at",), cart_cols=("showing_location_id",))
    shows = cat.showing_locations.select("showing_location_id", "showing_id").join(
        cat.showings.select("showing_id", "starts_at"), "showing_id"
    )
    timed = lines.join(shows, "showing_location_id").where(
        F.col("sold_at").isNotNull() & F.col("starts_at").isNotNull()
    )
    kind = (
        F.when(F.col("sold_at") > F.col("starts_at"), F.lit("after_start"))
        .when(F.col("sold_at") < F.col("starts_at") - F.expr(f"INTERVAL {EARLY_DAYS} DAYS"), F.lit("early"))
    )
    return timed.select("ticket_id", "item_id", "starts_at", "sold_at", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def tariff_monthly_prices(cat: Catalog) -> DataFrame:
    """Rows, lowest, highest and mean price of each tariff per month of showing."""
    rows = (
        cat.tariff_prices.where(F.col("price").isNotNull())
        .select("showing_location_id", "tariff_id", "price")
        .join(cat.showing_locations.select("showing_location_id", "showing_id"), "showing_location_id")
        .join(cat.showings.where(F.col("starts_at").isNotNull()).select("showing_id", "starts_at"), "showing_id")
    )
    per_month = rows.groupBy("tariff_id", F.trunc(F.to_date("starts_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )
    return per_month.join(cat.tariffs.select("tariff_id", "description"), "tariff_id", "left").select(
        "tariff_id", "month_start", "description", "price_rows", "min_price", "max_price", "avg_price"
    )


def latest_tariff_prices(cat: Catalog, date_from: dt.date) -> DataFrame:
    """Per event and tariff, the most recently entered price among the event's showings from a date on.

    An as-of lookup written as one aggregate: ``max_by`` keeps the price of
    the highest tariff_price_id, combining map-side per (event, tariff).
    There is no end date: later showings count too.
    """
    start = Period.of(date_from, date_from).start_ts()
    shows = cat.showings.select("showing_id", "event_id", "starts_at").where(F.col("starts_at") >= start)
    candidates = (
        cat.tariff_prices.select("tariff_price_id", "showing_location_id", "tariff_id", "price")
        .join(cat.tariffs.select("tariff_id"), "tariff_id", "left_semi")
        .join(cat.showing_locations.select("showing_location_id", "showing_id"), "showing_location_id")
        .join(shows.drop("starts_at"), "showing_id")
    )
    return candidates.groupBy("event_id", "tariff_id").agg(
        F.max("tariff_price_id").alias("tariff_price_id"),
        F.max_by("price", "tariff_price_id").alias("latest_price"),
    )

