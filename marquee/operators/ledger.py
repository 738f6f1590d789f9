"""The current rules' ticket ledger: matched tickets, movements and their counts.

A ticket is matched through its cart line to a priced slot: the
showing-location's showing in the period, its film and distributor, a
screen for its location, and the tariff row for the line's tariff. Flat-price
lines and tariffs the showing does not list have no slot and drop out.

``movement_counts`` never joins ticket rows to showing tables: lines are
first counted per (showing_location_id, tariff_id, movement), a partial
aggregate that collapses even the hottest showing-location map-side, and
only those counts meet the slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.flags import COMP, counted_current, movements
from marquee.operators.lines import ticket_lines
from marquee.operators.schedule import SHOWING_KEY, general_price, programme, shared_programme, showing_offers
from marquee.period import Period
from marquee.sources.catalog import Catalog

SLOT = ["showing_location_id", "tariff_id"]


def priced_slots(
    cat: Catalog,
    period: Period,
    events: DataFrame | None = None,
    prog: DataFrame | None = None,
    with_venue: bool = False,
) -> DataFrame:
    """Every (showing_location_id, tariff_id) a ticket can be matched to, with its showing key.

    The programme's rows whose tariff row names an existing tariff. One row
    per matching combination of films, screens and tariff rows, so a ticket
    that matches twice is counted twice. Sized by showings.
    """
    prog = programme(cat, period, events) if prog is None else prog
    return prog.where(F.col("tariff_listed")).select(
        *(["venue_id"] if with_venue else []),
        "showing_location_id",
        "tariff_id",
        "starts_at",
        "distributor_code",
        "film_code",
        "screen_code",
        F.col("tariff_price").alias("price"),
    )


def _kept(lines: DataFrame, keep_voided_comps: bool) -> DataFrame:
    if keep_voided_comps:
        return lines
    return lines.where(counted_current(F.col("is_voided"), F.col("is_comp")))


def _repriced(df: DataFrame, general: DataFrame) -> DataFrame:
    """Comps take the showing's general price when it has one, else keep their own.

    If ``general`` has a ``venue_id``, it is each cinema's own price; locations without one are a cinema too.
    """
    keys = [c for c in general.columns if c != "general_price"]
    general = general.withColumnsRenamed({c: f"general_{c}" for c in keys})
    same = [
        F.col(c).eqNullSafe(F.col(f"general_{c}")) if c == "venue_id" else F.col(c) == F.col(f"general_{c}") for c in keys
    ]
    return df.join(general, same, "left").drop(*(f"general_{c}" for c in keys)).withColumn(
        "price",
        F.when(
            (F.col("movement") == F.lit(COMP)) & F.col("general_price").isNotNull(),
            F.col("general_price"),
        )
        .otherwise(F.col("price"))
        .cast("decimal(18,2)"),
    ).drop("general_price")


def ticket_movements(
    cat: Catalog,
    period: Period,
    events: DataFrame | None = None,
    *,
    keep_voided_comps: bool = False,
    prog: DataFrame | None = None,
) -> DataFrame:
    """One row per matched ticket and movement (SALE, COMP, REFUND), with its taxable price."""
    prog = shared_programme(cat, period, events) if prog is None else prog
    lines = _kept(ticket_lines(cat, scope=prog), keep_voided_comps)
    moves = lines.select(
        "ticket_id", *SLOT, F.explode(movements(F.col("is_voided"), F.col("is_comp"))).alias("movement")
    )
    matched = moves.join(priced_slots(cat, period, events, prog), SLOT)
    general = general_price(showing_offers(cat, period, events, prog))
    return _repriced(matched, general).select(
        "ticket_id", "movement", *SHOWING_KEY[:2], "screen_code", "starts_at", "price"
    )


FLAGS = ["is_voided", "is_active", "is_comp"]


def flag_counts(cat: Catalog, scope: DataFrame) -> DataFrame:
    """Tickets per (showing_location_id, tariff_id) and combination of flags, which every rule set can count from.

    ``lines`` counts a ticket once for each cart line and ``tickets`` once. ``firsts`` counts it at one of its
    tariffs only, so that it adds up over a showing-location. ``first_ticket`` and ``last_ticket`` are the
    lowest and highest ticket id. ``scope`` names the showing-locations, as for ``ticket_lines``. Lines are
    grouped by ticket first, which spreads a busy showing-location over all tasks.
    """
    lines = ticket_lines(cat, ticket_cols=tuple(FLAGS), scope=scope)
    per_ticket = lines.groupBy("showing_location_id", "ticket_id", *FLAGS).agg(F.collect_list(F.struct("tariff_id")).alias("bought"))
    slots = per_ticket.select("*", F.posexplode(F.array_distinct("bought")).alias("place", "slot"))
    same = F.size(F.filter("bought", lambda line: line.eqNullSafe(F.col("slot"))))
    return slots.groupBy("showing_location_id", F.col("slot.tariff_id").alias("tariff_id"), *FLAGS).agg(
        F.sum(same).alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("place") == 0).alias("firsts"),
        F.min("ticket_id").alias("first_ticket"),
        F.max("ticket_id").alias("last_ticket"),
    )


def slot_counts_of(counts: DataFrame, keep_voided_comps: bool = False) -> DataFrame:
    """``slot_counts`` from ``flag_counts``, without reading a ticket."""
    moves = _kept(counts, keep_voided_comps).withColumn("movement", F.explode(movements(F.col("is_voided"), F.col("is_comp"))))
    return moves.groupBy(*SLOT, "movement").agg(F.sum("lines").alias("quantity"), F.min("first_ticket").alias("first_ticket"))


def slot_counts(cat: Catalog, prog: DataFrame, keep_voided_comps: bool = False) -> DataFrame:
    """Tickets and lowest ticket id per (showing_location_id, tariff_id, movement) of the programme."""
    lines = _kept(ticket_lines(cat, scope=prog), keep_voided_comps)
    return (
        lines.select(
            "ticket_id", *SLOT, F.explode(movements(F.col("is_voided"), F.col("is_comp"))).alias("movement")
        )
        .groupBy(*SLOT, "movement")
        .agg(F.count(F.lit(1)).alias("quantity"), F.min("ticket_id").alias("first_ticket"))
    )


def _flat_matched(per_slot: DataFrame, prog: DataFrame, venue: list[str]) -> DataFrame:
    """Counts at showing-locations without tariff rows, with their showing key and flat price."""
    flat_slots = prog.where(F.col("tariff_price_id").isNull()).select(
        "showing_location_id", *venue, *SHOWING_KEY, F.col("flat_price").alias("price")
    )
    per_location = per_slot.groupBy("showing_location_id", "movement").agg(
        F.sum("quantity").alias("quantity"), F.min("first_ticket").alias("first_ticket")
    )
    return per_location.join(flat_slots, "showing_location_id").withColumn("tariff_id", F.lit(None).cast("bigint"))


def _per_price(matched: DataFrame, offers: DataFrame, by_venue: bool = False) -> DataFrame:
    """Matched counts at their taxable price, summed per showing key, price and movement."""
    key = [*(["venue_id"] if by_venue else []), *SHOWING_KEY, "price", "movement"]
    return (
        _repriced(matched, general_price(offers, by_venue))
        .groupBy(*key)
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.min("first_ticket").alias("first_ticket"))
        .select(*key, "quantity", "first_ticket")
    )


def flat_price_counts(per_slot: DataFrame, prog: DataFrame, offers: DataFrame) -> DataFrame:
    """``movement_counts`` of the tickets that it leaves out: those sold at a flat price."""
    return _per_price(_flat_matched(per_slot, prog, []), offers)


def movement_counts(
    cat: Catalog,
    period: Period,
    events: DataFrame | None = None,
    *,
    keep_voided_comps: bool = False,
    prog: DataFrame | None = None,
    offers: DataFrame | None = None,
    include_flat_price: bool = False,
    by_venue: bool = False,
    per_slot: DataFrame | None = None,
) -> DataFrame:
    """Tickets and lowest ticket id per showing key, price and movement.

    As filed, a ticket on a showing-location without tariff rows has no
    priced slot and is not counted. ``include_flat_price`` counts such
    tickets at the showing-location's flat price, whatever their line's tariff.
    ``by_venue`` keeps each cinema's counts apart (a leading venue_id).
    ``per_slot`` are the programme's ``slot_counts``, if they exist already.
    """
    prog = shared_programme(cat, period, events) if prog is None else prog
    offers = showing_offers(cat, period, events, prog) if offers is None else offers
    per_slot = slot_counts(cat, prog, keep_voided_comps) if per_slot is None else per_slot
    venue = ["venue_id"] if by_venue else []
    matched = per_slot.join(priced_slots(cat, period, events, prog, with_venue=by_venue), SLOT)
    if include_flat_price:
        matched = matched.unionByName(_flat_matched(per_slot, prog, venue).select(*matched.columns))
    return _per_price(matched, offers, by_venue)


def unsold_offers(offers: DataFrame, counts: DataFrame) -> DataFrame:
    """Offers with no counted movement at their key and price, comps included."""
    key = SHOWING_KEY + ["price"]
    return offers.select(*key).distinct().join(counts.select(*key), key, "left_anti")


def matched_lines(cat: Catalog, period: Period, ticket_cols=("is_voided", "is_active", "is_comp")) -> DataFrame:
    """Row-level matched ticket lines (flags ignored), for listings and audits."""
    slots = priced_slots(cat, period, prog=shared_programme(cat, period))
    lines = ticket_lines(cat, ticket_cols=ticket_cols, scope=slots)
    return lines.join(slots, SLOT)


def matched_line_counts(cat: Catalog, period: Period, extra: tuple[str, ...] = ()) -> DataFrame:
    """Matched lines counted per slot, joined to slots carrying ``extra`` showing-location columns.

    Returns one row per slot combination with ``n`` matched lines and the
    slot's price, starts_at and requested columns.
    """
    slots = priced_slots(cat, period, prog=shared_programme(cat, period))
    per_slot = ticket_lines(cat, ticket_cols=(), scope=slots).groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n"))
    if extra:
        slots = slots.join(
            cat.showing_locations.select("showing_location_id", "location_id").join(
                cat.locations.select("location_id", *extra), "location_id"
            ).drop("location_id"),
            "showing_location_id",
        )
    return per_slot.join(slots, SLOT)
