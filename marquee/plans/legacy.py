"""The legacy rule set: a tax return keyed by tariff id, its settlements and the sales feeds.

Legacy rules differ from the current ones in what they count and how they
match: offers keep their real ids and zero prices, flat-price sales are
counted, comps are attached to a copy of the default tariff's offer, the
"first ticket" printed is the highest, and every reported screen-day is
paired with every offer of that day at any screen.

That last rule was written for one database per cinema, where "any screen"
means any screen of that cinema. ``pairing`` chooses how screen-days meet
offers when many cinemas share one data set:

* ``"venue"`` (default): any screen of the same cinema, which is what each
  cinema's own database produces; totals are multiplied by the number of
  screen codes of the cinema, as there.
* ``"screen"``: only the offer's own screen code, the corrected rule.

The ticket side is reduced before it meets the programme: movements are
counted per (showing-location, tariff row, kind) and only those counts are
joined to the screen-day × offer schedule, which is programme-sized.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.codes import code_number, fiscal_period, report_screen_code, tariff_letter
from marquee.functions.money import AMOUNT, net_of_vat, r3, royalty
from marquee.operators.ledger import flag_counts
from marquee.operators.lines import ticket_lines
from marquee.operators.schedule import period_showings, showing_numbers
from marquee.operators.scope import film_of_event
from marquee.period import Period
from marquee.plans.audits import latest_tariff_prices
from marquee.plans.tax_return import RETURN_COLUMNS, captured_return
from marquee.sources.catalog import Catalog
from marquee.sources.sinks import checkpointed

PAIRINGS = ("venue", "screen")
SLOTS = 5
KIND_BASE, KIND_REFUND, KIND_COMP = "BASE", "DEVO", "CORT"
# Letter printed for complimentary tickets, and for flat-price offers.
COMP_LETTER, FLAT_LETTER = "Z", "R"
# Divisor from a ticket price to its admissions tax (price / 1.10 × 10 / 100).
TAX_FROM_PRICE = Decimal("11")
ADMISSIONS_TAX_DIVISOR = Decimal("1.10")

MOVE_KEY = ["showing_location_id", "showing_id", "event_id", "location_id"]


def legacy_scoped_events(cat: Catalog, event_id: int | None) -> DataFrame | None:
    """Events a legacy report for ``event_id`` covers, or None for all.

    The event's code (lowest film_code of its films rows) is compared as a
    number; a code that is not a number, or is 0 or less, selects all films.
    The lookup reads one films row on the driver: a report parameter.
    """
    if event_id is None:
        return None
    row = (
        cat.films.where(F.col("event_id") == F.lit(event_id))
        .agg(F.min("film_code").alias("c"))
        .select(code_number(F.col("c")).alias("n"))
        .first()
    )
    number = None if row is None else row["n"]
    if number is None or number <= 0:
        return None
    return (
        cat.films.where(code_number(F.col("film_code")) == F.lit(number)).select("event_id").distinct()
    )


# --- Offers and movements ---------------------------------------------------------


def offer_rows(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    """Every showing-location and tariff row of the period, with its venue, screen row and film row.

    Inner joins to films, locations, venues and screens (each screens or
    films row repeats the offer, as the legacy join does); tariff rows and
    tariffs are optional. A flat-price offer has no tariff row.
    """
    shows = period_showings(cat, period, events).select("showing_id", "event_id", "starts_at")
    tps = cat.tariff_prices.select(
        "showing_location_id",
        "tariff_price_id",
        F.col("tariff_id").alias("tp_tariff_id"),
        F.col("price").alias("tariff_price"),
    )
    tariffs = cat.tariffs.select(F.col("tariff_id").alias("t_tariff_id"), "is_default", "description")
    joined = (
        shows.join(cat.showing_locations.select("showing_location_id", "showing_id", "location_id", "flat_price"), "showing_id")
        .join(cat.films.select("event_id", "film_id"), "event_id")
        .join(cat.locations.select("location_id", "venue_id"), "location_id")
        .join(cat.venues.select("venue_id"), "venue_id")
        .join(cat.screens.select("location_id", "screen_id", "screen_code"), "location_id")
        .join(tps, "showing_location_id", "left")
        .join(tariffs, F.col("tp_tariff_id") == F.col("t_tariff_id"), "left")
    )
    is_flat = F.col("tariff_price_id").isNull()
    return joined.select(
        "showing_location_id",
        "showing_id",
        "event_id",
        "location_id",
        "venue_id",
        "screen_id",
        report_screen_code(F.col("screen_code")).alias("offer_screen_code"),
        "film_id",
        "tariff_price_id",
        F.col("t_tariff_id").alias("tariff_id"),
        "starts_at",
        F.when(is_flat, F.col("flat_price")).otherwise(F.col("tariff_price")).cast("decimal(18,2)").alias("price"),
        "is_default",
        is_flat.alias("is_flat"),
        "description",
    )


def legacy_showing_offers(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    """The legacy offer list: real ids, zero and null prices kept, flat prices flagged."""
    return offer_rows(cat, period, events).select(
        "showing_location_id",
        "showing_id",
        "event_id",
        "location_id",
        "tariff_price_id",
        "tariff_id",
        "starts_at",
        "price",
        "is_default",
        "is_flat",
    )


def _strict(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def _movement_scope(cat: Catalog, period: Period, events: DataFrame | None) -> DataFrame:
    """Showing-locations of the period whose tickets the legacy return can count.

    One row per showing-location with a film, a venue and a screen, with its
    showing, event and location and whether it has tariff rows. Programme-sized.
    """
    shows = period_showings(cat, period, events).select("showing_id", "event_id")
    has_tariffs = cat.tariff_prices.select("showing_location_id").distinct().withColumn("has_tariffs", F.lit(True))
    venues = cat.locations.select("location_id", "venue_id").join(cat.venues.select("venue_id"), "venue_id", "left_semi")
    return (
        cat.showing_locations.select("showing_location_id", "showing_id", "location_id")
        .join(shows, "showing_id")
        .join(cat.films.select("event_id"), "event_id", "left_semi")
        .join(venues, "location_id", "left_semi")
        .join(cat.screens.select("location_id"), "location_id", "left_semi")
        .join(has_tariffs, "showing_location_id", "left")
        .withColumn("has_tariffs", F.coalesce("has_tariffs", F.lit(False)))
    )


def legacy_movements(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    """The distinct ticket rows the legacy return counts, each with its matching ids and kind.

    Non-comp tickets take their tariff row's ids (or 0 on a flat-price
    showing-location) and are DEVO when voided and inactive, with a BASE
    twin; active comps take ids 0 and kind CORT. A null flag fails every
    test. The programme side is reduced to the showing-locations that have
    a film, a venue and a screen, and semi-joined, so it never multiplies
    ticket rows.
    """
    # Used to restrict the cart lines and again to place the counts: stored once.
    scope = checkpointed(_movement_scope(cat, period, events))
    lines = ticket_lines(cat, cart_cols=("showing_location_id", "tariff_id"), scope=scope).join(
        scope, "showing_location_id"
    )
    refund = _strict(F.col("is_voided") == F.lit(True)) & _strict(F.col("is_active") == F.lit(False))
    kinds = F.when(refund, F.array(F.lit(KIND_REFUND), F.lit(KIND_BASE))).otherwise(F.array(F.lit(KIND_BASE)))
    not_comp = lines.where(_strict(F.col("is_comp") == F.lit(False)))
    listed = cat.tariff_prices.select("showing_location_id", "tariff_id", "tariff_price_id").join(
        cat.tariffs.select("tariff_id"), "tariff_id", "left_semi"
    )
    tariffed = not_comp.where(F.col("has_tariffs")).join(listed, ["showing_location_id", "tariff_id"]).select(
        "ticket_id", *MOVE_KEY, "tariff_price_id", "tariff_id", F.explode(kinds).alias("kind")
    )
    zero = F.lit(0).cast("bigint")
    flat = not_comp.where(~F.col("has_tariffs")).select(
        "ticket_id", *MOVE_KEY, zero.alias("tariff_price_id"), zero.alias("tariff_id"), F.explode(kinds).alias("kind")
    )
    comps = lines.where(_strict(F.col("is_comp") == F.lit(True)) & _strict(F.col("is_active") == F.lit(True))).select(
        "ticket_id", *MOVE_KEY, zero.alias("tariff_price_id"), zero.alias("tariff_id"), F.lit(KIND_COMP).alias("kind")
    )
    return tariffed.unionByName(flat).unionByName(comps).distinct()


def legacy_last_ticket(cat: Catalog, moves: DataFrame) -> DataFrame:
    """Highest ticket id per (showing, event, tariff row, tariff, kind) as text.

    Tickets at showing-locations without tariff rows give no number; a group of only such tickets has ''.
    """
    key = ["showing_id", "event_id", "tariff_price_id", "tariff_id", "kind"]
    # Reduced first, so that a busy showing-location meets the price list as a few rows.
    tops = moves.groupBy("showing_location_id", *key).agg(F.max("ticket_id").alias("top"))
    listed = cat.tariff_prices.select("showing_location_id").distinct().withColumn("listed", F.lit(True))
    top = F.max(F.when(F.col("listed"), F.col("top"))).cast("string")
    tops = tops.join(listed, "showing_location_id", "left")
    return tops.groupBy(*key).agg(F.coalesce(top, F.lit("")).alias("last_ticket"))


def legacy_movement_counts(
    cat: Catalog, period: Period, events: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Movements per (showing-location, tariff row, tariff, kind): how many and the highest ticket id.

    Equal to counting ``legacy_movements`` by those keys, but from ``flag_counts``, given as ``counts`` if they
    exist already. They count tickets per (showing-location, tariff), and per showing-location for flat prices
    and comps, where each ticket counts on one of its tariffs only. Only these slot-sized counts meet the
    programme, so a premiere holding a large share of all lines is combined map-side and never joined row by row.
    """
    # Used to restrict the cart lines and again to place the counts: stored once.
    scope = checkpointed(_movement_scope(cat, period, events))
    counts = flag_counts(cat, scope) if counts is None else counts
    nc = _strict(F.col("is_comp") == F.lit(False))
    refund = nc & _strict(F.col("is_voided") == F.lit(True)) & _strict(F.col("is_active") == F.lit(False))
    comp = _strict(F.col("is_comp") == F.lit(True)) & _strict(F.col("is_active") == F.lit(True))

    def n(column, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0))

    def top(cond):
        return F.max(F.when(cond, F.col("last_ticket")))

    per_tariff = counts.groupBy("showing_location_id", "tariff_id").agg(
        n("tickets", nc).alias("t_base"), top(nc).alias("t_base_top"),
        n("tickets", refund).alias("t_devo"), top(refund).alias("t_devo_top"),
        n("firsts", nc).alias("s_base"), top(nc).alias("s_base_top"),
        n("firsts", refund).alias("s_devo"), top(refund).alias("s_devo_top"),
        n("firsts", comp).alias("s_cort"), top(comp).alias("s_cort_top"),
    )
    per_sl = per_tariff.groupBy("showing_location_id").agg(
        *[F.sum(c).alias(c) for c in ("s_base", "s_devo", "s_cort")],
        *[F.max(c).alias(c) for c in ("s_base_top", "s_devo_top", "s_cort_top")],
    )
    listed = cat.tariff_prices.select("showing_location_id", "tariff_id", "tariff_price_id").join(
        cat.tariffs.select("tariff_id"), "tariff_id", "left_semi"
    )

    def kinds(pairs):
        return F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("n"), F.col(t).alias("top")) for k, c, t in pairs])
        )

    zero = F.lit(0).cast("bigint")
    tariffed = (
        per_tariff.where(F.col("tariff_id").isNotNull())
        .join(scope.where(F.col("has_tariffs")), "showing_location_id")
        .join(listed, ["showing_location_id", "tariff_id"])
        .select(*MOVE_KEY, "tariff_price_id", "tariff_id",
                kinds([(KIND_BASE, "t_base", "t_base_top"), (KIND_REFUND, "t_devo", "t_devo_top")]).alias("k"))
    )
    # Flat-price sales (only where the showing-location has no tariff rows) and
    # comps (anywhere) come from the per-showing-location counts in one pass.
    flat = ~F.col("has_tariffs")
    sl_rows = per_sl.join(scope, "showing_location_id").select(
        *MOVE_KEY,
        zero.alias("tariff_price_id"),
        zero.alias("tariff_id"),
        F.explode(
            F.array(
                F.struct(F.lit(KIND_BASE).alias("kind"), F.when(flat, F.col("s_base")).alias("n"), F.col("s_base_top").alias("top")),
                F.struct(F.lit(KIND_REFUND).alias("kind"), F.when(flat, F.col("s_devo")).alias("n"), F.col("s_devo_top").alias("top")),
                F.struct(F.lit(KIND_COMP).alias("kind"), F.col("s_cort").alias("n"), F.col("s_cort_top").alias("top")),
            )
        ).alias("k"),
    )
    return (
        tariffed.unionByName(sl_rows)
        .select(*MOVE_KEY, "tariff_price_id", "tariff_id", "k.kind", F.col("k.n").cast("bigint").alias("n"), "k.top")
        .where(F.coalesce(F.col("n"), F.lit(0)) > 0)
    )


# --- Schedule -----------------------------------------------------------------------


def screen_days(cat: Catalog, period: Period, pairing: str) -> DataFrame:
    """Distinct reported screen-days over all screens rows, with the venue when pairing by venue."""
    if pairing not in PAIRINGS:
        raise ValueError(f"pairing must be one of {PAIRINGS}")
    screens = cat.screens.select("location_id", report_screen_code(F.col("screen_code")).alias("screen_code"))
    if pairing == "venue":
        codes = screens.join(cat.locations.select("location_id", "venue_id"), "location_id", "left").select(
            "venue_id", "screen_code"
        )
    else:
        codes = screens.select("screen_code")
    codes = codes.distinct()
    if period.is_empty:
        codes = codes.where(F.lit(False))
    return codes.select(
        "*", F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias("report_date")
    ).withColumn("fiscal_period", fiscal_period(F.col("report_date")))


def schedule(days: DataFrame, offers: DataFrame, pairing: str) -> DataFrame:
    """Each screen-day left-joined to the offers it is paired with; unpaired days keep null offers.

    An equi-join on the day and the venue, or the offer's own screen code, depending on ``pairing``.
    """
    o = offers.withColumn("offer_date", F.to_date("starts_at")).alias("o")
    d = days.alias("d")
    same = (
        F.col("d.venue_id") == F.col("o.venue_id")
        if pairing == "venue"
        else F.col("d.screen_code") == F.col("o.offer_screen_code")
    )
    return d.join(o, same & (F.col("d.report_date") == F.col("o.offer_date")), "left").select(
        "d.fiscal_period", "d.screen_code", "d.report_date", *[F.col(f"o.{c}") for c in offers.columns]
    )


def legacy_schedule(cat: Catalog, period: Period, pairing: str = "venue") -> DataFrame:
    """Screen-days paired with the offers of their day; distinct rows.

    A screen code that several cinemas use has a row without an offer only on days when none of them has any.
    """
    columns = ["showing_location_id", "tariff_price_id", "tariff_id", "starts_at", "price"]
    paired = schedule(screen_days(cat, period, pairing), offer_rows(cat, period), pairing)
    paired = checkpointed(paired.select("screen_code", "report_date", *columns).distinct())
    unpaired = F.col("showing_location_id").isNull()
    busy = paired.where(~unpaired).select(F.col("screen_code").alias("code"), F.col("report_date").alias("day")).distinct()
    same = F.col("screen_code").eqNullSafe(F.col("code")) & (F.col("report_date") == F.col("day"))
    return paired.where(~unpaired).unionByName(paired.where(unpaired).join(busy, same, "left_anti"))


# --- The legacy tax return ----------------------------------------------------------


def _slots(paired: DataFrame, cat: Catalog) -> DataFrame:
    """Return slots: each paired offer with its film and distributor codes and the ids tickets match on.

    A regular slot matches tickets of its own tariff row (a flat-price slot,
    tickets with ids 0); a copy of each default-tariff offer matches the
    comps (ids 0).
    """
    films = cat.films.select(
        F.col("event_id").alias("f_event_id"), F.col("film_code"), F.col("distributor_id").alias("f_distributor_id")
    )
    dists = cat.distributors.select(F.col("distributor_id").alias("d_id"), "distributor_code")
    coded = (
        paired.join(films, F.col("event_id") == F.col("f_event_id"), "left")
        .join(dists, F.col("f_distributor_id") == F.col("d_id"), "left")
        .drop("f_event_id", "f_distributor_id", "d_id")
    )
    zero = F.lit(0).cast("bigint")
    regular = coded.select(
        "*",
        F.when(F.col("is_flat"), zero).otherwise(F.col("tariff_price_id")).alias("match_tp"),
        F.when(F.col("is_flat"), zero).otherwise(F.col("tariff_id")).alias("match_tariff"),
    )
    comp_copy = coded.where(_strict(F.col("is_default") == F.lit(True))).select(
        "*", zero.alias("match_tp"), zero.alias("match_tariff")
    )
    return regular.unionByName(comp_copy).distinct()


def legacy_tax_return(
    cat: Catalog, period: Period, event_id: int | None = None, *, pairing: str = "venue", counts: DataFrame | None = None
) -> DataFrame:
    """The legacy tax return: 23 columns as the current return, keyed by tariff id with real ids.

    Money: base price r3(p / 1.10), unit tax r3(p / 11), total tax r3(p × q / 11), each rounded
    once; comps keep their base price and tax but sell at 0. A line's "first ticket" is the
    highest ticket id of its showing, event, tariff row and kind, and '' for flat prices.
    ``counts`` are the ``flag_counts`` of the period, if they exist already.
    """
    events = legacy_scoped_events(cat, event_id)
    # Offers feed both the schedule and the showing numbers: stored once.
    offers = checkpointed(offer_rows(cat, period, events))
    paired = schedule(screen_days(cat, period, pairing), offers, pairing)
    slots = _slots(paired, cat)
    counts = (
        legacy_movement_counts(cat, period, events, counts)
        .select(
            *[F.col(c).alias(f"m_{c}") for c in MOVE_KEY],
            F.col("tariff_price_id").alias("m_tp"),
            F.col("tariff_id").alias("m_tariff"),
            "kind",
            "n",
            "top",
        )
    )
    cond = (
        (F.col("showing_location_id") == F.col("m_showing_location_id"))
        & (F.col("showing_id") == F.col("m_showing_id"))
        & (F.col("event_id") == F.col("m_event_id"))
        & (F.col("location_id") == F.col("m_location_id"))
        & (F.col("match_tp") == F.col("m_tp"))
        & (F.col("match_tariff") == F.col("m_tariff"))
    )
    matched = slots.join(counts, cond, "left")
    line_key = [
        "fiscal_period",
        "report_date",
        "starts_at",
        "screen_code",
        "film_code",
        "distributor_code",
        "price",
        "showing_location_id",
        "showing_id",
        "event_id",
        "tariff_price_id",
        "tariff_id",
        "kind",
        "m_tp",
        "m_tariff",
        "is_flat",
        "description",
        "venue_id",
    ]
    lines = matched.groupBy(*line_key).agg(
        F.sum("n").alias("quantity"), F.max("top").alias("top")
    )
    top_of_group = F.max("top").over(
        Window.partitionBy("showing_id", "event_id", "tariff_price_id", "tariff_id", "kind")
    )
    # Showings are numbered among those the paired screen-days can see: per
    # cinema when pairing by venue, across the data set otherwise.
    per_venue = pairing == "venue"
    number_key = (["venue_id"] if per_venue else []) + ["starts_at"]
    numbers = showing_numbers(offers, by_venue=per_venue).select(*number_key, "showing_number")
    lines = lines.withColumn("group_top", top_of_group).join(numbers, number_key, "left")

    p = F.col("price")
    q = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast(AMOUNT)
    kind = F.col("kind")
    first_ticket = F.when(
        F.col("tariff_price_id").isNotNull()
        & F.col("tariff_id").isNotNull()
        & kind.isNotNull()
        & F.col("group_top").isNotNull(),
        F.col("group_top").cast("string"),
    ).otherwise(F.lit(""))
    sells = kind.isNull() | kind.isin(KIND_BASE, KIND_REFUND)
    letter = (
        F.when(kind == F.lit(KIND_COMP), F.lit(COMP_LETTER))
        .when(_strict(F.col("is_flat")), F.lit(FLAT_LETTER))
        .otherwise(tariff_letter(F.col("description")))
    )
    return lines.select(
        F.col("fiscal_period").cast("int").alias("fiscal_period"),
        "screen_code",
        "report_date",
        "starts_at",
        "film_code",
        F.when(kind == F.lit(KIND_REFUND), F.lit("DEVO")).otherwise(F.lit("BASE")).alias("line_kind"),
        "distributor_code",
        first_ticket.alias("first_ticket"),
        F.lit(1).cast("int").alias("series"),
        F.coalesce(r3(p / F.lit(ADMISSIONS_TAX_DIVISOR)), zero).alias("base_price"),
        F.coalesce(r3(p / F.lit(TAX_FROM_PRICE)), zero).alias("unit_tax"),
        q.alias("quantity"),
        F.coalesce(r3(p * q.cast("decimal(18,0)") / F.lit(TAX_FROM_PRICE)), zero).alias("total_tax"),
        "showing_location_id",
        "showing_id",
        "event_id",
        "tariff_price_id",
        F.lit(0).cast("bigint").alias("location_id"),
        "tariff_id",
        F.when(sells, F.coalesce(p.cast(AMOUNT), zero)).otherwise(zero).alias("sale_price"),
        kind.alias("ticket_type"),
        F.col("showing_number").cast("int").alias("showing_number"),
        letter.alias("tariff_letter"),
        p.alias("_offer_price"),
    )


def sort_legacy_return(ret: DataFrame) -> DataFrame:
    """Filing order: period, date, time, line kind, distributor, then offer price descending."""
    ordered = ret.orderBy(
        F.asc_nulls_first("fiscal_period"),
        F.asc_nulls_first("report_date"),
        F.asc_nulls_first("starts_at"),
        F.asc_nulls_first("line_kind"),
        F.asc_nulls_first("distributor_code"),
        F.desc_nulls_last("_offer_price"),
    )
    return ordered.select(*RETURN_COLUMNS)


def published(ret: DataFrame) -> DataFrame:
    """The 23 return columns without the internal sort key."""
    return ret.select(*RETURN_COLUMNS)


# --- Settlements on the captured legacy return ----------------------------------------


def _signed(captured: DataFrame) -> DataFrame:
    refund = F.col("ticket_type") == F.lit(KIND_REFUND)
    qty = F.when(refund, -F.col("quantity")).otherwise(F.col("quantity"))
    return captured.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "report_date",
        "tariff_id",
        qty.alias("qty"),
        (F.col("sale_price") * qty).alias("rev"),
    )


def net_by_tariff(captured: DataFrame) -> DataFrame:
    """Quantity and revenue net of refunds per event and tariff, by day and over the period.

    ``grain`` is 'day' (with report_date) or 'period' (report_date null). A
    null tariff (dark or flat lines) is a group of its own.
    """
    signed = _signed(captured)
    by_day = signed.groupBy("event_id", "report_date", "tariff_id").agg(
        F.sum("qty").cast("bigint").alias("quantity"), F.sum("rev").cast(AMOUNT).alias("revenue")
    )
    whole = signed.groupBy("event_id", "tariff_id").agg(
        F.sum("qty").cast("bigint").alias("quantity"), F.sum("rev").cast(AMOUNT).alias("revenue")
    )
    cols = ["event_id", "grain", "report_date", "tariff_id", "quantity", "revenue"]
    return by_day.withColumn("grain", F.lit("day")).select(*cols).unionByName(
        whole.withColumn("grain", F.lit("period")).withColumn("report_date", F.lit(None).cast("date")).select(*cols)
    )


def legacy_tariff_ranks(net: DataFrame, latest: DataFrame) -> DataFrame:
    """Rank tariffs by their latest price, highest first, per event and day and per event over the period.

    Ties and unknown prices fall back to tariff id, unknown last. The
    windows are partitioned by event (and day) over one row per tariff.
    """
    priced = net.join(
        latest.select("event_id", "tariff_id", "latest_price"), ["event_id", "tariff_id"], "left"
    )
    w = Window.partitionBy("event_id", "grain", "report_date").orderBy(
        F.desc_nulls_last("latest_price"), F.asc_nulls_last("tariff_id")
    )
    return priced.withColumn("tariff_rank", F.row_number().over(w).cast("int")).select(
        "event_id", "grain", "report_date", "tariff_id", "latest_price", "tariff_rank", "quantity", "revenue"
    )


def _event_royalty_rates(cat: Catalog) -> DataFrame:
    """Per event, the percentages of the lowest-id films row carrying the event's code number.

    Codes compare as numbers; an event whose code is not a number has no rates.
    """
    codes = cat.films.groupBy("event_id").agg(F.min("film_code").alias("film_code"))
    codes = codes.select("event_id", code_number(F.col("film_code")).alias("n")).where(F.col("n").isNotNull())
    by_number = (
        cat.films.select(code_number(F.col("film_code")).alias("n"), "film_id", "author_pct", "performer_pct")
        .where(F.col("n").isNotNull())
        .groupBy("n")
        .agg(F.min_by(F.struct("author_pct", "performer_pct"), F.col("film_id")).alias("r"))
    )
    return codes.join(by_number, "n").select("event_id", "r.author_pct", "r.performer_pct")


def legacy_daily_settlement(ranks: DataFrame, rates: DataFrame) -> DataFrame:
    """Per event and day: five slots by that day's tariff rank, totals over all ranks, royalties.

    Royalties are r3(day revenue / 1.31 × pct / 100), 0 without a rate.
    """
    day = ranks.where(F.col("grain") == F.lit("day"))
    cols = []
    for i in range(1, SLOTS + 1):
        hit = F.col("tariff_rank") == F.lit(i)
        cols.append(F.sum(F.when(hit, F.col("revenue")).otherwise(F.lit(0))).cast(AMOUNT).alias(f"revenue_{i}"))
        cols.append(F.sum(F.when(hit, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias(f"quantity_{i}"))
    per_day = day.groupBy("event_id", "report_date").agg(
        *cols,
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast(AMOUNT).alias("total_revenue"),
    )
    zero = F.lit(0).cast(AMOUNT)
    return per_day.join(rates, "event_id", "left").select(
        "event_id",
        "report_date",
        *[c for i in range(1, SLOTS + 1) for c in (f"revenue_{i}", f"quantity_{i}")],
        "total_quantity",
        "total_revenue",
        F.coalesce(royalty(F.col("total_revenue"), F.col("author_pct")), zero).alias("author_royalty"),
        F.coalesce(royalty(F.col("total_revenue"), F.col("performer_pct")), zero).alias("performer_royalty"),
    )


def legacy_period_summary(ranks: DataFrame) -> DataFrame:
    """Per event, three lines by period tariff rank 1-5: latest price, price / 1.21, revenue / 1.21."""
    period = ranks.where(F.col("grain") == F.lit("period"))

    def slot(i: int, value: Column) -> Column:
        return F.sum(F.when(F.col("tariff_rank") == F.lit(i), value).otherwise(F.lit(0)))

    agg = period.groupBy("event_id").agg(
        *[slot(i, F.col("latest_price")).alias(f"p{i}") for i in range(1, SLOTS + 1)],
        *[slot(i, net_of_vat(F.col("latest_price"))).alias(f"n{i}") for i in range(1, SLOTS + 1)],
        *[slot(i, net_of_vat(F.col("revenue"))).alias(f"s{i}") for i in range(1, SLOTS + 1)],
    )
    lines = F.array(
        *[
            F.struct(F.lit(no).alias("line_no"), *[F.col(f"{x}{i}").cast(AMOUNT).alias(f"col{i}") for i in range(1, SLOTS + 1)])
            for no, x in ((1, "p"), (2, "n"), (3, "s"))
        ]
    )
    return agg.select("event_id", F.inline(lines)).select(
        "event_id", F.col("line_no").cast("int").alias("line_no"), *[f"col{i}" for i in range(1, SLOTS + 1)]
    )


# --- Sales feeds --------------------------------------------------------------------

FEED_GRAINS = ("showing", "screen_day")


def admissions_by_price(ret: DataFrame, cat: Catalog, grain: str) -> DataFrame:
    """Paid admissions per (start time or screen code), day, film, event and list price.

    Paid lines are BASE lines; the unrounded list price is recovered from the
    tariff row named by the line's three ids, so flat-price and dark lines,
    which have none, drop out.
    """
    if grain not in FEED_GRAINS:
        raise ValueError(f"grain must be one of {FEED_GRAINS}")
    paid = ret.where(F.col("ticket_type") == F.lit(KIND_BASE)).drop("sale_price")
    tps = cat.tariff_prices.select(
        "tariff_price_id", "tariff_id", "showing_location_id", F.col("price").alias("sale_price")
    )
    priced = paid.join(tps, ["tariff_price_id", "tariff_id", "showing_location_id"])
    first = "starts_at" if grain == "showing" else "screen_code"
    return priced.groupBy(first, "report_date", "film_code", "event_id", "sale_price").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )


def admissions_by_price_both(ret: DataFrame, cat: Catalog) -> DataFrame:
    """Both feed grains in one frame, marked by ``grain``; the other grain's column is null."""
    cols = ["grain", "starts_at", "screen_code", "report_date", "film_code", "event_id", "sale_price", "quantity"]
    by_show = admissions_by_price(ret, cat, "showing").select(
        F.lit("showing").alias("grain"), "*", F.lit(None).cast("string").alias("screen_code")
    )
    by_screen = admissions_by_price(ret, cat, "screen_day").select(
        F.lit("screen_day").alias("grain"), "*", F.lit(None).cast("timestamp_ntz").alias("starts_at")
    )
    return by_show.select(*cols).unionByName(by_screen.select(*cols))


def with_film_details(df: DataFrame, cat: Catalog) -> DataFrame:
    """Title and format of the event's films row with the lowest film_id; events without one drop out."""
    films = film_of_event(cat).select("event_id", "title", "format")
    return df.join(films, "event_id")


def showing_sales_feed(ret: DataFrame, cat: Catalog) -> DataFrame:
    feed = with_film_details(admissions_by_price(ret, cat, "showing"), cat)
    return feed.select(
        "starts_at", "report_date", "film_code", "event_id", "sale_price", "quantity", "title", "format"
    ).orderBy(F.asc_nulls_first("film_code"), F.asc_nulls_first("starts_at"), F.desc_nulls_last("sale_price"))


def screen_day_sales_feed(ret: DataFrame, cat: Catalog) -> DataFrame:
    feed = with_film_details(admissions_by_price(ret, cat, "screen_day"), cat)
    return feed.select(
        "screen_code", "report_date", "film_code", "event_id", "sale_price", "quantity", "title", "format"
    ).orderBy(F.asc_nulls_first("screen_code"), F.asc_nulls_first("film_code"), F.asc_nulls_first("sale_price"))


def captured_legacy_return(ret: DataFrame) -> DataFrame:
    """The legacy return as later reports read it: money in whole units."""
    return captured_return(published(ret))


def settled_rows(ret: DataFrame, event_id: int | None = None) -> DataFrame:
    """The captured legacy return, with every row assigned to ``event_id`` when one event is settled."""
    captured = captured_legacy_return(ret)
    if event_id is None:
        return captured
    return captured.withColumn("event_id", F.lit(event_id).cast("bigint"))


def settlement_inputs(
    cat: Catalog, period: Period, ret: DataFrame, event_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Tariff ranks (with net figures) and royalty rates for the legacy settlements.

    Without ``event_id`` every film event is settled on its own rows. With
    it, the whole return (built for that event, so covering every event that
    shares its code, dark days included) is settled as that one event: its
    latest prices rank the tariffs and its code's rates give the royalties.
    """
    net = net_by_tariff(settled_rows(ret, event_id))
    latest = latest_tariff_prices(cat, period.start)
    return legacy_tariff_ranks(net, latest), _event_royalty_rates(cat)
