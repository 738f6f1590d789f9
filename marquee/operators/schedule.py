"""The programme side of a return: screen-days, offers, general prices, showing numbers.

Everything here is sized by showings and screens, never by tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.codes import fiscal_period, report_screen_code, tariff_letter
from marquee.functions.money import base_price, r3, unit_tax
from marquee.functions.money import ADMISSIONS_TAX_RATE
from marquee.operators.scope import restrict_to_events
from marquee.period import Period
from marquee.sources.catalog import Catalog
from marquee.sources.sinks import checkpointed

SHOWING_KEY = ["distributor_code", "film_code", "screen_code", "starts_at"]
OFFER_KEY = SHOWING_KEY + ["price"]


def screen_calendar(cat: Catalog, period: Period, by_venue: bool = False) -> DataFrame:
    """Every day of the period for every reported screen code, with its fiscal period.

    The days are generated per code with ``explode(sequence(...))``, so the
    calendar needs no join and grows only with the number of codes. With
    ``by_venue`` each code also carries the cinema of its locations.
    """
    codes = cat.screens.select("location_id", report_screen_code(F.col("screen_code")).alias("screen_code"))
    if by_venue:
        codes = codes.join(cat.locations.select("location_id", "venue_id"), "location_id", "left")
        codes = codes.select("venue_id", "screen_code").distinct()
    else:
        codes = codes.select("screen_code").distinct()
    if period.is_empty:
        codes = codes.where(F.lit(False))
    days = codes.select(
        *codes.columns,
        F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias("report_date"),
    )
    venue = ["venue_id"] if by_venue else []
    return days.select(
        *venue, fiscal_period(F.col("report_date")).alias("fiscal_period"), "screen_code", "report_date"
    )


def period_showings(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    shows = cat.showings.where(period.contains_instant(F.col("starts_at")))
    return restrict_to_events(shows, events)


def programme(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    """Every showing-location of the period that a return can report, with each of its tariff rows.

    Inner joins to film, distributor, location and screen; tariff rows and
    their tariffs are left joins, so a flat-price showing-location keeps one
    row with null tariff columns. Columns: the showing key (screen code as
    reported), showing_location_id, flat_price, the tariff row's
    tariff_price_id, tariff_id and price, and the tariff's description,
    default flag and whether it exists (``tariff_listed``).

    Offers, priced slots, general prices and showing numbers all derive from
    this one frame; ``shared_programme`` computes it once per report.
    """
    shows = period_showings(cat, period, events).select("showing_id", "event_id", "starts_at")
    films = cat.films.select("event_id", "film_code", "distributor_id")
    dists = cat.distributors.select("distributor_id", "distributor_code")
    sls = cat.showing_locations.select("showing_location_id", "showing_id", "location_id", "flat_price")
    locs = cat.locations.select("location_id", "venue_id")
    screens = cat.screens.select("location_id", "screen_code")
    tps = cat.tariff_prices.select(
        "showing_location_id", "tariff_id", "tariff_price_id", F.col("price").alias("tariff_price")
    )
    tariffs = cat.tariffs.select("tariff_id", "description", "is_default", F.lit(True).alias("tariff_listed"))
    joined = (
        shows.join(films, "event_id")
        .join(dists, "distributor_id")
        .join(sls, "showing_id")
        .join(locs, "location_id")
        .join(screens, "location_id")
        .join(tps, "showing_location_id", "left")
        .join(tariffs, "tariff_id", "left")
    )
    return joined.select(
        "distributor_code",
        "film_code",
        report_screen_code(F.col("screen_code")).alias("screen_code"),
        "starts_at",
        "showing_location_id",
        "flat_price",
        "tariff_price_id",
        "tariff_id",
        "tariff_price",
        "description",
        "is_default",
        F.coalesce("tariff_listed", F.lit(False)).alias("tariff_listed"),
        "venue_id",
    )


def shared_programme(cat: Catalog, period: Period, events: DataFrame | None = None) -> DataFrame:
    """The programme computed once and stored in the session's checkpoint folder.

    A report uses it in several branches (offers, slots, general prices,
    showing numbers); without a stored copy each branch would repeat the
    showing, showing-location and tariff-row joins.
    """
    return checkpointed(programme(cat, period, events))


def showing_offers(
    cat: Catalog,
    period: Period,
    events: DataFrame | None = None,
    prog: DataFrame | None = None,
    merge_equal_prices: bool = False,
    by_venue: bool = False,
) -> DataFrame:
    """Distinct prices on sale per showing key, with default flag and tariff letter.

    A tariff row's price wins even when null; without tariff rows the
    showing-location's flat price applies. Non-positive prices drop out.
    As filed, two tariffs at one price with a different letter or default
    flag are two offers, and the price's tickets are credited to each;
    ``merge_equal_prices`` keeps one offer per price, with the default
    tariff's letter (else the first letter in alphabetical order).
    ``by_venue`` adds the cinema of the offer's location as a first column.
    """
    joined = programme(cat, period, events) if prog is None else prog
    price = F.when(F.col("tariff_price_id").isNotNull(), F.col("tariff_price")).otherwise(F.col("flat_price"))
    venue = ["venue_id"] if by_venue else []
    offers = (
        joined.select(
            *venue,
            "distributor_code",
            "film_code",
            "screen_code",
            "starts_at",
            price.cast("decimal(18,2)").alias("price"),
            "is_default",
            tariff_letter(F.col("description")).alias("tariff_letter"),
        )
        .where(F.col("price") > 0)
        .distinct()
    )
    if not merge_equal_prices:
        return offers
    default = F.coalesce(F.col("is_default"), F.lit(False))
    preference = F.struct((~default).alias("not_default"), F.col("tariff_letter").isNull().alias("no_letter"), "tariff_letter")
    return offers.groupBy(*venue, *SHOWING_KEY, "price").agg(
        F.max(default).alias("is_default"),
        F.min_by("tariff_letter", preference).alias("tariff_letter"),
    ).select(*venue, *SHOWING_KEY, "price", "is_default", "tariff_letter")


def general_price(offers: DataFrame, by_venue: bool = False) -> DataFrame:
    """Per showing, the highest default-tariff price, else the highest price.

    With ``by_venue`` each cinema has its own, even where two share a screen code, film and start.
    Two maxima in one aggregate instead of a ranking window, so it combines
    map-side and never holds a showing's offers in one task.
    """
    venue = ["venue_id"] if by_venue else []
    return offers.groupBy(*venue, *SHOWING_KEY).agg(
        F.coalesce(
            F.max(F.when(F.col("is_default") == F.lit(True), F.col("price"))),
            F.max("price"),
        ).alias("general_price")
    )


def showing_numbers(offers: DataFrame, by_venue: bool = False) -> DataFrame:
    """Ordinal of each distinct start time within its calendar day, across all screens.

    The window is partitioned by date over distinct start times, so a
    partition holds one day's distinct starts, not its tickets or offers.
    With ``by_venue`` starts are numbered within each cinema, as a cinema
    filing its own return numbers them.
    """
    venue = ["venue_id"] if by_venue else []
    starts = offers.select(*venue, "starts_at").distinct().withColumn("report_date", F.to_date("starts_at"))
    w = Window.partitionBy(*venue, "report_date").orderBy("starts_at")
    return starts.select(
        *venue, "starts_at", "report_date", F.dense_rank().over(w).cast("int").alias("showing_number")
    )


def offer_tax_amounts(offers: DataFrame) -> DataFrame:
    """Base price, unit tax and the tax of one hundred tickets for each offered price."""
    prices = offers.select("price").distinct()
    b = base_price(F.col("price"))
    return prices.select(
        "price",
        b.alias("base_price"),
        unit_tax(b).alias("unit_tax"),
        r3(b * F.lit(ADMISSIONS_TAX_RATE) * F.lit(100).cast("decimal(3,0)")).alias("tax_per_100"),
    )


def tariff_letters(cat: Catalog) -> DataFrame:
    return cat.tariffs.select("tariff_id", "description", tariff_letter(F.col("description")).alias("tariff_letter"))


def screen_code_aliases(cat: Catalog) -> DataFrame:
    """Reported screen codes and how many locations, stored codes and venues merge into each."""
    screens = cat.screens.where(F.col("screen_code").isNotNull()).select(
        "location_id", "screen_code", report_screen_code(F.col("screen_code")).alias("reported")
    )
    venues = cat.locations.select("location_id", "venue_id")
    return (
        screens.join(venues, "location_id", "left")
        .groupBy(F.col("reported").alias("screen_code"))
        .agg(
            F.countDistinct("location_id").alias("locations"),
            F.countDistinct("screen_code").alias("stored_codes"),
            F.countDistinct("venue_id").alias("venues"),
        )
    )


def screen_day_schedule(cat: Catalog) -> DataFrame:
    """Showings, events and first and last start per reported screen and day."""
    shows = cat.showings.where(F.col("starts_at").isNotNull())
    sls = cat.showing_locations.select("showing_id", "location_id")
    screens = cat.screens.select("location_id", report_screen_code(F.col("screen_code")).alias("screen_code"))
    return (
        shows.join(sls, "showing_id")
        .join(screens, "location_id")
        .groupBy("screen_code", F.to_date("starts_at").alias("report_date"))
        .agg(
            F.countDistinct("showing_id").alias("showings"),
            F.countDistinct("event_id").alias("events"),
            F.min("starts_at").alias("first_start"),
            F.max("starts_at").alias("last_start"),
        )
    )
