"""Box-office analytics at list price: per cinema, film, distributor, screen and slot.

Conventions shared by every report here:

* a ticket counts once per cart line it paid for (link rows sent twice collapse);
* admitted means not voided, paid means neither voided nor comp (null flags are false);
* the list price of a line is the latest tariff row for its (showing-location,
  tariff), else the flat price when the showing-location has no tariff rows,
  else unknown;
* a showing's film is the event's films row with the lowest film_id.

Most reports count lines per slot first (``priced_slot_counts``), so the
ticket tables are read once and only slot-sized rows meet the programme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.codes import report_screen_code, tariff_letter
from marquee.functions.money import MONEY, base_price, r3, royalty, unit_tax
from marquee.operators.lines import (
    is_admitted,
    is_admitted_comp,
    is_paid,
    priced_slot_counts,
    showing_location_facts,
    ticket_line_facts,
)
from marquee.operators.scope import film_of_event
from marquee.sources.catalog import Catalog


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _paid_counts(cat: Catalog) -> DataFrame:
    return priced_slot_counts(cat, [_count_if(is_paid()).alias("paid")])


def _gross(paid: str = "paid") -> F.Column:
    return F.sum(F.col("list_price") * F.col(paid))


def _with_film(df: DataFrame, cat: Catalog) -> DataFrame:
    films = film_of_event(cat).select("event_id", "film_id", "film_code", "distributor_id")
    return df.join(films, "event_id")


def venue_daily_box_office(cat: Catalog) -> DataFrame:
    """Admitted, paid, comps and paid gross per cinema and showing day."""
    counts = priced_slot_counts(
        cat,
        [
            _count_if(is_admitted()).alias("admitted"),
            _count_if(is_paid()).alias("paid"),
            _count_if(is_admitted_comp()).alias("comps"),
        ],
    )
    return (
        counts.join(cat.locations.select("location_id", "venue_id"), "location_id")
        .groupBy("venue_id", F.to_date("starts_at").alias("report_date"))
        .agg(
            F.sum("admitted").cast("bigint").alias("admitted"),
            F.sum("paid").cast("bigint").alias("paid"),
            F.sum("comps").cast("bigint").alias("comps"),
            F.coalesce(_gross(), F.lit(0)).cast(MONEY).alias("gross"),
        )
    )


def film_weekly_gross(cat: Catalog) -> DataFrame:
    """Paid admissions, gross and showings per film code and Monday-started week."""
    paid = _with_film(_paid_counts(cat), cat).where((F.col("paid") > 0) & F.col("starts_at").isNotNull())
    return paid.groupBy("film_code", F.to_date(F.date_trunc("week", "starts_at")).alias("week_start")).agg(
        F.sum("paid").cast("bigint").alias("paid"),
        _gross().cast(MONEY).alias("gross"),
        F.countDistinct("showing_id").alias("showings"),
    )


def distributor_monthly_gross(cat: Catalog) -> DataFrame:
    """Paid admissions, gross and films per distributor id and month."""
    paid = _with_film(_paid_counts(cat), cat).where((F.col("paid") > 0) & F.col("starts_at").isNotNull())
    return paid.groupBy("distributor_id", F.trunc(F.to_date("starts_at"), "month").alias("month_start")).agg(
        F.sum("paid").cast("bigint").alias("paid"),
        _gross().cast(MONEY).alias("gross"),
        F.countDistinct("film_code").alias("films"),
    )


def top_films_by_day(cat: Catalog, k: int = 5) -> DataFrame:
    """The ``k`` film codes with most paid admissions per showing day; ties by code."""
    paid = _with_film(_paid_counts(cat), cat).where((F.col("paid") > 0) & F.col("starts_at").isNotNull())
    per_film = paid.groupBy(F.to_date("starts_at").alias("report_date"), "film_code").agg(
        F.sum("paid").cast("bigint").alias("paid")
    )
    w = Window.partitionBy("report_date").orderBy(F.desc("paid"), F.asc_nulls_first("film_code"))
    ranked = per_film.withColumn("day_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("day_rank") <= k).select("report_date", "day_rank", "film_code", "paid")


def film_comp_share(cat: Catalog) -> DataFrame:
    """Share of comps among admitted tickets per film code."""
    counts = priced_slot_counts(
        cat, [_count_if(is_admitted()).alias("admitted"), _count_if(is_admitted_comp()).alias("comps")]
    )
    per_film = _with_film(counts, cat).groupBy("film_code").agg(
        F.sum("admitted").cast("bigint").alias("admitted"), F.sum("comps").cast("bigint").alias("comps")
    )
    return per_film.where(F.col("admitted") > 0).withColumn(
        "comp_share", (F.col("comps") / F.col("admitted")).cast("double")
    )


def film_day_royalties(cat: Catalog) -> DataFrame:
    """Author and performer royalties per event and showing day, from paid gross."""
    films = film_of_event(cat).select(
        "event_id",
        F.coalesce("author_pct", F.lit(0).cast(MONEY)).alias("author_pct"),
        F.coalesce("performer_pct", F.lit(0).cast(MONEY)).alias("performer_pct"),
    )
    paid = _paid_counts(cat).where(F.col("paid") > 0).join(films, "event_id")
    per_day = paid.groupBy("event_id", F.to_date("starts_at").alias("report_date")).agg(
        _gross().cast(MONEY).alias("gross"),
        F.first("author_pct").alias("author_pct"),
        F.first("performer_pct").alias("performer_pct"),
    )
    return per_day.select(
        "event_id",
        "report_date",
        "gross",
        royalty(F.col("gross"), F.col("author_pct")).alias("author_royalty"),
        royalty(F.col("gross"), F.col("performer_pct")).alias("performer_royalty"),
    )


def screen_monthly_tax(cat: Catalog) -> DataFrame:
    """Paid priced tickets, gross and admissions tax per reported screen and month.

    Tax is per ticket at the return's rounding, r3(r3(price / 1.10) × 0.1);
    since it depends only on the price, it is summed as tax × count per slot.
    """
    paid = _paid_counts(cat).where((F.col("paid") > 0) & F.col("list_price").isNotNull())
    screens = cat.screens.select("location_id", report_screen_code(F.col("screen_code")).alias("screen_code"))
    per_ticket_tax = unit_tax(base_price(F.col("list_price")))
    return (
        paid.join(screens, "location_id")
        .groupBy("screen_code", F.trunc(F.to_date("starts_at"), "month").alias("month_start"))
        .agg(
            F.sum("paid").cast("bigint").alias("paid"),
            _gross().cast(MONEY).alias("gross"),
            r3(F.sum(per_ticket_tax * F.col("paid"))).alias("tax"),
        )
    )


def film_runs(cat: Catalog) -> DataFrame:
    """Run summary per film code: first and last day, showings, screens, venues, paid and gross."""
    facts = _with_film(showing_location_facts(cat), cat).where(F.col("starts_at").isNotNull())
    screens = cat.screens.select("location_id", report_screen_code(F.col("screen_code")).alias("screen_code"))
    venues = cat.locations.select("location_id", "venue_id")
    schedule = (
        facts.join(screens, "location_id", "left")
        .join(venues, "location_id", "left")
        .groupBy("film_code")
        .agg(
            F.min(F.to_date("starts_at")).alias("first_day"),
            F.max(F.to_date("starts_at")).alias("last_day"),
            F.countDistinct("showing_id").alias("showings"),
            F.countDistinct("screen_code").alias("screens"),
            F.countDistinct("venue_id").alias("venues"),
        )
    )
    sales = (
        _with_film(_paid_counts(cat), cat)
        .where(F.col("starts_at").isNotNull())
        .groupBy("film_code")
        .agg(F.sum("paid").cast("bigint").alias("paid"), _gross().alias("gross"))
    )
    # A missing film code is a group like any other.
    sales = sales.withColumnRenamed("film_code", "sold_code")
    return schedule.join(sales, schedule["film_code"].eqNullSafe(sales["sold_code"]), "left").select(
        "film_code",
        "first_day",
        "last_day",
        "showings",
        "screens",
        "venues",
        F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"),
        F.coalesce("gross", F.lit(0)).cast(MONEY).alias("gross"),
    )


def venue_tariff_mix(cat: Catalog) -> DataFrame:
    """Share of each tariff letter in paid admissions per cinema; unknown tariffs are 'other'."""
    from marquee.operators.lines import ticket_lines

    per_slot = (
        ticket_lines(cat, ticket_cols=("is_voided", "is_comp"))
        .groupBy("showing_location_id", "tariff_id")
        .agg(_count_if(is_paid()).alias("paid"))
        .where(F.col("paid") > 0)
    )
    venue = cat.showing_locations.select("showing_location_id", "location_id").join(
        cat.locations.select("location_id", "venue_id"), "location_id"
    )
    letters = cat.tariffs.select("tariff_id", tariff_letter(F.col("description")).alias("letter"))
    mix = (
        per_slot.join(venue, "showing_location_id")
        .join(letters, "tariff_id", "left")
        .groupBy("venue_id", F.coalesce("letter", F.lit("other")).alias("letter"))
        .agg(F.sum("paid").cast("bigint").alias("paid"))
    )
    total = F.sum("paid").over(Window.partitionBy("venue_id"))
    return mix.withColumn("share", (F.col("paid") / total).cast("double"))


def slot_attendance(cat: Catalog) -> DataFrame:
    """Average paid admissions per showing by weekday (1 = Monday) and start hour."""
    shows = (
        cat.showings.where(F.col("starts_at").isNotNull())
        .join(cat.showing_locations.select("showing_id").distinct(), "showing_id", "left_semi")
        .select(
            "showing_id",
            (F.weekday("starts_at") + 1).cast("int").alias("weekday"),
            F.hour("starts_at").cast("int").alias("hour"),
        )
    )
    paid = (
        _paid_counts(cat)
        .groupBy("showing_id")
        .agg(F.sum("paid").alias("paid"))
    )
    return (
        shows.join(paid, "showing_id", "left")
        .groupBy("weekday", "hour")
        .agg(
            F.countDistinct("showing_id").alias("showings"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid"),
        )
        .withColumn("avg_paid", (F.col("paid") / F.col("showings")).cast("double"))
    )


def _micros_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def late_voids(cat: Catalog) -> DataFrame:
    """Voids recorded after their showing began, per showing day."""
    voided = cat.tickets.where((F.col("is_voided") == F.lit(True)) & F.col("voided_at").isNotNull())
    lines = ticket_line_facts(cat, ticket_cols=("voided_at",), tickets=voided)
    late = lines.where(F.col("voided_at") > F.col("starts_at"))
    return late.groupBy(F.to_date("starts_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("late_voids"),
        F.coalesce(F.sum("list_price"), F.lit(0)).cast(MONEY).alias("late_void_value"),
        F.max(F.floor(_micros_between("starts_at", "voided_at") / F.lit(DAY_MICROS))).cast("int").alias(
            "max_delay_days"
        ),
    )


def presale_curve(cat: Catalog) -> DataFrame:
    """Ticket lines by whole days between sale and showing start (negative after the start)."""
    lines = ticket_line_facts(cat, ticket_cols=("is_voided", "sold_at")).where(
        F.col("sold_at").isNotNull() & F.col("starts_at").isNotNull()
    )
    days = F.floor(_micros_between("sold_at", "starts_at") / F.lit(DAY_MICROS)).cast("int")
    return lines.groupBy(days.alias("days_ahead")).agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("is_voided") == F.lit(True)).alias("voided"),
    )


def film_lead_time_quantiles(cat: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of purchase lead time in hours, per film code.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    it aggregates map-side; ``accuracy`` 10 000 bounds the rank error at 0.01 %.
    """
    lines = _with_film(ticket_line_facts(cat, ticket_cols=("sold_at",)), cat).where(
        F.col("sold_at").isNotNull() & F.col("starts_at").isNotNull()
    )
    hours = (_micros_between("sold_at", "starts_at") / F.lit(HOUR_MICROS)).cast("double")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        lines.groupBy("film_code")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
        .select("film_code", "tickets", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def film_distinct_carts(cat: Catalog, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct shopping carts per film code.

    One HyperLogLog sketch per showing-location is built from the lines
    (a partial aggregate, so the hottest premiere stays cheap), the sketches
    are merged per film code and estimated. At ``lg_config_k`` 14 the
    relative standard error is under 1 %.
    """
    from marquee.operators.lines import ticket_lines

    per_sl = (
        ticket_lines(cat, ticket_cols=(), cart_cols=("showing_location_id", "cart_id"))
        .groupBy("showing_location_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("cart_id", lg_config_k).alias("sketch"))
    )
    facts = showing_location_facts(cat).select("showing_location_id", "event_id")
    per_film = (
        _with_film(per_sl.join(facts, "showing_location_id"), cat)
        .groupBy("film_code")
        .agg(F.sum("tickets").cast("bigint").alias("tickets"), F.hll_union_agg("sketch", True).alias("sketch"))
    )
    return per_film.select("film_code", "tickets", F.hll_sketch_estimate("sketch").cast("bigint").alias("carts"))


def chain_box_office_totals(cat: Catalog) -> DataFrame:
    """Paid admissions, gross and showings per month for the chain, each cinema, each screen and each film on it.

    One pass with grouping sets over slot-sized counts. ``level`` tells columns that a level doesn't have from
    unknown values, which are groups of their own.
    """
    screens = cat.screens.groupBy("location_id").agg(F.min_by("screen_code", "screen_id").alias("screen_code"))
    films = film_of_event(cat).select("event_id", "film_code")
    counts = (
        _paid_counts(cat)
        .where("paid > 0")
        .join(cat.locations.select("location_id", "venue_id"), "location_id")
        .join(screens, "location_id", "left")
        .join(films, "event_id", "left")
        .withColumns({"month_start": F.trunc("starts_at", "month"), "screen_code": report_screen_code(F.col("screen_code"))})
    )
    levels = ["month_start", "venue_id", "screen_code", "film_code"]
    totals = counts.groupingSets([levels[:n] for n in range(1, 5)], *levels).agg(
        F.grouping_id().alias("left_out"),
        F.sum("paid").cast("bigint").alias("paid"),
        F.coalesce(_gross(), F.lit(0)).cast(MONEY).alias("gross"),
        F.countDistinct("showing_id").alias("showings"),
    )
    level = F.when(F.col("left_out") == 7, "CHAIN").when(F.col("left_out") == 3, "CINEMA").when(F.col("left_out") == 1, "SCREEN")
    return totals.select(level.otherwise("FILM").alias("level"), *levels, "paid", "gross", "showings")
