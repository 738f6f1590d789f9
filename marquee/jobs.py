"""Ready-to-run jobs: each takes a SparkSession and the folder holding the sales
tables, runs one report over the whole tables and returns it as a DataFrame.

Reports whose job is to publish a table write it under the session's work
folder (see ``marquee.sources.sinks``) and return what was written.

Setting ``marquee.site`` on the session runs the reports that read through
the catalog on one cinema's ``site=<name>`` partition of the tables (the
streaming and load-validation jobs read the folders as they are).

Default periods are the ones the box office files: the November-December
return, the reconciliation window ending on the 30th, and so on; every job
takes its period as a keyword to run any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import ledger, lines, schedule, scope
from marquee.period import Period
from marquee.plans import (
    audits,
    box_office,
    cash_up,
    compare,
    corrections,
    distributor_returns as by_distributor,
    filing,
    legacy,
    monthly,
    reconcile,
    settlement,
    upserts,
)
from marquee.plans import tax_return as tr
from marquee.plans.ticket_numbers import ticket_number_audit as numbers_audit
from marquee.sites import SITE_CONF
from marquee.sources import layout, sales_lines, sinks, validation
from marquee.streaming import tickets as ticket_streams
from marquee.sources.catalog import TABLES, Catalog, load_catalog, read_late_arrivals, read_side_table

RETURN_PERIOD = Period.of("2024-11-01", "2024-12-31")
RECONCILE_PERIOD = Period.of("2024-11-01", "2024-12-30")
ROLLOUT_MONTH = Period.month(2025, 1)
AUDIT_DAY = Period.of("2024-12-14", "2024-12-14")




def _cat(spark: SparkSession, path: str, strict: bool = False):
    """The sales tables under ``path``.

    Only one cinema's partition when the session names a site. When the
    session names a layout folder (``marquee.layout.dir``) holding a finished
    bucketed copy of this source's ticket-sized tables, those are read from it.
    """
    site = spark.conf.get(SITE_CONF, None) or None
    layout_root = spark.conf.get(layout.LAYOUT_CONF, None)
    if layout_root and site is None:
        found = layout.prepared(spark, layout_root, path)
        if found is not None:
            return layout.load(spark, path, found[0], found[1])
    return load_catalog(spark, path, site=site, strict=strict)


def _kept(spark: SparkSession, job: str, path: str, tables: Iterable[str] = TABLES) -> str:
    """Folder for a job's state over the present content of its tables, apart for each source and site.

    A stopped run resumes there. Once a table has new, late or corrected rows, the job starts afresh.
    """
    tag = sinks.data_tag(spark, path, tables, spark.conf.get(SITE_CONF, None) or None)
    return f"{sinks.work_dir(spark)}/{job}/data={tag}"


def _line_table(spark: SparkSession, path: str, cat: Catalog) -> sales_lines.LineTable:
    """The source's stored ticket lines, brought up to date first if its tables have changed."""
    site = spark.conf.get(SITE_CONF, None) or None
    root = f"{sinks.work_dir(spark)}/sales_lines/format=2/source={sinks.source_tag(path)}/site={site or 'all'}"
    return sales_lines.load_sales_lines(cat, root, sinks.data_tag(spark, path, sales_lines.TABLES_READ, site))


def _filing(spark: SparkSession, report: str, path: str, period: Period) -> str:
    """A new folder for each run of a filed report, so earlier filings stay as they are."""
    site = spark.conf.get(SITE_CONF, None) or "all"
    return sinks.run_folder(spark, f"{report}/source={sinks.source_tag(path)}/site={site}/period={period.label()}")


# --- Current rules: programme side -------------------------------------------------


def screen_calendar(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Every day of the period for every reported screen code, so dark days still get a return row."""
    return schedule.screen_calendar(_cat(spark, path), period)


def showing_offers(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Every price on sale at each showing of the period, sold or not, with default flag and letter."""
    return schedule.showing_offers(_cat(spark, path), period)


def general_price(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Each showing's general price (default tariff's, else the highest), at which comps are taxed."""
    return schedule.general_price(schedule.showing_offers(_cat(spark, path), period))


def showing_numbers(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Ordinal of each distinct start time within its day, as printed on the return."""
    return schedule.showing_numbers(schedule.showing_offers(_cat(spark, path), period))


def offer_tax_amounts(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Base price, unit tax and the tax of a hundred tickets for each offered price."""
    return schedule.offer_tax_amounts(schedule.showing_offers(_cat(spark, path), period))


def tariff_letters(spark: SparkSession, path: str) -> DataFrame:
    """The letter each tariff prints on the return."""
    return schedule.tariff_letters(_cat(spark, path))


def screen_code_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Reported screen codes with the locations, stored codes and venues that merge into each."""
    return schedule.screen_code_aliases(_cat(spark, path))


def screen_day_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Showings, events and first and last start per reported screen and day."""
    return schedule.screen_day_schedule(_cat(spark, path))


# --- Scope and film attributes -----------------------------------------------------


def event_scope(spark: SparkSession, path: str) -> DataFrame:
    """For each film event, the events its return covers."""
    return scope.event_scope(_cat(spark, path))


def legacy_event_scope(spark: SparkSession, path: str) -> DataFrame:
    """For each film event, the events a legacy report covers (codes compared as numbers)."""
    return scope.legacy_event_scope(_cat(spark, path))


def film_code_events(spark: SparkSession, path: str) -> DataFrame:
    """The one event that represents each film code, and how many share it."""
    return scope.film_code_events(_cat(spark, path))


def royalty_rates(spark: SparkSession, path: str) -> DataFrame:
    """Author and performer royalty percentages per film event, 0 when missing."""
    return scope.royalty_rates(_cat(spark, path))


def feed_film_details(spark: SparkSession, path: str) -> DataFrame:
    """Film code, title and format per event, as the sales feeds print them."""
    return scope.feed_film_details(_cat(spark, path))


# --- Current rules: ledger and return ----------------------------------------------


def ticket_movements(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The return's ticket ledger: each counted ticket as sale or comp, plus a refund when voided."""
    return ledger.ticket_movements(_cat(spark, path), period)


def movement_counts(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Tickets and lowest ticket number per showing, price and movement, as the return sums them."""
    return ledger.movement_counts(_cat(spark, path), period)


def unsold_offers(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Offers that sold nothing, which the return still reports with quantity 0."""
    cat = _cat(spark, path)
    return ledger.unsold_offers(schedule.showing_offers(cat, period), ledger.movement_counts(cat, period))


def tax_return(
    spark: SparkSession,
    path: str,
    period: Period = RETURN_PERIOD,
    event_id: int | None = None,
    include_flat_price: bool = False,
    merge_equal_prices: bool = False,
) -> DataFrame:
    """Build the return and file it as a table for the period; returns the filed rows.

    ``include_flat_price`` and ``merge_equal_prices`` give the corrected figures instead of those always filed.
    """
    cat = _cat(spark, path, strict=True)
    ret = tr.tax_return(cat, period, event_id, include_flat_price=include_flat_price, merge_equal_prices=merge_equal_prices)
    out = _filing(spark, "tax_return", path, period)
    return sinks.write_and_read(spark, tr.sort_return(ret), out)


def venue_tax_returns(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Each cinema's own return (its screens, its showings numbered among themselves), filed
    as one table partitioned by venue so every cinema reads its own; returns the filed rows."""
    cat = _cat(spark, path, strict=True)
    ret = tr.sort_return(tr.tax_return(cat, period, by_venue=True))
    out = _filing(spark, "venue_tax_returns", path, period)
    return sinks.write_and_read(spark, ret, out, partition_by=["venue_id"])


def tax_return_prerelease(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The return under pre-release rules: a voided comp is a sale plus a refund."""
    return tr.tax_return(_cat(spark, path), period, keep_voided_comps=True)


def captured_return(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The return as later reports read it, money in whole units."""
    return tr.captured_return(tr.tax_return(_cat(spark, path), period))


def _captured(
    spark: SparkSession, path: str, period: Period, exact_prices: bool = False, event_id: int | None = None
) -> DataFrame:
    """The captured return, stored once in the checkpoint folder: later reports read it in several branches."""
    return sinks.checkpointed(tr.captured_return(tr.tax_return(_cat(spark, path), period, event_id), exact_prices))


def price_ranks(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The period's distinct prices from the captured return, highest first: the settlement's slots."""
    return settlement.price_ranks(tr.captured_return(tr.tax_return(_cat(spark, path), period)))


def daily_settlement(
    spark: SparkSession,
    path: str,
    period: Period = RETURN_PERIOD,
    exact_prices: bool = False,
    event_id: int | None = None,
) -> DataFrame:
    """Daily settlement in day order; ``exact_prices`` settles at unrounded prices, ``event_id`` one film."""
    return settlement.sort_totals(
        settlement.daily_settlement(_captured(spark, path, period, exact_prices, event_id)), "report_date"
    )


def period_summary(
    spark: SparkSession,
    path: str,
    period: Period = RETURN_PERIOD,
    exact_prices: bool = False,
    aligned_slots: bool = False,
    event_id: int | None = None,
) -> DataFrame:
    """Period summary by line; ``aligned_slots`` prints price ranks 1-5 on every line."""
    captured = _captured(spark, path, period, exact_prices, event_id)
    ranks = settlement.price_ranks(captured)
    summary = settlement.period_summary(ranks, settlement.daily_settlement(captured, ranks), aligned_slots)
    return settlement.sort_totals(summary, "line_no")


def return_daily_totals(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Daily admissions and revenue read back from the captured return."""
    return settlement.return_daily_totals(tr.captured_return(tr.tax_return(_cat(spark, path), period)))


# --- Reconciliation and audit -------------------------------------------------------


def source_daily_totals(spark: SparkSession, path: str, period: Period = RECONCILE_PERIOD) -> DataFrame:
    """Daily totals from the sales tables, written as a table."""
    totals = settlement.sort_totals(reconcile.source_daily_totals(_cat(spark, path, strict=True), period), "report_date")
    out = _filing(spark, "source_daily_totals", path, period)
    return sinks.write_and_read(spark, totals, out)


def venue_daily_totals(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Per-cinema daily totals, written partitioned by venue so each site reads its own."""
    totals = reconcile.venue_daily_totals(_cat(spark, path), period)
    out = _filing(spark, "venue_daily_totals", path, period)
    return sinks.write_and_read(spark, totals, out, partition_by=["venue_id"])


def daily_reconciliation(spark: SparkSession, path: str, period: Period = RECONCILE_PERIOD) -> DataFrame:
    """Sales tables beside the captured return per day, with differences."""
    cat = _cat(spark, path)
    source = reconcile.source_daily_totals(cat, period)
    from_return = settlement.return_daily_totals(tr.captured_return(tr.tax_return(cat, period)))
    return reconcile.daily_reconciliation(source, from_return)


def ticket_audit(spark: SparkSession, path: str, day: Period = AUDIT_DAY, film_code: str | None = None) -> DataFrame:
    """Ticket-level listing of one film code on one showing day (default: the first film, 2024-12-14)."""
    cat = _cat(spark, path)
    code = reconcile.audit_film_code(cat) if film_code is None else film_code
    return reconcile.ticket_audit(cat, code, day)


# --- Ticket-line facts --------------------------------------------------------------


def ticket_items_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicated links written as a table; links sent more than once go to quarantine."""
    root = sinks.run_folder(spark, "ticket_items_dedup")
    written = sinks.write_and_read(spark, lines.ticket_items_dedup(_cat(spark, path)), f"{root}/links")
    sinks.write_table(written.where("copies > 1"), f"{root}/quarantine")
    return written


def current_tariff_prices(spark: SparkSession, path: str) -> DataFrame:
    """Merge newly entered tariff rows into the current-price table kept for this source; returns it."""
    root = _kept(spark, f"current_tariff_prices/format={upserts.PRICES_FORMAT}", path, ["tariff_prices"])
    return upserts.upsert_current_prices(spark, _cat(spark, path), root)


# --- Box office at list price -------------------------------------------------------


def venue_daily_box_office(spark: SparkSession, path: str) -> DataFrame:
    """Admitted, paid, comps and gross at list price per cinema and showing day."""
    return box_office.venue_daily_box_office(_cat(spark, path))


def film_weekly_gross(spark: SparkSession, path: str) -> DataFrame:
    """Weekly paid admissions, gross and showings per film code."""
    return box_office.film_weekly_gross(_cat(spark, path))


def distributor_monthly_gross(spark: SparkSession, path: str) -> DataFrame:
    """Monthly paid admissions and gross per distributor."""
    return box_office.distributor_monthly_gross(_cat(spark, path))


def top_films_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The five films with most paid admissions on each showing day."""
    return box_office.top_films_by_day(_cat(spark, path))


def film_comp_share(spark: SparkSession, path: str) -> DataFrame:
    """Share of comps among admitted tickets per film code."""
    return box_office.film_comp_share(_cat(spark, path))


def film_day_royalties(spark: SparkSession, path: str) -> DataFrame:
    """Author and performer royalties per film event and showing day from paid gross."""
    return box_office.film_day_royalties(_cat(spark, path))


def screen_monthly_tax(spark: SparkSession, path: str) -> DataFrame:
    """Admissions tax owed per reported screen and month, ticket by ticket."""
    return box_office.screen_monthly_tax(_cat(spark, path))


def film_runs(spark: SparkSession, path: str) -> DataFrame:
    """Run summary per film code: days, showings, screens, venues, paid admissions and gross."""
    return box_office.film_runs(_cat(spark, path))


def venue_tariff_mix(spark: SparkSession, path: str) -> DataFrame:
    """Share of each tariff letter in paid admissions per cinema."""
    return box_office.venue_tariff_mix(_cat(spark, path))


def slot_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Average paid admissions per showing by weekday and start hour."""
    return box_office.slot_attendance(_cat(spark, path))


def late_voids(spark: SparkSession, path: str) -> DataFrame:
    """Voids recorded after their showing began, per showing day."""
    return box_office.late_voids(_cat(spark, path))


def presale_curve(spark: SparkSession, path: str) -> DataFrame:
    """Ticket lines by whole days between sale and showing start."""
    return box_office.presale_curve(_cat(spark, path))


def film_lead_time_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile purchase lead time per film code."""
    return box_office.film_lead_time_quantiles(_cat(spark, path))


def film_distinct_carts(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct shopping carts that bought each film."""
    return box_office.film_distinct_carts(_cat(spark, path))


# --- Audits of the sales tables -----------------------------------------------------


def cart_abandonment(spark: SparkSession, path: str) -> DataFrame:
    """Cart lines added, lines paid and share abandoned per showing-location."""
    return audits.cart_abandonment(_cat(spark, path))


def cart_sessions(spark: SparkSession, path: str) -> DataFrame:
    """One summary per shopping cart: size, span, showing-locations touched and lines paid."""
    return audits.cart_sessions(_cat(spark, path))


def terminal_void_rates(spark: SparkSession, path: str) -> DataFrame:
    """Voids and comps per normalised selling terminal."""
    return audits.terminal_void_rates(_cat(spark, path))


def ticket_classes(spark: SparkSession, path: str) -> DataFrame:
    """How the current and the legacy rules classify every ticket, null flags included."""
    return audits.ticket_classes(_cat(spark, path))


def flat_price_tickets(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Non-comp tickets sold at a flat price, which the current return leaves out."""
    return audits.flat_price_tickets(_cat(spark, path), period)


def double_sold_seats(spark: SparkSession, path: str) -> DataFrame:
    """Seats held by two or more valid tickets at one showing-location."""
    return audits.double_sold_seats(_cat(spark, path))


def film_code_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Film codes shared by several events, with their distinct titles and distributors."""
    return audits.film_code_conflicts(_cat(spark, path))


def default_tariff_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Showing-locations with no default tariff or several, making the general price ambiguous."""
    return audits.default_tariff_conflicts(_cat(spark, path))


def shared_price_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """Prices offered under two or more tariffs at one showing-location."""
    return audits.shared_price_tariffs(_cat(spark, path))


def unpriced_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Ticket lines per showing day and price class: priced, or why the return cannot price them."""
    return audits.unpriced_tickets(_cat(spark, path))


def orphan_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Orphan tickets, written to a quarantine folder of this run and returned as written."""
    root = sinks.run_folder(spark, "orphan_tickets")
    return sinks.write_and_read(spark, audits.orphan_tickets(_cat(spark, path)), f"{root}/quarantine")


def unreportable_showings(spark: SparkSession, path: str) -> DataFrame:
    """Showing-locations no return can report, with the reason and their tickets."""
    return audits.unreportable_showings(_cat(spark, path))


def tickets_outside_window(spark: SparkSession, path: str) -> DataFrame:
    """Tickets sold after their showing began or more than sixty days before it."""
    return audits.tickets_outside_window(_cat(spark, path))


def tariff_monthly_prices(spark: SparkSession, path: str) -> DataFrame:
    """Price range of each tariff per month of showing."""
    return audits.tariff_monthly_prices(_cat(spark, path))


def latest_tariff_prices(spark: SparkSession, path: str, date_from: dt.date = RETURN_PERIOD.start) -> DataFrame:
    """Per event and tariff, the most recently entered price among its showings from a date on."""
    return audits.latest_tariff_prices(_cat(spark, path), date_from)


# --- Legacy rules and the sales feeds -----------------------------------------------


def legacy_showing_offers(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The legacy offer list: every showing-location and tariff row with real ids."""
    return legacy.legacy_showing_offers(_cat(spark, path), period)


def legacy_movements(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The legacy ledger: the distinct paid, refunded, comp and flat-price ticket rows."""
    return legacy.legacy_movements(_cat(spark, path), period)


def legacy_last_ticket(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """The legacy 'first ticket': highest ticket id per showing, event, tariff row, tariff and kind."""
    cat = _cat(spark, path)
    return legacy.legacy_last_ticket(cat, legacy.legacy_movements(cat, period))


def legacy_schedule(spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue") -> DataFrame:
    """Screen-days paired with every offer of their day at any screen of their cinema."""
    return legacy.legacy_schedule(_cat(spark, path), period, pairing)


def legacy_tax_return(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, event_id: int | None = None, pairing: str = "venue"
) -> DataFrame:
    """The legacy tax return in filing order (pairing within each cinema by default)."""
    cat = _cat(spark, path)
    return legacy.sort_legacy_return(legacy.legacy_tax_return(cat, period, event_id, pairing=pairing))


def _legacy_ranks(spark: SparkSession, path: str, period: Period, pairing: str, event_id: int | None = None):
    cat = _cat(spark, path)
    ret = sinks.checkpointed(legacy.published(legacy.legacy_tax_return(cat, period, event_id, pairing=pairing)))
    return legacy.settlement_inputs(cat, period, ret, event_id)


def net_by_tariff(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Quantity and revenue net of refunds per event and tariff, by day and over the period."""
    ret = legacy.published(legacy.legacy_tax_return(_cat(spark, path), period, event_id, pairing=pairing))
    return legacy.net_by_tariff(legacy.settled_rows(ret, event_id))


def legacy_tariff_ranks(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Tariffs ranked by latest price per event and day, and per event over the period."""
    ranks, _ = _legacy_ranks(spark, path, period, pairing, event_id)
    return ranks


def legacy_daily_settlement(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Legacy daily settlement per film event: five tariff slots, totals and royalties.

    With ``event_id`` only that event is settled, over every event sharing its code.
    """
    ranks, rates = _legacy_ranks(spark, path, period, pairing, event_id)
    return settlement.sort_totals(legacy.legacy_daily_settlement(ranks, rates), "event_id", "report_date")


def legacy_period_summary(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Legacy period summary per film event: three lines by tariff rank 1-5."""
    ranks, _ = _legacy_ranks(spark, path, period, pairing, event_id)
    return settlement.sort_totals(legacy.legacy_period_summary(ranks), "event_id", "line_no")


def _legacy_published(spark: SparkSession, path: str, period: Period, pairing: str, event_id: int | None):
    cat = _cat(spark, path)
    return cat, legacy.published(legacy.legacy_tax_return(cat, period, event_id, pairing=pairing))


def admissions_by_price(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Paid admissions per (start time or screen), day, film, event and list price: the feeds' core."""
    cat, ret = _legacy_published(spark, path, period, pairing, event_id)
    return legacy.admissions_by_price_both(ret, cat)


def showing_sales_feed(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Sales feed per showing time, film, event and list price, with title and format."""
    cat, ret = _legacy_published(spark, path, period, pairing, event_id)
    return legacy.showing_sales_feed(ret, cat)


def screen_day_sales_feed(
    spark: SparkSession, path: str, period: Period = RETURN_PERIOD, pairing: str = "venue", event_id: int | None = None
) -> DataFrame:
    """Sales feed per screen code and day, with title and format."""
    cat, ret = _legacy_published(spark, path, period, pairing, event_id)
    return legacy.screen_day_sales_feed(ret, cat)


# --- Load-time validation -----------------------------------------------------------


def catalog_load_validation(spark: SparkSession, path: str) -> DataFrame:
    """Validate and clean the twelve tables into a fresh run folder; returns the per-table counts."""
    return validation.catalog_load_validation(spark, path, sinks.run_folder(spark, "catalog_load_validation"))


def referential_integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """Count dangling references and quarantine the rows holding them in a fresh run folder."""
    return validation.referential_integrity_audit(spark, path, sinks.run_folder(spark, "referential_integrity_audit"))


# --- Streaming reports --------------------------------------------------------------


def streaming_day_totals(spark: SparkSession, path: str) -> DataFrame:
    """Running admitted, paid and gross per showing day, brought up to date from the ticket stream."""
    folder = ticket_streams.stream_folder(spark, "streaming_day_totals", path)
    return ticket_streams.run_day_totals(spark, path, folder)


def streaming_void_feed(spark: SparkSession, path: str) -> DataFrame:
    """Voids per day of voiding, brought up to date from the ticket stream."""
    folder = ticket_streams.stream_folder(spark, "streaming_void_feed", path)
    return ticket_streams.run_void_feed(spark, path, folder)


# --- Keyed summaries ----------------------------------------------------------------


def showing_location_summary_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Merge every sales day not yet merged into the showing-location summary; returns it."""
    root = _kept(spark, f"showing_location_summary/format={upserts.SUMMARY_FORMAT}", path)
    return upserts.run_summary_backfill(spark, _cat(spark, path), root)


# --- Month-end filing ---------------------------------------------------------------

FILING_MONTH = Period.month(2024, 12)
FILED_MONTHS = [Period.month(2024, 11), Period.month(2024, 12), Period.month(2025, 1)]


def monthly_reports_run(spark: SparkSession, path: str, month: Period = FILING_MONTH) -> DataFrame:
    """Build and write the month's return and every report on it; rerunning keeps finished reports."""
    root = f"{_kept(spark, f'monthly_reports/format={monthly.RUN_FORMAT}', path)}/month={month.label()}"
    cat = _cat(spark, path, strict=True)
    return monthly.run_month(spark, _line_table(spark, path, cat).serving(cat, month), month, root)


def tax_return_restatement(spark: SparkSession, path: str, months: list[Period] | None = None) -> DataFrame:
    """Lines of filed months' returns changed by late syncs and late voids; restated returns are written."""
    root = sinks.run_folder(spark, "tax_return_restatement")
    arrivals = read_late_arrivals(spark, path, site=spark.conf.get(SITE_CONF, None) or None)
    cat, months = _cat(spark, path), months or FILED_MONTHS
    span = Period(min(m.start for m in months), max(m.end for m in months))
    return monthly.restatement(spark, _line_table(spark, path, cat).serving(cat, span), arrivals, months, root)


def tax_return_corrections(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Per screen and day, the tax the return leaves out for flat-price tickets or counts twice, and the tax due."""
    return corrections.tax_return_corrections(_cat(spark, path), period)


def distributor_returns(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Write each distributor's part of the return as a return of its own; gives a control total for each."""
    root = _filing(spark, "distributor_returns", path, period)
    lines = by_distributor.write_distributor_returns(tr.tax_return(_cat(spark, path), period), root)
    return by_distributor.distributor_totals(lines)


# --- Sales --------------------------------------------------------------------------


def terminal_cash_up(spark: SparkSession, path: str) -> DataFrame:
    """Takings, refunds and the net to account for, per selling terminal and day."""
    return cash_up.terminal_cash_up(_cat(spark, path))


def sales_lines_load(spark: SparkSession, path: str) -> DataFrame:
    """Bring the stored ticket lines up to date, writing only changed showing months, and quarantine the rest; gives the lines."""
    return _line_table(spark, path, _cat(spark, path)).lines()


def chain_box_office_totals(spark: SparkSession, path: str) -> DataFrame:
    """Monthly paid admissions, gross and showings for the chain, each cinema, each screen and each film on it."""
    return box_office.chain_box_office_totals(_cat(spark, path))


def ticket_number_audit(spark: SparkSession, path: str) -> DataFrame:
    """Numbers that ticket printers skipped, and numbers that went onto more than one ticket."""
    site = spark.conf.get(SITE_CONF, None) or None
    return numbers_audit(read_side_table(spark, path, "ticket_prints", site=site), _cat(spark, path).tickets)


# --- Filing ---------------------------------------------------------------------------


def tax_return_filing(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """File each month's return as numbered lines with a control sheet beside it; returns the filed lines."""
    root = _filing(spark, "tax_return_filing", path, period)
    lines = filing.numbered_filing(tr.tax_return(_cat(spark, path, strict=True), period))
    filed = sinks.write_and_read(spark, lines, f"{root}/lines", partition_by=["month_start"])
    sinks.write_table(filing.control_sheet(filed), f"{root}/control")
    return filed


def rollout_tax_return(spark: SparkSession, path: str, period: Period = ROLLOUT_MONTH) -> DataFrame:
    """The return of a month in which cinemas change their rules, each showing under those in force that day."""
    changes = read_side_table(spark, path, "rule_changes", site=spark.conf.get(SITE_CONF, None) or None)
    return filing.rollout_tax_return(_cat(spark, path), changes, period)


# --- Rule sets side by side ----------------------------------------------------------


def rule_set_comparison(spark: SparkSession, path: str, period: Period = RETURN_PERIOD) -> DataFrame:
    """Per day, sold, refunded and comp tickets and tax owed under each rule set."""
    return compare.rule_set_comparison(_cat(spark, path), period)
