"""Every job runs to completion over the odd tables (null flags, repeated link rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from marquee import jobs

from comparing import data_root

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)
# The day-by-day summary backfill runs one merge per sales day; it has its own tests.
SLOW = {"showing_location_summary_upsert"}


@pytest.mark.parametrize("name", [n for n in JOBS if n not in SLOW])
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "odd"))
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(len(r) == len(df.columns) for r in rows)


# Every report the library offers; a job missing from marquee.jobs is a regression.
REPORTS = [
    "admissions_by_price",
    "captured_return",
    "cart_abandonment",
    "cart_sessions",
    "catalog_load_validation",
    "current_tariff_prices",
    "daily_reconciliation",
    "daily_settlement",
    "default_tariff_conflicts",
    "distributor_monthly_gross",
    "distributor_returns",
    "double_sold_seats",
    "event_scope",
    "feed_film_details",
    "film_code_conflicts",
    "film_code_events",
    "film_comp_share",
    "film_day_royalties",
    "film_distinct_carts",
    "film_lead_time_quantiles",
    "film_runs",
    "film_weekly_gross",
    "flat_price_tickets",
    "general_price",
    "late_voids",
    "latest_tariff_prices",
    "legacy_daily_settlement",
    "legacy_event_scope",
    "legacy_last_ticket",
    "legacy_movements",
    "legacy_period_summary",
    "legacy_schedule",
    "legacy_showing_offers",
    "legacy_tariff_ranks",
    "legacy_tax_return",
    "monthly_reports_run",
    "movement_counts",
    "net_by_tariff",
    "offer_tax_amounts",
    "orphan_tickets",
    "period_summary",
    "presale_curve",
    "price_ranks",
    "referential_integrity_audit",
    "return_daily_totals",
    "royalty_rates",
    "rule_set_comparison",
    "screen_calendar",
    "screen_code_aliases",
    "screen_day_sales_feed",
    "sales_lines_load",
    "screen_day_schedule",
    "screen_monthly_tax",
    "shared_price_tariffs",
    "showing_location_summary_upsert",
    "showing_numbers",
    "showing_offers",
    "showing_sales_feed",
    "slot_attendance",
    "source_daily_totals",
    "streaming_day_totals",
    "streaming_void_feed",
    "tariff_letters",
    "tariff_monthly_prices",
    "tax_return",
    "tax_return_corrections",
    "tax_return_prerelease",
    "tax_return_restatement",
    "terminal_cash_up",
    "terminal_void_rates",
    "ticket_audit",
    "ticket_classes",
    "ticket_items_dedup",
    "ticket_movements",
    "tickets_outside_window",
    "top_films_by_day",
    "unpriced_tickets",
    "unreportable_showings",
    "unsold_offers",
    "venue_daily_box_office",
    "venue_daily_totals",
    "venue_tariff_mix",
    "venue_tax_returns",
]


def test_every_report_has_a_job():
    assert [n for n in REPORTS if n not in JOBS] == []
