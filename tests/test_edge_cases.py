"""Edge cases the sample tables do not contain, on rows the tests build (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marquee.operators import schedule
from marquee.operators.scope import legacy_event_scope
from marquee.period import Period
from marquee.plans import audits, corrections, legacy, settlement
from marquee.plans import tax_return as tr
from marquee.sources.catalog import SCHEMAS, Catalog

T = dt.datetime
DAY = dt.date(2024, 11, 7)


def _catalog(spark, **tables) -> Catalog:
    base = {
        "distributors": [(1, "D01", None)],
        "tariffs": [(1, "General", True), (2, "GENERAL 3D", True), (3, "Menor", False)],
        "films": [(1, 10, "64240248", 1, "Film", "2D", None, None, None)],
        "venues": [(1, "Cine", None)],
        "locations": [(1, 1, None)],
        "screens": [(1, 1, "046725")],
        "showings": [(1, 10, T(2024, 11, 7, 20))],
        "showing_locations": [(1, 1, 1, None)],
        "tariff_prices": [(1, 1, 1, D("5000")), (2, 1, 2, D("6000")), (3, 1, 3, D("3000"))],
        "cart_items": [],
        "tickets": [],
        "ticket_items": [],
    }
    base.update(tables)
    return Catalog(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in base.items()})


def test_several_default_tariffs_take_the_highest_default_price(spark):
    cat = _catalog(spark)
    offers = schedule.showing_offers(cat, Period.of(DAY, DAY))
    prices = [r["general_price"] for r in schedule.general_price(offers).collect()]
    assert prices == [D("6000")]


def test_null_flags_follow_each_rule_set(spark):
    tickets = [
        (1, None, None, True, False, T(2024, 11, 7, 18), None, None),   # voided unknown, not comp
        (2, None, True, True, None, T(2024, 11, 7, 18), None, None),    # voided, comp unknown
        (3, None, None, True, True, T(2024, 11, 7, 18), None, None),    # voided unknown, comp
        (4, None, False, None, True, T(2024, 11, 7, 18), None, None),   # comp, active unknown
        (5, None, True, None, False, T(2024, 11, 7, 18), None, None),   # voided, active unknown
    ]
    cat = _catalog(spark, tickets=tickets)
    got = {r["ticket_id"]: (r["current_class"], r["legacy_class"]) for r in audits.ticket_classes(cat).collect()}
    assert got == {
        1: ("SALE", "BASE"),
        2: ("DROPPED", "BASE"),
        3: ("DROPPED", "CORT"),
        4: ("COMP", "BASE"),
        5: ("REFUNDED", "BASE"),
    }


def test_legacy_codes_compare_as_numbers(spark):
    films = [
        (1, 10, "64240248", 1, None, None, None, None, None),
        (2, 11, "064240248", 1, None, None, None, None, None),
        (3, 12, "AE240120", 1, None, None, None, None, None),
    ]
    cat = _catalog(spark, films=films)
    scope = {}
    for r in legacy_event_scope(cat).collect():
        scope.setdefault(r["event_id"], set()).add(r["scoped_event_id"])
    assert scope == {10: {10, 11}, 11: {10, 11}, 12: {10, 11, 12}}


@pytest.mark.parametrize("with_sale", [False, True])
def test_day_with_only_comps_has_no_totals(spark, with_sale):
    cart = [(100, 1, 1, 1, None, None)]
    tickets = [(100, None, False, True, True, T(2024, 11, 7, 18), None, None)]
    links = [(100, 100)]
    if with_sale:
        cart.append((101, 2, 1, 3, None, None))
        tickets.append((101, None, False, True, False, T(2024, 11, 7, 18), None, None))
        links.append((101, 101))
    tariff_prices = [(1, 1, 1, D("5000"))] + ([(3, 1, 3, D("3000"))] if with_sale else [])
    cat = _catalog(spark, cart_items=cart, tickets=tickets, ticket_items=links, tariff_prices=tariff_prices)
    captured = tr.captured_return(tr.tax_return(cat, Period.of("2024-11-07", "2024-11-08")))
    daily = {r["report_date"]: r for r in settlement.daily_settlement(captured).collect()}
    if with_sale:
        assert (daily[DAY]["total_quantity"], daily[DAY]["total_revenue"]) == (1, D("3000"))
    else:
        assert daily[DAY]["total_quantity"] is None and daily[DAY]["total_revenue"] is None
    assert daily[dt.date(2024, 11, 8)]["total_quantity"] == 0


def test_a_price_of_two_offers_is_declared_twice_and_due_once(spark):
    cat = _catalog(
        spark,
        tariff_prices=[(1, 1, 1, D("5000")), (2, 1, 3, D("5000"))],
        cart_items=[(1, 1, 1, 1, None, None)],
        tickets=[(7, None, False, True, False, T(2024, 11, 7, 19), None, None)],
        ticket_items=[(7, 1)],
    )
    [row] = corrections.tax_return_corrections(cat, Period.of("2024-11-07", "2024-11-07")).collect()
    assert (row["missing_tickets"], row["surplus_tickets"], row["surplus_tax"]) == (0, 1, D("454.546"))
    assert (row["declared_tax"], row["tax_due"]) == (D("909.092"), D("454.546"))


def test_a_shared_screen_code_is_dark_only_if_every_cinema_is(spark):
    cat = _catalog(
        spark,
        venues=[(1, "Cine", None), (2, "Otro", None)],
        locations=[(1, 1, None), (2, 2, None), (3, None, None)],
        screens=[(1, 1, "046725"), (2, 2, "046_725"), (3, 3, "9")],
        tariff_prices=[],
    )
    found = legacy.legacy_schedule(cat, Period.of("2024-11-07", "2024-11-08")).collect()
    seen = sorted((r["screen_code"], r["report_date"].day, r["showing_location_id"]) for r in found)
    assert seen == [("046725", 7, 1), ("046725", 8, None), ("9", 7, None), ("9", 8, None)]
