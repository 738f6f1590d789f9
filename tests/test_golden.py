"""A small hand-worked case: eight tickets over three showings, checked line by line.

The rows are made up for the test. They cover a shared screen code (two
locations whose codes differ by an underscore), a default and a non-default
tariff, a refund, a comp, a voided comp, a showing with no default tariff, a
flat-price showing and a dark day.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from marquee.period import Period
from marquee.plans import cash_up, corrections, distributor_returns, legacy, reconcile, settlement
from marquee.plans import tax_return as tr
from marquee.sources import sales_lines
from marquee.sources.catalog import SCHEMAS, Catalog

T = dt.datetime
PERIOD = Period.of("2024-11-07", "2024-11-09")


@pytest.fixture(scope="module")
def cat(spark) -> Catalog:
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    tickets = [
        # ticket, serial, voided, active, comp, sold_at, voided_at, terminal
        (101, "A", False, True, False, T(2024, 11, 7, 18), None, "BOX-01"),
        (102, "A", False, True, False, T(2024, 11, 7, 18), None, "BOX-01"),
        (103, "A", True, False, False, T(2024, 11, 7, 18), T(2024, 11, 7, 19), "BOX-01"),
        (104, "A", False, True, True, T(2024, 11, 7, 18), None, "BOX-01"),
        (105, "A", True, False, True, T(2024, 11, 7, 18), T(2024, 11, 7, 19), "BOX-01"),
        (106, "A", False, True, False, T(2024, 11, 7, 18), None, "box-01 "),
        (107, "A", False, True, True, T(2024, 11, 7, 18), None, "box-01 "),
        (108, "A", False, True, False, T(2024, 11, 9, 18), None, None),
    ]
    # cart line per ticket: (item, cart, showing-location, tariff)
    lines = [(1001, 1, 1, 1), (1002, 1, 1, 1), (1003, 2, 1, 1), (1004, 3, 1, 1), (1005, 4, 1, 1),
             (1006, 5, 2, 3), (1007, 6, 2, 3), (1008, 7, 3, None)]
    return Catalog(
        distributors=df("distributors", [(1, "D01", "Dist")]),
        tariffs=df("tariffs", [(1, "General", True), (2, "Menor", False), (3, "Jubilado", False)]),
        films=df("films", [(1, 10, "64240248", 1, "Film", "2D", True, D("2.00"), D("1.00"))]),
        venues=df("venues", [(1, "Cine", None)]),
        locations=df("locations", [(1, 1, "Sala 1"), (2, 1, "Sala 1 bis")]),
        screens=df("screens", [(1, 1, "046725"), (5, 2, "046725_")]),
        showings=df("showings", [(1, 10, T(2024, 11, 7, 20)), (2, 10, T(2024, 11, 7, 22, 15)), (3, 10, T(2024, 11, 9, 20))]),
        showing_locations=df(
            "showing_locations", [(1, 1, 1, D("5000")), (2, 2, 2, D("5000")), (3, 3, 1, D("4000"))]
        ),
        tariff_prices=df(
            "tariff_prices",
            [(1, 1, 1, D("5000")), (2, 1, 2, D("3000")), (3, 2, 2, D("3000")), (4, 2, 3, D("2500.50"))],
        ),
        cart_items=df("cart_items", [(i, c, sl, t, None, T(2024, 11, 7, 17)) for i, c, sl, t in lines]),
        tickets=df("tickets", tickets),
        ticket_items=df("ticket_items", [(t, i) for t, i in zip(range(101, 109), range(1001, 1009))]),
    )


def _canon(rows):
    """Rows as comparable tuples: decimals by value whatever their scale, None kept."""
    def one(v):
        return ("D", str(v.normalize())) if isinstance(v, D) else (type(v).__name__, str(v))

    return sorted(tuple(one(v) for v in r) for r in rows)


def _rows(df, cols):
    return _canon(tuple(r[c] for c in cols) for r in df.collect())


RET_COLS = ["report_date", "starts_at", "line_kind", "first_ticket", "base_price", "unit_tax", "quantity",
            "total_tax", "sale_price", "ticket_type", "showing_number", "tariff_letter"]


def test_tax_return(cat):
    ret = tr.tax_return(cat, PERIOD, event_id=10)
    d7, d8, d9 = dt.date(2024, 11, 7), dt.date(2024, 11, 8), dt.date(2024, 11, 9)
    s1, s2, s3 = T(2024, 11, 7, 20), T(2024, 11, 7, 22, 15), T(2024, 11, 9, 20)
    expected = [
        (d7, s1, "BASE", "101", D("4545.455"), D("454.546"), 3, D("1363.637"), D("5000"), "NORMAL", 1, "R"),
        (d7, s1, "DEVO", "103", D("4545.455"), D("454.546"), 1, D("454.546"), D("5000"), "DEVOLUCION", 1, "R"),
        (d7, s1, "BASE", "", D("2727.273"), D("272.727"), 0, D("0"), D("3000"), "NORMAL", 1, "S"),
        (d7, s1, "BASE", "104", D("0"), D("454.546"), 1, D("454.546"), D("5000"), "CORTESIA", 1, "Z"),
        (d7, s2, "BASE", "106", D("2273.182"), D("227.318"), 1, D("227.318"), D("2500.5"), "NORMAL", 2, "Q"),
        (d7, s2, "BASE", "107", D("0"), D("272.727"), 1, D("272.727"), D("3000"), "CORTESIA", 2, "Z"),
        (d8, None, "BASE", "", D("0"), D("0"), 0, D("0"), D("0"), "NORMAL", None, None),
        (d9, s3, "BASE", "", D("3636.364"), D("363.636"), 0, D("0"), D("4000"), "NORMAL", None, None),
    ]
    assert _rows(ret, RET_COLS) == _canon(expected)
    assert {r["screen_code"] for r in ret.collect()} == {"046725"}


def test_prerelease_books_voided_comp(cat):
    ret = tr.tax_return(cat, PERIOD, event_id=10, keep_voided_comps=True)
    first = {(r["ticket_type"], r["sale_price"]): (r["quantity"], r["total_tax"]) for r in ret.collect() if r["starts_at"] == T(2024, 11, 7, 20)}
    assert first[("NORMAL", D("5000.000"))] == (4, D("1818.182"))
    assert first[("DEVOLUCION", D("5000.000"))] == (2, D("909.091"))


def test_settlement_and_summary(cat):
    captured = tr.captured_return(tr.tax_return(cat, PERIOD, event_id=10))
    ranks = {r["price"]: r["price_rank"] for r in settlement.price_ranks(captured).collect()}
    assert ranks == {D("5000"): 1, D("4000"): 2, D("3000"): 3, D("2501"): 4, D("0"): 5}
    daily = {r["report_date"]: r for r in settlement.daily_settlement(captured).collect()}
    d7 = daily[dt.date(2024, 11, 7)]
    assert (d7["quantity_1"], d7["revenue_1"]) == (2, D("10000"))
    assert (d7["quantity_4"], d7["revenue_4"]) == (1, D("2501"))
    assert (d7["total_quantity"], d7["total_revenue"]) == (3, D("12501"))
    assert daily[dt.date(2024, 11, 8)]["total_quantity"] == 0
    lines = {r["line_no"]: r for r in settlement.period_summary(settlement.price_ranks(captured), settlement.daily_settlement(captured)).collect()}
    assert [lines[1][f"col{i}"] for i in range(1, 6)] == [D("5000"), D("4000"), D("3000"), D("0"), D("0")]
    assert [lines[2][f"col{i}"] for i in range(1, 6)] == [D("4132.231"), D("3305.785"), D("2479.339"), D("0"), D("0")]
    assert [lines[3][f"col{i}"] for i in range(1, 6)] == [D("8264.463"), D("0"), D("0"), D("2066.942"), D("0")]


def test_reconciliation_sides(cat):
    period = PERIOD
    source = {r["report_date"]: r for r in reconcile.source_daily_totals(cat, period).collect()}
    assert (source[dt.date(2024, 11, 7)]["admissions"], source[dt.date(2024, 11, 7)]["revenue"]) == (7, D("30001"))
    back = {r["report_date"]: r for r in settlement.return_daily_totals(tr.captured_return(tr.tax_return(cat, period))).collect()}
    assert (back[dt.date(2024, 11, 7)]["admissions"], back[dt.date(2024, 11, 7)]["revenue"]) == (6, D("25501"))


def test_legacy_return(cat):
    ret = legacy.published(legacy.legacy_tax_return(cat, PERIOD, event_id=10))
    rows = _rows(ret, ["starts_at", "ticket_type", "quantity", "first_ticket", "tariff_letter", "tariff_id"])
    s1, s2, s3 = T(2024, 11, 7, 20), T(2024, 11, 7, 22, 15), T(2024, 11, 9, 20)
    expected = [
        (s1, "BASE", 3, "103", "R", 1),
        (s1, "DEVO", 1, "103", "R", 1),
        (s1, "CORT", 1, "104", "Z", 1),
        (s1, None, 0, "", "S", 2),
        (s2, None, 0, "", "S", 2),
        (s2, "BASE", 1, "106", "Q", 3),
        (None, None, 0, "", None, None),
        (s3, "BASE", 1, "", "R", None),
    ]
    assert rows == _canon(expected)


def test_legacy_settlements(cat):
    ret = legacy.published(legacy.legacy_tax_return(cat, PERIOD, event_id=10))
    ranks, rates = legacy.settlement_inputs(cat, PERIOD, ret)
    daily = {r["report_date"]: r for r in legacy.legacy_daily_settlement(ranks, rates).collect()}
    d7 = daily[dt.date(2024, 11, 7)]
    assert (d7["quantity_1"], d7["revenue_1"], d7["quantity_3"], d7["revenue_3"]) == (3, D("10000"), 1, D("2501"))
    assert (d7["total_quantity"], d7["total_revenue"]) == (4, D("12501"))
    assert (d7["author_royalty"], d7["performer_royalty"]) == (D("190.855"), D("95.427"))
    d9 = daily[dt.date(2024, 11, 9)]
    assert (d9["quantity_1"], d9["revenue_1"], d9["author_royalty"], d9["performer_royalty"]) == (
        1, D("4000"), D("61.069"), D("30.534"))
    lines = {r["line_no"]: r for r in legacy.legacy_period_summary(ranks).collect()}
    assert [lines[1][f"col{i}"] for i in range(1, 6)] == [D("5000"), D("3000"), D("2500.5"), D("0"), D("0")]
    assert [lines[2][f"col{i}"] for i in range(1, 6)] == [D("4132.231"), D("2479.339"), D("2066.529"), D("0"), D("0")]
    assert [lines[3][f"col{i}"] for i in range(1, 6)] == [D("8264.463"), D("0"), D("2066.942"), D("3305.785"), D("0")]


def test_sales_feeds(cat):
    ret = legacy.published(legacy.legacy_tax_return(cat, PERIOD, event_id=10))
    shows = _rows(legacy.showing_sales_feed(ret, cat), ["starts_at", "sale_price", "quantity"])
    assert shows == _canon([(T(2024, 11, 7, 20), D("5000"), 3), (T(2024, 11, 7, 22, 15), D("2500.50"), 1)])
    screens = _rows(legacy.screen_day_sales_feed(ret, cat), ["screen_code", "report_date", "sale_price", "quantity"])
    assert screens == _canon([("046725", dt.date(2024, 11, 7), D("2500.50"), 1), ("046725", dt.date(2024, 11, 7), D("5000"), 3)])


def test_rule_set_comparison(cat):
    from marquee.plans import compare

    rows = {(r["report_date"], r["rule_set"]): r for r in compare.rule_set_comparison(cat, PERIOD).collect()}
    cur = rows[(dt.date(2024, 11, 7), "current")]
    assert (cur["sold"], cur["refunded"], cur["comps"], cur["total_tax"]) == (4, 1, 2, D("2772.774"))
    pre = rows[(dt.date(2024, 11, 7), "prerelease")]
    assert (pre["sold"], pre["refunded"], pre["comps"]) == (5, 2, 2)
    old = rows[(dt.date(2024, 11, 7), "legacy")]
    assert (old["sold"], old["refunded"], old["comps"], old["total_tax"]) == (4, 1, 1, D("2500.044"))
    assert rows[(dt.date(2024, 11, 8), "current")]["sold"] == 0


def test_flat_price_switch_counts_flat_tickets(cat):
    ret = tr.tax_return(cat, PERIOD, event_id=10, include_flat_price=True)
    flat = [r for r in ret.collect() if r["starts_at"] == T(2024, 11, 9, 20)]
    assert [(r["quantity"], r["first_ticket"], r["sale_price"]) for r in flat] == [(1, "108", D("4000.000"))]


def test_merge_equal_prices_credits_a_shared_price_once(spark, cat):
    from marquee.sources.catalog import SCHEMAS

    # made-up extra tariff row: a second tariff at the General price of showing 1
    extra = spark.createDataFrame([(5, 1, 3, D("5000"))], SCHEMAS["tariff_prices"])
    shared = cat.__class__(**{**dict(cat.items()), "tariff_prices": cat.tariff_prices.unionByName(extra)})
    filed = tr.tax_return(shared, PERIOD, event_id=10)
    merged = tr.tax_return(shared, PERIOD, event_id=10, merge_equal_prices=True)

    def sold_at_5000(ret):
        return sum(r["quantity"] for r in ret.collect()
                   if r["starts_at"] == T(2024, 11, 7, 20) and r["ticket_type"] == "NORMAL" and r["sale_price"] == D("5000"))

    assert sold_at_5000(filed) == 6
    assert sold_at_5000(merged) == 3


def test_legacy_settlement_for_one_event_keeps_dark_days(cat):
    ret = legacy.published(legacy.legacy_tax_return(cat, PERIOD, event_id=10))
    ranks, rates = legacy.settlement_inputs(cat, PERIOD, ret, event_id=10)
    daily = {r["report_date"]: r for r in legacy.legacy_daily_settlement(ranks, rates).collect()}
    assert set(daily) == {dt.date(2024, 11, 7), dt.date(2024, 11, 8), dt.date(2024, 11, 9)}
    d8 = daily[dt.date(2024, 11, 8)]
    assert (d8["total_quantity"], d8["total_revenue"], d8["author_royalty"]) == (0, D("0"), D("0"))
    assert daily[dt.date(2024, 11, 7)]["total_revenue"] == D("12501")


def test_current_settlement_royalties_for_one_event(cat):
    from marquee.operators.scope import royalty_rates

    captured = tr.captured_return(tr.tax_return(cat, PERIOD, event_id=10))
    paid = settlement.event_royalty_settlement(settlement.daily_settlement(captured), royalty_rates(cat), 10)
    d7 = {r["report_date"]: r for r in paid.collect()}[dt.date(2024, 11, 7)]
    assert (d7["total_revenue"], d7["author_royalty"], d7["performer_royalty"]) == (D("12501"), D("190.855"), D("95.427"))


def test_terminal_cash_up(cat):
    found = cash_up.terminal_cash_up(cat)
    expected = [
        ("BOX-01", dt.date(2024, 11, 7), 4, D("17500.50"), 1, D("5000"), D("12500.50")),
        (None, dt.date(2024, 11, 9), 1, D("4000"), 0, D("0"), D("4000")),
    ]
    assert _canon(found.collect()) == _canon(expected)


def test_corrections_list_the_flat_price_ticket(cat):
    found = corrections.tax_return_corrections(cat, PERIOD)
    expected = [("046725", dt.date(2024, 11, 9), 1, D("363.636"), 0, D("0"), D("0"), D("363.636"))]
    assert _canon(found.collect()) == _canon(expected)


def test_distributor_return_has_all_lines_of_its_films(cat):
    root = tempfile.mkdtemp(prefix="marquee-distributors-")
    lines = distributor_returns.write_distributor_returns(tr.tax_return(cat, PERIOD), root)
    expected = [("D01", 7, 4, 1, 2, D("12500.5"), D("1863.682"))]
    assert _canon(distributor_returns.distributor_totals(lines).collect()) == _canon(expected)
    assert cat.tickets.sparkSession.read.parquet(f"{root}/filed_for=code-D01").count() == 7


def test_sales_lines_and_their_quarantine(spark, cat):
    def load(**tables):
        now = dataclasses.replace(cat, **tables)
        root = tempfile.mkdtemp(prefix="marquee-sales-lines-") + "/load"
        table = sales_lines.load_sales_lines(now, root)
        lines = table.lines().select("ticket_id", "venue_id", "show_month", "list_price")
        return _canon(lines.collect()), _canon(table.quarantined().collect())

    prices = ["5000"] * 5 + ["2500.50"] * 2 + ["4000"]
    whole = _canon((101 + i, 1, dt.date(2024, 11, 1), D(p)) for i, p in enumerate(prices))
    assert load() == (whole, [])
    lines, rest = load(
        tickets=cat.tickets.where("ticket_id <> 101"),
        ticket_items=cat.ticket_items.where("ticket_id <> 102"),
        cart_items=cat.cart_items.where("item_id <> 1003"),
        showing_locations=cat.showing_locations.where("showing_location_id <> 2"),
        showings=cat.showings.where("showing_id <> 3"),
    )
    assert len(lines) == 2
    assert rest == _canon(
        [
            (101, 1001, "unknown ticket"),
            (102, None, "ticket without a cart line"),
            (103, 1003, "unknown cart line"),
            (106, 1006, "unknown showing-location"),
            (107, 1007, "unknown showing-location"),
            (108, 1008, "unknown showing"),
        ]
    )
