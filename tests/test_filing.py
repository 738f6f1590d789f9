"""Orders that survive writing and reading, and ticket numbers across blocks."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.numbering import numbered
from marquee.period import Period
from marquee.plans import legacy, settlement, tax_return, ticket_numbers
from marquee.sources import sinks
from marquee.sources.catalog import load_catalog

from comparing import data_root, normalise

DECEMBER = Period.month(2024, 12)


@pytest.fixture(scope="module")
def ret(spark):
    cat = load_catalog(spark, str(data_root() / "odd"))
    return sinks.checkpointed(tax_return.tax_return(cat, DECEMBER))


def falling(value):
    """Sorts largest first and null last."""
    return (value is None, -value if value is not None else 0)


def rising(value):
    return (value is not None, value if value is not None else 0)


def test_stored_line_numbers_give_the_filing_order(spark, ret):
    root = tempfile.mkdtemp(prefix="marquee-filing-")
    numbered(ret, tax_return.filing_order()).repartition(7).write.parquet(f"{root}/return")
    read = sorted(spark.read.parquet(f"{root}/return").collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in read] == list(range(1, ret.count() + 1))
    letters = {None: None, "Q": 1, "R": 2, "S": 3, "Z": 4}

    def key(r):
        up = [rising(r[c]) for c in ("fiscal_period", "screen_code", "report_date", "starts_at", "film_code", "distributor_code")]
        return [*up, falling(r["base_price"]), falling(letters[r["tariff_letter"]]), r["line_kind"]]

    assert [key(r) for r in read] == sorted(map(key, read))
    assert normalise(r[1:] for r in read) == normalise(ret.collect())


def test_stored_line_numbers_give_the_order_of_totals(spark, ret):
    totals = settlement.return_daily_totals(tax_return.captured_return(ret))
    root = tempfile.mkdtemp(prefix="marquee-filing-")
    numbered(totals, [F.asc_nulls_first("report_date")]).repartition(5).write.parquet(f"{root}/totals")
    days = [r["report_date"] for r in spark.read.parquet(f"{root}/totals").orderBy("line_no").collect()]
    assert len(days) > 20 and days == sorted(days)


@pytest.mark.parametrize("rows", [[], [(None, 1)], [(pick % 3 or None, pick % 11) for pick in range(300)]])
def test_numbers_have_no_gaps_within_their_group(spark, rows):
    df = spark.createDataFrame(rows, "part int, first int").repartition(6)
    got = numbered(df, [F.desc("first")], "part", "place").collect()
    groups = {}
    for place, group, value in got:
        groups.setdefault(group, []).append((place, -value))
    assert sum(map(len, groups.values())) == len(rows)
    for own in groups.values():
        assert [place for place, _ in sorted(own)] == list(range(1, len(own) + 1))
        assert [value for _, value in sorted(own)] == sorted(value for _, value in own)


def test_legacy_return_and_feeds_are_in_order(spark):
    cat = load_catalog(spark, str(data_root() / "odd"))
    lines = legacy.sort_legacy_return(legacy.legacy_tax_return(cat, DECEMBER)).collect()
    order = ("fiscal_period", "report_date", "starts_at", "line_kind", "distributor_code")
    keys = [[rising(r[c]) for c in order] for r in lines]
    assert len(keys) > 100 and keys == sorted(keys)
    assert len(set(map(str, keys))) < len(keys) and any(r["distributor_code"] is None for r in lines)  # ties and nulls
    path = str(data_root() / "odd")
    by_showing = jobs.showing_sales_feed(spark, path, DECEMBER).collect()
    keys = [[rising(r["film_code"]), rising(r["starts_at"]), falling(r["sale_price"])] for r in by_showing]
    assert len(keys) > 10 and keys == sorted(keys)
    by_screen = jobs.screen_day_sales_feed(spark, path, DECEMBER).collect()
    keys = [[rising(r["screen_code"]), rising(r["film_code"]), rising(r["sale_price"])] for r in by_screen]
    assert len(keys) > 10 and keys == sorted(keys)


@pytest.mark.parametrize("bits", [1, 3, 16])
def test_every_ticket_number_is_accounted_for(spark, monkeypatch, bits):
    monkeypatch.setattr(ticket_numbers, "BLOCK_BITS", bits)
    pick = random.Random(2)
    prints = [(n // 2 if n % 17 == 0 else n, printer, number) for printer in (1, 2) for n, number in enumerate(pick.sample(range(-20, 90), 60))]
    prints += [(500, 1, prints[0][2]), prints[3], (7, 3, 5)]
    table = spark.createDataFrame(prints, "ticket_id long, printer_id long, print_number long")
    sold = spark.createDataFrame([(n,) for n in range(0, 60, 2)], "ticket_id long").withColumn(
        "sold_at", F.expr("timestamp_ntz'2024-12-01' + make_interval(0, 0, 0, ticket_id)")
    )
    found = ticket_numbers.ticket_number_audit(table, sold).collect()
    for printer in (1, 2, 3):
        used = {}
        for ticket, own, number in prints:
            if own == printer:
                used.setdefault(number, set()).add(ticket)
        gaps = [r for r in found if (r["printer_id"], r["finding"]) == (printer, "MISSING")]
        missing = [n for r in gaps for n in range(r["first_number"], r["last_number"] + 1)]
        assert sorted(missing) == [n for n in range(min(used), max(used) + 1) if n not in used]
        assert all(r["first_number"] - 1 in used and r["last_number"] + 1 in used for r in gaps)
        reused = {r["first_number"]: r["tickets"] for r in found if (r["printer_id"], r["finding"]) == (printer, "REUSED")}
        assert reused == {n: len(own) for n, own in used.items() if len(own) > 1}


def test_control_sheet_adds_up_to_the_filing(spark):
    filed = jobs.tax_return_filing(spark, str(data_root() / "odd"), DECEMBER)
    sheet = spark.read.parquet(filed.inputFiles()[0].split("/lines/")[0] + "/control").collect()
    lines = filed.collect()
    assert sum(r["return_lines"] for r in sheet) == len(lines)
    assert sum(r["sold"] + r["refunded"] + r["comps"] for r in sheet) == sum(r["quantity"] for r in lines)
    assert sum(r["sold_tax"] + r["refunded_tax"] + r["comps_tax"] for r in sheet) == sum(r["total_tax"] for r in lines)
