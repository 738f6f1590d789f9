"""Jobs whose result SQL cannot state exactly, and the tables jobs must write.

Approximate reports are checked against exact answers within their stated
error; keyed merges against a recomputation from scratch; written outputs
by reading the folders back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import os
from pathlib import Path
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import ledger
from marquee.period import Period
from marquee.plans import legacy, monthly, tax_return
from marquee.sources import sinks
from marquee.sources.catalog import load_catalog, read_late_arrivals

from comparing import data_root, duck_rows, normalise

SAMPLE = str(data_root() / "sf0.001")
LEAD_SQL = """
SELECT f.film_code, (epoch_us(s.starts_at) - epoch_us(t.sold_at)) / 3600000000.0 AS hours, ci.cart_id
FROM (SELECT DISTINCT ticket_id, item_id FROM ticket_items) ti
JOIN tickets t ON t.ticket_id = ti.ticket_id
JOIN cart_items ci ON ci.item_id = ti.item_id
JOIN showing_locations sl ON sl.showing_location_id = ci.showing_location_id
JOIN showings s ON s.showing_id = sl.showing_id
JOIN (SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY film_id) = 1) f
  ON f.event_id = s.event_id
"""


def _lead_times():
    _, rows = duck_rows(SAMPLE, LEAD_SQL)
    by_film: dict = {}
    for code, hours, cart in rows:
        by_film.setdefault(code, []).append((hours, cart))
    return by_film


def test_lead_time_quantiles_within_one_percent_of_rank(spark):
    exact = _lead_times()
    got = {r["film_code"]: r for r in jobs.film_lead_time_quantiles(spark, SAMPLE).collect()}
    assert set(got) == set(exact)
    for code, pairs in exact.items():
        times = sorted(h for h, _ in pairs if h is not None)
        n = len(times)
        assert got[code]["tickets"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            value = got[code][col]
            lo = sum(1 for t in times if t < value - 1e-9) + 1
            hi = sum(1 for t in times if t <= value + 1e-9)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (code, q, lo, hi, target)


def test_distinct_carts_within_five_percent(spark):
    exact = _lead_times()
    got = {r["film_code"]: r for r in jobs.film_distinct_carts(spark, SAMPLE).collect()}
    assert set(got) == set(exact)
    for code, pairs in exact.items():
        carts = len({c for _, c in pairs})
        assert got[code]["tickets"] == len(pairs)
        assert abs(got[code]["carts"] - carts) <= 0.05 * carts


def test_monthly_run_resumes(spark):
    cat = load_catalog(spark, SAMPLE)
    root = tempfile.mkdtemp(prefix="marquee-month-")
    month = Period.month(2024, 12)
    first = {r["report"]: r for r in monthly.run_month(spark, cat, month, root).collect()}
    assert {r["status"] for r in first.values()} == {"written"}
    assert first["tax_return"]["rows"] > 0
    second = {r["report"]: r for r in monthly.run_month(spark, cat, month, root).collect()}
    assert {r["status"] for r in second.values()} == {"kept"}
    assert {k: v["rows"] for k, v in first.items()} == {k: v["rows"] for k, v in second.items()}


def test_restatement_after_everything_arrived_is_empty(spark):
    cat = load_catalog(spark, SAMPLE)
    arrivals = read_late_arrivals(spark, SAMPLE)
    root = tempfile.mkdtemp(prefix="marquee-restate-")
    late = monthly.restatement(spark, cat, arrivals, [Period.month(2024, 11)], root, lag_days=3650)
    assert late.count() == 0


def test_filed_tables_leave_out_late_arrivals(spark):
    cat = load_catalog(spark, SAMPLE)
    arrivals = read_late_arrivals(spark, SAMPLE)
    at = dt.datetime(2024, 12, 6)
    filed = monthly.tables_as_filed(cat, arrivals, at).tickets
    _, rows = duck_rows(
        SAMPLE,
        f"""SELECT count(*) FROM tickets t
        LEFT JOIN (SELECT ticket_id, min(synced_at) AS at FROM '{SAMPLE}/ticket_syncs.parquet' GROUP BY 1) s USING (ticket_id)
        WHERE greatest(t.sold_at, s.at) <= TIMESTAMP '2024-12-06 00:00:00'""",
    )
    assert filed.count() == rows[0][0]
    assert filed.where(F.col("voided_at") > F.lit(at)).count() == 0


def test_validation_writes_clean_and_quarantine(spark):
    out = tempfile.mkdtemp(prefix="marquee-validate-")
    odd = str(data_root() / "odd")
    from marquee.sources import validation

    stats = {r["table_name"]: r for r in validation.catalog_load_validation(spark, odd, out).collect()}
    links = stats["ticket_items"]
    clean = spark.read.parquet(f"{out}/clean/ticket_items")
    quarantine = spark.read.parquet(f"{out}/quarantine/ticket_items")
    assert clean.count() == links["rows_read"] - links["duplicate_rows"] - links["null_key_rows"]
    assert quarantine.agg(F.sum("quarantined_copies")).first()[0] == links["duplicate_rows"] + links["null_key_rows"]


def test_referential_audit_quarantines_dangling_rows(spark):
    out = tempfile.mkdtemp(prefix="marquee-refs-")
    from marquee.sources import validation

    stats = {r["reference"]: r for r in validation.referential_integrity_audit(spark, SAMPLE, out).collect()}
    assert len(stats) == 12
    for ref, row in stats.items():
        assert spark.read.parquet(f"{out}/quarantine/{ref}").count() == row["dangling_rows"]


def test_jobs_write_their_tables(spark):
    work = sinks.work_dir(spark)
    jobs.orphan_tickets(spark, SAMPLE)
    assert any(os.scandir(f"{work}/orphan_tickets"))
    dedup = jobs.ticket_items_dedup(spark, SAMPLE)
    assert dedup.agg(F.sum("copies")).first()[0] == load_catalog(spark, SAMPLE).ticket_items.count()
    jobs.venue_daily_totals(spark, SAMPLE)
    source_dir = f"{work}/venue_daily_totals/source={sinks.source_tag(SAMPLE)}"
    assert any(Path(source_dir).glob("site=all/period=*/run-*/venue_id=*"))


def test_royalties_round_once(spark):
    from marquee.functions.money import royalty

    df = spark.createDataFrame([(Decimal("12501.00"), Decimal("2.00"))], "g decimal(18,2), p decimal(18,2)")
    assert df.select(royalty(F.col("g"), F.col("p"))).first()[0] == Decimal("190.855")


@pytest.mark.parametrize("grain", ["showing", "screen_day"])
def test_admissions_by_price_sums_paid_lines(spark, grain):
    from marquee.plans import legacy

    cat = load_catalog(spark, SAMPLE)
    ret = legacy.published(legacy.legacy_tax_return(cat, Period.of("2024-11-01", "2024-12-31")))
    feed = legacy.admissions_by_price(ret, cat, grain)
    priced_paid = ret.where(F.col("ticket_type") == "BASE").join(
        cat.tariff_prices.select("tariff_price_id", "tariff_id", "showing_location_id"),
        ["tariff_price_id", "tariff_id", "showing_location_id"],
    )
    assert feed.agg(F.sum("quantity")).first()[0] == priced_paid.agg(F.sum("quantity")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legacy_counts_equal_grouped_movements(spark, folder):
    from marquee.plans import legacy

    cat = load_catalog(spark, str(data_root() / folder))
    period = Period.of("2024-11-01", "2024-12-31")
    keys = [*legacy.MOVE_KEY, "tariff_price_id", "tariff_id", "kind"]
    brute = legacy.legacy_movements(cat, period).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("ticket_id").alias("top")
    )
    fast = legacy.legacy_movement_counts(cat, period)
    assert normalise(fast.select(*keys, "n", "top").collect()) == normalise(brute.collect())


def test_command_line_runs_a_report(spark, capsys):
    import glob

    from marquee.__main__ import main

    assert main(["--list"]) == 0
    assert "tax_return" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="marquee-cli-") + "/letters"
    assert main(["tariff_letters", SAMPLE, "--out", out, "--format", "csv"]) == 0
    assert glob.glob(f"{out}/*.csv")
    month = tempfile.mkdtemp(prefix="marquee-cli-") + "/calendar"
    assert main(["screen_calendar", SAMPLE, "--start", "2024-12-01", "--end", "2024-12-31", "--out", month]) == 0
    assert spark.read.parquet(month).select("report_date").distinct().count() == 31


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_rule_sets_follow_from_one_count_of_tickets(spark, folder):
    cat = load_catalog(spark, str(data_root() / folder))
    month = Period.month(2024, 12)
    counts = sinks.checkpointed(ledger.flag_counts(cat, cat.showing_locations))
    none = dataclasses.replace(cat, tickets=cat.tickets.limit(0), ticket_items=cat.ticket_items.limit(0))
    for keep in (False, True):
        own = tax_return.tax_return(none, month, keep_voided_comps=keep, per_slot=ledger.slot_counts_of(counts, keep))
        assert normalise(own.collect()) == normalise(tax_return.tax_return(cat, month, keep_voided_comps=keep).collect())
    old = legacy.published(legacy.legacy_tax_return(none, month, counts=counts))
    assert normalise(old.collect()) == normalise(legacy.published(legacy.legacy_tax_return(cat, month)).collect())
