"""A second run over changed tables gives what a first run over them would, and cinemas keep apart."""

from __future__ import annotations

import dataclasses
import os
import tempfile
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import jobs
from marquee.__main__ import main
from marquee.operators import ledger, schedule
from marquee.operators.lines import current_tariff_prices
from marquee.period import Period
from marquee.plans import box_office, legacy, reconcile, tax_return
from marquee.sources import layout, sales_lines
from marquee.sources.catalog import TABLES, load_catalog
from marquee.streaming import tickets as streams

from comparing import data_root, normalise


@pytest.fixture
def source() -> str:
    """A source folder that links to the sample tables."""
    root = tempfile.mkdtemp(prefix="marquee-second-run-")
    for name in TABLES:
        os.symlink(data_root() / "sf0.001" / f"{name}.parquet", f"{root}/{name}.parquet")
    return root


def _store(spark, root: str, name: str, df) -> None:
    """Replace a table of the source folder by ``df``."""
    side = tempfile.mkdtemp(prefix="marquee-second-run-table-")
    df.write.parquet(f"{side}/table")
    os.symlink(f"{side}/table", f"{side}/link")
    os.replace(f"{side}/link", f"{root}/{name}.parquet")


def test_day_totals_count_tickets_whose_links_come_later(spark, source):
    links = spark.read.parquet(str(data_root() / "sf0.001" / "ticket_items.parquet"))
    _store(spark, source, "ticket_items", links.where("ticket_id % 2 = 0"))
    half = jobs.streaming_day_totals(spark, source).agg(F.sum("admitted")).first()[0]
    _store(spark, source, "ticket_items", links)
    whole = jobs.streaming_day_totals(spark, source)
    cat = load_catalog(spark, source)
    expected = streams.day_totals(cat.tickets, streams.ticket_line_days(cat))
    assert normalise(whole.collect()) == normalise(expected.collect())
    assert half < whole.agg(F.sum("admitted")).first()[0]


def test_sales_lines_take_in_late_tickets_and_corrected_prices(spark, source):
    whole = normalise(jobs.sales_lines_load(spark, source).collect())
    cat = load_catalog(spark, str(data_root() / "sf0.001"))
    _store(spark, source, "tickets", cat.tickets.where("ticket_id % 3 > 0").withColumn("is_voided", F.lit(False)))
    _store(spark, source, "tariff_prices", cat.tariff_prices.withColumn("price", F.lit(1).cast("decimal(18,2)")))
    assert len(jobs.sales_lines_load(spark, source).collect()) < len(whole)
    _store(spark, source, "tickets", cat.tickets)
    _store(spark, source, "tariff_prices", cat.tariff_prices)
    assert normalise(jobs.sales_lines_load(spark, source).collect()) == whole


def test_a_load_writes_only_the_months_that_changed(spark):
    cat = load_catalog(spark, str(data_root() / "sf0.001"))
    months = sales_lines.resolved_lines(cat).groupBy("ticket_id").agg(F.collect_set("show_month").alias("months"))
    late = months.where("ticket_id % 50 = 0 AND months = array(date'2024-12-01')").select("ticket_id")
    early = dataclasses.replace(cat, tickets=cat.tickets.join(late, "ticket_id", "left_anti"))
    root = tempfile.mkdtemp(prefix="marquee-lines-") + "/table"
    before = sales_lines.load_sales_lines(early, root)
    assert before.quarantined().where("reason = 'unknown ticket'").join(late, "ticket_id").count() > 0
    read_earlier = before.lines()
    after = sales_lines.load_sales_lines(cat, root)
    assert {part for part, folder in after.folders.items() if folder != before.folders[part]} == {"2024-12", "quarantine"}
    single = sales_lines.load_sales_lines(cat, f"{root}-single")
    assert normalise(after.lines().collect()) == normalise(single.lines().collect())
    assert normalise(after.quarantined().collect()) == normalise(single.quarantined().collect())
    assert read_earlier.count() < after.lines().count()  # readers of the earlier load keep it
    again = sales_lines.load_sales_lines(cat, root)
    assert again.folders == after.folders


@pytest.mark.parametrize("voids", [False, True])
def test_monthly_returns_read_only_their_months(spark, voids):
    cat = load_catalog(spark, str(data_root() / "odd"))
    if voids:  # late ones, entered after an earlier load
        root = tempfile.mkdtemp(prefix="marquee-lines-") + "/table"
        sales_lines.load_sales_lines(cat, root)
        cat = dataclasses.replace(cat, tickets=cat.tickets.withColumn("is_voided", F.expr("ticket_id % 5 = 0 OR is_voided")))
    else:
        root = tempfile.mkdtemp(prefix="marquee-lines-") + "/table"
    december = Period.month(2024, 12)
    served = sales_lines.load_sales_lines(cat, root).serving(cat, december)
    for build in (
        lambda c: tax_return.tax_return(c, december),
        lambda c: tax_return.tax_return(c, december, keep_voided_comps=True, by_venue=True),
        lambda c: legacy.published(legacy.legacy_tax_return(c, december)),
        lambda c: reconcile.source_daily_totals(c, december),
    ):
        assert normalise(build(served).collect()) == normalise(build(cat).collect())
    counts = ledger.slot_counts(served, schedule.shared_programme(served, december))
    assert counts.inputFiles() and all("part=2024-12" in file for file in counts.inputFiles())


def test_current_prices_follow_a_correction(spark, source):
    prices = spark.read.parquet(str(data_root() / "sf0.001" / "tariff_prices.parquet"))
    jobs.current_tariff_prices(spark, source).collect()
    _store(spark, source, "tariff_prices", prices.withColumn("price", (F.col("price") + 500).cast("decimal(18,2)")))
    after = jobs.current_tariff_prices(spark, source)
    assert normalise(after.collect()) == normalise(current_tariff_prices(load_catalog(spark, source)).collect())


def test_a_bucketed_copy_of_older_tables_is_not_used(spark, source):
    root = tempfile.mkdtemp(prefix="marquee-second-run-layout-")
    layout.prepare(spark, source, layout.folder_for(spark, root, source, 2), 2)
    assert layout.prepared(spark, root, source)
    _store(spark, source, "tickets", load_catalog(spark, source).tickets.limit(10))
    assert layout.prepared(spark, root, source) is None


def test_sites_keep_their_own_prices(spark):
    root = tempfile.mkdtemp(prefix="marquee-second-run-sites-")
    for name, df in load_catalog(spark, str(data_root() / "sf0.001")).items():
        for site, part in (("a", df), ("b", df.where("showing_location_id % 3 = 0") if name == "tariff_prices" else df)):
            part.write.parquet(f"{root}/{name}.parquet/site={site}")
    found = {}
    try:
        for site in "ab":
            spark.conf.set(jobs.SITE_CONF, site)
            found[site] = jobs.current_tariff_prices(spark, root).count()
            own = load_catalog(spark, root, site=site)
            assert found[site] == current_tariff_prices(own).count()
    finally:
        spark.conf.unset(jobs.SITE_CONF)
    assert found["b"] < found["a"]


def test_filed_reports_stay_readable_and_keep_their_types(spark, source):
    first = jobs.venue_daily_totals(spark, source)
    rows = normalise(first.collect())
    jobs.venue_daily_totals(spark, source)
    assert normalise(first.collect()) == rows
    assert dict(first.dtypes)["venue_id"] == "bigint"


def test_a_missing_film_code_keeps_its_sales(spark, source):
    films = load_catalog(spark, source).films
    before = box_office.film_runs(load_catalog(spark, source)).agg(F.sum("paid")).first()[0]
    _store(spark, source, "films", films.withColumn("film_code", F.when(F.col("film_id") % 2 == 0, F.col("film_code"))))
    runs = box_office.film_runs(load_catalog(spark, source))
    assert runs.where("film_code IS NULL").first()["paid"] > 0
    assert runs.agg(F.sum("paid")).first()[0] == before


def test_cinemas_that_share_a_screen_code_or_have_no_id_lose_no_ticket(spark, source):
    period = Period.of("2024-12-01", "2024-12-10")
    cat = load_catalog(spark, str(data_root() / "sf0.001"))
    # Made-up catalogue: every cinema has the same screen codes, and one cinema's locations have lost its id.
    place = cat.locations.select("location_id", F.row_number().over(Window.partitionBy("venue_id").orderBy("location_id")).alias("n"))
    screens = cat.screens.join(place, "location_id").withColumn("screen_code", F.format_string("%06d", "n")).drop("n")
    one = cat.locations.agg(F.min("venue_id")).first()[0]
    locations = cat.locations.withColumn("venue_id", F.when(F.col("venue_id") != one, F.col("venue_id")))
    _store(spark, source, "screens", screens.select(*cat.screens.columns))
    _store(spark, source, "locations", locations.select(*cat.locations.columns))
    returns = tax_return.tax_return(load_catalog(spark, source), period, by_venue=True)
    own = tax_return.tax_return(cat, period, by_venue=True)
    total = lambda df: df.agg(F.sum("quantity")).first()[0]
    assert total(returns) == total(own) > 0
    assert total(returns.where("venue_id IS NULL")) == total(own.where(F.col("venue_id") == one))


def test_the_command_line_chooses_month_and_day(source):
    out = tempfile.mkdtemp(prefix="marquee-second-run-cli-")
    calls = {}
    for report, options in (("monthly_reports_run", ["--start", "2024-11-01", "--end", "2024-11-30"]), ("ticket_audit", ["--start", "2024-11-20"])):
        with patch.object(jobs, report, autospec=True) as job:
            job.__module__ = jobs.__name__
            with patch("marquee.__main__.available", return_value={report: job}), patch("marquee.__main__.sinks.write_table"):
                assert main([report, source, *options, "--out", out]) == 0
            calls[report] = job.call_args.kwargs
    assert calls["monthly_reports_run"] == {"month": Period.month(2024, 11)}
    assert calls["ticket_audit"] == {"day": Period.of("2024-11-20", "2024-11-20")}
