"""The bucketed layout of the ticket-sized tables gives the same reports with fewer shuffles."""

from __future__ import annotations

import tempfile

import pytest

from marquee import jobs
from marquee.operators.lines import ticket_lines
from marquee.period import Period
from marquee.plans import legacy
from marquee.plans import tax_return as tr
from marquee.sources import layout
from marquee.sources.catalog import load_catalog

from comparing import data_root, normalise

SAMPLE = str(data_root() / "sf0.001")
PERIOD = Period.of("2024-11-01", "2024-12-31")


@pytest.fixture(scope="module")
def bucketed(spark):
    root = tempfile.mkdtemp(prefix="marquee-layout-")
    folder = layout.folder_for(spark, root, SAMPLE, 8)
    layout.prepare(spark, SAMPLE, folder, 8)
    return root, layout.load(spark, SAMPLE, folder, 8)


def test_reports_are_the_same_on_the_bucketed_layout(spark, bucketed):
    _, cat = bucketed
    plain = load_catalog(spark, SAMPLE)
    assert normalise(tr.tax_return(cat, PERIOD).collect()) == normalise(tr.tax_return(plain, PERIOD).collect())
    assert normalise(legacy.published(legacy.legacy_tax_return(cat, PERIOD)).collect()) == normalise(
        legacy.published(legacy.legacy_tax_return(plain, PERIOD)).collect()
    )


def test_links_meet_tickets_without_a_shuffle(spark, bucketed):
    _, cat = bucketed
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = ticket_lines(cat)
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
    assert "hashpartitioning(ticket_id" not in plan


def test_jobs_use_a_prepared_layout(spark, bucketed):
    root, _ = bucketed
    plain = jobs.venue_daily_box_office(spark, SAMPLE).collect()
    spark.conf.set(layout.LAYOUT_CONF, root)
    try:
        assert layout.prepared(spark, root, SAMPLE) is not None
        on_layout = jobs.venue_daily_box_office(spark, SAMPLE).collect()
    finally:
        spark.conf.unset(layout.LAYOUT_CONF)
    assert normalise(on_layout) == normalise(plain)


def test_command_line_prepares_and_uses_a_layout(spark):
    from marquee.__main__ import main

    root = tempfile.mkdtemp(prefix="marquee-layout-cli-")
    assert main(["--prepare-layout", root, SAMPLE, "--buckets", "4"]) == 0
    assert layout.prepared(spark, root, SAMPLE) == (layout.folder_for(spark, root, SAMPLE, 4), 4)
    out = tempfile.mkdtemp(prefix="marquee-layout-cli-") + "/box"
    try:
        assert main(["venue_daily_box_office", SAMPLE, "--layout", root, "--out", out]) == 0
    finally:
        spark.conf.unset(layout.LAYOUT_CONF)
    assert normalise(spark.read.parquet(out).collect()) == normalise(jobs.venue_daily_box_office(spark, SAMPLE).collect())
