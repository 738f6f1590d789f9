"""One run over several cinemas whose ids clash gives each what a run of its own would."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import jobs, sites
from marquee.__main__ import main
from marquee.period import Period
from marquee.sources.catalog import TABLES

from comparing import data_root, normalise

FOLDERS = {"01": "sf0.001", "02": "odd"}  # both number their rows from 1


@pytest.fixture(scope="module")
def chain() -> str:
    root = tempfile.mkdtemp(prefix="marquee-chain-")
    for table in TABLES:
        for site, folder in FOLDERS.items():
            os.makedirs(f"{root}/{table}.parquet/site={site}")
            os.symlink(data_root() / folder / f"{table}.parquet", f"{root}/{table}.parquet/site={site}/part-0.parquet")
    return root


def december(job):
    return lambda spark, path: job(spark, path, Period.month(2024, 12))


@pytest.mark.parametrize("job", [december(jobs.tax_return), jobs.venue_daily_box_office])
def test_every_site_gets_its_own_report(spark, chain, job):
    out = tempfile.mkdtemp(prefix="marquee-chain-out-")
    found = sites.run_every_site(spark, chain, job, out)
    assert found.columns[0] == "site" and sites.sites(spark, chain) == list(FOLDERS)
    for site, folder in FOLDERS.items():
        own = job(spark, str(data_root() / folder))
        assert found.columns[1:] == own.columns
        assert normalise(found.where(F.col("site") == site).drop("site").collect()) == normalise(own.collect())


def test_a_rerun_replaces_one_site_and_a_failure_stops_no_other(spark, chain):
    out = tempfile.mkdtemp(prefix="marquee-chain-out-")

    def count(session, path):
        if session.conf.get(sites.SITE_CONF) == "01" and session.conf.get(sites.SITE_CONF) in broken:
            raise ValueError("no such table")
        return session.range(len(broken) + 1)

    broken = {"01"}
    with pytest.raises(ValueError):
        sites.run_every_site(spark, chain, count, out)
    assert os.path.exists(f"{out}/site=02/_SUCCESS")
    broken.clear()
    found = sites.run_every_site(spark, chain, count, out, only=["01"])
    assert {r["site"]: r["count"] for r in found.groupBy("site").count().collect()} == {"01": 1, "02": 2}


def test_command_line_runs_every_site_with_corrected_figures(spark, chain):
    out = tempfile.mkdtemp(prefix="marquee-chain-out-")
    options = ["--start", "2024-12-01", "--end", "2024-12-31", "--switch", "include_flat_price", "--switch", "merge_equal_prices"]
    assert main(["tax_return", chain, "--every-site", *options, "--out", out]) == 0
    month = Period.month(2024, 12)
    own = jobs.tax_return(spark, str(data_root() / "odd"), month, include_flat_price=True, merge_equal_prices=True)
    assert normalise(spark.read.parquet(f"{out}/site=02").collect()) == normalise(own.collect())
    with pytest.raises(SystemExit):
        main(["tax_return", chain, "--switch", "no_such_switch"])
