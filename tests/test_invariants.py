"""Properties every tax return must have, on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.period import Period
from marquee.plans import settlement
from marquee.plans import tax_return as tr
from marquee.sources.catalog import load_catalog

from comparing import data_root, normalise

PERIOD = Period.of("2024-11-01", "2024-12-31")
SAMPLE = str(data_root() / "sf0.001")


def test_every_screen_day_is_reported(spark):
    cat = load_catalog(spark, SAMPLE)
    ret = tr.tax_return(cat, PERIOD)
    codes = cat.screens.select(F.regexp_replace("screen_code", "_", "").alias("c")).distinct().count()
    days = ret.select("screen_code", "report_date").distinct().count()
    assert days == codes * PERIOD.days


def test_refunds_never_exceed_sales(spark):
    ret = tr.tax_return(load_catalog(spark, SAMPLE), PERIOD)
    key = ["screen_code", "starts_at", "film_code", "distributor_code", "sale_price"]
    sums = ret.groupBy(*key).agg(
        F.sum(F.when(F.col("ticket_type") == "NORMAL", F.col("quantity")).otherwise(0)).alias("sold"),
        F.sum(F.when(F.col("ticket_type") == "DEVOLUCION", F.col("quantity")).otherwise(0)).alias("refunded"),
    )
    assert sums.where(F.col("refunded") > F.col("sold")).count() == 0


def test_slots_add_up_when_five_prices_or_fewer(spark):
    captured = tr.captured_return(tr.tax_return(load_catalog(spark, SAMPLE), Period.of("2024-11-07", "2024-11-07")))
    ranks = settlement.price_ranks(captured)
    daily = settlement.daily_settlement(captured, ranks).collect()
    if ranks.count() <= 5:
        for row in daily:
            assert sum(row[f"quantity_{i}"] or 0 for i in range(1, 6)) == (row["total_quantity"] or 0)


def test_independent_of_session_zone_and_partitioning(spark):
    cat = load_catalog(spark, SAMPLE)
    base = normalise(tr.tax_return(cat, PERIOD).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        other = normalise(tr.tax_return(load_catalog(spark, SAMPLE), PERIOD).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert other == base


def test_plans_hold_no_python_functions(spark):
    cat = load_catalog(spark, SAMPLE)
    plan = tr.tax_return(cat, PERIOD)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cinema_returns_split_the_chain_return(spark):
    cat = load_catalog(spark, SAMPLE)
    whole = tr.tax_return(cat, PERIOD)
    per_venue = tr.tax_return(cat, PERIOD, by_venue=True)
    cols = [c for c in whole.columns if c != "showing_number"]
    assert normalise(per_venue.select(*cols).collect()) == normalise(whole.select(*cols).collect())
    numbered = per_venue.join(
        whole.select("screen_code", "starts_at", F.col("showing_number").alias("chain_number")).distinct(),
        ["screen_code", "starts_at"],
    )
    assert numbered.where(F.col("showing_number") > F.col("chain_number")).count() == 0
    assert per_venue.where(F.col("venue_id").isNull()).count() == 0


def test_declared_schema_mismatch_fails_at_load(spark):
    import os
    import tempfile

    import pytest

    from marquee.sources.catalog import SchemaMismatch, TABLES, read_table

    root = tempfile.mkdtemp(prefix="marquee-bad-schema-")
    for name in TABLES:
        if name != "tickets":
            os.symlink(f"{SAMPLE}/{name}.parquet", f"{root}/{name}.parquet")
    # made-up tickets whose id is stored as text, as a wrongly typed export would hold it
    spark.createDataFrame([("1", True)], "ticket_id string, is_voided boolean").write.parquet(f"{root}/tickets.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "tickets", strict=True)


def test_period_filter_reaches_the_showings_scan(spark):
    from marquee.operators.schedule import programme

    cat = load_catalog(spark, SAMPLE)
    df = programme(cat, PERIOD)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(starts_at,2024-11-01T00:00)" in plan
    assert "LessThan(starts_at,2025-01-01T00:00)" in plan


def test_site_partitioned_catalog_gives_the_same_return(spark):
    import tempfile

    from marquee.sources.catalog import TABLES

    root = tempfile.mkdtemp(prefix="marquee-sites-")
    for name in TABLES:
        table = spark.read.parquet(f"{SAMPLE}/{name}.parquet")
        table.withColumn("site", F.lit("north")).write.partitionBy("site").parquet(f"{root}/{name}.parquet")
    site = load_catalog(spark, root, site="north", strict=True)
    whole = load_catalog(spark, SAMPLE)
    assert normalise(tr.tax_return(site, PERIOD).collect()) == normalise(tr.tax_return(whole, PERIOD).collect())


def test_reports_write_as_csv(spark):
    import csv
    import glob
    import tempfile

    from marquee.sources import sinks

    out = tempfile.mkdtemp(prefix="marquee-csv-") + "/calendar"
    cal = spark.createDataFrame([(1, "046725")], "fiscal_period int, screen_code string")
    sinks.write_table(cal, out, fmt="csv")
    files = [list(csv.reader(open(f))) for f in glob.glob(f"{out}/*.csv")]
    assert files and all(f[0] == ["fiscal_period", "screen_code"] for f in files)
    assert [r for f in files for r in f[1:]] == [["1", "046725"]]


def test_reversed_period_gives_no_rows(spark):
    from marquee.plans import legacy

    cat = load_catalog(spark, SAMPLE)
    backwards = Period.of("2024-12-31", "2024-11-01")
    assert tr.tax_return(cat, backwards).count() == 0
    assert legacy.published(legacy.legacy_tax_return(cat, backwards)).count() == 0


def test_jobs_run_on_the_session_site(spark):
    import tempfile

    from marquee import jobs
    from marquee.sources.catalog import TABLES

    root = tempfile.mkdtemp(prefix="marquee-sites-")
    for name in TABLES:
        table = spark.read.parquet(f"{SAMPLE}/{name}.parquet")
        table.withColumn("site", F.lit("south")).write.partitionBy("site").parquet(f"{root}/{name}.parquet")
    try:
        spark.conf.set(jobs.SITE_CONF, "south")
        on_site = jobs.venue_daily_box_office(spark, root).collect()
    finally:
        spark.conf.unset(jobs.SITE_CONF)
    assert normalise(on_site) == normalise(jobs.venue_daily_box_office(spark, SAMPLE).collect())


def test_return_for_one_film_covers_its_code_only(spark):
    cat = load_catalog(spark, SAMPLE)
    row = cat.films.orderBy("film_id").select("event_id", "film_code").first()
    ret = tr.tax_return(cat, PERIOD, event_id=row["event_id"])
    codes = {r["film_code"] for r in ret.select("film_code").distinct().collect()}
    assert codes <= {row["film_code"], None} and row["film_code"] in codes
    unknown = tr.tax_return(cat, PERIOD, event_id=0)
    assert unknown.count() == tr.tax_return(cat, PERIOD).count()


def test_legacy_return_for_one_film_covers_its_code_number(spark):
    from marquee.functions.codes import code_number
    from marquee.plans import legacy

    cat = load_catalog(spark, SAMPLE)
    row = cat.films.orderBy("film_id").select("event_id", code_number(F.col("film_code")).alias("n")).first()
    ret = legacy.published(legacy.legacy_tax_return(cat, PERIOD, event_id=row["event_id"]))
    events = {r["event_id"] for r in ret.select("event_id").distinct().collect()} - {None}
    same = {r["event_id"] for r in cat.films.where(code_number(F.col("film_code")) == row["n"]).collect()}
    assert events and events <= same
