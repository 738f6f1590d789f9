"""The streaming reports survive a stop, count late files once, and end equal to the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.sources.catalog import TABLES, load_catalog
from marquee.streaming import tickets as ts

from comparing import data_root, normalise


def _split_source(spark, parts: int = 3) -> tuple[str, list[str]]:
    """A source folder whose tickets are several files in id order; other tables link to the sample.

    The last file holds the highest ids, like tickets synced late by offline box offices.
    Returns the folder and the part files, written to a side folder so a test can release
    them into the stream one at a time.
    """
    src = str(data_root() / "sf0.001")
    root = tempfile.mkdtemp(prefix="marquee-stream-src-")
    side = tempfile.mkdtemp(prefix="marquee-stream-parts-")
    for name in TABLES:
        if name != "tickets":
            os.symlink(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    os.makedirs(f"{root}/tickets.parquet")
    tickets = spark.read.parquet(f"{src}/tickets.parquet")
    bucket = F.ntile(parts).over(Window.orderBy("ticket_id"))
    staged = tickets.withColumn("_part", bucket)
    files = []
    for i in range(1, parts + 1):
        out = f"{side}/part{i}"
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(f"{out}/{part}")
    return root, files


def _release(files: list[str], root: str, upto: int) -> None:
    for i, f in enumerate(files[:upto], start=1):
        dest = f"{root}/tickets.parquet/part-{i:05d}.parquet"
        if not os.path.exists(dest):
            os.link(f, dest)


def test_day_totals_restart_and_late_files(spark):
    root, files = _split_source(spark)
    folder = tempfile.mkdtemp(prefix="marquee-stream-state-")
    _release(files, root, 1)
    first = ts.run_day_totals(spark, root, folder).collect()
    assert first
    _release(files, root, 3)
    final = ts.run_day_totals(spark, root, folder)
    cat = load_catalog(spark, root)
    batch = ts.day_totals(cat.tickets, ts.ticket_line_days(cat))
    assert normalise(final.collect()) == normalise(batch.collect())
    again = ts.run_day_totals(spark, root, folder)
    assert normalise(again.collect()) == normalise(batch.collect())


def test_void_feed_restart(spark):
    root, files = _split_source(spark)
    folder = tempfile.mkdtemp(prefix="marquee-stream-state-")
    _release(files, root, 2)
    ts.run_void_feed(spark, root, folder)
    _release(files, root, 3)
    ts.run_void_feed(spark, root, folder)
    final = ts.run_void_feed(spark, root, folder)
    batch = ts.void_totals(load_catalog(spark, root).tickets)
    assert normalise(final.collect()) == normalise(batch.collect())


def test_waiting_files_share_a_batch(spark):
    root, files = _split_source(spark, parts=5)
    folder = tempfile.mkdtemp(prefix="marquee-stream-state-")
    _release(files, root, 4)
    ts.run_void_feed(spark, root, folder)
    _release(files, root, 5)
    final = ts.run_void_feed(spark, root, folder)
    batches = [name for name in os.listdir(f"{folder}/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 2
    assert normalise(final.collect()) == normalise(ts.void_totals(load_catalog(spark, root).tickets).collect())
