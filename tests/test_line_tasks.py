"""Reports over all ticket lines deal them to more tasks as the tables grow, even those of one premiere."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import lines
from marquee.plans import audits
from marquee.sources import sales_lines
from marquee.sources.catalog import SCHEMAS, Catalog
from marquee.streaming import tickets as streams

TICKETS, LINKED = 6000, 4800


@pytest.fixture(scope="module")
def premiere(spark) -> Catalog:
    """Made-up sales: all lines are for showing-location 1, and a fifth of the tickets have no line."""
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    start = F.lit("2024-12-01 20:00:00").cast("timestamp_ntz")
    null = lambda name, kind: F.lit(None).cast(kind).alias(name)
    sold = spark.range(1, TICKETS + 1).select(F.col("id").alias("ticket_id"))
    linked = sold.where(F.col("ticket_id") <= LINKED)
    frames["tickets"] = sold.select(
        "ticket_id", null("serial", "string"), F.lit(False).alias("is_voided"), F.lit(True).alias("is_active"),
        F.lit(False).alias("is_comp"), start.alias("sold_at"), null("voided_at", "timestamp_ntz"), null("terminal", "string"),
    )
    frames["ticket_items"] = linked.select("ticket_id", F.col("ticket_id").alias("item_id"))
    frames["cart_items"] = linked.select(
        F.col("ticket_id").alias("item_id"), F.col("ticket_id").alias("cart_id"), F.lit(1).alias("showing_location_id"),
        F.lit(1).alias("tariff_id"), null("seat", "string"), start.alias("added_at"),
    )
    frames["showings"] = spark.range(1, 2).select(F.col("id").alias("showing_id"), F.lit(7).alias("event_id"), start.alias("starts_at"))
    frames["showing_locations"] = spark.range(1, 2).select(
        F.col("id").alias("showing_location_id"), F.lit(1).alias("showing_id"), F.lit(1).alias("location_id"), F.lit(5).alias("flat_price")
    )
    return Catalog.from_frames(frames)


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (sales_lines.resolved_lines, TICKETS),
        (streams.ticket_line_days, LINKED),
        (audits.orphan_tickets, TICKETS - LINKED),
    ],
)
def test_no_task_holds_most_rows(premiere, monkeypatch, report, rows):
    monkeypatch.setattr(lines, "ROWS_PER_TASK", 300, raising=False)
    parts = [r["count"] for r in report(premiere).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == rows
    assert max(parts) <= rows / 5
