"""Whether every number that the ticket printers counted up to can be accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of one printer that are looked at together, as a power of two.
BLOCK_BITS = 16


def ticket_number_audit(prints: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row for each run of numbers that a printer skipped, and for each number on two tickets or more.

    ``prints`` holds ``printer_id``, ``print_number`` and ``ticket_id``; repeated rows count once. A run lies
    between two printed numbers, so its neighbours are compared. That is done in blocks of numbers, and
    between blocks by their last numbers alone: a printer that made a third of all tickets keeps many tasks
    busy instead of one.
    """
    used = prints.select("printer_id", "print_number", "ticket_id").where("print_number IS NOT NULL").distinct()
    numbers = (
        used.join(tickets.select("ticket_id", "sold_at"), "ticket_id", "left")
        .groupBy("printer_id", "print_number")
        .agg(F.countDistinct("ticket_id").alias("tickets"), F.min("sold_at").alias("sold_from"), F.max("sold_at").alias("sold_to"))
        .withColumn("block", F.shiftright("print_number", BLOCK_BITS))
    )
    this = F.struct("print_number", "sold_from", "sold_to")
    lasts = numbers.groupBy("printer_id", "block").agg(F.max_by(this, "print_number").alias("last"))
    by_block = Window.partitionBy("printer_id").orderBy("block")
    before = lasts.select("printer_id", "block", F.lag("last").over(by_block).alias("before"))
    in_block = Window.partitionBy("printer_id", "block").orderBy("print_number")
    rows = numbers.withColumn("previous", F.lag(this).over(in_block)).join(before, ["printer_id", "block"])
    rows = rows.withColumn("previous", F.coalesce("previous", "before"))
    long = lambda value: F.lit(value).cast("bigint")
    missing = rows.where("previous.print_number < print_number - 1").select(
        "printer_id",
        F.lit("MISSING").alias("finding"),
        (F.col("previous.print_number") + 1).alias("first_number"),
        (F.col("print_number") - 1).alias("last_number"),
        (F.col("print_number") - F.col("previous.print_number") - 1).alias("numbers"),
        long(0).alias("tickets"),
        F.least("previous.sold_from", "sold_from").alias("sold_from"),
        F.greatest("previous.sold_to", "sold_to").alias("sold_to"),
    )
    reused = numbers.where("tickets > 1").select(
        "printer_id",
        F.lit("REUSED").alias("finding"),
        F.col("print_number").alias("first_number"),
        F.col("print_number").alias("last_number"),
        long(1).alias("numbers"),
        "tickets",
        "sold_from",
        "sold_to",
    )
    return missing.unionByName(reused)
