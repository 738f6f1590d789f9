"""Line numbers that keep the order of a report, however its files are read later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.sinks import checkpointed


def numbered(rows: DataFrame, order: list[Column], within: str | None = None, name: str = "line_no") -> DataFrame:
    """``rows`` with their place in ``order`` from 1, for each value of ``within`` by itself.

    Rows are dealt to partitions by ranges of the order and sorted there. A row's number is its place in its
    partition plus the rows of all earlier ones, so no task ever holds more than a partition and only one
    count per partition (and value) is gathered. Rows that tie in ``order`` are numbered in any order.
    Names that start with ``numbered_`` are taken.
    """
    kept = rows.columns
    group = F.col(within) if within else F.lit(0)
    keys = [F.asc_nulls_first("numbered_within"), *order]
    dealt = rows.withColumn("numbered_within", group).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The identifier holds the partition above its lowest 33 bits and the place below them.
    placed = checkpointed(dealt.select("*", F.monotonically_increasing_id().alias("numbered_at")))
    part = F.shiftright("numbered_at", 33)
    parts = placed.groupBy("numbered_within", part.alias("numbered_part")).agg(
        F.min("numbered_at").alias("numbered_first"), F.count(F.lit(1)).alias("numbered_rows")
    )
    earlier = Window.partitionBy("numbered_within").orderBy("numbered_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("numbered_earlier", F.coalesce(F.sum("numbered_rows").over(earlier), F.lit(0)))
    parts = parts.drop("numbered_rows").withColumnRenamed("numbered_within", "numbered_group")
    same = [part == F.col("numbered_part"), F.col("numbered_within").eqNullSafe(F.col("numbered_group"))]
    number = F.col("numbered_at") - F.col("numbered_first") + F.col("numbered_earlier") + 1
    return placed.join(parts, reduce(Column.__and__, same)).select(number.alias(name), *(c for c in kept if c != name))
