"""The tax return divided among distributors, each with the lines of its own films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.tax_return import filing_order
from marquee.sources import sinks

AMOUNT = "decimal(18,3)"


def write_distributor_returns(ret: DataFrame, path: str) -> DataFrame:
    """Write each distributor's lines as a return of its own under ``path``; returns them all.

    The folder of a distributor is ``filed_for=code-<code>``, and ``filed_for=none`` holds lines without a
    code. Lines of dark days belong to nobody. A return is in filing order.
    """
    filed_for = F.coalesce(F.concat(F.lit("code-"), F.col("distributor_code")), F.lit("none"))
    lines = ret.where(F.col("starts_at").isNotNull()).withColumn("filed_for", filed_for)
    lines = lines.repartition("filed_for").sortWithinPartitions("filed_for", *filing_order())
    return sinks.write_and_read(ret.sparkSession, lines, path, partition_by=["filed_for"]).drop("filed_for")


def distributor_totals(lines: DataFrame) -> DataFrame:
    """One control row per distributor code, exactly as stored; refunds lower ``gross`` and ``total_tax``."""
    kind = F.col("ticket_type")

    def number(ticket_type: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == ticket_type, F.col("quantity"))), F.lit(0)).cast("bigint")

    def net(amount: Column, sales: tuple[str, ...]) -> Column:
        signed = F.when(kind.isin(*sales), amount).when(kind == "DEVOLUCION", -amount)
        return F.coalesce(F.sum(signed), F.lit(0)).cast(AMOUNT)

    return lines.groupBy("distributor_code").agg(
        F.count(F.lit(1)).alias("return_lines"),
        number("NORMAL").alias("sold"),
        number("DEVOLUCION").alias("refunded"),
        number("CORTESIA").alias("comps"),
        net(F.col("sale_price") * F.col("quantity"), ("NORMAL",)).alias("gross"),
        net(F.col("total_tax"), ("NORMAL", "CORTESIA")).alias("total_tax"),
    )
