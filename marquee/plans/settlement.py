"""Daily settlement and period summary, read from a captured tax return.

The return is small (programme-sized), so these plans are cheap; they still
avoid cross joins. The settlement's "grid" of every day × every price rank
is never materialised: a day's slot value is its rank's sum, and the grid's
only visible effect (a zero instead of a null when other ranks exist) is
reproduced from the number of ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.money import AMOUNT, net_of_vat, royalty

SLOTS = 5
# Price ranks printed in the summary's five columns on lines 1 and 2: the
# fourth rank is skipped, so columns 4 and 5 show ranks 5 and 6.
SUMMARY_PRICE_RANKS = (1, 2, 3, 5, 6)
# The same columns aligned with the revenue line: ranks 1 to 5.
ALIGNED_PRICE_RANKS = (1, 2, 3, 4, 5)


def price_ranks(captured: DataFrame) -> DataFrame:
    """Distinct sale prices of non-comp rows, highest first, ranked without gaps.

    An unpartitioned window, but over distinct prices only: a price list,
    not a ticket-sized input.
    """
    prices = captured.where(F.col("ticket_type") != F.lit("CORTESIA")).select(
        F.col("sale_price").alias("price")
    ).distinct()
    return prices.select("price", F.row_number().over(Window.orderBy(F.desc("price"))).cast("int").alias("price_rank"))


def signed_sales(captured: DataFrame) -> DataFrame:
    """Non-comp rows with refunds negated."""
    return captured.where(F.col("ticket_type") != F.lit("CORTESIA")).withColumn(
        "signed_quantity",
        F.when(F.col("ticket_type") == F.lit("DEVOLUCION"), -F.col("quantity")).otherwise(F.col("quantity")),
    )


def daily_settlement(captured: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Per day: revenue and quantity in the five highest price slots, day totals, royalties 0."""
    ranks = price_ranks(captured) if ranks is None else ranks
    rank_count = ranks.agg(F.count(F.lit(1)).alias("ranks"))
    sales = signed_sales(captured).join(ranks, F.col("sale_price") == F.col("price"))
    per_rank = sales.groupBy("report_date", "price_rank").agg(
        F.sum(F.col("sale_price") * F.col("signed_quantity")).alias("rev"),
        F.sum("signed_quantity").alias("qty"),
    )
    slot_cols = []
    for i in range(1, SLOTS + 1):
        slot_cols.append(F.sum(F.when(F.col("price_rank") == i, F.col("rev"))).alias(f"r{i}"))
        slot_cols.append(F.sum(F.when(F.col("price_rank") == i, F.col("qty"))).alias(f"q{i}"))
    per_day = per_rank.groupBy("report_date").agg(
        *slot_cols, F.sum("qty").alias("total_quantity"), F.sum("rev").alias("total_revenue")
    )
    days = captured.select("report_date").distinct()
    # With a single rank, a day without sales in it sums nothing and stays null.
    lone = F.col("ranks") == F.lit(1)
    out = [F.col("report_date")]
    for i in range(1, SLOTS + 1):
        empty_rev = F.when(lone & F.lit(i == 1), F.lit(None)).otherwise(F.lit(0))
        out.append(F.coalesce(F.col(f"r{i}"), empty_rev).cast(AMOUNT).alias(f"revenue_{i}"))
        out.append(F.coalesce(F.col(f"q{i}"), empty_rev).cast("bigint").alias(f"quantity_{i}"))
    zero = F.lit(0).cast(AMOUNT)
    out += [
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("total_revenue").cast(AMOUNT).alias("total_revenue"),
        zero.alias("author_royalty"),
        zero.alias("performer_royalty"),
    ]
    return (
        days.join(per_day, "report_date", "left")
        .join(rank_count.where(F.col("ranks") > 0), how="inner", on=None)
        .select(*out)
    )


def with_royalties(settlement: DataFrame, author_pct, performer_pct) -> DataFrame:
    """Replace the zero royalties with r3(total revenue / 1.31 × pct / 100)."""
    return settlement.withColumn(
        "author_royalty", F.coalesce(royalty(F.col("total_revenue"), F.lit(author_pct)), F.lit(0).cast(AMOUNT))
    ).withColumn(
        "performer_royalty",
        F.coalesce(royalty(F.col("total_revenue"), F.lit(performer_pct)), F.lit(0).cast(AMOUNT)),
    )


def period_summary(ranks: DataFrame, settlement: DataFrame, aligned_slots: bool = False) -> DataFrame:
    """Three lines by slot: price, price net of VAT, net revenue over the period.

    As filed, the price lines skip rank 4 while the revenue line does not;
    ``aligned_slots`` prints ranks 1 to 5 on every line instead.
    """
    price_ranks_shown = ALIGNED_PRICE_RANKS if aligned_slots else SUMMARY_PRICE_RANKS
    price_row = ranks.agg(
        *[
            F.coalesce(F.max(F.when(F.col("price_rank") == r, F.col("price"))), F.lit(0)).cast(AMOUNT).alias(f"p{j}")
            for j, r in enumerate(price_ranks_shown, start=1)
        ]
    )
    revenue_row = settlement.agg(*[F.sum(f"revenue_{i}").alias(f"s{i}") for i in range(1, SLOTS + 1)])
    both = price_row.join(revenue_row, how="inner", on=None)
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), *[F.col(f"p{j}").alias(f"col{j}") for j in range(1, 6)]),
        F.struct(F.lit(2).alias("line_no"), *[net_of_vat(F.col(f"p{j}")).alias(f"col{j}") for j in range(1, 6)]),
        F.struct(F.lit(3).alias("line_no"), *[net_of_vat(F.col(f"s{j}")).alias(f"col{j}") for j in range(1, 6)]),
    )
    return both.select(F.inline(lines)).select(
        F.col("line_no").cast("int").alias("line_no"), *[F.col(f"col{j}").cast(AMOUNT).alias(f"col{j}") for j in range(1, 6)]
    )


def return_daily_totals(captured: DataFrame) -> DataFrame:
    """Admissions and revenue per day read back from a return, refunds counted as zero."""
    rows = captured.where(F.col("ticket_type") != F.lit("DEVOLUCION"))
    return (
        rows.groupBy("report_date")
        .agg(
            F.sum("quantity").cast("bigint").alias("admissions"),
            F.sum(F.col("sale_price") * F.col("quantity")).cast("decimal(18,2)").alias("revenue"),
        )
        .where(F.col("admissions") > 0)
    )


def sort_totals(df: DataFrame, *cols: str) -> DataFrame:
    """Print order of a totals report: by its day or line columns, ascending."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def event_royalty_settlement(settlement: DataFrame, rates: DataFrame, event_id: int) -> DataFrame:
    """The settlement of one event with its royalties applied to the day totals.

    ``rates`` is a royalty_rates frame (event_id, author_pct, performer_pct).
    The filed current settlement prints 0; this gives the amounts owed.
    """
    row = rates.where(F.col("event_id") == F.lit(event_id)).select("author_pct", "performer_pct").first()
    author = row["author_pct"] if row else 0
    performer = row["performer_pct"] if row else 0
    return with_royalties(settlement, author, performer)
