"""Month-end filing: build the tax return and every report on it, and restate filed months.

``run_month`` is the job a box office schedules after each month: it writes
the return first, then each report, each to its own folder. A report whose
folder is already committed is kept, so a run that stopped half-way resumes
where it stopped and a finished month reruns as a no-op.

``restatement`` answers what changed since filing. A month is filed a few
days after it ends; tickets synced later by offline box offices, and voids
recorded after filing, change its return. The filed state of the tables is
derived from the tables themselves: when each ticket was sold, when an offline
one was first synced, and when it was voided.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.period import Period, wall_clock
from marquee.plans import legacy, reconcile, settlement
from marquee.plans import tax_return as tr
from marquee.sources import sinks
from marquee.sources.catalog import Catalog

FILING_LAG_DAYS = 5
# Version of the month-end run's report set and their folders; a run resumes
# only folders written by the same version.
RUN_FORMAT = 2
STATUS_SCHEMA = "report string, path string, status string, rows bigint"


def run_month(spark: SparkSession, cat: Catalog, month: Period, root: str) -> DataFrame:
    """Write the month's return and reports under ``root``; returns one status row per report.

    The current and legacy returns are written first and every later report
    reads them back, so each return is computed once and the reports'
    lineage starts at a stored table.
    """
    statuses: list[tuple[str, str, str, int]] = []

    def ensure(name: str, build) -> DataFrame:
        path = f"{root}/{name}"
        status = "kept"
        if not sinks.is_committed(spark, path):
            sinks.write_table(build(), path)
            status = "written"
        df = spark.read.parquet(path)
        statuses.append((name, path, status, df.count()))
        return df

    ret = ensure("tax_return", lambda: tr.sort_return(tr.tax_return(cat, month)))
    captured = ensure("captured_return", lambda: tr.captured_return(ret))
    ranks = ensure("price_ranks", lambda: settlement.price_ranks(captured))
    daily = ensure("daily_settlement", lambda: settlement.daily_settlement(captured, ranks))
    ensure("period_summary", lambda: settlement.period_summary(ranks, daily))
    from_return = ensure("return_daily_totals", lambda: settlement.return_daily_totals(captured))
    source = ensure("source_daily_totals", lambda: reconcile.source_daily_totals(cat, month))
    ensure("daily_reconciliation", lambda: reconcile.daily_reconciliation(source, from_return))
    ensure("tax_return_prerelease", lambda: tr.sort_return(tr.tax_return(cat, month, keep_voided_comps=True)))
    legacy_ret = ensure(
        "legacy_tax_return", lambda: legacy.sort_legacy_return(legacy.legacy_tax_return(cat, month))
    )
    ensure("showing_sales_feed", lambda: legacy.showing_sales_feed(legacy_ret, cat))
    ensure("screen_day_sales_feed", lambda: legacy.screen_day_sales_feed(legacy_ret, cat))
    net = legacy.net_by_tariff(tr.captured_return(legacy_ret))
    ranks_legacy = ensure(
        "legacy_tariff_ranks",
        lambda: legacy.legacy_tariff_ranks(net, legacy.latest_tariff_prices(cat, month.start)),
    )
    ensure(
        "legacy_daily_settlement",
        lambda: legacy.legacy_daily_settlement(ranks_legacy, legacy._event_royalty_rates(cat)),
    )
    ensure("legacy_period_summary", lambda: legacy.legacy_period_summary(ranks_legacy))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


# --- Restatement ----------------------------------------------------------------------


def filed_at(month: Period, lag_days: int = FILING_LAG_DAYS) -> dt.datetime:
    """The instant a month's return is filed: the end of the ``lag_days``-th day after the month."""
    return dt.datetime.combine(month.end + dt.timedelta(days=lag_days + 1), dt.time())


def tables_as_filed(cat: Catalog, late_arrivals: DataFrame, at: dt.datetime) -> Catalog:
    """The sales tables as they stood at ``at``.

    On file were the tickets sold by then, without those that reached the system only later
    (``late_arrivals``, see ``read_late_arrivals``). A void recorded after ``at`` is undone: the ticket
    was still valid and active then.
    """
    cut = wall_clock(at)
    missing = late_arrivals.where(F.col("arrived_at") > cut).select("ticket_id")
    late_void = F.coalesce(F.col("voided_at") > cut, F.lit(False))

    def as_filed(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("sold_at") <= cut).join(missing, "ticket_id", "left_anti").select(
            *(c for c in rows.columns if c not in ("is_voided", "is_active", "voided_at")),
            F.when(late_void, F.lit(False)).otherwise(F.col("is_voided")).alias("is_voided"),
            F.when(late_void, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
            F.when(late_void, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("voided_at")).alias("voided_at"),
        )

    lines = None if cat.lines is None else as_filed(cat.lines)
    return dataclasses.replace(cat, tickets=as_filed(cat.tickets), ticket_buckets=None, lines=lines)


LINE_KEY = [
    "report_date",
    "screen_code",
    "starts_at",
    "film_code",
    "distributor_code",
    "sale_price",
    "ticket_type",
    "tariff_letter",
    "line_kind",
]


def _line_totals(ret: DataFrame, prefix: str) -> DataFrame:
    return ret.groupBy(*LINE_KEY).agg(
        F.sum("quantity").cast("bigint").alias(f"{prefix}_quantity"),
        F.sum("total_tax").cast("decimal(18,3)").alias(f"{prefix}_total_tax"),
    )


def return_changes(filed: DataFrame, restated: DataFrame) -> DataFrame:
    """Lines whose quantity or tax differ between a filed and a restated return.

    Lines are matched on every printed key column with null-safe equality
    (dark days carry nulls); a line only on one side is 'added' or 'removed'.
    """
    f = _line_totals(filed, "filed").alias("f")
    r = _line_totals(restated, "restated").alias("r")
    cond = None
    for c in LINE_KEY:
        eq = F.col(f"f.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = eq if cond is None else cond & eq
    joined = f.join(r, cond, "full")
    keys = [F.coalesce(F.col(f"r.{c}"), F.col(f"f.{c}")).alias(c) for c in LINE_KEY]
    side_f = F.col("f.filed_quantity").isNotNull()
    side_r = F.col("r.restated_quantity").isNotNull()
    zero_q, zero_t = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(18,3)")
    out = joined.select(
        *keys,
        F.coalesce("f.filed_quantity", zero_q).alias("filed_quantity"),
        F.coalesce("r.restated_quantity", zero_q).alias("restated_quantity"),
        F.coalesce("f.filed_total_tax", zero_t).alias("filed_total_tax"),
        F.coalesce("r.restated_total_tax", zero_t).alias("restated_total_tax"),
        F.when(~side_f, F.lit("added")).when(~side_r, F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
    )
    return out.where(
        (F.col("filed_quantity") != F.col("restated_quantity"))
        | (F.col("filed_total_tax") != F.col("restated_total_tax"))
        | (F.col("change") != F.lit("changed"))
    ).select(
        *LINE_KEY,
        "filed_quantity",
        "restated_quantity",
        (F.col("restated_quantity") - F.col("filed_quantity")).alias("quantity_change"),
        "filed_total_tax",
        "restated_total_tax",
        (F.col("restated_total_tax") - F.col("filed_total_tax")).cast("decimal(18,3)").alias("tax_change"),
        "change",
    )


def restatement(
    spark: SparkSession,
    cat: Catalog,
    late_arrivals: DataFrame,
    months: list[Period],
    root: str,
    lag_days: int = FILING_LAG_DAYS,
) -> DataFrame:
    """Changed lines of each month's return between its filing and now; restated returns of
    changed months are written under ``root/month=<label>``.

    The changes are written first (``root/changes``); the months to rewrite
    are read from that small table.
    """
    changes = None
    restated_returns = {}
    for month in months:
        filed = tr.tax_return(tables_as_filed(cat, late_arrivals, filed_at(month, lag_days)), month)
        restated = restated_returns[month.start] = sinks.checkpointed(tr.tax_return(cat, month))
        diff = return_changes(filed, restated).select(F.lit(month.start).alias("month_start"), "*")
        changes = diff if changes is None else changes.unionByName(diff)
    path = f"{root}/changes"
    sinks.write_table(changes, path)
    written = spark.read.parquet(path)
    touched = {r["month_start"] for r in written.select("month_start").distinct().collect()}
    for month in months:
        if month.start in touched:
            sinks.write_table(tr.sort_return(restated_returns[month.start]), f"{root}/month={month.label()}")
    return written
