"""Raw ticket sales resolved into one table of ticket lines, divided by showing month.

A line is a ticket's link to a cart line, with its showing, cinema and list
price. Whatever can't be resolved yet is quarantined with the reason, and
moves over once a later load brings what was missing.

Late tickets, voids and corrected prices can touch any month. A load therefore
works out every line, but writes only the months that differ from what is
stored, each to a new folder. A small list of folders, written last, makes them
current, so readers never see half a load and unchanged months keep their files.
A monthly report given these lines reads its own months and nothing older.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.lines import line_tasks, placed_links, priced_places
from marquee.period import Period
from marquee.sources import sinks, versioned
from marquee.sources.catalog import Catalog

LINE_COLUMNS = [
    "ticket_id",
    "item_id",
    "showing_location_id",
    "tariff_id",
    "showing_id",
    "location_id",
    "event_id",
    "starts_at",
    "show_month",
    "venue_id",
    "list_price",
    "sold_at",
    "voided_at",
    "is_voided",
    "is_active",
    "is_comp",
]
#: Tables that lines are made from.
TABLES_READ = ("tickets", "ticket_items", "cart_items", "showing_locations", "showings", "locations", "tariff_prices")
QUARANTINE_COLUMNS = ["ticket_id", "item_id", "reason"]


def resolved_lines(cat: Catalog) -> DataFrame:
    """Every distinct link and every ticket without one, with ``reason``: null for a line, else why it is none."""
    tasks = line_tasks(cat)
    tickets = cat.tickets.select(
        "ticket_id", "sold_at", "voided_at", "is_voided", "is_active", "is_comp", F.lit(True).alias("has_ticket")
    )
    places = priced_places(cat).join(cat.locations.select("location_id", "venue_id"), "location_id", "left")
    links = placed_links(cat, places, tasks).withColumn("has_link", F.lit(True))
    rows = links.repartition(tasks, "ticket_id").join(tickets.repartition(tasks, "ticket_id"), "ticket_id", "full")
    reason = (
        F.when(F.col("has_link").isNull(), "ticket without a cart line")
        .when(F.col("has_ticket").isNull(), "unknown ticket")
        .when(F.col("has_cart_line").isNull(), "unknown cart line")
        .when(F.col("has_showing_location").isNull(), "unknown showing-location")
        .when(F.col("has_showing").isNull(), "unknown showing")
    )
    month = F.trunc(F.to_date("starts_at"), "month")
    return rows.withColumns({"reason": reason, "show_month": month}).select(*LINE_COLUMNS, "reason")


#: Parts of the table besides the months.
UNDATED, QUARANTINE = "undated", "quarantine"
_STORED = (
    "ticket_id long, item_id long, showing_location_id long, tariff_id long, showing_id long, location_id long, "
    "event_id long, starts_at timestamp_ntz, show_month date, venue_id long, list_price decimal(18,2), "
    "sold_at timestamp_ntz, voided_at timestamp_ntz, is_voided boolean, is_active boolean, is_comp boolean, reason string"
)
_PARTS = "part string, rows long, digest decimal(38,0), folder string"


@dataclass(frozen=True)
class LineTable:
    """The lines as of one load: for each part, a showing month such as ``2024-12``, the folder that holds it."""

    spark: SparkSession
    folders: dict[str, str]

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).parquet(*(self.folders[part] for part in parts))

    def lines(self, period: Period | None = None) -> DataFrame:
        """All lines, or those of the months that ``period`` touches, from these months' files alone."""
        wanted = [part for part in sorted(self.folders) if part != QUARANTINE]
        if period is not None:
            first, last = (dt.date.strftime(day, "%Y-%m") for day in (period.start, period.end))
            wanted = [part for part in wanted if part != UNDATED and first <= part <= last]
        return self._read(wanted).select(*LINE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """The links and tickets that couldn't be resolved, each with the reason."""
        return self._read([QUARANTINE] if QUARANTINE in self.folders else []).select(*QUARANTINE_COLUMNS)

    def serving(self, cat: Catalog, period: Period) -> Catalog:
        """``cat`` with the lines of ``period`` in place of the ticket history, for reports on that period."""
        return dataclasses.replace(cat, lines=self.lines(period))


def _states(rows: DataFrame) -> dict[str, tuple]:
    """For each part, how many rows it has and a sum of their hashes, which changes with any of them."""
    row = F.xxhash64(*LINE_COLUMNS, "reason").cast("decimal(38,0)")
    found = rows.groupBy("part").agg(F.count("*").alias("rows"), F.sum(row).cast("decimal(38,0)").alias("digest"))
    return {r["part"]: (r["rows"], r["digest"]) for r in found.collect()}


def load_sales_lines(cat: Catalog, root: str, tag: str | None = None) -> LineTable:
    """Bring the lines stored under ``root`` up to what the tables hold now; gives the whole table as of this load.

    Afterwards the rows are those of a single load of everything, however many loads there were. Folders of
    earlier loads stay, so their readers aren't disturbed. If the last load bears the same ``tag``, a name for
    what the tables hold, nothing is done. A stopped load is made up for by the next one.
    """
    spark = cat.tickets.sparkSession
    last = versioned.current(spark, f"{root}/loads")
    known = {r["part"]: r for r in versioned.read(spark, last, _PARTS).collect()}
    if last is None or tag is None or last.tag != tag:
        month = F.coalesce(F.date_format("show_month", "yyyy-MM"), F.lit(UNDATED))
        rows = resolved_lines(cat).withColumn("part", F.when(F.col("reason").isNotNull(), QUARANTINE).otherwise(month))
        folder = f"{root}/lines/load={0 if last is None else last.number:06d}"
        # The first load is written at once and looked at as written; later ones are compared before they write.
        states = None if last is None else _states(rows)
        stale = None if states is None else [
            part for part, state in states.items() if part not in known or (known[part]["rows"], known[part]["digest"]) != state
        ]
        if stale is None or stale:
            changed = rows if stale is None else rows.where(F.col("part").isin(stale))
            # Evens out file sizes: a busy month gets several files, a quiet one a single file.
            sinks.write_table(changed.hint("rebalance", "part"), folder, partition_by=["part"])
        if states is None:
            states = _states(spark.read.schema(f"{_STORED}, part string").parquet(folder))
            stale = list(states)
        parts = [
            (part, *state, f"{folder}/part={part}" if part in stale else known[part]["folder"]) for part, state in states.items()
        ]
        versioned.commit(spark, f"{root}/loads", spark.createDataFrame(parts, _PARTS).coalesce(1), tag or "untagged")
        return LineTable(spark, {part: where for part, _, _, where in parts})
    return LineTable(spark, {part: r["folder"] for part, r in known.items()})
