"""Ticket lines: a ticket joined to the cart line it paid for.

Link rows sent twice are collapsed, so a ticket counts once per cart line.
The three tables involved are the largest in the catalog; they meet in two
id-keyed shuffles (ticket_id and item_id) whose keys are unique or nearly
so, so these joins are never skewed. A report over a period first keeps the
cart lines of the period's showing-locations, then meets links on item_id
and tickets on ticket_id, so only that period's lines are shuffled. The skew
sits in ``showing_location_id`` (a premiere can hold a tenth of all lines);
reports that aggregate pre-aggregate lines by (showing_location_id,
tariff_id) before touching any showing table, so the hot key collapses
map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.flags import is_true, not_true
from marquee.sources.catalog import Catalog

TICKET_COLS = ("is_voided", "is_active", "is_comp", "sold_at", "voided_at", "terminal")
CART_COLS = ("cart_id", "showing_location_id", "tariff_id", "seat", "added_at")


def distinct_links(cat: Catalog) -> DataFrame:
    """One link per (ticket_id, item_id), however many times it was sent.

    The links are hash-partitioned by ticket_id before duplicates are
    dropped: that partitioning satisfies the de-duplication and is the one
    the following join with tickets needs, so the largest link table is
    shuffled once instead of twice.
    """
    links = cat.ticket_items.select("ticket_id", "item_id")
    if cat.ticket_buckets:
        # Stored bucketed by ticket_id: already partitioned as the dedup and the join need.
        return links.distinct()
    return links.repartition("ticket_id").distinct()


def ticket_items_dedup(cat: Catalog) -> DataFrame:
    """Each distinct link with its number of copies."""
    return cat.ticket_items.groupBy("ticket_id", "item_id").agg(F.count(F.lit(1)).alias("copies"))


def ticket_lines(
    cat: Catalog,
    ticket_cols: tuple[str, ...] = ("is_voided", "is_active", "is_comp"),
    cart_cols: tuple[str, ...] = ("showing_location_id", "tariff_id"),
    tickets: DataFrame | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """(ticket_id, item_id) plus the requested ticket and cart columns.

    Inner joins: links to missing tickets or missing cart lines drop out.
    ``tickets`` may be a filtered or streaming tickets frame. ``scope`` is a
    frame of showing_location_id values (the showing-locations of a
    reporting period): cart lines are restricted to it before they meet
    links and tickets, which are still shuffled whole unless stored bucketed.
    A catalog that serves its period from stored ``lines`` needs none of this:
    they are read as they are, without a shuffle, and may hold other
    showing-locations of these months, too.
    """
    if scope is not None and tickets is None and cat.lines is not None:
        if set(ticket_cols + tuple(cart_cols)) <= set(cat.lines.columns):
            return cat.lines.select("ticket_id", "item_id", *ticket_cols, *cart_cols)
    t = (cat.tickets if tickets is None else tickets).select("ticket_id", *ticket_cols)
    carts = cat.cart_items.select("item_id", *dict.fromkeys(("showing_location_id",) + tuple(cart_cols)))
    if scope is None:
        links = distinct_links(cat)
        lines = links.join(t, "ticket_id").join(carts, "item_id")
    else:
        carts = carts.join(scope.select("showing_location_id").distinct(), "showing_location_id", "left_semi")
        # Links meet the (restricted) cart lines first; duplicates are dropped
        # after, on the ticket_id partitioning the tickets join needs.
        linked = cat.ticket_items.select("ticket_id", "item_id").join(carts, "item_id")
        by_ticket = (
            linked.repartition(cat.ticket_buckets, "ticket_id")
            if cat.ticket_buckets
            else linked.repartition("ticket_id")
        )
        lines = by_ticket.distinct().join(t, "ticket_id")
    return lines.select("ticket_id", "item_id", *ticket_cols, *cart_cols)


def showing_location_facts(cat: Catalog) -> DataFrame:
    """Showing-location with its showing's event and start, and whether it has tariff rows.

    One row per showing-location whose showing exists. Sized by showings.
    """
    has_tariffs = cat.tariff_prices.select("showing_location_id").distinct().withColumn(
        "has_tariffs", F.lit(True)
    )
    return (
        cat.showing_locations.select("showing_location_id", "showing_id", "location_id", "flat_price")
        .join(cat.showings.select("showing_id", "event_id", "starts_at"), "showing_id")
        .join(has_tariffs, "showing_location_id", "left")
        .withColumn("has_tariffs", F.coalesce("has_tariffs", F.lit(False)))
    )


def current_tariff_prices(cat: Catalog) -> DataFrame:
    """Latest entered price per (showing_location_id, tariff_id), with how many rows it had."""
    return cat.tariff_prices.groupBy("showing_location_id", "tariff_id").agg(
        F.max("tariff_price_id").alias("tariff_price_id"),
        F.max_by("price", "tariff_price_id").alias("price"),
        F.count(F.lit(1)).alias("versions"),
    )


def slot_list_prices(cat: Catalog, slots: DataFrame) -> DataFrame:
    """Attach a list price to (showing_location_id, tariff_id) slots.

    The latest tariff row for the pair if there is one; else the flat price
    when the showing-location has no tariff rows at all; else null.
    ``slots`` must carry showing_location_id, tariff_id, flat_price and has_tariffs.
    """
    latest = current_tariff_prices(cat).select(
        "showing_location_id", "tariff_id", F.col("price").alias("tariff_price"), F.lit(True).alias("listed")
    )
    priced = slots.join(latest, ["showing_location_id", "tariff_id"], "left")
    list_price = (
        F.when(F.col("listed").isNotNull(), F.col("tariff_price"))
        .when(~F.col("has_tariffs"), F.col("flat_price"))
        .cast("decimal(18,2)")
    )
    return priced.withColumn("list_price", list_price).drop("tariff_price", "listed")


#: Rows of links, cart lines and tickets, taken together, for each task that joins them.
ROWS_PER_TASK = 300_000


def line_tasks(cat: Catalog) -> int:
    """How many tasks share the ticket lines: more as the tables grow, so that none needs more memory."""
    rows = sum(table.count() for table in (cat.ticket_items, cat.cart_items, cat.tickets))
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def priced_places(cat: Catalog) -> DataFrame:
    """Showing-locations with their showing, if it exists, and the latest price of each tariff in ``prices``.

    Also those that only tariff rows name; ``has_showing_location`` is null for them.
    """
    known = lambda name: F.lit(True).alias(name)
    entry = F.when(F.col("tariff_id").isNotNull(), F.struct("tariff_id", "price"))
    prices = (
        current_tariff_prices(cat)
        .groupBy("showing_location_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("prices"))
    )
    return (
        cat.showing_locations.select(
            "showing_location_id", "showing_id", "location_id", "flat_price", known("has_showing_location")
        )
        .join(cat.showings.select("showing_id", "event_id", "starts_at", known("has_showing")), "showing_id", "left")
        .join(prices, "showing_location_id", "full")
    )


def placed_links(cat: Catalog, places: DataFrame, tasks: int) -> DataFrame:
    """Every distinct link with its cart line, the columns of ``places`` and the list price, where these are known.

    A premiere can hold a tenth of all lines. The lines of such a showing-location are dealt to several
    tasks, each with a copy of its row in ``places``, so no task gets more than a bounded part of them.
    """
    carts = cat.cart_items.select("item_id", "showing_location_id", "tariff_id", F.lit(True).alias("has_cart_line"))
    links = cat.ticket_items.select("ticket_id", "item_id").repartition(tasks, "item_id").distinct()
    lines = links.join(carts.repartition(tasks, "item_id"), "item_id", "left")
    shares = F.ceil(F.count(F.lit(1)) * 3 / ROWS_PER_TASK).cast("int").alias("shares")
    busy = F.broadcast(
        cat.cart_items.where(F.col("showing_location_id").isNotNull())
        .groupBy("showing_location_id")
        .agg(shares)
        .where(F.col("shares") > 1)
    )
    # Lines without a showing-location meet no row of places and can go anywhere.
    dealt = F.when(F.col("showing_location_id").isNull(), F.lit(tasks)).otherwise(F.coalesce("shares", F.lit(1)))
    lines = lines.join(busy, "showing_location_id", "left").withColumn(
        "share", F.pmod(F.hash("ticket_id", "item_id"), dealt)
    )
    copies = places.join(busy, "showing_location_id", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    )
    key = ["showing_location_id", "share"]
    placed = lines.drop("shares").repartition(tasks, *key).join(
        copies.drop("shares").repartition(tasks, *key), key, "left"
    )
    list_price = (
        F.when(F.map_contains_key("prices", F.col("tariff_id")), F.try_element_at("prices", F.col("tariff_id")))
        .when(F.col("prices").isNull(), F.col("flat_price"))
        .cast("decimal(18,2)")
    )
    return placed.withColumn("list_price", list_price).drop("share", "prices", "flat_price")


def is_admitted() -> Column:
    return not_true(F.col("is_voided"))


def is_paid() -> Column:
    return not_true(F.col("is_voided")) & not_true(F.col("is_comp"))


def is_admitted_comp() -> Column:
    return not_true(F.col("is_voided")) & is_true(F.col("is_comp"))


def priced_slot_counts(cat: Catalog, measures: list[Column], ticket_cols=("is_voided", "is_comp")) -> DataFrame:
    """Ticket lines aggregated per (showing_location_id, tariff_id), with showing and list price.

    ``measures`` are aggregate columns over the lines (for example a count of
    paid lines). The aggregate runs before any join on showing_location_id,
    so a showing-location holding a large share of all lines costs one
    partial-aggregate row per map task. Slots whose showing-location or
    showing does not exist drop out.
    """
    per_slot = ticket_lines(cat, ticket_cols=ticket_cols).groupBy("showing_location_id", "tariff_id").agg(*measures)
    return slot_list_prices(cat, per_slot.join(showing_location_facts(cat), "showing_location_id"))


def ticket_line_facts(
    cat: Catalog,
    ticket_cols: tuple[str, ...] = ("is_voided", "is_comp"),
    cart_cols: tuple[str, ...] = ("showing_location_id", "tariff_id"),
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Row-level ticket lines with their showing (event, start) and list price.

    For reports whose condition mixes a ticket's own times with its showing's
    start. The join on showing_location_id is skewed by premieres; adaptive
    execution splits the hot partition (``spark.sql.adaptive.skewJoin``).
    """
    cols = tuple(dict.fromkeys(("showing_location_id", "tariff_id") + cart_cols))
    lines = ticket_lines(cat, ticket_cols=ticket_cols, cart_cols=cols, tickets=tickets)
    return slot_list_prices(cat, lines.join(showing_location_facts(cat), "showing_location_id"))
