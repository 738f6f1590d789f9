"""Which film events a report covers, and per-event film attributes.

A return for one event covers every event that shares its film code
(re-releases, other versions); an unknown event covers everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.codes import code_number
from marquee.sources.catalog import Catalog


def film_code_of_event(cat: Catalog, event_id: int) -> str | None:
    """Lowest film code among the event's films rows; None when it has none.

    This is a one-row lookup of a report parameter, so it is read on the
    driver and the rest of the plan filters on a literal that reaches the scan.
    """
    row = cat.films.where(F.col("event_id") == F.lit(event_id)).agg(
        F.min("film_code").alias("film_code")
    ).first()
    return None if row is None else row["film_code"]


def scoped_events(cat: Catalog, event_id: int | None) -> DataFrame | None:
    """Event ids a return for ``event_id`` covers, or None for all events."""
    if event_id is None:
        return None
    code = film_code_of_event(cat, event_id)
    if code is None or code == "":
        return None
    return cat.films.where(F.col("film_code") == F.lit(code)).select("event_id").distinct()


def restrict_to_events(df: DataFrame, events: DataFrame | None, col: str = "event_id") -> DataFrame:
    if events is None:
        return df
    return df.join(events.withColumnRenamed("event_id", col), on=col, how="left_semi")


def event_film_codes(cat: Catalog) -> DataFrame:
    """Each event's film code: the lowest among its films rows (null kept)."""
    return cat.films.groupBy("event_id").agg(F.min("film_code").alias("film_code"))


def event_scope(cat: Catalog) -> DataFrame:
    """For every event, the events its return covers.

    Events with a code pair with the events of the same code (an equi-join
    on the code); events whose code is null or empty cover every event.
    """
    codes = event_film_codes(cat)
    events = cat.films.select("event_id").distinct()
    by_code = (
        codes.where(F.col("film_code").isNotNull() & (F.col("film_code") != ""))
        .join(
            codes.where(F.col("film_code").isNotNull()).select(
                F.col("film_code"), F.col("event_id").alias("scoped_event_id")
            ),
            on="film_code",
        )
        .select("event_id", "scoped_event_id", "film_code")
    )
    unknown = codes.where(F.col("film_code").isNull() | (F.col("film_code") == ""))
    # An event without a code covers every event, so its rows are every pair
    # of (such event, any event): the only product in the library, over two
    # catalogue tables, and exactly the rows the listing must show.
    everything = unknown.join(
        events.withColumnRenamed("event_id", "scoped_event_id"), how="cross"
    ).select("event_id", "scoped_event_id", "film_code")
    return by_code.unionByName(everything)


def legacy_event_scope(cat: Catalog) -> DataFrame:
    """Legacy selection: codes compare as numbers, and a code of 0 or less means all."""
    codes = event_film_codes(cat).withColumn("code_number", code_number(F.col("film_code")))
    events = cat.films.select("event_id").distinct()
    numbered = codes.where(F.col("code_number").isNotNull()).select(
        F.col("event_id").alias("scoped_event_id"),
        F.col("code_number").alias("scoped_number"),
    )
    selective = codes.where(F.col("code_number") > 0)
    by_number = selective.join(
        numbered, selective["code_number"] == numbered["scoped_number"]
    ).select("event_id", "scoped_event_id", "code_number")
    # As in event_scope: an event selecting all films pairs with every event.
    everything = (
        codes.where(F.col("code_number").isNull() | (F.col("code_number") <= 0))
        .join(events.withColumnRenamed("event_id", "scoped_event_id"), how="cross")
        .select("event_id", "scoped_event_id", "code_number")
    )
    return by_number.unionByName(everything)


def film_code_events(cat: Catalog) -> DataFrame:
    """Reverse lookup: the lowest event of each film code, and how many events share it."""
    return (
        cat.films.where(F.col("film_code").isNotNull())
        .groupBy("film_code")
        .agg(
            F.min("event_id").alias("event_id"),
            F.countDistinct("event_id").alias("events"),
        )
    )


def film_of_event(cat: Catalog) -> DataFrame:
    """One films row per event: the one with the lowest film_id.

    ``min_by`` over a struct is a plain aggregate, so it combines map-side
    instead of ranking rows in a window.
    """
    cols = [c for c in cat.films.columns if c != "event_id"]
    return (
        cat.films.groupBy("event_id")
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("film_id")).alias("f"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("event_id", "f.*", "versions")
    )


def royalty_rates(cat: Catalog) -> DataFrame:
    """Author and performer percentages per event, 0 when missing; the royalty flag is not read."""
    zero = F.lit(0).cast("decimal(18,2)")
    return film_of_event(cat).select(
        "event_id",
        F.coalesce("author_pct", zero).cast("decimal(18,2)").alias("author_pct"),
        F.coalesce("performer_pct", zero).cast("decimal(18,2)").alias("performer_pct"),
    )


def feed_film_details(cat: Catalog) -> DataFrame:
    """Film code, title and format per event as the sales feeds print them."""
    return film_of_event(cat).select("event_id", "film_code", "title", "format", "versions")
