"""The thirteen sales tables, their declared schemas and how to load them.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). A multi-cinema deployment may keep one ``site=<name>`` partition per
cinema under each table folder; ``load_catalog(..., site=...)`` then prunes
to that partition and every report runs on that site alone.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Declared schemas of the sales tables, in the order the tables list them.
SCHEMAS: dict[str, StructType] = {
    "distributors": _schema(
        ("distributor_id", LongType()),
        ("distributor_code", StringType()),
        ("name", StringType()),
    ),
    "tariffs": _schema(
        ("tariff_id", LongType()),
        ("description", StringType()),
        ("is_default", BooleanType()),
    ),
    "films": _schema(
        ("film_id", LongType()),
        ("event_id", LongType()),
        ("film_code", StringType()),
        ("distributor_id", LongType()),
        ("title", StringType()),
        ("format", StringType()),
        ("has_author_royalty", BooleanType()),
        ("author_pct", MONEY),
        ("performer_pct", MONEY),
    ),
    "venues": _schema(
        ("venue_id", LongType()),
        ("name", StringType()),
        ("city", StringType()),
    ),
    "locations": _schema(
        ("location_id", LongType()),
        ("venue_id", LongType()),
        ("description", StringType()),
    ),
    "screens": _schema(
        ("screen_id", LongType()),
        ("location_id", LongType()),
        ("screen_code", StringType()),
    ),
    "showings": _schema(
        ("showing_id", LongType()),
        ("event_id", LongType()),
        ("starts_at", TimestampNTZType()),
    ),
    "showing_locations": _schema(
        ("showing_location_id", LongType()),
        ("showing_id", LongType()),
        ("location_id", LongType()),
        ("flat_price", MONEY),
    ),
    "tariff_prices": _schema(
        ("tariff_price_id", LongType()),
        ("showing_location_id", LongType()),
        ("tariff_id", LongType()),
        ("price", MONEY),
    ),
    "cart_items": _schema(
        ("item_id", LongType()),
        ("cart_id", LongType()),
        ("showing_location_id", LongType()),
        ("tariff_id", LongType()),
        ("seat", StringType()),
        ("added_at", TimestampNTZType()),
    ),
    "tickets": _schema(
        ("ticket_id", LongType()),
        ("serial", StringType()),
        ("is_voided", BooleanType()),
        ("is_active", BooleanType()),
        ("is_comp", BooleanType()),
        ("sold_at", TimestampNTZType()),
        ("voided_at", TimestampNTZType()),
        ("terminal", StringType()),
    ),
    "ticket_items": _schema(
        ("ticket_id", LongType()),
        ("item_id", LongType()),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


@dataclass
class Catalog:
    """The sales tables as DataFrames. Any source works: Parquet, JDBC, tests."""

    distributors: DataFrame
    tariffs: DataFrame
    films: DataFrame
    venues: DataFrame
    locations: DataFrame
    screens: DataFrame
    showings: DataFrame
    showing_locations: DataFrame
    tariff_prices: DataFrame
    cart_items: DataFrame
    tickets: DataFrame
    ticket_items: DataFrame
    # Number of buckets when tickets and ticket_items are stored bucketed by
    # ticket_id (and cart_items by item_id); None for plain files.
    ticket_buckets: int | None = None
    # Resolved ticket lines of the reported months (see ``sales_lines``), which
    # stand in for tickets, ticket_items and cart_items where they will do.
    lines: DataFrame | None = None

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Catalog":
        """Build a catalog from DataFrames, selecting and casting to the declared schemas."""
        conformed = {}
        for name, schema in SCHEMAS.items():
            df = frames[name]
            conformed[name] = df.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
        return cls(**conformed)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        """(name, DataFrame) for each sales table."""
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name in SCHEMAS]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    # Parquet written by other engines may store narrower ids or
    # lower-precision money; those widen without loss.
    if isinstance(declared, LongType):
        return stored.typeName() in ("integer", "short", "byte")
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return (
            stored.scale == declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    return False


def check_schema(name: str, stored: StructType) -> None:
    """Raise SchemaMismatch when a stored column is missing or of another type."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in SCHEMAS[name].fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}.{f.name} is missing")
        if not _compatible(have[f.name], f.dataType):
            raise SchemaMismatch(
                f"{name}.{f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    *,
    site: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read one sales table with its declared schema.

    With ``strict`` the stored schema (file footers only) is compared with the
    declared one first, so a type mismatch fails at load time instead of
    producing nulls or wrong decimals deep inside a report.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if site is not None:
        raw = spark.read.option("basePath", path).parquet(f"{path}/site={site}")
        if strict:
            check_schema(name, raw.schema)
        return raw.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
        )
    if strict:
        raw = spark.read.parquet(path)
        check_schema(name, raw.schema)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        if any(stored[f.name] != f.dataType for f in declared.fields):
            return raw.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
            )
    return spark.read.schema(declared).parquet(path)


def load_catalog(
    spark: SparkSession,
    root: str,
    *,
    site: str | None = None,
    strict: bool = False,
) -> Catalog:
    """Lazily scan the sales tables under ``root``; nothing is read until a report runs."""
    return Catalog(
        **{name: read_table(spark, root, name, site=site, strict=strict) for name in TABLES}
    )


#: Tables that only some reports need, and their columns.
SIDE_TABLES = {
    "ticket_syncs": "ticket_id long, synced_at timestamp_ntz",
    "ticket_prints": "ticket_id long, printer_id long, print_number long",
    "rule_changes": "change_id long, venue_id long, valid_from date, rule_set string",
}


def read_side_table(spark: SparkSession, root: str, name: str, *, site: str | None = None) -> DataFrame:
    """A table that isn't part of the catalog, such as the numbers on printed tickets."""
    return spark.read.schema(SIDE_TABLES[name]).parquet(table_path(root, name) + (f"/site={site}" if site else ""))


def read_late_arrivals(spark: SparkSession, root: str, *, site: str | None = None) -> DataFrame:
    """When each ticket sold at an offline box office first reached the system: ``ticket_id`` and ``arrived_at``.

    A ticket that isn't listed arrived when it was sold.
    """
    syncs = read_side_table(spark, root, "ticket_syncs", site=site)
    return syncs.groupBy("ticket_id").agg(F.min("synced_at").alias("arrived_at"))
