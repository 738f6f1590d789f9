"""A bucketed copy of the ticket-sized tables, so their joins need no shuffle on the stored side.

Reports join links to tickets on ticket_id and to cart lines on item_id.
Stored bucketed by those keys (tickets and ticket_items by ticket_id,
cart_items by item_id, the same number of buckets), the links-tickets join
reads both sides in place and only the joined rows are hashed once more to
meet the cart lines. The copy is written once into a shared folder and
registered as external tables in the session catalog; a later session
registers the same files again. The other tables stay where they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.sources import sinks
from marquee.sources.catalog import SCHEMAS, Catalog, load_catalog, read_table

# Bucket key of each bucketed table.
BUCKET_KEYS: dict[str, str] = {"tickets": "ticket_id", "ticket_items": "ticket_id", "cart_items": "item_id"}
LAYOUT_CONF = "marquee.layout.dir"


def _table_name(layout: str, name: str) -> str:
    return f"marquee_{sinks.source_tag(layout)}_{name}"


def _ddl(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)


def prepare(spark: SparkSession, root: str, layout: str, buckets: int) -> None:
    """Write the bucketed copy of the three ticket-sized tables under ``layout`` (once)."""
    for name, key in BUCKET_KEYS.items():
        path = f"{layout}/{name}"
        if sinks.is_committed(spark, path):
            continue
        (
            read_table(spark, root, name, strict=True)
            .write.format("parquet")
            .bucketBy(buckets, key)
            .sortBy(key)
            .mode("overwrite")
            .option("path", path)
            .saveAsTable(_table_name(layout, name))
        )


def load(spark: SparkSession, root: str, layout: str, buckets: int) -> Catalog:
    """The catalog with the ticket-sized tables read from their bucketed copy under ``layout``."""
    cat = load_catalog(spark, root)
    frames = dict(cat.items())
    for name, key in BUCKET_KEYS.items():
        table = _table_name(layout, name)
        if not spark.catalog.tableExists(table):
            spark.sql(
                f"CREATE TABLE {table} ({_ddl(name)}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{layout}/{name}'"
            )
        frames[name] = spark.table(table)
    return Catalog(**frames, ticket_buckets=buckets)


def _base(spark: SparkSession, layout_root: str, root: str) -> str:
    return f"{layout_root.rstrip('/')}/data={sinks.data_tag(spark, root, BUCKET_KEYS)}"


def folder_for(spark: SparkSession, layout_root: str, root: str, buckets: int) -> str:
    """Where a bucketed copy of the present content of the tables under ``root`` lives."""
    return f"{_base(spark, layout_root, root)}/buckets={buckets}"


def prepared(spark: SparkSession, layout_root: str, root: str) -> tuple[str, int] | None:
    """The folder and bucket count of a finished copy of what ``root`` holds now, if one exists."""
    base = _base(spark, layout_root, root)
    for value in sorted((v for v in sinks.partition_values(spark, base, "buckets") if v), key=int, reverse=True):
        folder = f"{base}/buckets={value}"
        if all(sinks.is_committed(spark, f"{folder}/{name}") for name in BUCKET_KEYS):
            return folder, int(value)
    return None
