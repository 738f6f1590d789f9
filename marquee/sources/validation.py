"""Load-time checks of the sales tables: schema, duplicates, null keys and dangling references.

Both jobs write what they find: cleaned tables, and quarantine folders with
the rows that were set aside, so a data team can inspect and replay them.
Every write goes to a fresh run folder; nothing earlier is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import sinks
from marquee.sources.catalog import SCHEMAS, TABLES, read_table

COPIES = "_copies"

# Every foreign key of the sales tables: (table, column, referenced table, referenced column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("films", "distributor_id", "distributors", "distributor_id"),
    ("locations", "venue_id", "venues", "venue_id"),
    ("screens", "location_id", "locations", "location_id"),
    ("showings", "event_id", "films", "event_id"),
    ("showing_locations", "showing_id", "showings", "showing_id"),
    ("showing_locations", "location_id", "locations", "location_id"),
    ("tariff_prices", "showing_location_id", "showing_locations", "showing_location_id"),
    ("tariff_prices", "tariff_id", "tariffs", "tariff_id"),
    ("cart_items", "showing_location_id", "showing_locations", "showing_location_id"),
    ("cart_items", "tariff_id", "tariffs", "tariff_id"),
    ("ticket_items", "ticket_id", "tickets", "ticket_id"),
    ("ticket_items", "item_id", "cart_items", "item_id"),
)


def _validate_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Stage one table as distinct rows with their copy count, then write the clean and quarantined rows.

    The distinct-with-count aggregate is the only shuffle over the table; it
    is written once as a staging table, which also cuts the lineage, and
    both outputs and the counts are read from it.
    """
    table = read_table(spark, root, name, strict=True)
    cols = [f.name for f in SCHEMAS[name].fields]
    key = cols[0]
    staged_path = f"{out}/staging/{name}"
    sinks.write_table(table.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES)), staged_path)
    staged = spark.read.parquet(staged_path)
    null_key = F.col(key).isNull()
    sinks.write_table(staged.where(~null_key).select(*cols), f"{out}/clean/{name}")
    quarantined = staged.where(null_key | (F.col(COPIES) > 1)).select(
        *cols,
        F.when(null_key, F.col(COPIES)).otherwise(F.col(COPIES) - 1).alias("quarantined_copies"),
        F.when(null_key, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason"),
    )
    sinks.write_table(quarantined, f"{out}/quarantine/{name}")
    return staged.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col(COPIES))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


def catalog_load_validation(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read each sales table with its declared schema (failing on a type mismatch) and report
    rows read, exact duplicate rows and null-key rows per table.

    Writes under ``out``: ``clean/<table>`` (one copy of each row with a key),
    ``quarantine/<table>`` (extra copies and null-key rows), ``staging/<table>``.
    """
    stats = [_validate_table(spark, root, name, out) for name in TABLES]
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    return result


def referential_integrity_audit(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Per foreign key, rows with a value and rows whose value no referenced row has.

    Dangling rows are written to ``out/quarantine/<table>.<column>`` by an
    anti join against the referenced key's distinct values; the counts are
    read back from what was written.
    """
    frames = {name: read_table(spark, root, name, strict=False) for name in TABLES}
    results = []
    for table, column, target, target_col in REFERENCES:
        child = frames[table].where(F.col(column).isNotNull())
        keys = frames[target].select(F.col(target_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        dangling = child.join(keys, child[column] == keys["_ref"], "left_anti")
        path = f"{out}/quarantine/{table}.{column}"
        sinks.write_table(dangling, path)
        marks = child.select(F.lit(1).alias("c"), F.lit(0).alias("d")).unionByName(
            spark.read.parquet(path).select(F.lit(0).alias("c"), F.lit(1).alias("d"))
        )
        results.append(
            marks.agg(
                F.lit(f"{table}.{column}").alias("reference"),
                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("dangling_rows"),
            )
        )
    result = results[0]
    for r in results[1:]:
        result = result.unionByName(r)
    return result
