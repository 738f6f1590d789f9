"""Reports kept current from the ticket stream with Structured Streaming.

Tickets arrive as files (the sales system appends them, late-synced box
offices included); the other tables are read as static frames. Each report
is a stateful streaming aggregate keyed by day, with no watermark: a ticket
synced days late, or a void recorded long after its showing, still updates
the day it belongs to. The state holds one row per day, so it stays small
however long the stream runs.

Progress lives in a checkpoint folder, and every micro-batch rewrites the
whole (small) result table from the aggregate's complete output, so a
restarted query neither loses nor double-counts rows: a batch that is
replayed after a failure writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import is_true, not_true
from marquee.operators.lines import line_tasks, placed_links, priced_places
from marquee.sources import sinks
from marquee.sources.catalog import SCHEMAS, TABLES, Catalog, load_catalog, table_path


# Ticket files that one micro-batch takes. Every batch updates all parts of the state, and each of these
# tasks reports to the driver, so a batch per file would cost more the more files there are.
BATCH_BYTES = 4 * 1024**3


def ticket_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tickets table as a stream of its files, oldest first, with the declared schema.

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``max_files_per_trigger`` files if given.
    """
    path = table_path(root, "tickets")
    reader = spark.readStream.schema(SCHEMAS["tickets"]).option("latestFirst", False)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


# Format of a stream's checkpoint and stored tables; a query restarts only
# from a checkpoint of the same format.
STREAM_FORMAT = 2


def stream_folder(spark: SparkSession, name: str, root: str) -> str:
    """Checkpoint and output folder of one streaming report over one source folder."""
    return f"{sinks.work_dir(spark)}/streaming/{name}/format={STREAM_FORMAT}/source={sinks.source_tag(root)}"


def ticket_line_days(cat: Catalog) -> DataFrame:
    """Static side of the day totals: each ticket line with its showing day and list price."""
    lines = placed_links(cat, priced_places(cat), line_tasks(cat)).where(F.col("has_showing"))
    return lines.select("ticket_id", F.to_date("starts_at").alias("report_date"), "list_price")


def day_totals(tickets: DataFrame, line_days: DataFrame) -> DataFrame:
    """Admitted, paid and paid gross per showing day for a (streaming or static) tickets frame."""
    admitted = not_true(F.col("is_voided"))
    paid = admitted & not_true(F.col("is_comp"))
    return (
        tickets.select("ticket_id", "is_voided", "is_comp")
        .join(line_days, "ticket_id")
        .groupBy("report_date")
        .agg(
            F.count(F.when(admitted, F.lit(1))).alias("admitted"),
            F.count(F.when(paid, F.lit(1))).alias("paid"),
            F.coalesce(F.sum(F.when(paid, F.col("list_price"))), F.lit(0)).cast("decimal(18,2)").alias("gross"),
        )
    )


def void_totals(tickets: DataFrame) -> DataFrame:
    """Voids per day of voiding, comps among them, and the lowest and highest ticket id."""
    voided = tickets.where(is_true(F.col("is_voided")) & F.col("voided_at").isNotNull())
    return voided.groupBy(F.to_date("voided_at").alias("void_date")).agg(
        F.count(F.lit(1)).alias("voids"),
        F.count(F.when(is_true(F.col("is_comp")), F.lit(1))).alias("comps_voided"),
        F.min("ticket_id").alias("first_ticket"),
        F.max("ticket_id").alias("last_ticket"),
    )


def _run_complete(aggregate: DataFrame, folder: str, table: str) -> None:
    """Run an aggregate over everything available now; each batch rewrites the result table."""
    out = f"{folder}/{table}"

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Buckets of the stored ticket lines; a micro-batch is hash-partitioned into
# as many parts to meet them.
LINE_BUCKETS = 64


def stored_line_days(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The static ticket lines, written once per state of their tables as a table bucketed by ticket_id.

    Each micro-batch joins its tickets to these rows. Because the stored
    table is already hash-partitioned by ticket_id, only the micro-batch is
    shuffled; the ticket-sized static side is read in place, batch after
    batch, instead of being recomputed or reshuffled. The files live in the
    stream's shared folder; the catalog entry is recreated over them after
    a restart.
    """
    path = f"{folder}/ticket_line_days_bucketed"
    table = f"marquee_line_days_{sinks.source_tag(folder)}"
    if not sinks.is_committed(spark, path):
        (
            ticket_line_days(load_catalog(spark, root))
            .repartition(LINE_BUCKETS, "ticket_id")  # else every task writes a file for each bucket
            .write.format("parquet")
            .bucketBy(LINE_BUCKETS, "ticket_id")
            .sortBy("ticket_id")
            .mode("overwrite")
            .option("path", path)
            .saveAsTable(table)
        )
    elif not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} (ticket_id BIGINT, report_date DATE, list_price DECIMAL(18,2)) "
            f"USING parquet CLUSTERED BY (ticket_id) SORTED BY (ticket_id) INTO {LINE_BUCKETS} BUCKETS "
            f"LOCATION '{path}'"
        )
    return spark.table(table)


def run_day_totals(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the running day totals up to date with every ticket file present, and return them.

    New ticket files are added to the totals. When links, cart lines or prices have changed, tickets that
    were counted before may have got a line or another price, so all tickets are counted anew.
    """
    others = sinks.data_tag(spark, root, [name for name in TABLES if name != "tickets"])
    folder = f"{folder}/lines={others}"
    line_days = stored_line_days(spark, root, folder)
    _run_complete(day_totals(ticket_stream(spark, root, max_files_per_trigger), line_days), folder, "day_totals")
    return _read_or_empty(spark, f"{folder}/day_totals", day_totals_schema())


def run_void_feed(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the void feed up to date with every ticket file present, and return it."""
    _run_complete(void_totals(ticket_stream(spark, root, max_files_per_trigger)), folder, "void_feed")
    return _read_or_empty(spark, f"{folder}/void_feed", void_feed_schema())


def day_totals_schema() -> str:
    return "report_date date, admitted bigint, paid bigint, gross decimal(18,2)"


def void_feed_schema() -> str:
    return "void_date date, voids bigint, comps_voided bigint, first_ticket bigint, last_ticket bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if sinks.path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
