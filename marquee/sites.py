"""One run of a report for every cinema of a chain that keeps its tables apart by site.

Each site numbers its tickets, showings and films by itself, so the same id means
different things at two of them. A report therefore runs on each site's tables alone, with
a session of its own, several at a time so that small sites don't leave a cluster idle. All
results form one table with the site in front, and a run replaces only its own sites' part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import REPORT_CONF
from marquee.sources import sinks
from marquee.sources.catalog import table_path

Job = Callable[[SparkSession, str], DataFrame]
SITE_CONF = "marquee.site"


def sites(spark: SparkSession, root: str) -> list[str]:
    """The sites that have tickets under ``root``, which holds a folder ``site=<name>`` for each in every table."""
    return sorted(name for name in sinks.partition_values(spark, table_path(root, "tickets"), "site") if name)


def session_of(spark: SparkSession, site: str) -> SparkSession:
    """A session like ``spark`` whose jobs read one site; others aren't affected."""
    sinks.work_dir(spark)  # settled before sessions could each choose a folder
    own = spark.newSession()
    for name in [*REPORT_CONF, "spark.sql.shuffle.partitions", sinks.OUTPUT_CONF]:
        value = spark.conf.get(name, None)
        if value is not None and spark.conf.isModifiable(name) | name.startswith("marquee."):
            own.conf.set(name, value)
    own.conf.set(SITE_CONF, site)
    return own


def run_every_site(
    spark: SparkSession, root: str, job: Job, out: str, *, only: Iterable[str] | None = None, at_once: int = 4
) -> DataFrame:
    """Run ``job`` for each site, or those in ``only``, and give all that ``out`` holds, with a first column ``site``.

    A site's part is replaced as a whole. If a site fails, the others still finish before its error is raised,
    so a rerun can name that site alone.
    """
    names = sites(spark, root) if only is None else list(only)

    def run(site: str) -> None:
        sinks.write_table(job(session_of(spark, site), root), f"{out}/site={site}")

    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(run), site) for site in names]
    for done in runs:
        done.result()
    first = spark.read.parquet(f"{out}/site={names[0]}")
    schema = first.schema.add("site", "string")  # names such as 01 would be read as numbers
    return spark.read.schema(schema).parquet(out).select(F.col("site"), *first.columns[: len(schema) - 1])
