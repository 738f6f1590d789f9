"""Keyed tables maintained by merges, as a series of committed Parquet versions.

Each merge writes the whole merged table as a new folder ``v=<number>-<tag>``
beside the earlier ones; Spark's ``_SUCCESS`` marker commits it. Readers take
the highest committed version, so a merge that stops half-way leaves the
previous version current, and the tag of the current version (for example
the last sales day merged) tells a restarted job where to resume.
Earlier versions stay readable for audit.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import sinks

_VERSION = re.compile(r"^v=(\d{6})-(.*)$")


@dataclass(frozen=True)
class Version:
    number: int
    tag: str
    path: str


def _children(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()]


def current(spark: SparkSession, root: str) -> Version | None:
    """The highest committed version under ``root``, or None before the first merge."""
    best = None
    for name in _children(spark, root):
        m = _VERSION.match(name)
        if not m:
            continue
        path = f"{root.rstrip('/')}/{name}"
        if not sinks.is_committed(spark, path):
            continue
        v = Version(int(m.group(1)), m.group(2), path)
        if best is None or v.number > best.number:
            best = v
    return best


def commit(spark: SparkSession, root: str, df: DataFrame, tag: str) -> Version:
    """Write ``df`` as the next version with ``tag``; returns it once committed."""
    latest = current(spark, root)
    number = 1 if latest is None else latest.number + 1
    path = f"{root.rstrip('/')}/v={number:06d}-{tag}"
    sinks.write_table(df, path, mode="overwrite")
    return Version(number, tag, path)


def read(spark: SparkSession, version: Version | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version.path)
