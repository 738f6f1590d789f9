"""Where reports are written, and how a job finds its shared work folder.

Output goes to a shared folder the cluster names. The session's
``spark.checkpoint.dir`` is the one setting every deployment already points
at shared storage, so reports default to a ``marquee`` folder beside it;
``marquee.output.dir`` overrides that. Only a local session without either
setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "marquee.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private folder only for local sessions."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession) -> str:
    """Root folder for report output, quarantine and job state."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/marquee"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing earlier is overwritten."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> str:
    """Write a report. Parquet by default; ``fmt="csv"`` gives a header row."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a report and return it as read back, keeping the written column order."""
    write_table(df, path, partition_by=partition_by)
    # With the declared schema, since the types of partition columns are otherwise guessed from folder names.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def source_tag(path: str) -> str:
    """Short stable name for a source folder, so state kept for one source never mixes with another's."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def data_tag(spark: SparkSession, root: str, tables: Iterable[str], site: str | None = None) -> str:
    """Short name for the present content of some tables of a source folder, or of one site's part of them.

    It changes whenever a file is added, replaced or removed, so state kept under it is never read for
    data it was not made from. Only the files' names, sizes and times are read, by Spark.
    """
    part = f"/site={site}" if site else ""
    paths = [f"{root.rstrip('/')}/{name}.parquet{part}" for name in sorted(tables)]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    state = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20, 0)"))
    ).first()
    return hashlib.sha1(f"{root.rstrip('/')}|{site or ''}|{state[0]}|{state[1]}".encode()).hexdigest()[:16]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder, lineage cut.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a cache or a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str | None]:
    """Values of a partition column under ``path``, read from the folder names (None for null)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values: list[str | None] = []
    for status in fs.listStatus(hpath):
        name = str(status.getPath().getName())
        if status.isDirectory() and name.startswith(prefix):
            value = name[len(prefix):]
            values.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return values


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, the record that a step finished."""
    hpath, fs = _fs(spark, path)
    fs.create(hpath, True).close()
